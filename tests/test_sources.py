"""Test stage files, versioned snapshots and the shared scratch directory."""

import csv
import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from starsift.errors import ConcurrentWriteError, StarsiftError
from starsift.schemas import STORE_FEED
from starsift.session import run_concurrently
from starsift.sources.filesystem import Location
from starsift.sources.scratch import materialize, scratch_folder, scratch_scope
from starsift.sources.snapshots import Snapshot
from starsift.sources.tables import read_files
from tests.support import collect_sorted_rows

SAMPLE_SCHEMA = {"first": "string", "ingest_seq": "bigint", "last": "string"}


def test_partitioned_json_feed_uses_declared_schema(spark, tmp_path):
    record = {
        "feed_seq": 1,
        "content": "N/A",
        "score": 4,
        "posted_at": "2024-03-10T02:30:00",
    }
    (tmp_path / "country=et").mkdir()
    (tmp_path / "country=et" / "landed.jsonl").write_text(json.dumps(record))
    feed = read_files(spark, str(tmp_path), STORE_FEED)
    assert dict(feed.dtypes) == STORE_FEED
    assert collect_sorted_rows(feed, "country", *record) == [
        ("et", 1, "N/A", 4, datetime(2024, 3, 10, 2, 30))
    ]


def test_multi_table_snapshot_writes_are_atomic(spark, tmp_path):
    first = Snapshot(spark, str(tmp_path))
    first.replace("one", spark.range(1))
    first.replace("two", spark.range(2))
    first.publish()
    second = Snapshot(spark, str(tmp_path))
    second.replace("one", spark.range(10))
    with pytest.raises(PySparkException):
        second.replace(
            "two", spark.range(20).filter(assert_true(col("id") < 19).isNull())
        )
    current = Snapshot(spark, str(tmp_path))
    assert (current.read("one").count(), current.read("two").count()) == (1, 2)


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Snapshot(spark, str(tmp_path))
    second_writer = Snapshot(spark, str(tmp_path))
    first_writer.replace("rows", spark.range(1))
    second_writer.replace("rows", spark.range(2))
    first_writer.publish()
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish()
    assert Snapshot(spark, str(tmp_path)).read("rows").count() == 1


def test_snapshot_updates_pointer_file_and_tolerates_stale_or_truncated_pointer(
    spark, tmp_path
):
    snapshot = Snapshot(spark, str(tmp_path))
    pointer_path = tmp_path / "_current.json"
    pointer_contents, folders = [], []
    for size in (1, 2):
        snapshot.replace("rows", spark.range(size))
        snapshot.publish()
        pointer_contents.append(pointer_path.read_text())
        folders += snapshot.paths("rows")
    snapshot.replace("rows", spark.range(3))
    (current_folder,) = json.loads(pointer_contents[1])["tables"]["rows"]["folders"]
    assert f"{tmp_path}/{current_folder}" == folders[1]
    for content in (pointer_contents[1], pointer_contents[0], pointer_contents[1][:20]):
        Location(spark, str(pointer_path)).rewrite_text(content)
        assert Snapshot(spark, str(tmp_path)).superseded_folders() == folders[:1]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(urlparse(checkpoint_dir).path in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def materialize_and_get_path(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    unscoped_path = materialize_and_get_path(spark.range(1))
    with scratch_scope(spark):
        (scoped_path,) = run_concurrently(
            spark, lambda: materialize_and_get_path(spark.range(1))
        )
        assert scoped_path.exists()
    assert (
        unscoped_path.exists()
        and not scoped_path.exists()
        and materialize_and_get_path(spark.range(1)).exists()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StarsiftError, match="Set spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
