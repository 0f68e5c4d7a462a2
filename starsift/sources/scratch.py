"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, supports column pruning, and provides size statistics
for join planning.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starsift.errors import StarsiftError
from starsift.session import is_single_process
from starsift.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up when the current scope or application exits."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's intermediate tables on exit, as required in long-running applications.

    DataFrames built inside the scope cannot be read afterwards, unless they were published.
    """
    with Location(spark, _application_folder(spark)).temporary_child(
        "scope"
    ) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating their lineage.

    Pass a new ``path`` if the table must outlive the current scope.
    """
    path = path or scratch_folder(rows.sparkSession, "rows")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist them on exit.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_single_process(spark):
        raise StarsiftError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    shared_dir = _shared_folder(spark)
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = Location(spark, shared_dir).child_until_exit(
            "starsift"
        )
    return _application_folders[app_id]
