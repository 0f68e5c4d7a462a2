"""Write web pages to WARC archives and read selected records back by byte range.

Each record is a separate gzip member, as in published crawls, so it can be read without the rest
of its file. Reads start from the index, a Parquet table with the byte range, URL and digest of
every record. A reader filters the index and fetches only the matching byte ranges.

Tasks open archives through PyArrow, which supports shared disks, HDFS, S3 and GCS.
"""

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructField, StructType

from starsift.llm.batches import Batches, counts_to_offsets, chunk_slices
from starsift.llm.warc_records import format_record, gzip_members, parse_record
from starsift.operators.joins import join_table
from starsift.sources.filesystem import Location
from starsift.sources.scratch import materialize

# Below this size, a revisit record with its extra headers would save no space.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 2**30

# Reading through a short gap is cheaper than issuing another request.
MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 2**22

INDEX_SCHEMA = """page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint,
    payload_digest string, archive string, offset bigint, length bigint"""
RECORD_SCHEMA = """page_id bigint, url string, record_type string, refers_to bigint,
    payload_digest string, payload binary"""

_METADATA_COLUMNS = [
    "page_id",
    "url",
    "record_type",
    "refers_to",
    "payload_bytes",
    "payload_digest",
]
_RANGE_COLUMNS = ["archive", "offset", "length"]
_ROWS_PER_BATCH = 4096


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``location``.

    Returns the index. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the smallest id is a ``response`` and the others are ``revisit`` records that refer to
    it. A null html becomes an empty payload, a null URL is written as ``about:blank``, and a page
    without an id is always a response. Duplicate rows each get a record of the same type. Pages are
    never truncated, other columns are ignored, and empty input produces an empty index.

    Each task attempt writes its own files, and only one attempt's rows are committed to the index.
    A lost executor may leave an orphan file, but never corrupts or duplicates an indexed one.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        octet_length(payload).cast("bigint").alias("payload_bytes"),
        sha2(payload, 256).alias("payload_digest"),
    )
    originals = materialize(
        records.where(
            (col("payload_bytes") >= min_revisit_bytes) & col("page_id").isNotNull()
        )
        .groupBy("payload_digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    is_revisit = col("page_id") > col("original.page_id")
    output_records = join_table(
        records, originals, "payload_digest", "left"
    ).withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise("response"),
            "refers_to": when(is_revisit, col("original.page_id")),
            "refers_to_url": col("original.url"),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )
    archive_dir = f"{Location(spark, location).uri().rstrip('/')}/archives"
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    warc_date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    output_records.select(*_METADATA_COLUMNS, "refers_to_url", "payload").mapInArrow(
        lambda batches: _write_partition(
            batches, archive_dir, warc_date, archive_bytes
        ),
        INDEX_SCHEMA,
    ).write.parquet(f"{location}/index")
    return read_index(spark, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index at ``location``, one row per record. Works even if the directory was moved."""
    archive_dir = f"{Location(spark, location).uri().rstrip('/')}/archives/"
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{location}/index")
    return index.withColumn("archive", concat(lit(archive_dir), "archive"))


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index external ``.warc.gz`` files, given as a directory or a glob, in one streaming pass.

    The schema matches :func:`read_index`, with nulls for fields that a record lacks. Save the
    result so that later reads don't have to rescan the archives.
    """
    files = spark.read.format("binaryFile").load(path)
    arrow_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))
    archive_paths = files.select(col("_metadata.file_path").alias("archive"))
    return archive_paths.mapInArrow(
        lambda batches: _index_partition(batches, arrow_schema), INDEX_SCHEMA
    )


def resolve_revisits(index_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Point each revisit in ``index_rows`` at the byte range of a response with the same digest.

    Unmatched revisits are unchanged and non-index columns are dropped. Empty input is supported.
    """
    join_key = "payload_digest"
    is_revisit = col("record_type") == "revisit"
    revisit_digests = materialize(
        index_rows.where(is_revisit).select(join_key).distinct()
    )
    targets = materialize(
        join_table(
            index.where(col("record_type") == "response"),
            revisit_digests,
            join_key,
            "left_semi",
        )
        .groupBy(join_key)
        .agg(F.min(struct(*_RANGE_COLUMNS)).alias("target"))
    )
    resolved_range = {
        name: coalesce(when(is_revisit, col("target")[name]), name)
        for name in _RANGE_COLUMNS
    }
    joined = join_table(
        index_rows.select(*_METADATA_COLUMNS, *_RANGE_COLUMNS),
        targets,
        join_key,
        "left",
    )
    return joined.withColumns(resolved_range).select(
        *_METADATA_COLUMNS, *_RANGE_COLUMNS
    )


def read_records(
    index_rows: DataFrame,
    max_gap_bytes: int = MAX_GAP_BYTES,
    max_read_bytes: int = MAX_READ_BYTES,
) -> DataFrame:
    """Add a ``record`` column with the parsed WARC record that each index row points at.

    Rows are sorted by archive and offset, and nearby ranges are coalesced into reads of up to
    ``max_read_bytes``. A revisit's ``payload`` is null. A corrupt record fails the job. An existing
    ``record`` column is replaced and all other columns pass through. Empty input is supported.
    """
    columns = index_rows.drop("record").columns
    # Alias the caller's extra columns by position, since not every name can be passed to tasks.
    safe_names = (
        name if name in _METADATA_COLUMNS + _RANGE_COLUMNS else f"_{i}"
        for i, name in enumerate(columns)
    )
    renamed = index_rows.drop("record").toDF(*safe_names)
    schema = StructType(
        [*renamed.schema, StructField("record", StructType.fromDDL(RECORD_SCHEMA))]
    )
    arrow_type = to_arrow_type(schema["record"].dataType)
    # Partitioning on id and URL too spreads a heavily referenced record across tasks, avoiding skew.
    return (
        renamed.repartitionByRange("archive", "offset", "page_id", "url")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            lambda batches: _read_partition(
                batches, arrow_type, max_gap_bytes, max_read_bytes
            ),
            schema,
        )
        .toDF(*columns, "record")
    )


def coalesce_ranges(
    ranges: Iterable[tuple[str, int, int]], max_gap_bytes: int, max_read_bytes: int
) -> Iterator[list[tuple[str, int, int]]]:
    """Yield groups of sorted (archive, offset, length) ranges that can be fetched in one read."""
    group: list[tuple[str, int, int]] = []
    end = size = 0
    for archive, offset, length in ranges:
        gap = max(offset - end, 0)
        if group and (
            archive != group[0][0]
            or gap > max_gap_bytes
            or size + gap + length > max_read_bytes
        ):
            yield group
            group = []
        size = size + gap + length if group else length
        end = offset + length
        group.append((archive, offset, length))
    if group:
        yield group


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_partition(
    batches: Batches, archive_dir: str, warc_date: str, archive_bytes: int
) -> Batches:
    fs, path = _file_system(archive_dir)
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["payload"])
    )
    for first_chunk in chunks:
        fs.create_dir(path)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(f"{path}/{filename}", compression=None) as archive:
            for chunk in chain([first_chunk], chunks):
                members = [
                    gzip.compress(format_record(row, warc_date), 6)
                    for row in chunk.to_pylist()
                ]
                lengths = np.array([len(member) for member in members])
                range_arrays = [
                    [filename] * len(chunk),
                    archive.tell() + counts_to_offsets(lengths)[:-1],
                    lengths,
                ]
                archive.write(b"".join(members))
                metadata_arrays = chunk.select(_METADATA_COLUMNS).columns
                yield pa.record_batch(
                    [*metadata_arrays, *range_arrays],
                    names=[*_METADATA_COLUMNS, *_RANGE_COLUMNS],
                )
                if archive.tell() >= archive_bytes:
                    break


def _index_partition(batches: Batches, arrow_schema: pa.Schema) -> Batches:
    for uri in (uri for batch in batches for uri in batch["archive"].to_pylist()):
        fs, path = _file_system(uri)
        with fs.open_input_stream(
            path, compression=None, buffer_size=MAX_READ_BYTES
        ) as archive:
            rows = (_index_row(uri, *member) for member in gzip_members(archive))
            for chunk in batched(rows, _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)


def _index_row(archive: str, offset: int, length: int, content: bytes) -> dict:
    row = parse_record(content)._asdict()
    payload = row.pop("payload")
    size = None if payload is None else len(payload)
    return row | {
        "payload_bytes": size,
        "archive": archive,
        "offset": offset,
        "length": length,
    }


def _read_partition(
    batches: Batches, arrow_type: pa.DataType, max_gap_bytes: int, max_read_bytes: int
) -> Batches:
    for batch in batches:
        ranges = zip(*(batch[name].to_pylist() for name in _RANGE_COLUMNS))
        rows_read = 0
        for group in coalesce_ranges(ranges, max_gap_bytes, max_read_bytes):
            (uri, start, _), (_, last_offset, last_length) = group[0], group[-1]
            fs, path = _file_system(uri)
            with fs.open_input_file(path) as archive:
                data = archive.read_at(last_offset + last_length - start, start)
            members = (
                data[offset - start : offset - start + length]
                for _, offset, length in group
            )
            records = [parse_record(gzip.decompress(member)) for member in members]
            yield batch.slice(rows_read, len(group)).append_column(
                "record", pa.array(records, arrow_type)
            )
            rows_read += len(group)
