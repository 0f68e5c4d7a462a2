"""Helpers for building small tables and comparing results."""

import csv
import importlib.util
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from starsift.schemas import TABLES, Schema, to_ddl

# Generates strings from characters that are edge cases for CSV parsing and tokenisation.
TEXT_STRATEGY = st.text(
    "aB2_ ,;'\"\\#-\r\n\t\x00\x1a\xa0\u0301\u2028\ufeffÉßЖጥ𝐨٤½😡", max_size=12
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,4)": pa.decimal128(5, 4),
}

_SQL_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def make_arrow_table(schema: Schema, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def make_texts_df(spark: SparkSession, reviews: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of reviews with a sequential ``id`` starting at 0."""
    return make_df(spark, {"id": "bigint", "review": "string"}, enumerate(reviews))


def make_feed_record(feed_seq: int, content: str | None, **changes: object) -> dict:
    """Build a default store feed record, overriding fields with ``changes``."""
    posted_at = datetime(2024, 3, 5, 9)
    fetched_at = datetime(2024, 3, 5, 10)
    values = (
        feed_seq,
        f"key{feed_seq}",
        "app",
        "et",
        "en",
        content,
        3,
        posted_at,
        fetched_at,
        "1.0.0",
    )
    return {**dict(zip(TABLES["store_feed"], values)), **changes}


def make_staged_review(
    batch_id: int, review_id: int, review: str | None, **changes: object
) -> dict:
    """Build a valid staged review for the bank 'North', overriding fields with ``changes``."""
    values = (batch_id, review_id, review, 3.0, None, "North")
    return {**dict(zip(TABLES["staged_reviews"], values)), **changes}


def write_parquet(
    path: Path, schema: Schema, rows: Iterable[Mapping | Sequence]
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all standard tables to ``data_dir``; those not given in ``tables`` are empty."""
    for name, schema in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def read_csv_parts(directory: Path) -> list[dict[str, str]]:
    """Read all CSV part files in a directory without Spark, as an external tool would."""
    rows = []
    for part_path in directory.glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return sorted(rows, key=lambda row: list(row.values()))


@contextmanager
def override_conf(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark tasks read from files."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (cell is not None, cell) for cell in row if not isinstance(cell, float | None)
    ]
    return repr(exact_values), repr(
        [round(cell, 6) for cell in row if isinstance(cell, float)]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(cell is not None, cell) for cell in row])


def _cells_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating only floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_cells_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL over ``data_dir`` in DuckDB and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        # Load into tables first, because DuckDB relies on Parquet statistics that ignore NaNs.
        for name in filter(sql.count, TABLES):
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        columns = [
            (name, _SQL_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes)
        ]
        return columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.dtypes == columns
    assert_same_rows(df.collect(), rows)
