"""Synthetic documents and helpers for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm.tables import TABLE_SCHEMAS
from tests.support import assert_same_rows

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "result",
    "row",
    "text_key",
    "own_doc_id",
    "fact_doc_id",
    "line",
    "words",
    "a.b",
)


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema), ddl
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, TABLE_SCHEMAS["documents"], rows)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that an operator must pass through, plus any that it must overwrite."""
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def collect_and_check_passthrough(result: DataFrame) -> list[Row]:
    """Assert that passthrough columns are intact and return rows sorted by doc_id, nulls first."""
    rows = sorted(
        result.collect(), key=lambda row: (row.doc_id is not None, row.doc_id)
    )
    assert len(set(map(str.lower, result.columns))) == len(result.columns)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def words(rng: random.Random, count: int, alphabet: str = ascii_lowercase) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def random_text(rng: random.Random, count: int, alphabet: str = ascii_lowercase) -> str:
    return " ".join(words(rng, count, alphabet))


def assert_matches_corpus_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in filter(sql.count, TABLE_SCHEMAS):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
