"""Read input tables with their declared schemas."""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsift.errors import MissingInputError, InvalidInputError
from starsift.schemas import TABLES, Schema, to_ddl
from starsift.sources.filesystem import Location
from starsift.sources.formats import READ_OPTIONS, build_reader

# Maps alternative input column names to their canonical names.
COLUMN_ALIASES = {"date": "review_date"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from ``data_dir``."""
    path = table_path(data_dir, name)
    if not Location(spark, path).last_match():
        raise MissingInputError(f"Missing input {path}.")
    return spark.read.schema(to_ddl(TABLES[name])).parquet(path)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [
        lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
    ]
    return spark.range(0).select(columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def detect_format(
    spark: SparkSession, path: str, upstream_stage: str | None = None
) -> str:
    """Detect the format of a file, glob or directory from file extensions.

    ``upstream_stage`` is the stage that the error message suggests running if no files are found.
    """
    location = Location(spark, path)
    for file_format in READ_OPTIONS:
        if location.last_match(f"[^_.]*.{file_format}*"):
            return file_format
    if location.last_match("*=*"):
        return detect_format(spark, f"{path}/*=*", upstream_stage)
    matched_path = location.last_match()
    if (
        matched_path
        and Location(spark, location.last_match("[^_.]*") or matched_path).is_file()
    ):
        for file_format in READ_OPTIONS:
            if f".{file_format}" in matched_path.rpartition("/")[2]:
                return file_format
    hint = f" Run the '{upstream_stage}' stage first." if upstream_stage else ""
    raise MissingInputError(
        f"Missing input: no Parquet, JSON or CSV files at {path}.{hint}"
    )


def read_files(
    spark: SparkSession,
    path: str,
    schema: Schema,
    optional: Collection[str] = (),
    file_format: str | None = None,
) -> DataFrame:
    """Read Parquet, JSON Lines or CSV files with a declared schema; see :func:`conform_to_schema`.

    Only column names are taken from the files. Types are never inferred.
    """
    file_format = file_format or detect_format(spark, path)
    reader = build_reader(spark, file_format)
    if file_format == "json" and not optional:
        return reader.schema(to_ddl(schema)).load(path)
    source_columns = reader.option("mergeSchema", bool(optional)).load(path).columns
    if not source_columns:
        return empty_table(spark, schema)
    declared_types = {} if file_format == "csv" else schema
    read_schema = {
        name: declared_types.get(name)
        or declared_types.get(COLUMN_ALIASES.get(name), "string")
        for name in source_columns
    }
    return conform_to_schema(
        reader.schema(to_ddl(read_schema)).load(path), schema, optional, path
    )


def conform_to_schema(
    df: DataFrame, schema: Schema, optional: Collection[str], source: str
) -> DataFrame:
    """Select the schema's columns by name and cast them; values that fail to cast become null.

    A missing column raises an error unless it is ``optional``, in which case it is omitted.
    """
    df = df.withColumnsRenamed(
        {
            alias: name
            for alias, name in COLUMN_ALIASES.items()
            if name not in df.columns
        }
    )
    present = [name for name in schema if name in df.columns]
    if missing := [
        name for name in schema if name not in present and name not in optional
    ]:
        raise InvalidInputError(f"{source} lacks the columns {', '.join(missing)}.")
    return df.select([col(name).try_cast(schema[name]).alias(name) for name in present])
