"""File format options, including the CSV dialect used to pass reviews between stages."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# UTF-8 with a header and doubled quotes; fields keep line breaks and surrounding whitespace.
_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which makes the reader drop NUL characters that precede a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {**_CSV, "multiLine": "true", "enforceSchema": "false"},
}

_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    # A multiline CSV file is not splittable across tasks, so limit the records per file.
    "csv": {**_CSV, "maxRecordsPerFile": "500000"},
}


def build_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    """Return a reader configured for Parquet, JSON Lines or the stage CSV dialect."""
    return spark.read.format(file_format).options(**READ_OPTIONS[file_format])


def write_new(df: DataFrame, path: str, file_format: str) -> None:
    """Write Parquet, JSON Lines or stage CSV to ``path``, which must not already exist."""
    df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)
