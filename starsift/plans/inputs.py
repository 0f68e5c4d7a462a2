"""Input helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.cleaning import clean
from starsift.operators.lexicon import Lexicon
from starsift.operators.sizing import repartition_if_small
from starsift.sources.scratch import scratch_folder
from starsift.sources.tables import read_table, table_path
from starsift.sources.warehouse import Warehouse


def read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table for text processing, repartitioning small inputs to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, table_name))


def read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw reviews, repartitioning small inputs to use all cores."""
    raw_reviews = read_table(spark, data_dir, "raw_reviews")
    return repartition_if_small(clean(raw_reviews), source=raw_reviews)


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(read_table(spark, data_dir, "lexicon"))


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> str:
    """Seed a scratch warehouse with the banks and stored reviews, and return its location."""
    location = scratch_folder(spark, "warehouse")
    Warehouse.from_files(
        spark,
        location,
        table_path(data_dir, "banks"),
        table_path(data_dir, "stored_reviews"),
    )
    return location
