"""Term (unigram and bigram) counts per review and per group."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    get,
    posexplode_outer,
    size,
    sort_array,
)

from starsift.functions.arrays import run_ends, run_length
from starsift.functions.text import terms


class Tokenizer(Protocol):
    """Interface for converting text to normalized tokens, implemented for example by a lexicon."""

    def with_tokens(self, df: DataFrame, text: Column) -> DataFrame:
        """Add a ``tokens`` array, which is empty rather than null when the text has no tokens."""


def tokenize(
    df: DataFrame, tokenizer: Tokenizer, text_col: str, *keep_cols: str
) -> DataFrame:
    """Tokenize ``text_col`` and return documents with ``keep_cols`` and ``tokens``."""
    return tokenizer.with_tokens(df.select(*keep_cols, text_col), col(text_col)).select(
        *keep_cols, "tokens"
    )


def to_normalized_text(lemmatized: DataFrame, key: str = "ingest_seq") -> DataFrame:
    """Join each row's ``lemmas`` into a space-separated string and add a word count."""
    return lemmatized.select(
        key,
        array_join("lemmas", " ").alias("normalized_text"),
        size("lemmas").cast("bigint").alias("word_count"),
    )


def explode_with_position(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode ``array_col`` into ``output_col``, with each element's 0-based index in ``place``."""
    # For a plain explode, Spark adds a non-empty filter that evaluates the array two more times.
    exploded = df.select("*", posexplode_outer(array_col).alias("place", output_col))
    return exploded.filter(col("place").isNotNull())


def count_terms_per_review(
    documents: DataFrame, term_array: Column | None = None
) -> DataFrame:
    """Compute ``term_count`` for each distinct ``term`` in each document, without a shuffle.

    If given, ``term_array`` is counted instead of the document's terms.
    """
    term_array = terms(col("tokens")) if term_array is None else term_array
    runs = documents.withColumn("terms", sort_array(term_array)).withColumn(
        "ends", run_ends(col("terms"))
    )
    return explode_with_position(runs, "ends", "end").select(
        *documents.drop("tokens").columns,
        get("terms", col("end") - 1).alias("term"),
        run_length(col("ends"), col("place")).cast("bigint").alias("term_count"),
    )


def count_terms_per_group(
    documents: DataFrame, groups: Sequence[str], term_array: Column | None = None
) -> DataFrame:
    """Count documents (``review_count``) and occurrences (``total_count``) per group and term.

    If given, ``term_array`` is counted instead of the document's terms.
    """
    term_array = terms(col("tokens")) if term_array is None else term_array
    is_first = ~col("term").eqNullSafe(get("terms", col("place") - 1))
    return (
        explode_with_position(
            documents.select(*groups, sort_array(term_array).alias("terms")),
            "terms",
            "term",
        )
        .select(*groups, "term", is_first.alias("is_first"))
        .groupBy(*groups, "term")
        .agg(
            count_if("is_first").alias("review_count"), count("*").alias("total_count")
        )
    )
