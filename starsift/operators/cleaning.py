"""Clean raw reviews and report on the dropped rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    nanvl,
    struct,
    when,
)

from starsift.functions.cells import (
    classify_date_format,
    missing_to_null,
    parse_date,
    parse_number,
    all_not_null,
)
from starsift.functions.ratios import percentage, total
from starsift.operators.joins import join_table
from starsift.operators.ordering import deduplicate_by_max, invert_order
from starsift.sources.scratch import materialize

# Duplicates match exactly on these columns, including case and whitespace. Null banks are equal.
DEDUP_KEY = ["review", "bank"]


def parse_cells(raw: DataFrame) -> DataFrame:
    """Replace missing-value markers with nulls and parse the rating as a number."""
    text_columns = {
        name: missing_to_null(col(name)) for name in ("review", "bank", "source")
    }
    if dict(raw.dtypes)["rating"] == "string":
        rating = parse_number(col("rating"))
    else:
        rating = nanvl(col("rating").cast("double"), lit(None))
    return raw.withColumns({**text_columns, "rating": rating})


def is_complete() -> Column:
    """Return whether review and rating are both non-null. Blank or out-of-range values pass."""
    return col("review").isNotNull() & col("rating").isNotNull()


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Return the rows that have a review and a numeric rating."""
    return parse_cells(raw).filter(is_complete())


def deduplicate_reviews(reviews: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep the first ingested row per bank and text, computing ``aggregates`` over each group."""
    return deduplicate_by_max(
        reviews, DEDUP_KEY, [invert_order("ingest_seq")], **aggregates
    )


def clean(raw: DataFrame, **aggregates: Column) -> DataFrame:
    """Drop incomplete rows, then deduplicate, and parse ``review_date`` as a date.

    The order matters: an unrated row must not displace a later, rated duplicate. Rows with
    unparseable dates are kept with a null date. Cleaning is idempotent.
    """
    deduplicated = deduplicate_reviews(drop_incomplete(raw), **aggregates)
    return deduplicated.withColumn(
        "review_date", parse_date(col("review_date").cast("string"))
    )


def classify_dates(raw: DataFrame) -> DataFrame:
    """Return each row's parsed date and its original format."""
    raw_date = col("review_date")
    return raw.withColumn("day", parse_date(raw_date)).select(
        "ingest_seq",
        col("day").alias("review_date"),
        classify_date_format(raw_date, col("day")).alias("date_form"),
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the rows :func:`clean` drops, with the reason and, for duplicates, the retained row."""
    # Empty strings are parsed to null, so "" is a safe sentinel for a null bank in the join key.
    parsed = parse_cells(raw).withColumn("owner", coalesce("bank", lit("")))
    duplicate_groups = materialize(
        parsed.filter(is_complete())
        .groupBy("review", "owner")
        .agg(F.min("ingest_seq").alias("first_seq"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    reason = (
        when(col("review").isNull(), "no_review")
        .when(col("rating").isNull(), "no_rating")
        .when(col("ingest_seq") > col("first_seq"), "duplicate")
    )
    kept_seq = when(is_complete(), col("first_seq"))
    return (
        join_table(parsed, duplicate_groups, ["review", "owner"], "left")
        .select(
            "ingest_seq", "bank", reason.alias("reason"), kept_seq.alias("kept_seq")
        )
        .filter(all_not_null("reason"))
    )


def tally(raw: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Count ``raw_rows``, ``incomplete_rows`` and ``kept_rows`` per bank.

    Pass ``cleaned`` if it is already materialized, to avoid deduplicating twice.
    """
    parsed = parse_cells(raw)
    count_exprs = [
        count("*").alias("raw_rows"),
        count_if(~is_complete()).alias("incomplete_rows"),
    ]
    if cleaned is None:
        partial_counts = (
            parsed.groupBy("bank", when(is_complete(), col("review")).alias("text"))
            .agg(*count_exprs)
            .withColumn("kept_rows", col("text").isNotNull().cast("bigint"))
        )
    else:
        cleaned_counts = cleaned.groupBy("bank").agg(count("*").alias("kept_rows"))
        partial_counts = (
            parsed.groupBy("bank")
            .agg(*count_exprs)
            .unionByName(cleaned_counts, allowMissingColumns=True)
        )
    return partial_counts.groupBy("bank").agg(
        *(
            total(name).alias(name)
            for name in ("raw_rows", "incomplete_rows", "kept_rows")
        )
    )


def summarize_dropped_rows(bank_counts: DataFrame) -> DataFrame:
    """Aggregate :func:`tally` output into a single row of dropped-row counts by reason."""
    initial = total("raw_rows")
    incomplete = total("incomplete_rows")
    final = total("kept_rows")
    return bank_counts.agg(
        initial.alias("initial_rows"),
        incomplete.alias("null_dropped"),
        (initial - incomplete - final).alias("duplicate_dropped"),
        final.alias("final_rows"),
        (initial - final).alias("removed_rows"),
        percentage(initial - final, initial).alias("loss_pct"),
    )


def summarize_counts(bank_counts: DataFrame) -> DataFrame:
    """Aggregate :func:`tally` output into review and bank counts, one row each for raw and clean."""

    def summarize_stage(name: str, count_column: str) -> Column:
        return struct(
            lit(name).alias("stage"),
            total(count_column).alias("review_count"),
            count_if(col("bank").isNotNull() & (col(count_column) > 0)).alias(
                "bank_count"
            ),
        )

    stages = array(
        summarize_stage("raw", "raw_rows"), summarize_stage("clean", "kept_rows")
    )
    return bank_counts.agg(stages.alias("stages")).select(inline("stages"))
