"""Summary metrics that the pipeline stages report for raw, analysed and stored reviews."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, length, when

from starsift.functions.cells import missing_to_null, all_not_null
from starsift.functions.ratios import percentage, rounded_ratio, total
from starsift.operators.ordering import most_frequent, add_sequential_ids
from starsift.operators.sentiment import is_negative, is_positive
from starsift.operators.themes import GENERAL_THEME, STANDARD_THEMES, Themes
from starsift.sources.scratch import materialize

PROFILED_COLUMNS = ("review", "rating", "review_date", "source")


def count_rows_per_bank(raw: DataFrame, count_col: str | None = None) -> DataFrame:
    """Count raw rows per bank, grouping rows with a missing bank under null.

    For pre-aggregated input, ``count_col`` names the column to sum.
    """
    bank = missing_to_null(col("bank")).alias("bank")
    row_count = total(count_col) if count_col else count("*")
    return raw.groupBy(bank).agg(row_count.alias("review_count"))


def rank_counts(counts: DataFrame, key: str) -> DataFrame:
    """Drop null keys and add ``count_rank`` by descending count, breaking ties by key."""
    ranked = add_sequential_ids(
        counts.filter(all_not_null(key)), [desc("review_count"), key], "count_rank"
    )
    return ranked.select(key, "review_count", "count_rank")


def rank_banks_by_count(raw: DataFrame) -> DataFrame:
    """Rank banks by descending raw row count and add a total that includes rows with no bank."""
    counts = materialize(count_rows_per_bank(raw))
    total_reviews = counts.agg(total("review_count")).scalar()
    return rank_counts(counts, "bank").withColumn("total_reviews", total_reviews)


def profile_columns(
    raw: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile each text column per bank: missing and distinct counts, maximum length and mode."""
    value, frequency = col("cell"), col("count")
    return (
        raw.unpivot("bank", list(columns), "column_name", "cell")
        .withColumns({name: missing_to_null(col(name)) for name in ("bank", "cell")})
        .groupBy("bank", "column_name", "cell")
        .count()
        .groupBy("bank", "column_name")
        .agg(
            total(frequency).alias("row_count"),
            total(when(value.isNull(), frequency)).alias("missing_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).cast("bigint").alias("max_chars"),
            most_frequent(value, frequency).alias("top_value"),
            F.max(when(value.isNull(), 0).otherwise(frequency)).alias("top_count"),
        )
    )


def label_counts(analyzed: DataFrame) -> DataFrame:
    """Compute ``review_count`` by whichever of the bank, label and theme columns are present.

    :func:`coverage`, :func:`sentiment_matrix` and :func:`theme_matrix` share this aggregation.
    """
    keys = sorted(
        {"bank", "sentiment_label", "identified_theme"}.intersection(analyzed.columns)
    )
    return analyzed.groupBy(*keys).agg(count("*").alias("review_count"))


def _count_reviews_where(condition: Column) -> Column:
    return total(when(condition, col("review_count")))


def coverage(counts: DataFrame) -> DataFrame:
    """Return one row of coverage metrics for sentiment labels and non-general themes."""
    total_reviews = total("review_count")
    labelled = _count_reviews_where(col("sentiment_label").isNotNull())
    themed = _count_reviews_where(col("identified_theme") != GENERAL_THEME)
    return counts.agg(
        total_reviews.alias("total_reviews"),
        labelled.alias("labelled_reviews"),
        percentage(labelled, total_reviews).alias("labelled_pct"),
        themed.alias("themed_reviews"),
        percentage(themed, total_reviews).alias("themed_pct"),
    )


def sentiment_totals(counts: DataFrame) -> DataFrame:
    """Count labelled reviews per sentiment label across all banks."""
    labelled = counts.filter(all_not_null("sentiment_label"))
    return labelled.groupBy("sentiment_label").agg(
        total("review_count").alias("review_count")
    )


def sentiment_matrix(counts: DataFrame) -> DataFrame:
    """Count each bank's labelled reviews as positive, negative or other."""
    return (
        counts.filter(all_not_null("bank", "sentiment_label"))
        .groupBy("bank")
        .agg(
            _count_reviews_where(is_positive()).alias("positive_count"),
            _count_reviews_where(is_negative()).alias("negative_count"),
            _count_reviews_where(~is_positive() & ~is_negative()).alias("other_count"),
        )
    )


def theme_matrix(counts: DataFrame, themes: Themes = STANDARD_THEMES) -> DataFrame:
    """Pivot each bank's review counts to one snake-case column per theme, including unused ones."""
    theme_counts = [
        _count_reviews_where(col("identified_theme") == theme).alias(
            re.sub(r"\W+", "_", theme.lower())
        )
        for theme in (*themes, GENERAL_THEME)
    ]
    return counts.filter(all_not_null("bank")).groupBy("bank").agg(*theme_counts)


def rounded_mean_rating() -> Column:
    """Return an aggregate expression for the exact mean rating, rounded half up to 2 decimals."""
    return rounded_ratio(F.sum("rating"), count("rating"), 2)


def aggregate_per_bank(
    banks: DataFrame, reviews: DataFrame, counts: dict[str, Column], **metrics: Column
) -> DataFrame:
    """Aggregate reviews per bank. Banks with no reviews get zero ``counts`` and null ``metrics``.

    Reviews are aggregated first, so the join only processes one row per bank.
    """
    aggregates = [metric.alias(name) for name, metric in {**counts, **metrics}.items()]
    return (
        banks.select("bank_id", "bank_name")
        .join(reviews.groupBy("bank_id").agg(*aggregates), "bank_id", "left")
        .fillna(0, list(counts))
    )


def aggregate_review_stats(reviews: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate stats for the checks below. Grouping by bank and label supports all of them."""
    return reviews.groupBy(*keys).agg(
        count("*").alias("review_count"),
        count("review_text").alias("texts"),
        count("rating").alias("ratings"),
        count("sentiment_label").alias("labels"),
        F.sum("rating").alias("stars"),
    )


def review_counts(banks: DataFrame, stats: DataFrame) -> DataFrame:
    """Count stored reviews per bank, including banks with no reviews."""
    return aggregate_per_bank(
        banks, stats, {"review_count": F.sum("review_count")}
    ).drop("bank_id")


def mean_ratings(banks: DataFrame, stats: DataFrame) -> DataFrame:
    """Compute the exact mean rating of each bank with reviews, rounded half up to 2 decimals."""
    mean = rounded_ratio(F.sum("stars"), F.sum("ratings"), 2)
    means = stats.groupBy("bank_id").agg(mean.alias("avg_rating"))
    return means.join(banks, "bank_id").select("bank_name", "avg_rating")


def null_counts(stats: DataFrame) -> DataFrame:
    """Return one row with the stored review count and null counts for text, rating and label."""
    total_reviews = total("review_count")
    return stats.agg(
        total_reviews.alias("total_reviews"),
        (total_reviews - total("texts")).alias("null_text"),
        (total_reviews - total("ratings")).alias("null_rating"),
        (total_reviews - total("labels")).alias("null_sentiment"),
    )


def label_distribution(banks: DataFrame, stats: DataFrame) -> DataFrame:
    """Return stored review counts per bank and sentiment label, with nulls as a separate group."""
    return stats.join(banks, "bank_id").select(
        "bank_name", "sentiment_label", "review_count"
    )


def compute_reconciliation_stats(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute per-bank metrics for verifying that a load preserved rows, nulls and text."""
    counts = {
        "review_count": count("*"),
        "null_dates": count_if(col("review_date").isNull()),
        "null_labels": count_if(col("sentiment_label").isNull()),
        "text_chars": F.sum(length("review_text")),
    }
    return aggregate_per_bank(
        banks, reviews, counts, avg_rating=rounded_mean_rating()
    ).select(
        "bank_id",
        "bank_name",
        "review_count",
        "avg_rating",
        "null_dates",
        "null_labels",
        "text_chars",
    )


def build_post_load_checks(
    banks: DataFrame, reviews: DataFrame
) -> dict[str, DataFrame]:
    """Build the four post-load checks from a single scan of the reviews."""
    stats = materialize(aggregate_review_stats(reviews, "bank_id", "sentiment_label"))
    return {
        "reviews_per_bank": review_counts(banks, stats),
        "mean_ratings": mean_ratings(banks, stats),
        "nulls": null_counts(stats),
        "labels": label_distribution(banks, stats),
    }
