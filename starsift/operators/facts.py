"""Prepare analysed reviews for the warehouse: schema, bank keys, constraints and ids."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    nanvl,
    struct,
    when,
)

from starsift.functions.cells import all_not_null
from starsift.functions.ratios import total
from starsift.operators.joins import join_table
from starsift.operators.ordering import (
    deduplicate_by_max,
    invert_order,
    add_sequential_ids_by_keys,
)
from starsift.schemas import DEFAULT_SOURCE, STAGED_REVIEWS, STORED_REVIEWS

# Columns that staged data may omit, mapped to their default values.
OPTIONAL_COLUMNS = {
    "review_date": None,
    "sentiment_label": None,
    "sentiment_score": None,
    "identified_theme": None,
    "source": DEFAULT_SOURCE,
}

# Upsert key used to match a staged review to an existing one.
MATCH_KEY = ["bank_id", "review_text"]


def review_constraints() -> dict[str, Column]:
    """Map each review table constraint to a condition that is true if a staged row violates it."""
    rating = _nan_to_null("rating")
    score = _nan_to_null("sentiment_score")
    return {
        "text_null": col("review").isNull(),
        "rating_null": rating.isNull(),
        "rating_range": (rating < 1) | (rating >= 6),
        "label_length": length("sentiment_label") > 20,
        "score_range": F.abs(F.round(score, 4)) >= 10,
        "theme_length": length("identified_theme") > 100,
        "source_length": length("source") > 50,
    }


def _nan_to_null(name: str) -> Column:
    return nanvl(col(name), lit(None))


def with_defaults(staged: DataFrame) -> DataFrame:
    """Add missing optional columns with their defaults. Existing nulls are not filled."""
    return staged.withColumns(
        {
            name: lit(default).cast(STAGED_REVIEWS[name])
            for name, default in OPTIONAL_COLUMNS.items()
            if name not in staged.columns
        }
    )


def coerce(staged: DataFrame) -> DataFrame:
    """Conform staged reviews to the warehouse columns, without dropping or validating rows.

    Ratings are truncated toward zero. NaNs and ratings that overflow an integer become null.
    """
    converted = {
        "rating": col("rating").try_cast("int"),
        "sentiment_score": _nan_to_null("sentiment_score"),
    }
    return (
        with_defaults(staged)
        .withColumns(converted)
        .withColumnRenamed("review", "review_text")
    )


def resolve_banks(staged: DataFrame, banks: DataFrame) -> DataFrame:
    """Look up ``bank_id`` by exact bank name. Unmatched rows get null."""
    bank_lookup = banks.select(col("bank_name").alias("bank"), "bank_id")
    return join_table(staged, bank_lookup, "bank", "left")


def validate_reviews(staged: DataFrame, banks: DataFrame) -> DataFrame:
    """Add ``bank_id`` and an ``is_invalid`` flag for rows of known banks that violate a constraint.

    Rows of unknown banks are skipped by every load, so their violations never fail it.
    """
    has_violation = coalesce(
        reduce(operator.or_, review_constraints().values()), lit(False)
    )
    resolved = resolve_banks(with_defaults(staged), banks)
    return resolved.withColumn("is_invalid", col("bank_id").isNotNull() & has_violation)


def find_unmatched_rows(staged: DataFrame, banks: DataFrame) -> DataFrame:
    """Return the rows that a load skips because their bank is null or unknown."""
    reason = when(col("bank").isNull(), "no_bank").otherwise("unknown_bank")
    bank_names = banks.select(col("bank_name").alias("bank"))
    return join_table(staged, bank_names, "bank", "left_anti").select(
        "batch_id", "review_id", "bank", "review", reason.alias("reason")
    )


def summarize_violations(validated: DataFrame) -> DataFrame:
    """Count the violating rows and affected batches per constraint, for known banks only."""
    rules = review_constraints()
    batch_counts = (
        validated.filter(col("bank_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            *(count_if(is_violated).alias(name) for name, is_violated in rules.items())
        )
    )
    rule_summaries = [
        struct(
            lit(name).alias("rule_name"),
            total(name).alias("violations"),
            count_if(col(name) > 0).alias("batch_count"),
        )
        for name in rules
    ]
    return batch_counts.agg(array(*rule_summaries).alias("rules")).select(
        inline("rules")
    )


def audit_batches(validated: DataFrame) -> DataFrame:
    """Return row counts and outcome per batch: 'refused' if any row is invalid, else 'loaded'."""
    is_refused = col("invalid_rows") > 0
    matched_count = col("total_rows") - col("skipped_rows")
    return (
        validated.groupBy("batch_id")
        .agg(
            count("*").alias("total_rows"),
            count_if(col("bank_id").isNull()).alias("skipped_rows"),
            count_if("is_invalid").alias("invalid_rows"),
        )
        .withColumn("inserted_rows", when(is_refused, 0).otherwise(matched_count))
        .withColumn("outcome", when(is_refused, "refused").otherwise("loaded"))
    )


def drop_refused_batches(validated: DataFrame, audit: DataFrame) -> DataFrame:
    """Drop the rows of batches marked 'refused' in a materialized ``audit``."""
    refused_batches = audit.filter(col("outcome") == "refused").select("batch_id")
    return join_table(validated, refused_batches, "batch_id", "left_anti")


def to_accepted_reviews(valid_reviews: DataFrame) -> DataFrame:
    """Filter reviews that passed validation to known banks and cast them to the warehouse types.

    The result has no ``review_id`` yet; ``batch_id`` and ``row_no`` define the row order.
    """
    column_types = {
        name: dtype for name, dtype in STORED_REVIEWS.items() if name != "review_id"
    }
    return coerce(valid_reviews.filter(all_not_null("bank_id"))).select(
        "batch_id",
        col("review_id").alias("row_no"),
        *(
            col(name).try_cast(dtype).alias(name)
            for name, dtype in column_types.items()
        ),
    )


def assign_ids(accepted: DataFrame, after: int = 0) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1`` and select the review table columns."""
    numbered = add_sequential_ids_by_keys(
        accepted, ["batch_id", "row_no"], "review_id", after
    )
    return numbered.select(*STORED_REVIEWS)


def get_upsert_candidates(accepted: DataFrame) -> DataFrame:
    """Deduplicate accepted rows by bank and text, keeping the first row from the latest batch."""
    return deduplicate_by_max(accepted, MATCH_KEY, ["batch_id", invert_order("row_no")])


def apply_updates(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Update existing reviews from matching ``candidates``, marking each 'updated' or 'kept'."""
    update_columns = [
        name for name in STORED_REVIEWS if name not in ("review_id", *MATCH_KEY)
    ]
    updates = candidates.select(*MATCH_KEY, struct(*update_columns).alias("offer"))
    is_matched = col("offer").isNotNull()
    return (
        join_table(existing, updates, MATCH_KEY, "left")
        .withColumns(
            {
                name: when(is_matched, col("offer")[name]).otherwise(col(name))
                for name in update_columns
            }
        )
        .select(
            *STORED_REVIEWS,
            when(is_matched, "updated").otherwise("kept").alias("outcome"),
        )
    )


def get_rows_to_insert(candidates: DataFrame, update_results: DataFrame) -> DataFrame:
    """Return the upsert candidates that matched no existing review in ``update_results``."""
    updated_keys = (
        update_results.filter(col("outcome") == "updated").select(*MATCH_KEY).distinct()
    )
    return candidates.join(updated_keys, MATCH_KEY, "left_anti")
