"""Queries that load, validate and maintain the warehouse."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from starsift.errors import ConstraintViolationError
from starsift.insights.upkeep import likely_banks
from starsift.jobs import load, maintain
from starsift.jobs.export import run_export
from starsift.jobs.onboard import run_onboard
from starsift.operators import dimension, facts, summaries
from starsift.plans.inputs import create_scratch_warehouse
from starsift.sources.database import Database
from starsift.sources.scratch import materialize, scratch_folder
from starsift.sources.tables import read_table, table_path
from starsift.sources.warehouse import Warehouse


def _get_input_paths(data_dir: str) -> tuple[list[str], str]:
    return [table_path(data_dir, "staged_reviews")], table_path(data_dir, "banks")


def _validate_staged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = read_table(spark, data_dir, "staged_reviews")
    return facts.validate_reviews(staged, read_table(spark, data_dir, "banks"))


def _read_warehouse_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "banks"), read_table(
        spark, data_dir, "stored_reviews"
    )


def _read_banks_and_stats(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> tuple[DataFrame, DataFrame]:
    banks, reviews = _read_warehouse_tables(spark, data_dir)
    return banks, summaries.aggregate_review_stats(reviews, "bank_id", *group_cols)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the valid staged batches and return its review table."""
    return load.run_load(
        spark, *_get_input_paths(data_dir), scratch_folder(spark, "warehouse")
    ).rows


def load_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid batches into a database and return reconciliation statistics per bank.

    The ``DB_*`` environment variables configure the target; the default is an embedded database.
    """
    database = Database.from_environment(spark) or Database.embedded(spark)
    reviews = load.run_load_database(spark, *_get_input_paths(data_dir), database).rows
    return materialize(
        summaries.compute_reconciliation_stats(database.banks(), reviews)
    )


def guarded_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an atomic full refresh and return each bank's row counts before and after."""
    location = scratch_folder(spark, "warehouse")
    warehouse_before = Warehouse.create(
        location, *_read_warehouse_tables(spark, data_dir)
    )
    outcome = "rejected"
    with suppress(ConstraintViolationError):
        load.run_load(spark, *_get_input_paths(data_dir), location, all_or_nothing=True)
        outcome = "replaced"

    staged_aggs = {"rows_offered": count("*"), "rows_invalid": count_if("is_invalid")}
    banks = warehouse_before.banks()
    join_keys = ["bank_id", "bank_name"]
    reviews_after = Warehouse(spark, location).reviews()
    return (
        summaries.aggregate_per_bank(
            banks, warehouse_before.reviews(), {"rows_before": count("*")}
        )
        .join(
            summaries.aggregate_per_bank(
                banks, _validate_staged_reviews(spark, data_dir), staged_aggs
            ),
            join_keys,
        )
        .join(
            summaries.aggregate_per_bank(
                banks, reviews_after, {"rows_after": count("*")}
            ),
            join_keys,
        )
        .select(
            *join_keys,
            lit(outcome).alias("outcome"),
            "rows_before",
            *staged_aggs,
            "rows_after"
        )
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserted, skipped and invalid row counts for each staged batch."""
    return facts.audit_batches(_validate_staged_reviews(spark, data_dir))


def unmatched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged reviews that a load skips because they have no matching bank."""
    staged = read_table(spark, data_dir, "staged_reviews")
    return facts.find_unmatched_rows(staged, read_table(spark, data_dir, "banks"))


def bank_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched bank name with its skipped row count and best fuzzy match, if any."""
    staged = read_table(spark, data_dir, "staged_reviews")
    return likely_banks(staged, read_table(spark, data_dir, "banks"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows and batches that violate each review table constraint."""
    return facts.summarize_violations(_validate_staged_reviews(spark, data_dir))


def reviews_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored reviews per bank, including banks with no reviews."""
    return summaries.review_counts(*_read_banks_and_stats(spark, data_dir))


def avg_rating_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of each bank that has stored reviews."""
    return summaries.mean_ratings(*_read_banks_and_stats(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the text, rating and sentiment label columns of the stored reviews."""
    reviews = read_table(spark, data_dir, "stored_reviews")
    return summaries.null_counts(summaries.aggregate_review_stats(reviews))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored reviews per bank and sentiment label."""
    return summaries.label_distribution(
        *_read_banks_and_stats(spark, data_dir, "sentiment_label")
    )


def warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid staged batches into the stored reviews, preserving existing review IDs."""
    staged_path = table_path(data_dir, "staged_reviews")
    return load.run_upsert(
        spark, [staged_path], create_scratch_warehouse(spark, data_dir)
    ).rows


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored reviews against a proposed full refresh, mapping old IDs to new IDs."""
    location = create_scratch_warehouse(spark, data_dir)
    output_dir = scratch_folder(spark, "changes")
    changes = load.run_compare_refresh(
        spark, *_get_input_paths(data_dir), location, output_dir
    ).rows
    return changes.select(
        "old_review_id", "new_review_id", "bank_id", "change_kind", "changed_columns"
    )


def onboard_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add registered banks missing from the warehouse and backfill their skipped reviews."""
    registry_path = table_path(data_dir, "app_registry")
    staged_path = table_path(data_dir, "staged_reviews")
    location = scratch_folder(spark, "warehouse")
    Warehouse.create(location, *_read_warehouse_tables(spark, data_dir))
    return run_onboard(spark, registry_path, [staged_path], location).rows


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete the banks marked for deletion and return the remaining reviews."""
    changes_path = table_path(data_dir, "bank_changes")
    return maintain.run_delete_banks(
        spark, changes_path, create_scratch_warehouse(spark, data_dir)
    ).rows


def bank_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new version of the bank dimension with each bank's latest change applied."""
    changes_path = table_path(data_dir, "bank_changes")
    location = create_scratch_warehouse(spark, data_dir)
    return maintain.run_merge_banks(
        spark, changes_path, location, scratch_folder(spark, "banks")
    ).rows


def dimension_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count name constraint violations and orphaned reviews as if the bank changes were merged."""
    banks, reviews = _read_warehouse_tables(spark, data_dir)
    merged = dimension.merge_changes(banks, read_table(spark, data_dir, "bank_changes"))
    return dimension.bank_violations(merged, reviews)


def retheme_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill themes with the revised rules, returning old and new themes and the matched rule."""
    rules_path = table_path(data_dir, "theme_rules")
    return maintain.run_retheme(
        spark, rules_path, create_scratch_warehouse(spark, data_dir)
    ).rows


def monthly_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored reviews partitioned by bank and month, and return the manifest."""
    export = run_export(
        *_read_warehouse_tables(spark, data_dir), scratch_folder(spark, "export")
    )
    return export.rows.drop("folder")
