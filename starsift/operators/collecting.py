"""Extract raw reviews from the landed app store feed, using one language and one region per app."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    element_at,
    lit,
    monotonically_increasing_id,
    when,
)

from starsift.operators.joins import join_table
from starsift.operators.ordering import add_sequential_ids
from starsift.schemas import COLLECTED_REVIEWS, DEFAULT_SOURCE
from starsift.sources.scratch import materialize

LANGUAGE = "en"

# Store regions in order of preference: the home market, then the fallback.
REGIONS = ("et", "us")


def filter_in_scope(
    feed: DataFrame, regions: Sequence[str] = REGIONS, language: str = LANGUAGE
) -> DataFrame:
    """Filter the feed to rows requested in ``language`` from one of ``regions``."""
    return feed.filter((col("lang") == language) & col("country").isin(*regions))


def preferred_region(
    df: DataFrame,
    keys: Sequence[str],
    regions: Sequence[str] = REGIONS,
    **aggregates: Column,
) -> DataFrame:
    """Return the ``country`` listed earliest in ``regions`` for each key. Expects in-scope rows.

    ``aggregates`` are computed over all rows for the key.
    """
    region_array = lit(list(regions))
    priority = F.min(array_position(region_array, col("country"))).cast("int")
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return df.groupBy(*keys).agg(
        element_at(region_array, priority).alias("country"), *agg_exprs
    )


def keep_preferred_region(
    records: DataFrame,
    regions: Sequence[str] = REGIONS,
    app_regions: DataFrame | None = None,
) -> DataFrame:
    """Filter each app's in-scope records to the first of ``regions`` that has data.

    Pass ``app_regions``, the selected country of each app to include, if it is already
    materialized, to avoid a scan.
    """
    if app_regions is None:
        app_regions = materialize(preferred_region(records, ["app_id"], regions))
    return join_table(records, app_regions, ["app_id", "country"], "left_semi")


def join_bank_registry(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each record to every bank registered for its app, dropping unregistered apps."""
    return join_table(records, registry, "app_id")


def as_reviews(records: DataFrame) -> DataFrame:
    """Rename feed columns to match the review schema and add the marketplace as ``source``."""
    renamed = records.withColumnsRenamed({"content": "review", "score": "rating"})
    return renamed.withColumn("source", lit(DEFAULT_SOURCE))


def assign_ingest_seq(bank_records: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add a sequential ``ingest_seq``, ordered by registry position and then newest first.

    Deduplication keeps the first occurrence of a text, so this order retains the newest.
    """
    order_by = ["list_pos", desc_nulls_last("posted_at"), *tie_breakers]
    return add_sequential_ids(bank_records, order_by, "ingest_seq")


def choose_regions(
    feed: DataFrame,
    registry: DataFrame,
    regions: Sequence[str] = REGIONS,
    language: str = LANGUAGE,
) -> DataFrame:
    """Materialize the registry rows that have reviews, with ``country`` and ``record_count``."""
    region_counts = [count_if(col("country") == region) for region in regions]
    preferred_count = coalesce(
        *(when(count > 0, count) for count in region_counts), lit(0)
    )
    records = filter_in_scope(feed, regions, language)
    app_regions = preferred_region(
        records, ["app_id"], regions, record_count=preferred_count
    )
    return materialize(join_bank_registry(app_regions, registry))


def collect_feed(
    feed: DataFrame,
    registry: DataFrame,
    regions: Sequence[str] = REGIONS,
    language: str = LANGUAGE,
    app_regions: DataFrame | None = None,
) -> DataFrame:
    """Return each registered bank's reviews from only the first region that has any.

    Pass the result of :func:`choose_regions` as ``app_regions``, if available, to avoid a scan.
    """
    # The scan position breaks ties between identical rows, so mass duplicates don't skew the sort.
    records = filter_in_scope(feed, regions, language).withColumn(
        "copy", monotonically_increasing_id()
    )
    bank_records = join_bank_registry(
        keep_preferred_region(records, regions, app_regions), registry
    ).select("list_pos", "posted_at", "feed_seq", "copy", "content", "score", "bank")
    return as_reviews(assign_ingest_seq(bank_records, "feed_seq", "copy")).select(
        *COLLECTED_REVIEWS
    )


def region_usage(
    feed: DataFrame,
    registry: DataFrame,
    regions: Sequence[str] = REGIONS,
    language: str = LANGUAGE,
) -> DataFrame:
    """Report each registered bank's row count per region, selected region and ignored row count."""
    count_columns = {region: f"{region}_rows" for region in regions}
    matches_language = col("lang") == language
    counts = feed.groupBy("app_id").agg(
        F.count("*").alias("all_rows"),
        *(
            count_if(matches_language & (col("country") == region)).alias(name)
            for region, name in count_columns.items()
        ),
    )

    def get_preferred_region_value(values: Iterable[Column | str]) -> Column:
        pairs = zip(count_columns.values(), values)
        return coalesce(*(when(col(name) > 0, value) for name, value in pairs))

    preferred_count = coalesce(
        get_preferred_region_value(map(col, count_columns.values())), lit(0)
    )
    return (
        registry.join(counts, "app_id", "left")
        .fillna(0, ["all_rows", *count_columns.values()])
        .select(
            "bank",
            "app_id",
            *count_columns.values(),
            get_preferred_region_value(regions).alias("chosen_country"),
            preferred_count.alias("kept_rows"),
            (col("all_rows") - preferred_count).alias("ignored_rows"),
        )
    )
