"""Number, rank and deduplicate rows without shuffling a whole table or hot key to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    get,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starsift.functions.arrays import nested_literal, count_at_most
from starsift.sources.scratch import materialize

Order = Sequence[Column | str]

# Ranges are hash-partitioned across tasks, so having several per task balances the load.
_RANGES_PER_TASK = 3


def add_sequential_ids(
    df: DataFrame, order_by: Order, id_column: str, after: int = 0
) -> DataFrame:
    """Prepend ``id_column`` with consecutive ids starting at ``after + 1``, in ``order_by`` order.

    The rows are range-partitioned, sorted and materialized, which keeps their positions stable even
    if executors are lost later. Per-partition row counts then convert the positions into ids.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    ranges = sorted(
        sorted_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (ranges[-1][0] + 1 if ranges else 0)
    for partition_id, first_position, row_count in ranges:
        offsets[partition_id] = after + 1 - first_position
        after += row_count
    row_id = col("_place") + get(
        nested_literal(offsets, "array<bigint>"), col("_range")
    )
    return sorted_df.select(row_id.alias(id_column), *df.columns)


def add_sequential_ids_by_keys(
    df: DataFrame, keys: Sequence[str], id_column: str, after: int = 0
) -> DataFrame:
    """Like :func:`add_sequential_ids` for ascending integer ``keys``, without materializing rows.

    Only the key columns are range-partitioned and counted, giving similarly sized ranges even if
    the keys have gaps. Each row is then assigned to its range and ranked within it. Ties are broken
    nondeterministically, so if keys are not unique, materialize the result before reusing it.
    """
    sort_key = struct(*(col(column).cast("bigint").alias(column) for column in keys))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = sorted(
        df.select(*keys)
        .repartitionByRange(_RANGES_PER_TASK * num_partitions, *keys)
        .groupBy(spark_partition_id())
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("size"))
        .collect()
    )
    key_schema = ", ".join(f"{column}: bigint" for column in keys)
    boundaries = nested_literal(
        [row.first.asDict() for row in ranges[1:]], f"array<struct<{key_schema}>>"
    )
    offsets = nested_literal(
        [*accumulate((row.size for row in ranges), initial=after)], "array<bigint>"
    )
    rank = row_number().over(Window.partitionBy("_range").orderBy(*keys))
    bucketed = df.withColumn("_range", count_at_most(boundaries, sort_key))
    return bucketed.select(
        (get(offsets, "_range") + rank).alias(id_column), *df.columns
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``rank_column``.

    Spark applies the limit in every task before the shuffle, so a hot group shuffles few rows.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    ranked = df.withColumn(rank_column, rank).filter(col(rank_column) <= limit)
    return ranked.withColumn(rank_column, col(rank_column).cast("bigint"))


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: Column
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    Null keys are equal. ``aggregates`` add or replace columns and are computed over all rows for
    the key. Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    max_row = max_by(struct(*value_columns), struct(*order_by)).alias("_best")
    new_columns = [name for name in aggregates if name not in df.columns]
    # This is a sort aggregate, and a leading hash compares faster than strings with a common prefix.
    return (
        df.groupBy(xxhash64(*keys), *keys)
        .agg(max_row, *(expr.alias(name) for name, expr in aggregates.items()))
        .select(*keys, "_best.*", *aggregates)
        .select(*df.columns, *new_columns)
    )


def invert_order(column: Column | str) -> Column:
    """Reverse an integer column's sort order, so :func:`deduplicate_by_max` prefers low values."""
    return bitwise_not(column)


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate to the non-null ``value`` with the highest ``count``, taking the smallest on ties."""
    return min_by(value, when(value.isNotNull(), struct(-count, value)))
