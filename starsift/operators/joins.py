"""Skew-aware joins to lookup tables, for data where one key may hold a third of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from starsift.functions.arrays import nested_literal
from starsift.operators.sizing import estimate_size_bytes

MAX_BROADCAST_BYTES = 10 * 2**20

_KEY_BUCKETS = 2**14


def join_table(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a materialized ``table`` with few rows per key (inner, left, semi or anti).

    A table that is small on disk is broadcast. Derived tables should be materialized first, so that
    their size is measured rather than estimated.

    A larger table uses a salted shuffle join. Key frequencies in ``rows`` are counted first, and
    only hot keys are split, in proportion to their row counts. Adaptive query execution cannot be
    relied on for this: it leaves a join skewed if a later step reuses the join's partitioning.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if estimate_size_bytes(table) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(table), keys, how)

    dtypes = dict(rows.dtypes)
    bucket = pmod(F.hash(*(col(key).cast(dtypes[key]) for key in keys)), _KEY_BUCKETS)
    salt_factor = get(
        nested_literal(_compute_salt_factors(rows, bucket), "array<int>"), bucket
    )
    salted = rows.withColumn("_salt", spark_partition_id() % salt_factor)
    replicated = table.withColumn("_salt", explode(sequence(lit(0), salt_factor - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _compute_salt_factors(rows: DataFrame, bucket: Column) -> list[int]:
    """Return the salt count per key bucket. Replication grows the lookup table by at most 50%."""
    counts = dict(rows.groupBy(bucket).count().collect())
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = max(
        sum(counts.values()) / min(num_partitions, _KEY_BUCKETS // 2), 1
    )
    return [
        math.ceil(counts.get(bucket_id, 1) / rows_per_partition)
        for bucket_id in range(_KEY_BUCKETS)
    ]
