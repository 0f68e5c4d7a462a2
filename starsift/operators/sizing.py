"""Broadcast and partitioning decisions based on the size of a materialized table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_MIN_BYTES_PER_CORE = 2 * 2**20
_MIN_BYTES_PER_TASK = 16 * 2**10
_MAX_GATHERED_BYTES = 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a plain scan, very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table is within the session's auto-broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def has_low_parallelism(df: DataFrame) -> bool:
    """Return whether a materialized table is so small that Spark would scan it with few tasks."""
    return estimate_size_bytes(df) < _default_parallelism(df) * _MIN_BYTES_PER_CORE


def repartition_if_small(
    df: DataFrame, source: DataFrame | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition a small materialized table, or rows derived from such a ``source``, across cores.

    Use this before expensive text processing or per-group work on the ``partition_by`` columns.
    A large table already has enough partitions and is returned unchanged.
    """
    source = df if source is None else source
    if not has_low_parallelism(source):
        return df
    return df.repartition(
        min(
            _default_parallelism(df),
            estimate_size_bytes(source) // _MIN_BYTES_PER_TASK + 1,
        ),
        *partition_by
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small materialized table to one partition, so that aggregations need no shuffle.

    A larger table is returned unchanged.
    """
    return df.coalesce(1) if estimate_size_bytes(df) <= _MAX_GATHERED_BYTES else df


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
