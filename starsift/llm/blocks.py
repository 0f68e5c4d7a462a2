"""Pairwise comparison within groups of any size, two bounded-size blocks at a time."""

from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starsift.llm.batches import Batches, run_bounds, rebatch_by_key
from starsift.llm.documents import materialize_and_clean_shuffle
from starsift.operators.joins import join_table

WORK_UNIT_COLUMNS = ["unit", "is_left", "is_right"]


def assign_single_work_unit(df: DataFrame, group_col: str) -> DataFrame:
    """Add :data:`WORK_UNIT_COLUMNS` for groups that are known to fit in one block."""
    return df.withColumns(
        dict(zip(WORK_UNIT_COLUMNS, (col(group_col), lit(True), lit(True))))
    )


def assign_block_pairs(
    df: DataFrame, group_col: str, identity: Column, load: Column, is_core: Column
) -> DataFrame:
    """Replicate each row to the work units of its block pairs and add :data:`WORK_UNIT_COLUMNS`.

    Any two rows of a group appear on opposite sides of exactly one work unit, except that two core
    rows are never paired. A group with only a few non-core rows therefore takes linear work.
    ``load`` is the fraction of a block that a row occupies, and rows are assigned to blocks by
    hashing ``identity``.
    """
    non_core_blocks, total_blocks, own_block, other_block = map(
        col, ("_loose", "_blocks", "_own", "_other")
    )
    blocks_needed = [
        ceil(F.sum(when(condition, load).otherwise(0)))
        for condition in (~is_core, is_core)
    ]
    block_counts = df.groupBy(group_col).agg(
        blocks_needed[0].alias("_loose"), sum(blocks_needed).alias("_blocks")
    )
    row_hash = xxhash64(identity)
    block = when(
        is_core, non_core_blocks + pmod(row_hash, total_blocks - non_core_blocks)
    ).otherwise(pmod(row_hash, non_core_blocks))
    paired_blocks = sequence(
        lit(0), when(is_core, non_core_blocks).otherwise(total_blocks) - 1
    )
    unit_id = xxhash64(
        group_col, least(own_block, other_block), greatest(own_block, other_block)
    )
    return (
        join_table(
            df,
            materialize_and_clean_shuffle(block_counts.filter(non_core_blocks > 0)),
            group_col,
        )
        .withColumn("_own", block)
        .withColumn("_other", explode(paired_blocks))
        .withColumns(
            dict(
                zip(
                    WORK_UNIT_COLUMNS,
                    (unit_id, own_block <= other_block, own_block >= other_block),
                )
            )
        )
        .select(*df.columns, *WORK_UNIT_COLUMNS)
    )


def map_units(
    units: DataFrame,
    func: Callable[[pa.RecordBatch, list[slice]], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches of complete work units, passing the row slice of each unit."""

    def process_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "unit"):
            bounds = run_bounds(batch["unit"].to_numpy()).tolist()
            yield from func(
                batch, [slice(start, stop) for start, stop in pairwise(bounds)]
            )

    num_partitions = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_units = units.repartition(num_partitions, "unit").sortWithinPartitions(
        "unit"
    )
    return sorted_units.mapInArrow(process_partition, schema)
