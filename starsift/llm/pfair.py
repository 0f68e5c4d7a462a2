"""Proportionate-fair (Pfair) scheduling for any number of sources and blocks (Baruah et al., 1996).

In the ideal fluid schedule, all sources are served concurrently at rates proportional to their
weights, and an exhausted source's share is redistributed. A block's release and deadline are the
slots at which it would start and finish in that schedule. Each slot is assigned to the released
block with the earliest deadline (EDF). No slot is idle, and every source stays less than one block
from its fluid allocation. Sources of equal weight are served round-robin, which only narrows their
scheduling windows, so at most one block per distinct weight is pending at any time.

EDF is defined sequentially but can be computed in parallel, because the backlog at any slot can be
derived from the windows that span it. Slots are therefore partitioned into frames that are
scheduled independently. The result does not depend on frame size. Uses only built-in Spark
functions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from starsift.functions.arrays import nested_literal, let
from starsift.functions.ratios import total
from starsift.llm.documents import materialize_and_clean_shuffle
from starsift.operators.joins import join_table
from starsift.operators.ordering import add_sequential_ids

FRAME_SLOTS = 256

_MAX_FRAMES = 2**22
_BLOCKS_PER_ROW = 2**12
_BLOCK_KEY = ["source_no", "block_no"]


def schedule(sources: DataFrame, frame_slots: int = FRAME_SLOTS) -> DataFrame:
    """Compute ``release``, ``deadline`` and ``slot`` for each ``origin`` and ``block_no``.

    ``sources`` must have a positive integer ``weight`` and ``blocks`` count for each origin.
    Deadline ties go to the source with the higher weight.
    """
    sources = add_sequential_ids(
        sources, [desc("weight"), desc("blocks"), "origin"], "source_no"
    )
    total_weight, total_slots, num_distinct_weights = sources.agg(
        total("weight"), total("blocks"), count_distinct("weight")
    ).first()
    # Frames are longer than the maximum backlog, so each contains at least one release.
    frame_size = max(frame_slots, num_distinct_weights + 1, total_slots // _MAX_FRAMES)
    blocks = materialize_and_clean_shuffle(
        _with_windows(sources, total_weight).withColumn(
            "frame", floor_divide("release", frame_size)
        )
    )
    backlog = materialize_and_clean_shuffle(_assign_backlog_frames(blocks, frame_size))
    earliest = greatest(col("release") - col("frame") * frame_size, lit(0)).alias(
        "earliest"
    )
    queue = sort_array(
        collect_list(struct("deadline", *_BLOCK_KEY, "release", earliest))
    )
    scheduled = (
        join_table(blocks, backlog, "rank", "left")
        .withColumn("frame", coalesce("late_frame", "frame"))
        .groupBy("frame")
        .agg(queue.alias("queue"))
        .select(
            "frame",
            posexplode_outer(_assign_queue_slots(size("queue"))).alias(
                "place", "block"
            ),
        )
        .select("block.*", (col("frame") * frame_size + col("place")).alias("slot"))
    )
    with_origin = join_table(
        materialize_and_clean_shuffle(scheduled), sources, "source_no"
    )
    return with_origin.select("origin", "block_no", "release", "deadline", "slot")


def floor_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down."""
    return call_function("div", dividend, lit(divisor))


def _with_windows(sources: DataFrame, total_weight: int) -> DataFrame:
    """Return each block with its ``release``, ``deadline`` and ``rank`` in release order.

    Events are ordered by virtual time (``moment``), defined as ``flowed / rate``: the number of
    blocks served per unit of weight.
    """
    blocks = _explode_blocks(sources)
    edge = col("edge")
    num_peers = col("peers")
    rounds = blocks.groupBy("weight", "block_no").agg(
        F.min("source_no").alias("first"), count("*").alias("peers")
    )
    round_robin_offset = col("block_no") * num_peers + col("source_no") - col("first")
    boundary_events = (
        join_table(
            blocks, materialize_and_clean_shuffle(rounds), ["weight", "block_no"]
        )
        .withColumn("edge", explode(lit([0, 1])))
        .select(
            *_BLOCK_KEY,
            edge,
            round_robin_offset + edge,
            num_peers * col("weight"),
            1 - edge
        )
        .toDF(*_BLOCK_KEY, "edge", "flowed", "rate", "rank")
    )
    exhaustion_events = sources.select(
        "source_no", "blocks", "weight", "blocks", "weight"
    ).toDF("source_no", "flowed", "rate", "spent_blocks", "spent_weight")
    served = col("flowed")
    rate = col("rate").cast("decimal(19, 0)")
    events = boundary_events.unionByName(exhaustion_events, allowMissingColumns=True)
    events = exclusive_prefix_sums(
        events.withColumn("moment", served.cast("decimal(38, 25)") / rate),
        order=["moment", *_BLOCK_KEY, "edge"],
        summed=["rank", "spent_blocks", "spent_weight"],
    )
    scaled_active_blocks = served.cast("decimal(18, 0)") * (
        total_weight - col("spent_weight")
    )
    slot = col("spent_blocks") + floor_divide(
        scaled_active_blocks + edge * (rate - 1), rate
    )
    return (
        events.filter(edge.isNotNull())
        .groupBy(_BLOCK_KEY)
        .agg(
            F.min(slot).alias("release"),
            F.max(slot).alias("deadline"),
            F.min("rank").alias("rank"),
        )
    )


def _explode_blocks(sources: DataFrame) -> DataFrame:
    """Return one row per block. Large sources are chunked and repartitioned before exploding."""
    start = col("start")
    last_block = col("blocks") - 1
    chunk_starts = explode(sequence(lit(0), last_block, lit(_BLOCKS_PER_ROW)))
    block_nos = explode(sequence(start, least(start + _BLOCKS_PER_ROW - 1, last_block)))
    num_partitions = (
        sources.agg(total("blocks")).first()[0] // (64 * _BLOCKS_PER_ROW) + 1
    )
    chunks = sources.withColumn("start", chunk_starts).repartition(num_partitions)
    return chunks.select("source_no", "weight", block_nos.alias("block_no"))


def exclusive_prefix_sums(
    df: DataFrame, order: Sequence[str], summed: Sequence[str]
) -> DataFrame:
    """Replace the ``summed`` columns with sums over all preceding rows, via range partitioning."""
    partitioned = materialize_and_clean_shuffle(
        df.repartitionByRange(*order).withColumn("range", spark_partition_id())
    )
    partition_totals = {
        row[0]: row[1:]
        for row in partitioned.groupBy("range").agg(*map(total, summed)).collect()
    }
    ordered_totals = [
        partition_totals.get(i, [0] * len(summed))
        for i in range(max(partition_totals, default=0))
    ]
    preceding_rows = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_prefix_sum(col_idx: int, name: str) -> Column:
        partition_offsets = [
            *accumulate((totals[col_idx] for totals in ordered_totals), initial=0)
        ]
        local_sum = coalesce(F.sum(name).over(preceding_rows), lit(0))
        return (
            get(nested_literal(partition_offsets, "array<bigint>"), "range") + local_sum
        )

    return partitioned.withColumns(
        {name: build_prefix_sum(i, name) for i, name in enumerate(summed)}
    )


def _assign_backlog_frames(blocks: DataFrame, frame_size: int) -> DataFrame:
    """Return ``late_frame`` by ``rank`` for blocks still pending at the end of their release frame.

    The queue length is always known: blocks released minus slots elapsed. Its minimum since a
    block's release bounds how many of the blocks up to and including that one can still be pending.
    Within these bounds, the blocks with the latest deadlines are deferred.
    """
    frame = col("frame")
    end_frame = col("end")
    backlog_size = col("waiting")
    queue_length = col("rank") - col("release")
    frame_stats = blocks.groupBy(frame.alias("end")).agg(
        (F.max("rank") + 1 - (frame + 1) * frame_size).alias("waiting"),
        F.min(queue_length).alias("shortest"),
    )
    rank_desc_window = Window.partitionBy(frame).orderBy(desc("rank"))
    min_queue_since_release = F.min(queue_length).over(
        rank_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_frame = floor_divide(col("deadline") - 1, frame_size)
    spanning_blocks = (
        blocks.withColumn("since", min_queue_since_release)
        .filter(last_frame > frame)
        .withColumn("end", explode(sequence(frame, last_frame - 1)))
    )
    min_queue_in_frame = least(
        backlog_size, when(end_frame == frame, col("since")).otherwise(col("shortest"))
    )
    capacity = F.min(min_queue_in_frame).over(
        Window.partitionBy("rank").orderBy(end_frame)
    )
    queue = collect_list(struct("deadline", "source_no", "rank", "earliest"))
    return (
        join_table(spanning_blocks, materialize_and_clean_shuffle(frame_stats), "end")
        .withColumn("earliest", backlog_size - capacity)
        .groupBy(end_frame, backlog_size)
        .agg(sort_array(queue, asc=False).alias("queue"))
        .select(end_frame, inline(_assign_queue_slots(backlog_size.cast("int"))))
        .groupBy("rank")
        .agg((F.max(end_frame) + 1).alias("late_frame"))
    )


def _assign_queue_slots(num_slots: Column) -> Column:
    """Assign each ``queue`` entry the first free slot at or after its ``earliest`` slot.

    Returns the entries in slot order.
    """

    def assign_entry(slots: Column, entry_no: Column) -> Column:
        earliest = element_at("queue", entry_no)["earliest"].cast("int")

        def fill_slot(free_pos: Column) -> Column:
            left = F.slice(slots, 1, earliest + free_pos - 1)
            right = F.slice(slots, earliest + free_pos + 1, num_slots)
            return when(free_pos == 0, slots).otherwise(
                concat(left, array(entry_no), right)
            )

        return let(
            array_position(F.slice(slots, earliest + 1, num_slots), 0).cast("int"),
            fill_slot,
        )

    empty_slots = array_repeat(lit(0), num_slots)
    assignments = aggregate(sequence(lit(1), size("queue")), empty_slots, assign_entry)
    return transform(assignments, lambda entry_no: element_at("queue", entry_no))
