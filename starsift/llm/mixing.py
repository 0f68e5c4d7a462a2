"""Interleave sources so that every prefix of the training order has the target proportions.

Each source is shuffled and split into blocks, which :mod:`starsift.llm.pfair` assigns to slots.
Weights, sources and blocks all stay in DataFrames, so the same algorithm scales to any number of
them. The schedule is computed on keys only and joined to the documents once. All processing runs
in the JVM.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log10,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from starsift.functions.arrays import nested_literal
from starsift.llm.documents import (
    materialize_and_clean_shuffle,
    join_document_attributes,
)
from starsift.llm.pfair import floor_divide, schedule, exclusive_prefix_sums
from starsift.operators.joins import join_table

BLOCK_SIZE = 8
EXPONENT = 0.5

# A mapping from source to integer weight, or a DataFrame with ``source`` and ``weight`` columns.
Weights = Mapping[str | None, int] | DataFrame

_PLACEMENT_COLUMNS = (
    "target_share",
    "epoch",
    "block_no",
    "release",
    "deadline",
    "slot",
)


def tempered_weights(docs: DataFrame, exponent: float = EXPONENT) -> DataFrame:
    """Compute a ``weight`` per ``source``, including null, proportional to ``count ** exponent``.

    An exponent below 1 upweights small sources. A single-row source has weight 100. Weights are
    rounded to three significant digits to keep their cardinality low for any number of sources.
    """
    raw_weight = 100 * F.pow(count("*"), exponent)
    rounding_step = F.pow(lit(10), greatest(floor(log10(raw_weight)) - 2, lit(0))).cast(
        "bigint"
    )
    weight = (
        greatest(F.round(raw_weight / rounding_step).cast("bigint"), lit(1))
        * rounding_step
    )
    return docs.groupBy("source").agg(weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    size_column: str | None = None,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Shuffle each ``source``, split it into blocks, and assign each block a slot in the mix.

    A block contains ``block_size`` documents. With ``size_column``, it contains the documents that
    start within a range of ``block_size`` units, such as tokens; null or negative sizes count as 0.
    Sources repeat, for at most ``epochs`` passes in total, until every source has been read once.
    An exhausted source's weight is redistributed among the others. In every prefix, each source
    deviates from its target allocation by less than one block.

    Adds ``target_share`` (the source's initial share); the zero-based ``epoch``, ``block_no``,
    ``release``, ``deadline`` and ``slot``; and ``selected``. ``selected`` is false, and the other
    added columns are null, only for sources that are unlisted or have weight 0. A document has one
    row per epoch in which it is read, and sorting by ``slot`` gives the training order.

    The null source is treated like any other and listed as ``None``. Rows of a source with the same
    or a null ``doc_id`` are counted individually and assigned to the same block. Deadline ties go
    to the source with the higher weight. Text is not used. Empty input gives empty output, and
    other columns pass through unless an added column has the same name.
    """
    if min(block_size, epochs) < 1:
        raise ValueError("Block sizes and epochs start at 1.")
    source_weights = _weights_to_df(docs.sparkSession, weights)
    # Wrap the source in a struct to make the join null-safe.
    join_keys = {"origin": struct("source"), "draw": xxhash64(lit(seed), "doc_id")}
    size = F.sum(
        greatest(size_column, lit(0)).cast("bigint") if size_column else lit(1)
    )
    doc_offsets = (
        docs.groupBy(*join_keys.values())
        .agg(size, size)
        .toDF(*join_keys, "size", "start")
    )
    doc_offsets = materialize_and_clean_shuffle(
        exclusive_prefix_sums(doc_offsets, list(join_keys), ["start"])
    )
    blocks_per_epoch = greatest(
        floor_divide(F.sum("size") + block_size - 1, block_size), lit(1)
    )
    sources = doc_offsets.groupBy("origin").agg(
        F.min("start").alias("first"), blocks_per_epoch.alias("length")
    )
    sources = materialize_and_clean_shuffle(sources.join(source_weights, "origin"))

    weight = col("weight")
    epoch_length = col("length")
    total_weight, max_duration = sources.agg(
        F.sum(weight), F.max(epoch_length / weight)
    ).first()
    target_blocks = greatest(
        epoch_length, F.round(weight * lit(max_duration)).cast("bigint")
    )
    slots = schedule(
        sources.withColumn("blocks", least(target_blocks, epochs * epoch_length))
    )
    block_in_epoch = least(
        floor_divide(col("start") - col("first"), block_size), epoch_length - 1
    )
    placements = (
        join_table(doc_offsets, sources, "origin")
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("block_no", block_in_epoch + col("epoch") * epoch_length)
        .withColumn("target_share", weight / lit(total_weight))
        .join(slots, ["origin", "block_no"])
    )

    def build_result(attrs: Mapping[str, Column]) -> Column:
        placement_cols = (attrs[name].alias(name) for name in _PLACEMENT_COLUMNS)
        return struct(*placement_cols, attrs["slot"].isNotNull().alias("selected"))

    return join_document_attributes(
        docs,
        materialize_and_clean_shuffle(
            placements.select(*join_keys, *_PLACEMENT_COLUMNS)
        ),
        build_result,
        join_keys,
    )


def _weights_to_df(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return one row per ``origin`` with a positive ``weight``, summing duplicate entries."""
    if isinstance(weights, Mapping):
        if any(
            not isinstance(weight, int) or weight < 0 for weight in weights.values()
        ):
            raise ValueError(
                "Weights must be whole numbers of at least 0, such as parts per 1000."
            )
        entries = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        weights_literal = nested_literal(
            entries, "array<struct<source: string, weight: bigint>>"
        )
        weights = spark.range(1).select(inline(weights_literal))
    if not isinstance(weights.schema["weight"].dataType, IntegralType):
        raise ValueError("The column weight must hold whole numbers.")
    positive_weights = weights.filter(col("weight") > 0)
    return positive_weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
