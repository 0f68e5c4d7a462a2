"""Column expressions for histograms stored as arrays of counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    lit,
    log2,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from starsift.functions.arrays import let


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 distance between two histograms (0 to 1), or null if one is all zeros."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        normalize_counts(left),
        normalize_counts(right),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(total(terms)) / 2)


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def normalize_counts(counts: Column) -> Column:
    """Divide each count by the total, returning nulls if the total is 0."""

    def normalize(values: Column) -> Column:
        return let(
            total(values),
            lambda total_count: transform(values, lambda n: try_divide(n, total_count)),
        )

    return let(counts, normalize)


def append_remainder(counts: Column, total_count: Column) -> Column:
    """Append a final bin holding ``total_count`` minus the sum of the counts."""
    return let(
        counts.cast("array<bigint>"),
        lambda values: array_append(
            values, (total_count - total(values)).cast("bigint")
        ),
    )


def rank_histogram(ranks: Column, bins: int) -> Column:
    """Count the occurrences of each rank from 1 to ``bins`` in an array."""
    counts = (size(ranks) - size(array_remove(ranks, rank + 1)) for rank in range(bins))
    return array(*counts).cast("array<bigint>")
