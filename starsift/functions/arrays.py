"""Per-row array lookups and counts that let text jobs avoid shuffling every word."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    from_json,
    get,
    length,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    try_element_at,
    when,
)


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value of any size to a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating it once however often nested lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def shard_index(key: Column, shard_count: Column | int) -> Column:
    """Return the index of the lookup table shard for ``key``.

    Spark map lookups are linear scans, so lookup tables are sharded into many small maps.
    """
    return pmod(F.hash(key), shard_count)


def to_shards(entries: Column, shard_count: int) -> Column:
    """Build a table for :func:`lookup_sharded` from an array of ``key`` and ``value`` structs."""

    def build_shard(index: Column) -> Column:
        shard_entries = F.filter(
            entries, lambda entry: shard_index(entry["key"], shard_count) == index
        )
        return map_from_entries(shard_entries)

    return transform(sequence(lit(0), lit(shard_count - 1)), build_shard)


def lookup_sharded(shards: Column, shard_count: int, key: Column) -> Column:
    """Return the value for ``key`` in a sharded lookup table, or null if it is missing."""
    return try_element_at(get(shards, shard_index(key, shard_count)), key)


def binary_search_last(
    upper_bound: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Find the largest count up to ``upper_bound`` satisfying a monotonic ``predicate``, or 0."""

    def search(limit: Column) -> Column:
        def advance(acc: Column, bit: Column) -> Column:
            candidate = acc + call_function("shiftleft", lit(1), bit)
            return when(
                (candidate <= limit) & predicate(candidate), candidate
            ).otherwise(acc)

        return aggregate(sequence(length(F.bin(limit)) - 1, lit(0)), lit(0), advance)

    return let(upper_bound, search)


def count_at_most(sorted_values: Column, limit: Column) -> Column:
    """Count the elements of an ascending array that are at most ``limit``."""
    return binary_search_last(
        size(sorted_values), lambda count: get(sorted_values, count - 1) <= limit
    )


def run_ends(values: Column) -> Column:
    """Return the 1-based end position of each run of consecutive equal values."""
    ends = transform(
        values, lambda value, i: when(value == get(values, i + 1), 0).otherwise(i + 1)
    )
    return array_remove(ends, 0)


def run_length(ends: Column, run_index: Column) -> Column:
    """Return the length of the run at 0-based ``run_index``, given :func:`run_ends` output."""
    return get(ends, run_index) - coalesce(get(ends, run_index - 1), lit(0))


def l2_normalize(values: Column) -> Column:
    """Divide an array of doubles by its Euclidean norm. The values must not all be zero."""
    return aggregate(
        values,
        lit(0.0),
        lambda acc, value: acc + value * value,
        lambda sum_squares: transform(values, lambda value: value / sqrt(sum_squares)),
    )
