"""Test source mixing against a simulation of earliest-deadline-first (EDF) scheduling."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from starsift.llm.mixing import mix_sources, tempered_weights
from starsift.llm.pfair import schedule
from starsift.operators import joins
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows, override_conf


def make_docs_by_source(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(i, None, None, source, i % 7) for i, source in enumerate(sources)]
    )


def simulate_schedule(weights, block_counts):
    """Yield the (source, block) for each slot in order, using earliest-deadline-first scheduling."""

    def count_slots_until(virtual_time):
        return sum(
            min(weights[name] * virtual_time, block_counts[name])
            for name in block_counts
        )

    pending = []
    for source, weight in weights.items():
        for block in range(block_counts[source]):
            peers = [
                name
                for name in block_counts
                if weights[name] == weight and block_counts[name] > block
            ]
            rank = sorted(peers, key=lambda name: (-block_counts[name], name)).index(
                source
            )
            release, deadline = (
                count_slots_until(
                    (block + Fraction(rank + offset, len(peers))) / weight
                )
                for offset in (0, 1)
            )
            pending.append(
                (math.ceil(deadline), -weight, math.floor(release), source, block)
            )
    pending.sort()
    for slot in range(len(pending)):
        yield pending.pop(next(i for i, job in enumerate(pending) if job[2] <= slot))[
            3:
        ]


def largest_deviation(order, weights):
    """Return any source's maximum deviation from its target, redistributing exhausted sources' shares."""
    block_counts = Counter(order)
    scheduled = Counter()
    max_deviation = 0
    exhaustion_points = sorted(
        (
            (Fraction(n, weights[name]), n, weights[name])
            for name, n in block_counts.items()
        ),
        reverse=True,
    )
    exhausted_blocks = 0
    active_weight = sum(weights[name] for name in block_counts)
    for slot, source in enumerate(order):
        for step in (0, 1):
            while (
                virtual_time := Fraction(slot + step - exhausted_blocks, active_weight)
            ) > exhaustion_points[-1][0]:
                _, count, weight = exhaustion_points.pop()
                exhausted_blocks = exhausted_blocks + count
                active_weight = active_weight - weight
            scheduled[source] += step
            max_deviation = max(
                max_deviation,
                abs(
                    scheduled[source]
                    - min(weights[source] * virtual_time, block_counts[source])
                ),
            )
    return max_deviation


def collect_source_order(rows):
    slots = sorted({(row.slot, row.source) for row in rows})
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    return [source for _, source in slots]


def test_slots_follow_edf_order_and_stay_within_one_block_of_target(spark, monkeypatch):
    weights = {"big": 19, "mid": 5, **{f"small{i}": 1 for i in range(7)}}
    sizes = dict.fromkeys(weights, 31) | {"big": 900, "mid": 200}
    docs = make_docs_by_source(spark, sizes)
    mixed = mix_sources(docs, weights | {"absent": 50}, block_size=3)
    rows = mixed.collect()
    assert len(rows) == sum(sizes.values()) and "Python" not in get_executed_plan(mixed)
    assert all(row.selected and row.release <= row.slot < row.deadline for row in rows)
    assert all(row.target_share == weights[row.source] / 31 for row in rows)
    assert max(Counter(row.slot for row in rows).values()) == 3

    block_counts = {source: math.ceil(size / 3) for source, size in sizes.items()}
    order = collect_source_order(rows)
    assert order == [source for source, _ in simulate_schedule(weights, block_counts)]
    assert largest_deviation(order, weights) < 1
    for length in range(11 * 31):
        scheduled = Counter(order[:length])
        assert all(
            abs(scheduled[source] - length * weight / 31) < 1
            for source, weight in weights.items()
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with override_conf(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_sorted_rows(
            mix_sources(docs.repartition(5), weights, block_size=3)
        ) == collect_sorted_rows(mixed)


@pytest.mark.parametrize(
    "kinds", [[1, 2, 3, 50, 400], [7, 10**9 + 7, 3 * 10**8], range(1, 30)]
)
def test_minimum_frame_size_matches_sequential_schedule(spark, kinds):
    rng = random.Random(1)
    weights = {f"s{i:02}": rng.choice(kinds) for i in range(16)}
    block_counts = {source: rng.choice([1, 2, 9, 40, 150]) for source in weights}
    rows = [
        (source, weight, block_counts[source]) for source, weight in weights.items()
    ]
    result = schedule(
        table(spark, "origin string, weight bigint, blocks bigint", rows), frame_slots=1
    )
    expected = [
        (slot, *block)
        for slot, block in enumerate(simulate_schedule(weights, block_counts))
    ]
    assert collect_sorted_rows(result, "slot", "origin", "block_no") == expected
    assert largest_deviation([source for _, source, _ in expected], weights) < 1


def test_deviation_bound_holds_for_many_small_sources_and_null_source(spark):
    sizes = {"big": 400, None: 1, **{f"site{i}": 16 for i in range(12_000)}}
    docs = make_docs_by_source(spark, sizes)
    rows = (
        mix_sources(docs, tempered_weights(docs))
        .select("slot", "source", "selected")
        .collect()
    )
    assert Counter(row.source for row in rows if row.selected) == sizes
    sqrt_weights = {source: math.isqrt(size) for source, size in sizes.items()}
    assert largest_deviation(collect_source_order(rows), sqrt_weights) < 1


def test_source_repeats_until_epoch_limit_or_all_sources_are_read(spark):
    docs = make_docs_by_source(spark, {"a": 20, "b": 2, "c": 15})
    mixed = mix_sources(docs, dict.fromkeys("abc", 1), block_size=1, epochs=3)
    assert collect_sorted_rows(mixed.groupBy("source", "epoch").count()) == [
        ("a", 0, 20),
        *(("b", epoch, 2) for epoch in range(3)),
        ("c", 0, 15),
        ("c", 1, 5),
    ]


def test_block_size_is_measured_by_size_column(spark):
    mixed = mix_sources(
        make_docs_by_source(spark, {"a": 700}), {"a": 1}, 100, size_column="n_chars"
    )
    sizes = collect_sorted_rows(mixed.groupBy("slot").sum("n_chars"))
    assert len(sizes) == 21 and all(abs(size - 100) < 7 for _, size in sizes)


def test_handles_edge_case_rows(spark):
    rows = [(1, "x" * 10**6, None, "a"), (2, "", None, "a"), (2, "", None, "a")]
    rows += [
        (None, None, None, "a"),
        (3, None, None, None),
        (4, None, None, "unlisted"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, None, None, "off")]), "SLOT", "origin"
    )
    result = collect_and_check_passthrough(
        mix_sources(docs, {"a": 2, None: 1, "off": 0}, block_size=1)
    )
    assert [row.selected for row in result] == [True] * 5 + [False] * 2
    assert (
        result[2].slot == result[3].slot
        and len({row.slot for row in result[:5]} & {*range(5)}) == 4
    )
    assert (result[-1].slot, result[-1].origin) == (None, "mine")

    empty_docs = documents(spark, [])
    assert mix_sources(empty_docs, tempered_weights(empty_docs)).isEmpty()
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(docs, {"a": 0.5})


def test_tempered_weights_upweight_small_sources_and_have_three_significant_digits(
    spark,
):
    docs = make_docs_by_source(spark, {"a": 1000, "b": 49, "c": 2, None: 1})
    assert dict(collect_sorted_rows(tempered_weights(docs))) == {
        "a": 3160,
        "b": 700,
        "c": 141,
        None: 100,
    }
