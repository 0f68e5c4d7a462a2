"""Test near-duplicate clustering against an all-pairs comparison on synthetic text."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from starsift.llm import differences, queries
from starsift.llm.blocks import map_units
from starsift.llm.chosen_path import ChosenPath
from starsift.llm.components import EDGE_SCHEMA, connected_components
from starsift.llm.differences import DifferenceSearch
from starsift.llm.near_duplicates import find_near_duplicates
from starsift.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.support import (
    assert_matches_corpus_sql,
    collect_and_check_passthrough,
    documents,
    random_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for position, word in zip(
        rng.sample(range(len(edited)), num_edits), words(rng, num_edits)
    ):
        edited[position] = word
    return edited


def brute_force_clusters(texts):
    shingles = [set(zip(*(tokens[i:] for i in range(5)))) for tokens in texts]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"search": ChosenPath(leaf_size=8, max_depth=3), "block_documents": 6},
        {"search": ChosenPath(leaf_size=1, max_depth=2), "block_documents": 2},
    ],
)
def test_clusters_match_brute_force_regardless_of_leaf_and_block_size(spark, limits):
    rng = random.Random(1)
    base = words(rng, 150)
    sliding_source = words(rng, 400)
    shared_prefix = words(rng, 40)
    texts = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(90)]
    texts += [sliding_source[start : start + 100] for start in range(0, 300, 10)]
    texts += [shared_prefix + words(rng, 30) for _ in range(60)]
    for num_dropped in (10, 11) * 10:
        original = words(rng, 54)
        texts += [original, original[:-num_dropped]]
    rng.shuffle(texts)
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = find_near_duplicates(docs, **limits)
    assert collect_sorted_rows(
        result, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts)


def test_matches_templated_documents_of_different_lengths_at_threshold(spark):
    rng = random.Random(4)
    template = words(rng, 84)
    texts = [template + words(rng, 40) for _ in range(80)]
    texts += [text[: -(24 + i % 2)] for i, text in enumerate(texts[:12])]
    texts += [text + words(rng, 30 + i % 2) for i, text in enumerate(texts[12:24])]
    rng.shuffle(texts)
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = find_near_duplicates(
        docs, search=ChosenPath(0.8, 0.9999, 1, 1), block_documents=4
    )
    expected = brute_force_clusters(texts)
    assert sum(not kept for *_, kept in expected) == 12
    assert (
        collect_sorted_rows(result, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def generate_product_pages(count):
    """Yield (text, slot value indices) for pages generated from a single 14-slot template."""
    rng = random.Random(5)
    template = words(rng, 300)
    slot_values = [words(rng, 20) for _ in range(14)]
    value_indices = np.array([rng.choices(range(20), k=14) for _ in range(count)])
    for indices in value_indices:
        template[10:290:20] = [options[i] for options, i in zip(slot_values, indices)]
        yield " ".join(template), indices


def test_clusters_templated_pages_without_comparing_all_pairs(spark, monkeypatch):
    pair_counts = []

    def map_units_spy(units, *args):
        sizes = units.groupBy("unit").agg(
            (count_if("is_left") * F.count("*")).alias("pairs")
        )
        pair_counts.append(sizes.agg(F.sum("pairs")).first()[0])
        return map_units(units, *args)

    monkeypatch.setattr(differences, "map_units", map_units_spy)
    monkeypatch.setattr(differences, "_COPY_COST", 2)
    texts, value_indices = map(np.array, zip(*generate_product_pages(1500)))
    # Each slot appears in 4 of 297 shingles, so two pages match if they differ in at most 8 slots.
    adjacency = (value_indices[:, None] != value_indices).sum(axis=2) <= 8
    labels = np.arange(len(texts))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    docs = documents(spark, enumerate(texts.tolist()))
    result = find_near_duplicates(docs, 4, ChosenPath(max_depth=1), block_documents=128)
    assert collect_sorted_rows(result, "doc_id", "component_id") == list(
        enumerate(labels)
    )
    assert len(set(labels)) < len(texts) - 20 and pair_counts[0] < len(texts) ** 2 / 5


@pytest.mark.parametrize("seed", [6, 7])
def test_difference_search_branching_preserves_clusters(spark, monkeypatch, seed):
    monkeypatch.setattr(differences, "_COPY_COST", -1000)
    rng = random.Random(seed)
    base = words(rng, 120)
    replacements = words(rng, 120)
    texts = []
    for _ in range(70):
        edit_positions = rng.sample(range(0, 120, 9), rng.randint(seed - 4, 5))
        text = [
            replacements[i] if i in edit_positions else word
            for i, word in enumerate(base)
        ]
        texts.append(
            apply_random_edits(rng, text, rng.randrange(2))[
                : rng.choice([120, 120, 110])
            ]
        )
    rows = [(doc_id, 0, doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    members = table(
        spark, "doc_id bigint, cluster bigint, label bigint, text string", rows
    )
    edges = DifferenceSearch(5, Fraction(4, 5), block_documents=24).links(members)
    expected = [
        (doc_id, label)
        for doc_id, _, label, kept in brute_force_clusters(texts)
        if not kept
    ]
    assert (
        collect_sorted_rows(connected_components(edges)) == expected
        and 3 < len(expected) < 65
    )


def test_query_matches_reference_sql(spark, medium_data):
    result = queries.near_duplicate_groups(spark, medium_data)
    assert_matches_corpus_sql(result, NEAR_DUPLICATE_GROUPS, medium_data)


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 200_000)
    rows = [
        (None, "Two words"),
        (-(2**63), "two\nwords"),
        (1, None),
        (2, None),
        (3, " "),
        (4, " "),
    ]
    rows += [
        (5, long_text),
        (5, long_text),
        (6, f"{long_text} more"),
        (2**63 - 1, "TWO WORDS"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "Kept", "parent")
    result = collect_and_check_passthrough(find_near_duplicates(docs))
    assert [row.component_id for row in result] == [
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        -(2**63),
    ]
    assert [row.kept for row in result] == [True] * 8 + [False] * 2
    assert [row.n_shingles for row in result[:7]] == [1, 1, 0, 0, 0, 0, 199_996]
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_resolves_long_shuffled_chain(spark):
    chain = random.Random(3).sample(range(100, 300), 200)
    edges = [*zip(chain, chain[1:]), *((leaf, 99) for leaf in range(5)), (50, 50)]
    expected = [(node, 0) for node in (1, 2, 3, 4, 99)] + [
        (node, 100) for node in range(101, 300)
    ]
    assert (
        collect_sorted_rows(connected_components(table(spark, EDGE_SCHEMA, edges)))
        == expected
    )


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPath(recall=0.9).trees
        < ChosenPath().trees
        < ChosenPath(recall=0.999999).trees
    )
    assert (
        ChosenPath(threshold=1).trees == 1
        and ChosenPath(threshold=1).max_differing_bits == 0
    )
