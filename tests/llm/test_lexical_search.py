"""Test ranked search against brute-force scoring of every document-item pair on synthetic text."""

import math
import random
import re
from collections import Counter

import pytest

from starsift.llm import queries
from starsift.llm.lexical_search import rank_documents
from starsift.llm.queries_sql import DOCUMENTS_PER_ITEM
from starsift.llm.tables import TABLE_SCHEMAS
from tests.llm.support import (
    assert_matches_corpus_sql,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def terms(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in tokens]


def reference_search_results(docs, items, limit=10):
    term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    num_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)

    def compute_score(text, counts):
        length_norm = 25 + 75 * counts.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term in terms(text)
        )

    for item_id, text in items:
        scores = sorted(
            (-compute_score(text, counts), doc_id)
            for doc_id, counts in term_counts
            if doc_id is not None
        )[:limit]
        yield from (
            (item_id, i + 1, doc_id, -score)
            for i, (score, doc_id) in enumerate(scores)
            if score
        )


@pytest.mark.parametrize("index_bytes", [2**24, 900])
def test_hits_and_scores_match_reference_regardless_of_index_size(spark, index_bytes):
    rng = random.Random(1)
    vocabulary = [
        "the",
        "THE",
        "É",
        "é",
        "x2",
        "😡",
        "a\xa0b",
        *(f"w{i}" for i in range(60)),
    ]

    def generate_text(length):
        sampled = rng.choices(
            vocabulary, [1 / (1 + i) for i in range(len(vocabulary))], k=length
        )
        return "".join(word + rng.choice(" _\n\x00-'\x7f") for word in sampled)

    docs = [(doc_id, generate_text(rng.randrange(80))) for doc_id in range(400)]
    docs += [(doc_id, docs[7][1]) for doc_id in range(-1, -40, -1)]
    items = [(item_id, generate_text(rng.randrange(12))) for item_id in range(20)] + [
        (20, docs[7][1])
    ]
    result = rank_documents(
        documents(spark, docs),
        table(spark, TABLE_SCHEMAS["benchmark"], items),
        index_bytes=index_bytes,
    )
    assert collect_sorted_rows(result) == list(reference_search_results(docs, items))


def test_handles_edge_case_rows(spark):
    docs = [(None, "rare pear"), (1, None), (2, ""), (3, "?!"), *[(4, "pear")] * 2]
    docs += [(2**63 - 1, "fig " * 400_000 + "last"), (-(2**63), "pear"), (5, "pear")]
    items = [
        (None, "pear"),
        (1, None),
        (2, ""),
        (3, "absent rare"),
        (4, "last"),
        (5, "fig pear"),
    ]
    item_rows = [*items[:-1], items[4], (5, "fig"), (5, "pear")]
    items_df = with_conflicting_columns(
        table(spark, TABLE_SCHEMAS["benchmark"], item_rows), "block", "doc_id"
    )
    docs_df = with_conflicting_columns(documents(spark, docs), "score", "item_id")
    result = rank_documents(docs_df, items_df, limit=3)
    assert collect_sorted_rows(result) == list(
        reference_search_results(docs, items, limit=3)
    )
    assert collect_sorted_rows(result.filter("item_id IS NULL"), "rank", "doc_id") == [
        (1, -(2**63)),
        (2, 4),
        (3, 4),
    ]

    assert rank_documents(docs_df.limit(0), items_df).isEmpty()
    assert rank_documents(docs_df, items_df.filter("item_id < 3")).isEmpty()
    assert rank_documents(docs_df, items_df.limit(0)).dtypes == result.dtypes


def test_query_matches_reference_sql(spark, medium_data):
    result = queries.documents_per_item(spark, medium_data)
    assert_matches_corpus_sql(result, DOCUMENTS_PER_ITEM, medium_data)
