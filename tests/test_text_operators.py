"""Test lexicon, sentiment, themes and TF-IDF on hand-computed cases and large-table code paths."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from starsift.operators.sentiment import LexiconSentiment, with_sentiment
from starsift.operators.tfidf import Tfidf
from starsift.operators.themes import with_theme
from tests import awkward
from tests.support import (
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    count_rows_read,
    make_texts_df,
)

CORPUS = {
    "A": ["slow transfer", "slow transfer slow", "login error", "login slow", ""],
    "B": ["slow transfer"],
    "C": ["crash", "menu"],
    None: ["slow", "slow"],
}


def test_lemmatisation_preserves_order_and_is_not_recursive(spark, lexicon):
    reviews = make_texts_df(
        spark, ["The transfers crashed 3 times 2fa", "Things was BETTER, u ours", None]
    )
    assert collect_sorted_rows(
        lexicon.with_lemmas(reviews, col("review")), "id", "lemmas"
    ) == [
        (0, ["transfer", "crash", "time"]),
        (1, ["the", "be", "good", "you", "i"]),
        (2, []),
    ]
    assert collect_sorted_rows(
        lexicon.with_tokens(reviews, col("review")), "id", "tokens"
    )[1] == (1, ["good", "you"])


@pytest.mark.parametrize("method", ["with_lemmas", "with_tokens", "with_polarity"])
def test_large_lexicon_join_matches_inline_lookup(spark, lexicon, method):
    reviews = make_texts_df(spark, awkward.TEXTS * 2).drop("id")
    inlined_df = getattr(lexicon, method)(reviews, col("review"))
    joined_df = getattr(replace(lexicon, max_inline_words=2), method)(
        reviews, col("review")
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(inlined_df)
    assert "Join" in get_executed_plan(
        joined_df
    ) and "Exchange" not in get_executed_plan(inlined_df)


def test_sentiment_truncates_text_to_512_code_points(spark, lexicon):
    reviews = make_texts_df(
        spark, [None, "", "SLOW, slow", "😡" * 508 + "slow good", "😡" * 509 + "slow"]
    )
    assert collect_sorted_rows(
        with_sentiment(reviews, LexiconSentiment(lexicon)).drop("review")
    ) == [
        (0, None, None),
        (1, "POSITIVE", 0.5),
        (2, "NEGATIVE", 0.8808),
        (3, "NEGATIVE", 0.7311),
        (4, "POSITIVE", 0.5),
    ]


def test_assigns_first_theme_with_keyword_substring_match(spark):
    expected = {
        "Login is SLOW": "Transaction Performance",
        "Essential app": "Transaction Performance",
        "fingerprint login": "Account Access Issues",
        "Nice design in general": "Account Access Issues",
        "Quick and easy": "UI & Design",
        "It closes automatically": "Customer Support",
        "x" * 50_000 + " wrong address": "Feature Requests",
        "Cannot sign-in": "General Feedback",
        None: "General Feedback",
    }
    assert (
        dict(with_theme(make_texts_df(spark, expected)).drop("id").collect())
        == expected
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(bank, review) for bank, reviews in CORPUS.items() for review in reviews]
    schema = {"id": "bigint", "bank": "string", "review": "string"}
    return make_df(
        spark, schema, [(review_id, *row) for review_id, row in enumerate(rows)]
    )


def test_tfidf_matches_hand_computed_values(corpus, lexicon):
    tfidf = Tfidf.fit(corpus, lexicon, ids=["id"])
    assert collect_sorted_rows(tfidf.keywords()) == [
        ("A", 1, "slow", 0.3812),
        ("A", 2, "login", 0.3539),
        ("A", 3, "slow transfer", 0.2137),
        ("A", 4, "transfer", 0.2137),
    ]
    assert collect_sorted_rows(tfidf.digest(2)) == [
        (None, "", 0),
        ("A", "slow (0.3812), login (0.3539)", 2),
        ("B", "", 0),
        ("C", "", 0),
    ]
    squared_norms = tfidf.weights().groupBy("id").agg(F.sum(col("weight") ** 2))
    assert dict(squared_norms.collect()) == pytest.approx({0: 1, 1: 1, 2: 1, 3: 1})


def test_digest_scans_documents_once(spark, lexicon):
    reviews = make_df(
        spark, {"bank": "string", "review": "string"}, [("A", "slow login")] * 1000
    )
    digest = Tfidf.fit(reviews, lexicon).digest()
    assert count_rows_read(spark, digest.collect) // 1000 == 1


def test_groups_without_vocabulary_are_listed_but_have_no_vectors(spark, lexicon):
    rows = [("A", "x", "slow")] * 2 + [("A", "x", None)] * 2 + [("A", None, "slow")] * 2
    rows += [(None, None, "slow"), ("", "x", "slow"), ("B", "x", None), ("B", "x", "")]
    reviews = make_df(
        spark, {"bank": "string", "label": "string", "review": "string"}, rows
    )
    tfidf = Tfidf.fit(reviews, lexicon, groups=["bank", "label"])
    assert collect_sorted_rows(tfidf.digest()) == [
        (None, None, "", 0),
        ("", "x", "", 0),
        ("A", None, "", 0),
        ("A", "x", "slow (0.5000)", 1),
        ("B", "x", "", 0),
    ]
    assert (
        collect_sorted_rows(tfidf.vectors(), "bank", "label", "group_size")
        == [("A", "x", 4)] * 4
    )
    assert collect_sorted_rows(tfidf.groups_without_keywords()) == [
        ("", "x", 1),
        ("B", "x", 2),
    ]


def test_vocabulary_keeps_top_terms_by_total_count_then_term(corpus, lexicon):
    vocabulary = Tfidf.fit(corpus, lexicon, max_terms=2).vocabulary()
    columns = ["term_rank", "term", "review_count", "total_count", "group_size"]
    assert collect_sorted_rows(vocabulary, *columns) == [
        (1, "slow", 3, 4, 5),
        (2, "login", 2, 2, 5),
    ]
