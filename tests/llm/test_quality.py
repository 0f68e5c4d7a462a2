"""Test quality rules against a Python reference, and classifier accuracy on held-out data."""

import math
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from starsift.llm import quality_classifier, queries
from starsift.llm.histograms import jensen_shannon_distance
from starsift.llm.quality_classifier import (
    Ftrl,
    WordNGrams,
    fit_quality_model,
    score_quality,
)
from starsift.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    build_language_references,
)
from starsift.llm.tables import TABLE_SCHEMAS, read_corpus
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    random_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import get_executed_plan, collect_sorted_rows


def random_sentences(rng, word_count, common_words=("the", "of", "and")):
    """Generate synthetic text in which every third word comes from ``common_words``."""
    return (
        " ".join(
            f"{rng.choice(common_words)} {random_text(rng, 2)}"
            for _ in range(word_count // 3)
        )
        + "."
    )


def reference_counts(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "B",
        "é",
        "😡",
        "#",
        "<|",
        ",",
        "\xa0",
        "\x00",
        *" " * 6,
        *"\t\n\n\x0b\x0c\r",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    texts += [None, "", " \n \n", "a a a a", "a b c", random_text(rng, 150_000, "ab")]
    rows = [
        (doc_id, text, rng.choice(["en", None])) for doc_id, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, "x")]), "KEPT", "n_words"
    )
    verdicts_df = apply_quality_rules(docs, build_language_references(docs))
    actual = collect_and_check_passthrough(verdicts_df)
    assert len(actual) == len(rows) + 2 and "Python" not in get_executed_plan(
        verdicts_df
    )
    for row in actual:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            row.text or ""
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept is not None and not (row.kept and row.base_failed)


def test_distance_rules_reject_language_outliers_given_enough_text(spark):
    rng = random.Random(2)
    reference_rows = [
        (doc_id, random_sentences(rng, 300), "en") for doc_id in range(20)
    ]
    references = build_language_references(
        documents(spark, reference_rows), common_words=3
    )
    assert sorted(references.first().common_words) == ["and", "of", "the"]
    texts = [
        (random_sentences(rng, 60), "en"),
        (random_sentences(rng, 300).upper(), "en"),
        (" | ".join(words(rng, 100)), "en"),
        (random_sentences(rng, 300, ("le", "de")), "en"),
        (random_sentences(rng, 300, ("le", "de")), "fr"),
        ("TOO SHORT", "en"),
    ]
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(texts)])
    actual = apply_quality_rules(docs, references).orderBy("doc_id").collect()
    assert [row.kept for row in actual] == [True, False, False, False, True, False]
    assert actual[3].char_distance < 0.05 < 0.4 < actual[3].word_distance
    assert {(row.char_distance, row.word_distance) for row in actual[4:]} == {
        (None, None)
    }

    empty_df = documents(spark, [])
    assert apply_quality_rules(empty_df, build_language_references(empty_df)).isEmpty()


def test_common_words_are_exact_regardless_of_word_length(spark):
    rng = random.Random(4)
    texts = {
        "long": random_sentences(
            rng, 3000, ("nevertheless", "notwithstanding", "so", "so,")
        ),
        "few": "extraordinarily brief",
        None: "b a b a c d",
    }
    docs = documents(spark, [(0, text, lang) for lang, text in texts.items()])
    for row in build_language_references(docs, common_words=3).collect():
        counts = Counter(texts[row.lang].split())
        common_words = sorted(
            (word for word in counts if "," not in word), key=lambda w: (-counts[w], w)
        )[:3]
        common_counts = [counts[word] for word in common_words]
        assert row.common_words == common_words
        assert row.word_counts == [*common_counts, counts.total() - sum(common_counts)]


def test_jensen_shannon_distance_on_known_cases(spark):
    pairs = [([2, 2], [5, 5]), ([3, 0], [0, 1]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = [
        jensen_shannon_distance(lit(left), lit(right)) for left, right in pairs
    ]
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert tuple(spark.range(1).select(distances).first()) == (
        0,
        1,
        pytest.approx(partial_overlap_distance),
        None,
    )


def count_character_classes(text):
    def classify_character(character):
        category = unicodedata.category(character)
        matches = [
            character in " \n",
            category == "Ll",
            character in "#*$%&|<>",
            category == "Lu",
        ]
        return [*matches, category[0] == "N", character in ".,;:'()-", True].index(True)

    return np.bincount(
        [classify_character(character) for character in text], minlength=7
    )


def reference_js_distance(observed, baseline, max_distance):
    """Return the entropy-based Jensen-Shannon distance and whether it is within the sample-size-adjusted limit."""
    p = np.divide(observed, sum(observed))
    q = np.divide(baseline, sum(baseline))
    entropy_mix, entropy_p, entropy_q = (
        -sum(x * math.log2(x) for x in probs if x) for probs in ((p + q) / 2, p, q)
    )
    divergence = entropy_mix - (entropy_p + entropy_q) / 2
    return math.sqrt(divergence), divergence <= max_distance**2 + 0.54 * len(
        observed
    ) / sum(observed)


def test_distances_and_verdicts_match_reference(spark):
    rng = random.Random(5)
    texts = [random_sentences(rng, rng.randrange(36, 400)) for _ in range(40)]
    texts += [
        random_sentences(rng, 150, ("the", "of", noise))
        for noise in ("#$%", "É", "1234567", "😡")
    ]
    texts += [
        random_sentences(rng, 300, ("the",) * count + ("of", "and"))
        for count in range(2, 30, 3)
    ]
    texts += [
        random_sentences(rng, 120) + " BUY NOW" * count for count in range(1, 40, 4)
    ]
    class_counts = [count_character_classes(text) for text in texts]
    class_baseline = np.median(
        [np.floor(1000 * counts / counts.sum() + 0.5) for counts in class_counts],
        axis=0,
    )
    corpus_counts = Counter(" ".join(texts).split())
    common_words = sorted(corpus_counts, key=lambda word: (-corpus_counts[word], word))[
        :24
    ]

    def to_histogram(counts):
        common_counts = [counts[word] for word in common_words]
        return [*common_counts, counts.total() - sum(common_counts)]

    expected = []
    for doc_id, text in enumerate(texts):
        char_distance, chars_pass = reference_js_distance(
            class_counts[doc_id], class_baseline, 0.18
        )
        word_distance, words_pass = reference_js_distance(
            to_histogram(Counter(text.split())), to_histogram(corpus_counts), 0.22
        )
        n_words, *_, n_repeat_words = reference_counts(text)
        kept = (
            n_words >= 50
            and 2 * n_repeat_words <= n_words
            and chars_pass
            and words_pass
        )
        expected.append(
            (doc_id, pytest.approx(char_distance), pytest.approx(word_distance), kept)
        )
    docs = documents(spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)])
    verdicts_df = apply_quality_rules(docs, build_language_references(docs))
    assert (
        collect_sorted_rows(
            verdicts_df, "doc_id", "char_distance", "word_distance", "kept"
        )
        == expected
    )
    assert all(
        {row[3] for row in expected[start : start + 10]} == {True, False}
        for start in (44, 54)
    )


def test_distance_rules_separate_low_and_high_quality_texts(spark, medium_data):
    labels = read_corpus(spark, medium_data, "labels")
    verdicts_df = queries.quality_verdicts(spark, medium_data).filter("NOT base_failed")
    pass_rates_df = (
        verdicts_df.join(labels, "doc_id")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    (_, false_positive_rate), (_, true_positive_rate) = collect_sorted_rows(
        pass_rates_df
    )
    assert false_positive_rate <= 0.1 and true_positive_rate >= 0.98


def test_classifier_is_accurate_on_held_out_labels(spark, medium_data):
    scored_df = queries.quality_scores(spark, medium_data).filter("held_out")
    labelled_df = scored_df.join(read_corpus(spark, medium_data, "labels"), "doc_id")
    (_, false_positive_rate), (_, true_positive_rate) = collect_sorted_rows(
        labelled_df.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate <= 0.1 and true_positive_rate >= 0.97


def reference_ftrl_weight(learner, z, n):
    denominator = (learner.beta + math.sqrt(n)) / learner.alpha + learner.l2
    return 0 if abs(z) <= learner.l1 else (np.sign(z) * learner.l1 - z) / denominator


def reference_ftrl(learner, ngrams, shards):
    """Compute weights with the published FTRL update rule, averaging shard states after each epoch."""
    state = np.zeros((2, 2**ngrams.bits))
    for _ in range(learner.epochs):
        shard_states = [state.copy() for _ in shards]
        for (z, n), shard in zip(shard_states, shards):
            for text, label in shard:
                features = ngrams.features(pa.array([text]))
                active_features = [
                    (i, value, reference_ftrl_weight(learner, z[i], n[i]))
                    for i, value in zip(features.columns, features.values)
                ]
                probability = 1 / (
                    1
                    + math.exp(
                        -sum(weight * value for _, value, weight in active_features)
                    )
                )
                for i, value, weight in active_features:
                    gradient = (probability - label) * value
                    sigma = (
                        math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
                    ) / learner.alpha
                    z[i], n[i] = z[i] + gradient - sigma * weight, n[i] + gradient**2
        state = np.average(
            shard_states, axis=0, weights=[len(shard) for shard in shards]
        )
    return pytest.approx(
        [reference_ftrl_weight(learner, z, n) for z, n in state.T], abs=1e-6
    )


def test_single_shard_training_matches_reference_ftrl(spark):
    learner = Ftrl(epochs=3)
    ngrams = WordNGrams(bits=8)
    docs = documents(spark, [(1, "buy now !! buy now"), (2, "unlabelled")])
    labels = table(
        spark, TABLE_SCHEMAS["labels"], [(1, 0), (1, 0), (2, None), (None, 1), (3, 1)]
    )
    model = fit_quality_model(docs, labels, grams=ngrams, learner=learner)
    assert model.weights == reference_ftrl(
        learner, ngrams, [[("buy now !! buy now", 0)]]
    )


@pytest.mark.parametrize("max_examples", [17, 100])
def test_training_averages_sampled_shards_weighted_by_size(
    spark, monkeypatch, max_examples
):
    monkeypatch.setattr(quality_classifier, "_EXAMPLES_PER_SHARD", 6)
    rng = random.Random(4)
    learner = Ftrl(epochs=2)
    ngrams = WordNGrams(bits=8)
    docs = documents(
        spark, [(i, random_text(rng, 9, "ab" if i % 2 else "A!")) for i in range(25)]
    )
    labels = table(
        spark, TABLE_SCHEMAS["labels"], [(0, 1), *((i, i % 2) for i in range(25))]
    )
    sample_key = xxhash64("doc_id", "quality")
    shard_count = min(max_examples, 26) // 6 + 1
    examples = docs.join(labels, "doc_id").select(
        sample_key, pmod(F.hash(sample_key), shard_count), "text", "quality"
    )
    sampled_rows = collect_sorted_rows(examples)[:max_examples]
    shards = [
        [row[2:] for row in sampled_rows if row[1] == shard]
        for shard in range(shard_count)
    ]
    model = fit_quality_model(docs, labels, max_examples, ngrams, learner)
    assert model.weights == reference_ftrl(learner, ngrams, shards)


def test_scoring_handles_edge_case_texts_and_untrained_model(spark):
    rows = [
        (None, "x"),
        (1, None),
        (2, ""),
        (3, random_text(random.Random(3), 200_000)),
        (4, "x"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[-1]]), "Score", "quality"
    )
    learner = Ftrl(epochs=1)
    model = fit_quality_model(
        docs, table(spark, TABLE_SCHEMAS["labels"], [(1, 0), (3, 1)]), learner=learner
    )
    scores = [
        row.score for row in collect_and_check_passthrough(score_quality(docs, model))
    ]
    assert (
        scores[1] == scores[2] < 0.5 < scores[3] and scores[0] == scores[4] == scores[5]
    )

    untrained = fit_quality_model(
        docs, table(spark, TABLE_SCHEMAS["labels"], []), learner=learner
    )
    assert set(
        collect_sorted_rows(score_quality(docs, untrained), "score", "predicted")
    ) == {(0.5, 1)}
    assert score_quality(documents(spark, []), model).isEmpty()
