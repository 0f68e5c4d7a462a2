"""Test frequent phrases and collocations against brute-force counts on synthetic text."""

import random
import re
from collections import Counter

import pytest

from starsift.llm import bit_filter, collocations, frequent_phrases, queries
from starsift.llm.collocations import find_collocations
from starsift.llm.frequent_phrases import count_frequent_phrases
from starsift.llm.queries_sql import COLLOCATIONS
from tests.llm.support import (
    assert_matches_corpus_sql,
    documents,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def generate_corpus():
    rng = random.Random(1)
    vocabulary = [
        "the",
        "The",
        "É",
        "é",
        "a\xa0b",
        "no no no",
        "New\tYork",
        "as a matter of fact",
    ]
    vocabulary += ["a b c d e f g", "\x00", "😡 Ａ", *(f"w{i}" for i in range(25))]
    separators = [" "] * 30 + list(".,;:!?\n\v\f\r")

    def generate_text():
        sampled = rng.choices(
            vocabulary, [1 / (3 + i) for i in range(len(vocabulary))], k=40
        )
        return "".join(word + rng.choice(separators) for word in sampled)

    return [
        (doc_id, generate_text(), rng.choice(["en", "en", "fr", "und", None]))
        for doc_id in range(300)
    ]


def reference_phrase_counts(rows, min_count):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            tokens = re.findall("[^ \t]+", segment)
            for start in range(len(tokens)):
                for stop in range(start, min(start + 5, len(tokens)) + 1):
                    counts[lang or "und", " ".join(tokens[start:stop])] += 1
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_top_phrases(counts, limit, absorbed_percent):
    for lang in sorted({lang for lang, _ in counts}):
        lang_counts, scored = {
            phrase: n
            for (phrase_lang, phrase), n in counts.items()
            if phrase_lang == lang
        }, []
        for phrase, count in lang_counts.items():
            superphrase_counts = [
                n
                for other, n in lang_counts.items()
                if f" {phrase} " in f" {other} " != f" {phrase} "
            ]
            if " " not in phrase or any(
                100 * n >= absorbed_percent * count for n in superphrase_counts
            ):
                continue
            split_points = [i for i, char in enumerate(phrase) if char == " "]
            splits = [
                (i, lang_counts[phrase[:i]], lang_counts[phrase[i + 1 :]])
                for i in split_points
            ]
            score, _, *split_counts = min(
                (1000 * count * lang_counts[""] // (a * b), i, a, b)
                for i, a, b in splits
            )
            scored.append((phrase, count, *split_counts, lang_counts[""], score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, i + 1, *row) for i, row in enumerate(scored[:limit]))


def collect_phrase_counts(df):
    return {(lang, phrase): count for lang, phrase, count in df.collect()}


@pytest.mark.parametrize("shard_bytes", [2**24, 8000, 500])
def test_counts_are_exact_with_shard_count_below_or_above_min_support(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(frequent_phrases, "_SORTED_AT_ONCE", 700)
    monkeypatch.setattr(frequent_phrases, "_HELD_COUNTS", 100)
    result = count_frequent_phrases(
        documents(spark, generate_corpus()), 12, shard_bytes=shard_bytes
    )
    assert collect_phrase_counts(result) == reference_phrase_counts(
        generate_corpus(), 12
    )


def test_counts_are_exact_with_oversized_shard_or_saturated_filter(spark, monkeypatch):
    # The three identical rows go to the same shard, which is then mined in three chunks.
    rows = [(1, "x " * 600_000 + "just enough, " * 4, "en")] * 3
    result = count_frequent_phrases(documents(spark, rows), 12, shard_bytes=900_000)
    assert collect_phrase_counts(result)["en", "just enough"] == 12

    monkeypatch.setattr(bit_filter, "MAX_BITS", 64)
    result = count_frequent_phrases(
        documents(spark, generate_corpus()), 12, shard_bytes=8000
    )
    assert collect_phrase_counts(result) == reference_phrase_counts(
        generate_corpus(), 12
    )


def test_filter_false_positives_do_not_affect_other_phrase_counts(spark, monkeypatch):
    monkeypatch.setattr(bit_filter, "MAX_BITS", 256)
    rng = random.Random(2)
    texts = [
        [rng.choice(["a", "a", "b", "b", rare_word]) for rare_word in words(rng, 50)]
        for _ in range(99)
    ]
    rows = [(doc_id, " ".join(text), "en") for doc_id, text in enumerate(texts)]
    assert collect_phrase_counts(
        count_frequent_phrases(documents(spark, rows), 12)
    ) == reference_phrase_counts(rows, 12)


@pytest.mark.parametrize(("limit", "absorbed_percent"), [(2000, 100), (15, 60)])
def test_phrases_are_ranked_by_lowest_scoring_split(spark, limit, absorbed_percent):
    docs = documents(spark, generate_corpus())
    result = find_collocations(
        docs, limit, 6, absorbed_percent=absorbed_percent, shard_bytes=15_000
    )
    assert collect_sorted_rows(result) == list(
        reference_top_phrases(
            reference_phrase_counts(generate_corpus(), 6), limit, absorbed_percent
        )
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    counts = {"": 10**15 + 1, "a": 10**14 + 1, "b": 10**15 + 1, "a b": 10**14}
    rows = [("en", *entry) for entry in counts.items()]
    counts_df = table(spark, "lang string, phrase string, uses bigint", rows)
    monkeypatch.setattr(collocations, "count_frequent_phrases", lambda *_: counts_df)
    assert collect_sorted_rows(
        find_collocations(documents(spark, [])), "phrase", "score"
    ) == [("a b", 999)]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "b a. a b", None),
        *[(1, "A  B; b\ta", "und")] * 2,
        (2, None, "de"),
        (3, "", "de"),
    ]
    rows += [(4, "x. " * 400_000 + "the end, " * 3, "en"), (5, "...", "fr")]
    result = find_collocations(
        with_conflicting_columns(documents(spark, rows), "phrase", "shard"), min_count=3
    )
    assert collect_sorted_rows(result) == [
        ("en", 1, "the end", 3, 3, 3, 400_006, 133_335_333),
        ("und", 1, "a b", 3, 6, 6, 12, 1000),
        ("und", 2, "b a", 3, 6, 6, 12, 1000),
    ]
    assert find_collocations(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_corpus_sql(
        queries.collocations(spark, medium_data), COLLOCATIONS, medium_data
    )
