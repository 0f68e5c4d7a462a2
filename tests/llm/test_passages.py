"""Test repeated passage removal against a brute-force line and window search on synthetic text."""

import random
import re
from itertools import groupby

import pytest

from starsift.llm import queries
from starsift.llm.passages import remove_repeated_passages
from starsift.llm.tables import read_corpus
from starsift.session import temporary_conf_defaults
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_retained_words(texts, min_words, window):
    seen_lines, seen_windows = set(), set()
    for text in texts:
        repeated, words = [], text.split()
        for line in (tuple(line.lower().split()) for line in text.split("\n")):
            repeated += [line in seen_lines] * len(line)
            seen_lines.add(line)
        runs = [list(run) for _, run in groupby(repeated)]
        removed_by_line = [
            is_repeated and len(run) >= min_words for run in runs for is_repeated in run
        ]
        removed = list(removed_by_line)
        for start in range(len(words) - window + 1 if window else 0):
            if not all(removed_by_line[start : start + window]):
                key = " ".join(words[start : start + window]).lower()
                if key in seen_windows:
                    removed[start : start + window] = [True] * window
                seen_windows.add(key)
        yield [word for word, is_removed in zip(words, removed) if not is_removed]


@pytest.mark.parametrize(("min_words", "window"), [(50, 50), (5, 7), (1, None)])
def test_removal_matches_reference_with_consistent_span_offsets(
    spark, min_words, window
):
    rng = random.Random(1)
    shared_passages = [
        random_text(rng, size, "aé😡") for size in (1, 3, 6, 7, 20, 30, 49, 50, 51, 120)
    ]
    shared_passages += [shared_passages[-1].upper().replace(" ", " \t"), "again " * 70]

    def random_segment():
        text = (
            rng.choice(shared_passages)
            if rng.random() < 0.5
            else random_text(rng, rng.randrange(20))
        )
        return text + rng.choice([" ", "\n", "\r\n\n"])

    texts = [
        "".join(random_segment() for _ in range(rng.randrange(9))) for _ in range(150)
    ]
    docs = documents(spark, enumerate(texts))
    actual = (
        remove_repeated_passages(docs, "line", min_words, window)
        .orderBy("doc_id")
        .collect()
    )
    expected = list(reference_retained_words(texts, min_words, window))
    assert [row.clean_text.split() for row in actual] == expected
    for row in actual:
        remaining_text = row.text
        for start, end in reversed(row.removed_spans):
            remaining_text = remaining_text[:start] + remaining_text[end:]
        assert remaining_text == row.clean_text
        assert row.n_removed_words == len(row.text.split()) - len(
            remaining_text.split()
        )
        span_word_counts = [
            len(row.text[start:end].split()) for start, end in row.removed_spans
        ]
        assert row.longest_cut_words == max(span_word_counts, default=0)


def test_query_removes_duplicate_lines_after_first_occurrence(spark, medium_data):
    result_df = queries.without_repeated_passages(spark, medium_data)
    seen_lines, duplicate_count = set(), 0
    for row in sorted(
        result_df.join(read_corpus(spark, medium_data, "documents"), "doc_id").collect()
    ):
        for line in re.finditer(r"\S.*", row.text):
            if line[0] in seen_lines:
                duplicate_count += 1
                assert any(
                    start <= line.start() and line.end() <= end
                    for start, end in row.removed_spans
                )
            seen_lines.add(line[0])
    assert duplicate_count > 100


def test_removes_passages_and_boilerplate_with_auto_broadcast_disabled(spark):
    rng = random.Random(4)
    passage = random_text(rng, 60)
    unique_texts = [random_text(rng, 70) for _ in range(40)]
    texts = [f"{text}\nAll rights reserved" for text in unique_texts]
    texts += [f"first {passage} ends", f"second {passage} stops"]
    with temporary_conf_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = remove_repeated_passages(
            documents(spark, enumerate(texts))
        ).orderBy("doc_id")
        clean_texts = [row.clean_text for row in result_df.collect()]
    assert clean_texts == [
        texts[0],
        *(f"{text}\n" for text in unique_texts[1:]),
        texts[-2],
        "second stops",
    ]


def test_normalised_paragraphs_match_regardless_of_line_wrapping(spark):
    texts = [
        "First\n\nthe ﬁne print\nof it",
        "Second\n\nTHE fine\nprint of it\n \nthe ﬁne print",
    ]
    result_df = remove_repeated_passages(
        documents(spark, enumerate(texts)), "paragraph", 1, None
    )
    assert collect_sorted_rows(result_df, "clean_text", "removed_spans") == [
        (texts[0], []),
        ("Second\n\nthe ﬁne print", [(8, 31)]),
    ]


def test_handles_null_empty_long_and_duplicate_documents(spark):
    long_text = random_text(random.Random(2), 150_000)
    excerpt = re.search(r" ((?:\w+ ){60})", long_text[500_000:])[1]
    rows = [(None, long_text), (1, None), (2, ""), *[(3, f"before {excerpt}after")] * 2]
    rows += [(4, "new " + random_text(random.Random(3), 60))] * 2
    docs = with_conflicting_columns(documents(spark, rows), "Clean_Text", "units")
    actual = collect_and_check_passthrough(remove_repeated_passages(docs))
    assert [row.clean_text for row in actual] == [
        long_text,
        None,
        "",
        "before after",
        "before after",
        rows[-1][1],
        rows[-1][1],
    ]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
