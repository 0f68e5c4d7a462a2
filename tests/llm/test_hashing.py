"""Test the batch helpers against pure-Python equivalents. No Spark session is required."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.batches import chunk_slices, rebatch_by_key
from starsift.llm.hashing import SpanHasher, Words
from starsift.llm.shingles import OverlapIndex, shingle_sets

TEXTS = st.lists(
    st.text("aAé \t\n\x0b\x0c\r\x00\x1c\xa0😡", max_size=20), min_size=1, max_size=6
)


def split(text):
    return re.findall(r"[^ \t-\r]+", text)


@settings(max_examples=200)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["cut off", *texts])[1:])
    decoded = words.vocabulary.take(words.codes).to_pylist()
    assert decoded == [word for text in texts for word in split(text)]
    assert words.counts.tolist() == [len(split(text)) for text in texts]


@settings(max_examples=200)
@given(TEXTS)
def test_window_hashes_match_iff_windows_are_equal(texts):
    words = Words.of(pa.array(texts))
    starts = words.window_starts(2)
    hashes = SpanHasher(words.hashes(words.vocabulary))(starts, starts + 2).tolist()
    bigrams = [bigram for text in texts for bigram in zip(split(text), split(text)[1:])]
    assert (
        len(set(hashes))
        == len(set(bigrams))
        == len(set(zip(hashes, bigrams, strict=True)))
    )


def test_short_texts_yield_one_shingle_and_only_ascii_is_lowercased():
    texts = ["", "A b", "a\nB", "É", "é", "a b c a b c a"]
    sets = [set(shingles.tolist()) for shingles in shingle_sets(pa.array(texts), 3)]
    assert [len(shingles) for shingles in sets] == [0, 1, 1, 1, 1, 3]
    assert sets[1] == sets[2] and sets[3] != sets[4]


@settings(max_examples=200)
@given(st.lists(st.sets(st.integers(-5, 5), min_size=1), min_size=1, max_size=7))
def test_indexed_overlaps_are_exact(sets):
    index = OverlapIndex([np.array(sorted(shingles)) for shingles in sets])
    for i, shingles in enumerate(sets):
        assert list(index.overlaps(i)) == [len(shingles & other) for other in sets]


def test_chunks_cover_every_text_exactly_once():
    texts = pa.array(["x" * size for size in (0, 900, 0, 5000, 10, 10, 2000)])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in chunk_slices(texts, 1000)
    ]
    assert sum(chunks, []) == texts.to_pylist() and len(chunks) == 3


@settings(max_examples=100)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_no_group_spans_two_batches(keys, batch_size):
    keys = np.sort(np.array(keys, np.int64))
    batches = [
        pa.record_batch({"key": keys[i : i + batch_size]})
        for i in range(0, len(keys), batch_size)
    ]
    result = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(result, []) == keys.tolist()
    assert sum(len(set(batch)) for batch in result) == len(set(keys))
