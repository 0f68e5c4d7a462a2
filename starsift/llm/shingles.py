"""Word shingle sets and MinHash signatures for documents."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.batches import (
    Batches,
    split_batches,
    counts_to_offsets,
    chunk_slices,
    concat_ranges,
    run_bounds,
)
from starsift.llm.hashing import GOLDEN_RATIO_64, SpanHasher, Words, mix64

MINHASH_SIZE = 128
SKETCH_BITS = 256
SUMMARY_SCHEMA = (
    "n_shingles bigint, digest binary, tokens array<int>, sketch array<bigint>"
)

_SHINGLES_PER_BATCH = 1024


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_words`` words.

    Only ASCII letters are lowercased. A text with fewer words yields a single shingle, and a text
    with no words yields an empty set.
    """
    for chunk in chunk_slices(texts):
        words = Words.of(pc.ascii_lower(texts[chunk]))
        widths = np.minimum(words.counts, shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hasher = SpanHasher(words.hashes(words.vocabulary))
        hashes = hasher(starts, starts + np.repeat(widths, counts))
        for shingles in np.split(hashes, counts_to_offsets(counts)[1:-1]):
            shingles.sort()
            yield shingles[run_bounds(shingles)[:-1]]


class OverlapIndex:
    """An inverted index for exact intersection sizes among a bounded number of sets.

    Each set is stored as its symmetric difference from the shingles found in a majority of sets.
    Near-duplicates have small differences, so posting lists stay short exactly where those of a
    plain inverted index would be longest.
    """

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in sets])
        set_ids = np.repeat(np.arange(len(sets)), self._sizes)
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        majority = np.flatnonzero(2 * counts > len(sets))
        in_majority = 2 * counts[codes] > len(sets)
        is_missing = np.ones((len(sets), len(majority)), bool)
        is_missing[
            set_ids[in_majority], np.searchsorted(majority, codes[in_majority])
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[~in_majority], missing_rows])
        codes = np.concatenate([codes[~in_majority], majority[missing_cols]])

        self._lengths = np.bincount(set_ids, minlength=len(sets))
        self._differences = np.split(
            codes[np.argsort(set_ids)], np.cumsum(self._lengths)
        )
        self._posting_sizes = np.bincount(codes)
        self._posting_starts = counts_to_offsets(self._posting_sizes)
        self._postings = set_ids[np.argsort(codes)]

    def overlaps(self, set_id: int) -> np.ndarray:
        """Return the size of the given set's intersection with every indexed set."""
        diff = self._differences[set_id]
        postings = self._postings[
            concat_ranges(self._posting_starts[diff], self._posting_sizes[diff])
        ]
        distances = (
            self._lengths
            + len(diff)
            - 2 * np.bincount(postings, minlength=len(self._sizes))
        )
        return (self._sizes + self._sizes[set_id] - distances) >> 1


def merge_labels(
    sets: list[np.ndarray],
    labels: np.ndarray,
    is_probe: np.ndarray,
    thresholds: np.ndarray,
    weight: int,
) -> None:
    """Compare each probe with all sets and merge linked components in place under their minimum label.

    Two sets are linked if their intersection size times ``weight`` is at least the sum of their
    ``thresholds``.
    """
    index = OverlapIndex(sets)
    for probe in np.flatnonzero(is_probe):
        label_differs = labels != labels[probe]
        if not label_differs.any():
            return
        if len(
            linked := labels[
                label_differs
                & (weight * index.overlaps(probe) >= thresholds + thresholds[probe])
            ]
        ):
            labels_to_merge = np.append(linked, labels[probe])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()


def summarize(batches: Batches, shingle_words: int) -> Batches:
    """Replace each row's ``text`` with the columns of :data:`SUMMARY_SCHEMA`.

    Identical shingle sets have the same ``digest``. ``tokens`` is the MinHash signature: two sets
    match at each position with probability equal to their Jaccard similarity. ``sketch`` is a
    1-bit MinHash over a larger number of permutations.
    """
    seeds = np.arange(1, SKETCH_BITS + 1, dtype=np.uint64)
    multipliers = mix64(mix64(seeds)).astype(np.uint32) | 1
    for batch in split_batches(batches):
        sets = list(shingle_sets(batch["text"], shingle_words))
        signatures = np.stack(
            [_minhash_signature(shingles, multipliers) for shingles in sets]
        )
        sketches = np.packbits(
            (signatures * np.uint32(GOLDEN_RATIO_64 >> 32)) >> 31, axis=1
        )
        summary = {
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "tokens": list(signatures[:, :MINHASH_SIZE].astype(np.int32)),
            "sketch": list(sketches.view(np.int64)),
        }
        keys = batch.drop_columns("text")
        yield pa.record_batch(dict(zip(keys.schema.names, keys.columns)) | summary)


def _minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the set's minimum hash under the 32-bit permutation given by each odd multiplier."""
    values = shingles.astype(np.uint32)
    signature = np.full_like(multipliers, 2**32 - 1)
    for start in range(0, len(values), _SHINGLES_PER_BATCH):
        permuted = values[start : start + _SHINGLES_PER_BATCH, None] * multipliers
        np.minimum(signature, permuted.min(axis=0), out=signature)
    return signature
