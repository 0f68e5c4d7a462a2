"""Vectorized 64-bit hashing of words and word spans over a batch of texts."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.batches import counts_to_offsets, concat_ranges, run_bounds

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Bijectively mix unsigned 64-bit integers so every output bit depends on all input bits."""
    values = (values ^ (values >> 31)) * np.uint64(GOLDEN_RATIO_64)
    return values ^ (values >> 32)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a hash of each string that is stable across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


@dataclass(frozen=True)
class Words:
    """The flattened words of several texts, dictionary-encoded as ``codes`` into ``vocabulary``.

    Values that depend only on the word are computed once on the vocabulary and looked up by code.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace: space and control characters from tab to carriage return."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = counts_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def split_further(self, rewritten_vocabulary: pa.Array) -> "Words":
        """Replace each word with the words, if any, of its entry in ``rewritten_vocabulary``."""
        subwords = Words.of(rewritten_vocabulary)
        counts = subwords.counts[self.codes]
        codes = subwords.codes[concat_ranges(subwords.offsets[self.codes], counts)]
        return Words(
            subwords.vocabulary, codes, counts_to_offsets(counts)[self.offsets]
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, normalized_vocabulary: pa.Array) -> np.ndarray:
        """Hash each word's entry in ``normalized_vocabulary``, such as its lower-case form."""
        return hash_strings(normalized_vocabulary)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every sliding window of ``width`` words within a text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


class SpanHasher:
    """Hashes any span of a sequence in constant time, using polynomial prefix sums."""

    def __init__(self, hashes: np.ndarray):
        self._unshift = self._powers(pow(GOLDEN_RATIO_64, -1, 2**64), len(hashes) + 1)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * self._powers(GOLDEN_RATIO_64, len(hashes)), out=self._sums[1:]
        )

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the hash of each span, signed to match Spark's integer types."""
        sums = (self._sums[stops] - self._sums[starts]) * self._unshift[starts]
        return mix64(sums).view(np.int64)

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix with one row per text and one column per hash bucket."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls,
        coordinates: Iterable[tuple[np.ndarray, np.ndarray]],
        row_count: int,
        bits: int,
    ) -> "SparseRows":
        """Build a count matrix with ``2**bits`` columns from arrays of row and column indices."""
        dtype = np.promote_types(np.min_scalar_type(row_count << bits), np.uint32)
        cells = np.concatenate(
            [
                rows.astype(dtype) << bits | cols.astype(dtype)
                for rows, cols in coordinates
            ]
        )
        cells.sort()
        bounds = run_bounds(cells)
        cells = cells[bounds[:-1]]
        offsets = np.searchsorted(cells, np.arange(row_count + 1, dtype=dtype) << bits)
        return cls(offsets, (cells & (2**bits - 1)).astype(np.intp), np.diff(bounds))

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries`` (one per stored cell) by row. Each sum is independent of other rows."""
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums = np.zeros(len(self.offsets) - 1)
        sums[nonempty_rows] = np.add.reduceat(entries, self.offsets[nonempty_rows])
        return sums

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector."""
        return self.row_sums(weights[self.columns] * self.values)
