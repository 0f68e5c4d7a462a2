"""A bounded-size Bloom filter over any number of hashes, for pruning rows before a shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

MAX_BITS = 2**27


@dataclass(frozen=True)
class BitFilter:
    """A single-hash Bloom filter. Very large sets add false positives but never false negatives."""

    words: Broadcast

    @classmethod
    def of(cls, df: DataFrame, bits_per_row: int) -> "BitFilter":
        """Build a filter from a materialized table, indexed by the low bits of each ``digest``."""
        num_bits = min(2 ** (bits_per_row * df.count() + 64).bit_length(), MAX_BITS)
        word_index = (
            shiftright("digest", 6).bitwiseAND(num_bits // 64 - 1).alias("word")
        )
        bit_mask = expr("shiftleft(1L, CAST(digest & 63 AS INT))")
        nonzero_words = (
            df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(words))

    def may_hold(self, digests: np.ndarray) -> np.ndarray:
        words = self.words.value
        digests = digests.view(np.int64)
        return (words[(digests >> 6) & (len(words) - 1)] >> (digests & 63) & 1).astype(
            bool
        )
