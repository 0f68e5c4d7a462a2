"""Random-hyperplane locality-sensitive hashing (LSH) for vectors (Charikar, 2002).

A random hyperplane separates two vectors with probability equal to their angle divided by pi. A
vector's sketch has one sign bit for each of :data:`BITS` hyperplanes, and each hash table is keyed
on its own random subset of those bits.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, xxhash64

BITS = 256
SKETCH_COLUMNS = [f"signs_{word}" for word in range(BITS // 64)]

MIN_TABLE_BITS = 8

# Fraction of the false-negative budget spent on the Hamming distance filter. Tables get the rest.
_SKETCH_MISS_FRACTION = 0.01


def compute_sketches(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Return the sketch of each row of a matrix, packed into 64-bit words."""
    normals = np.random.default_rng(seed).standard_normal((vectors.shape[1], BITS))
    return np.packbits(vectors @ normals > 0, axis=1).view(np.int64)


@dataclass(frozen=True)
class SignTables:
    """LSH tables, as bit ``masks`` over the sketch, and the maximum Hamming distance of a match."""

    masks: np.ndarray
    max_differing_bits: int

    @classmethod
    def reaching(
        cls, recall: float, cosine: float, num_buckets: float, seed: int
    ) -> "SignTables":
        """Build enough tables of ``num_buckets`` to reach ``recall`` for pairs at ``cosine``."""
        bits = min(
            max(math.ceil(math.log2(max(num_buckets, 1))), MIN_TABLE_BITS), BITS // 4
        )
        flip_prob = math.acos(cosine) / math.pi
        distances = range(BITS + 1)
        distance_pmf = np.array(
            [
                math.comb(BITS, n) * flip_prob**n * (1 - flip_prob) ** (BITS - n)
                for n in distances
            ]
        )
        max_distance = int(
            np.searchsorted(
                np.cumsum(distance_pmf), 1 - (1 - recall) * _SKETCH_MISS_FRACTION
            )
        )
        miss_probs = np.array(
            [1 - math.comb(BITS - n, bits) / math.comb(BITS, bits) for n in distances]
        )
        miss_probs[max_distance + 1 :] = 1
        num_tables = next(
            n for n in count(1) if distance_pmf @ miss_probs**n <= 1 - recall
        )
        mask_bits = np.tile(np.arange(BITS) < bits, (num_tables, 1))
        mask_bits = np.random.default_rng(seed).permuted(mask_bits, axis=1)
        return cls(np.packbits(mask_bits, axis=1).view(np.int64), max_distance)

    def bucket(self, table: Column, group: Column) -> Column:
        """Return the bucket of a row's sketch in the given table. No two groups share a bucket."""
        masked = (
            col(name).bitwiseAND(get(lit(masks), table))
            for name, masks in zip(SKETCH_COLUMNS, self.masks.T)
        )
        return xxhash64(group, table, *masked)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking sketch pairs within the maximum Hamming distance."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for left_words, right_words in zip(
            left.T.view(np.uint64), right.T.view(np.uint64)
        ):
            distances += np.bitwise_count(left_words[:, None] ^ right_words)
        return distances <= self.max_differing_bits

    def first_meeting_in(self, table: int, sketch_xors: np.ndarray) -> np.ndarray:
        """Return the indices of pairs, given as XORed sketches, that collide in no earlier table."""
        indices = np.arange(len(sketch_xors))
        for mask in self.masks[:table]:
            if not len(indices := indices[(sketch_xors[indices] & mask).any(axis=1)]):
                break
        return indices
