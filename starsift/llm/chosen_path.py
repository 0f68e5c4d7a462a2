"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

All documents start at the root of a tree. Each node uses its hash to sample ``1 / threshold``
MinHash coordinates on average, and routes documents to children by their tokens at those
coordinates. A pair at the threshold shares one child on average, while dissimilar pairs quickly
separate. Small nodes compare their documents pairwise; oversized nodes are split again.

Splitting never separates near duplicates. So when most of an oversized node is close to one center,
that dense core is removed from the tree, and every document that could be similar to a core member
immediately becomes a candidate. Nodes are never collected, so one may hold any share of the corpus.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    collect_list,
    explode,
    explode_outer,
    floor,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    transform,
    xxhash64,
)

from starsift.functions.arrays import let
from starsift.llm.batches import Batches, rebatch_by_key
from starsift.llm.components import EDGE_SCHEMA, spanning_edges, union_components
from starsift.llm.documents import materialize_and_clean_shuffle
from starsift.llm.shingles import SKETCH_BITS, MINHASH_SIZE
from starsift.operators.joins import join_table
from starsift.operators.ordering import top_per_group
from starsift.sources.tables import union_all

# Fraction of the false-negative budget allocated to the sketches. The trees get the rest.
_SKETCH_MISS_FRACTION = 0.01

# Documents sampled to estimate an oversized node's center. Any center gives the same recall.
_CENTER_SAMPLE_SIZE = 15

# Documents that still share a node after a split separate slowly, and every level costs two
# shuffles, so deeper leaves may be larger by up to this factor.
_MAX_LEAF_GROWTH = 8

_SUMMARY_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class ChosenPath:
    """A search that finds each pair with similarity >= ``threshold`` with probability ``recall``.

    This bound covers the worst case: a pair exactly at the threshold whose nodes stay oversized
    down to ``max_depth``. Typical pairs reach a node of ``leaf_size`` immediately and have much
    higher recall.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 512
    max_depth: int = 6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.max_depth > 0):
            raise ValueError(
                "The threshold and recall are shares, and the depth is at least 1."
            )

    @property
    def trees(self) -> int:
        """The number of independent trees needed to reach the target recall."""
        match_rates = np.arange(MINHASH_SIZE + 1) / MINHASH_SIZE
        pmf = _binomial_pmf(MINHASH_SIZE, self.threshold)
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        survival_prob = np.ones(MINHASH_SIZE + 1)
        for _ in range(self.max_depth):
            miss_prob = 1 - match_rates * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        miss_budget = (1 - self.recall) * (1 - _SKETCH_MISS_FRACTION)
        if pmf[0] >= miss_budget:
            raise ValueError(
                f"{MINHASH_SIZE} tokens cannot reach this recall at so low a threshold."
            )
        return next(
            num_trees
            for num_trees in count(1)
            if pmf @ (1 - survival_prob) ** num_trees <= miss_budget
        )

    @property
    def max_differing_bits(self) -> int:
        """The largest plausible Hamming distance between sketches of a pair at the threshold."""
        cdf = np.cumsum(_binomial_pmf(SKETCH_BITS, (1 - self.threshold) / 2))
        return int(np.searchsorted(cdf, 1 - (1 - self.recall) * _SKETCH_MISS_FRACTION))

    def candidate_links(self, summaries: DataFrame) -> DataFrame:
        """Return edges that connect potentially similar documents, a few per document.

        ``summaries`` has ``doc_id``, ``tokens`` and ``sketch`` columns. Documents in a node that is
        still oversized at ``max_depth`` are highly similar, so all are linked to its smallest id.
        """
        max_distance = self.max_differing_bits
        radius = max_distance // 2
        distance = col("distance")
        roots = transform(
            sequence(lit(1), lit(self.trees)), lambda tree: xxhash64(tree)
        )
        members = self._children(summaries.withColumn("node", explode(roots)))
        leaves, edges = [], []
        for depth in range(1, self.max_depth + 1):
            oversized_nodes = materialize_and_clean_shuffle(
                members.groupBy("node")
                .agg(F.min("doc_id").alias("parent"), F.count("*").alias("size"))
                .filter(col("size") > self.leaf_size * min(depth**2, _MAX_LEAF_GROWTH))
            )
            leaves.append(join_table(members, oversized_nodes, "node", "left_anti"))
            if oversized_nodes.isEmpty():
                break
            non_leaf_members = join_table(members, oversized_nodes, "node")
            if depth == self.max_depth:
                edges.append(non_leaf_members.select("doc_id", "parent"))
                break
            non_leaf_members = materialize_and_clean_shuffle(
                _with_center_distance(
                    materialize_and_clean_shuffle(non_leaf_members), radius
                )
            )
            edges.append(
                non_leaf_members.filter(distance <= radius + max_distance).select(
                    "doc_id", "parent"
                )
            )
            non_core_members = non_leaf_members.filter(
                distance.isNull() | (distance > radius)
            )
            non_core_summaries = join_table(
                summaries.withColumn("version", _text_version()),
                non_core_members,
                _SUMMARY_KEY,
            )
            members = materialize_and_clean_shuffle(self._children(non_core_summaries))

        by_leaf = union_all(leaves).repartition("node").sortWithinPartitions("node")
        return union_all(
            [
                by_leaf.mapInArrow(
                    lambda batches: _compare_leaf_sketches(batches, max_distance),
                    EDGE_SCHEMA,
                ),
                *edges,
            ]
        )

    def _children(self, members: DataFrame) -> DataFrame:
        node, branch = col("node"), col("pick")
        num_branches = floor(1 / self.threshold + pmod(xxhash64(node), 2**20) / 2**20)
        token = get("tokens", pmod(xxhash64(node, branch), MINHASH_SIZE).cast("int"))
        exploded = members.withColumn(
            "pick", explode_outer(sequence(lit(1), num_branches))
        )
        return exploded.select(
            xxhash64(node, branch, token).alias("node"), "doc_id", "sketch"
        )


def _with_center_distance(members: DataFrame, radius: int) -> DataFrame:
    """Replace ``sketch`` with its ``distance`` to the node center; null without a dense core."""
    sampled_sketches = col("voters")

    def majority_satisfies(predicate: Callable[[Column], Column]) -> Column:
        return 2 * size(F.filter(sampled_sketches, predicate)) > size(sampled_sketches)

    def compute_center_word(word_index: int) -> Column:
        def append_majority_bit(acc: Column, bit_index: Column) -> Column:
            is_set = majority_satisfies(
                lambda sketch: getbit(sketch[word_index], bit_index) == 1
            )
            return shiftleft(acc, 1).bitwiseOR(is_set.cast("bigint"))

        return aggregate(
            sequence(lit(63), lit(0)), lit(0).cast("bigint"), append_majority_bit
        )

    def is_dense(center: Column) -> Column:
        return majority_satisfies(
            lambda sketch: _hamming_distance(sketch, center) <= radius
        )

    centers = materialize_and_clean_shuffle(
        top_per_group(
            members, ["node"], [xxhash64("node", "doc_id")], _CENTER_SAMPLE_SIZE, "rank"
        )
        .groupBy("node")
        .agg(collect_list("sketch").alias("voters"))
        .withColumn(
            "centre", array(*map(compute_center_word, range(SKETCH_BITS // 64)))
        )
        .filter(let(col("centre"), is_dense))
        .drop("voters")
    )
    distance = _hamming_distance(col("sketch"), col("centre")).alias("distance")
    with_centers = join_table(members, centers, "node", "left").withColumn(
        "version", _text_version()
    )
    return with_centers.select("node", *_SUMMARY_KEY, "parent", distance)


def _text_version() -> Column:
    """Return a hash that distinguishes texts sharing an id, so each is routed independently."""
    return F.hash("sketch")


def _hamming_distance(left: Column, right: Column) -> Column:
    return sum(
        bit_count(left[i].bitwiseXOR(right[i])) for i in range(SKETCH_BITS // 64)
    )


def _binomial_pmf(trials: int, prob: float) -> np.ndarray:
    coefficients = np.array(
        [float(math.comb(trials, successes)) for successes in range(trials + 1)]
    )
    successes = np.arange(trials + 1)
    return coefficients * prob**successes * (1 - prob) ** (trials - successes)


def _compare_leaf_sketches(batches: Batches, max_differing_bits: int) -> Batches:
    """Compare sketches pairwise within each leaf, vectorized across leaves.

    Matches are merged incrementally with union-find, so memory scales with leaf size, not pairs.
    """
    for batch in rebatch_by_key(batches, "node"):
        nodes = batch["node"].to_numpy()
        ids = batch["doc_id"].to_numpy()
        packed = batch["sketch"].flatten().to_numpy().view(np.uint64)
        sketches = packed.reshape(len(ids), -1).T.copy()
        leaf_ends = np.searchsorted(nodes, nodes, side="right")
        rows = np.arange(len(ids))
        roots = np.arange(len(ids))
        for offset in count(1):
            rows = rows[rows + offset < leaf_ends[rows]]
            distances = np.zeros(len(rows), np.uint16)
            for word in sketches:
                distances += np.bitwise_count(word[rows] ^ word[rows + offset])
            matches = rows[distances <= max_differing_bits]
            union_components(roots, matches, matches + offset)
            if not len(rows):
                break
        yield pa.record_batch(spanning_edges(ids, ids[roots]))
