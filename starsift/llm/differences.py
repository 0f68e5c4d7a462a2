"""Exact similarity search within large clusters of similar documents, such as templated pages.

MinHash tokens cannot separate these documents, because nearly all come from the template. Instead,
each document is reduced to its symmetric difference from the cluster centre (the majority
shingles), and the search recursively partitions on those differences.

A document's ``excess`` measures how far its difference exceeds what the threshold allows. Two
documents match if and only if the tokens shared by their differences offset their combined excess.
If no overlap is required, both match the document with the minimum excess. Otherwise, their rarest
shared token lies in a short prefix of each (the prefix filter of Bayardo et al., 2007), and both
are assigned to that token's child node. A node is split only when that is cheaper than comparing
its members, and no match is lost.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    bit_xor,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.llm.batches import Batches, split_batches
from starsift.llm.blocks import assign_block_pairs, map_units
from starsift.llm.components import EDGE_SCHEMA
from starsift.llm.documents import materialize_and_clean_shuffle
from starsift.llm.shingles import shingle_sets, merge_labels
from starsift.operators.joins import join_table
from starsift.operators.ordering import most_frequent, top_per_group
from starsift.sources.tables import union_all

# Documents sampled per cluster to find its majority shingles. The sample doesn't affect results.
_CENTER_SAMPLE_SIZE = 15

# Estimated cost, in comparisons, of replicating a member to one more child node.
_COPY_COST = 32

_BLOCK_TOKENS = 2**19
_MEMBER_COLUMNS = ["node", "member", "label", "excess"]


@dataclass(frozen=True)
class DifferenceSearch:
    """Recursive similarity search over documents' differences from their cluster centre.

    A node is oversized if the members outside its largest component exceed a quarter of a block.
    """

    shingle_words: int
    threshold: Fraction
    block_documents: int

    def links(self, documents: DataFrame) -> DataFrame | None:
        """Return edges between ``label`` values per ``cluster``; ``None`` if each has only one."""
        documents = documents.withColumnRenamed("cluster", "node")
        nodes = materialize_and_clean_shuffle(_find_unresolved_nodes(documents))
        if nodes.isEmpty():
            return None
        similarity = _DifferenceSimilarity(
            self.shingle_words, *self.threshold.as_integer_ratio()
        )
        members = materialize_and_clean_shuffle(
            _differences(join_table(documents, nodes, "node", "left_semi"), similarity)
        )
        size = col("size")
        non_core_count = col("strays")
        edges = []
        leaves = []
        while not (
            oversized_nodes := nodes.filter(4 * non_core_count > self.block_documents)
        ).isEmpty():
            ranked = materialize_and_clean_shuffle(
                _rank_shared_tokens(
                    join_table(members, oversized_nodes, "node"), similarity.token_worth
                )
            )
            edges.append(ranked.select("label", "united").toDF("doc_id", "parent"))
            child_members = _children(ranked)
            child_nodes = materialize_and_clean_shuffle(
                _find_unresolved_nodes(child_members, "above")
            )
            costs = child_nodes.groupBy("above").agg(
                F.sum(size * (non_core_count + float(_COPY_COST)))
            )
            costs = oversized_nodes.join(
                costs.toDF("node", "cost"), "node", "left"
            ).fillna(0, "cost")
            nodes_to_split = materialize_and_clean_shuffle(
                costs.filter(col("cost") / size < non_core_count).select("node")
            )
            leaves.append(
                join_table(
                    members,
                    materialize_and_clean_shuffle(
                        nodes.join(nodes_to_split, "node", "anti")
                    ),
                    "node",
                )
            )
            nodes = materialize_and_clean_shuffle(
                join_table(child_nodes, nodes_to_split.toDF("above"), "above").drop(
                    "above"
                )
            )
            members = materialize_and_clean_shuffle(
                join_table(child_members.drop("above"), nodes, "node", "left_semi")
            )

        units = assign_block_pairs(
            union_all([join_table(members, nodes, "node"), *leaves]),
            "node",
            identity=col("member"),
            load=greatest(
                F.size("tokens") / _BLOCK_TOKENS, lit(1 / self.block_documents)
            ),
            is_core=(col("label") == col("core"))
            & (4 * (size - non_core_count) > self.block_documents),
        )
        candidates = units.select(
            "unit", "is_left", "is_right", "label", "excess", "tokens"
        )
        return union_all(
            [map_units(candidates, similarity.link_units, EDGE_SCHEMA), *edges]
        )


@dataclass(frozen=True)
class _DifferenceSimilarity:
    """Executor-side similarity checks on set differences, at a threshold of ``part / whole``."""

    shingle_words: int
    part: int
    whole: int

    @property
    def token_worth(self) -> int:
        """The amount of a pair's combined excess that one shared token offsets."""
        return 2 * (self.part + self.whole)

    def usual(self, samples: pa.Array) -> pa.Array:
        """Return, for each list of texts, the shingles that occur in a majority of them."""
        centres = []
        for texts in samples:
            doc_shingles = list(shingle_sets(texts.values, self.shingle_words))
            shingles, counts = np.unique(
                np.concatenate(doc_shingles), return_counts=True
            )
            centres.append(shingles[2 * counts > len(doc_shingles)])
        return pa.array(centres, pa.list_(pa.int64()))

    def differences(self, batches: Batches) -> Batches:
        """Replace the ``text`` and ``usual`` columns with ``excess`` and difference ``tokens``."""
        for batch in split_batches(batches):
            tokens, excess = [], []
            for shingles, centre in zip(
                shingle_sets(batch["text"], self.shingle_words), batch["usual"]
            ):
                tokens.append(
                    np.setxor1d(shingles, centre.values.to_numpy(), assume_unique=True)
                )
                allowed = (self.whole - self.part) * len(shingles)
                excess.append((self.whole + self.part) * len(tokens[-1]) - allowed)
            result = batch.drop_columns(["text", "usual"]).append_column(
                "excess", pa.array(excess)
            )
            yield result.append_column("tokens", pa.array(tokens, pa.list_(pa.int64())))

    def link_units(self, batch: pa.RecordBatch, units: list[slice]) -> Batches:
        old_labels = batch["label"].to_numpy()
        excess = batch["excess"].to_numpy()
        tokens = batch["tokens"]
        token_sets = np.split(
            tokens.flatten().to_numpy(), np.cumsum(tokens.value_lengths().to_numpy())
        )
        is_left, is_right = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("is_left", "is_right")
        )
        new_labels = old_labels.copy()
        for unit in units:
            # Within a single block, members of the largest component can be skipped as probes.
            labels, counts = np.unique(old_labels[unit], return_counts=True)
            is_probe = is_left[unit] & ~(
                is_right[unit] & (old_labels[unit] == labels[counts.argmax()])
            )
            merge_labels(
                token_sets[unit],
                new_labels[unit],
                is_probe,
                excess[unit],
                self.token_worth,
            )
        is_relabelled = old_labels != new_labels
        yield pa.record_batch(
            {"doc_id": old_labels[is_relabelled], "parent": new_labels[is_relabelled]}
        )


def _find_unresolved_nodes(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Return multi-label nodes with their ``size``, ``core`` label and non-core count ``strays``."""
    count = col("count")
    return (
        members.groupBy("node", *extra_keys, "label")
        .count()
        .groupBy("node", *extra_keys)
        .agg(
            F.sum(count).alias("size"),
            most_frequent(col("label"), count).alias("core"),
            (F.sum(count) - F.max(count)).alias("strays"),
        )
        .filter(col("strays") > 0)
    )


def _differences(documents: DataFrame, similarity: _DifferenceSimilarity) -> DataFrame:
    documents = documents.select(
        "node", xxhash64("doc_id", "text").alias("member"), "label", "text"
    )
    sampled_docs = top_per_group(
        documents, ["node"], ["member"], _CENTER_SAMPLE_SIZE, "rank"
    )
    samples = sampled_docs.groupBy("node").agg(collect_list("text").alias("texts"))
    centre_udf = arrow_udf(lambda texts: similarity.usual(texts), "array<bigint>")
    centres = materialize_and_clean_shuffle(
        samples.select("node", centre_udf("texts").alias("usual"))
    )
    schema = (
        ", ".join(f"{name} bigint" for name in _MEMBER_COLUMNS)
        + ", tokens array<bigint>"
    )
    return join_table(documents, centres, "node").mapInArrow(
        similarity.differences, schema
    )


def _rank_shared_tokens(members: DataFrame, token_weight: int) -> DataFrame:
    """Return each member's ``shared`` tokens, rarest first, and its required overlap (``needs``).

    Tokens unique to one member cannot contribute to a match, and tokens common to all members are
    deducted from their excess. For a member that requires no overlap, ``united`` is the label of
    the member with the minimum excess.
    """
    excess = col("excess")
    doc_frequency = col("holders")
    size = col("size")
    member_tokens = members.select(
        *_MEMBER_COLUMNS, size, explode_outer("tokens").alias("token")
    )
    token_stats = member_tokens.groupBy("node", "token").agg(
        F.count("*").alias("holders"), bit_xor("member").alias("company")
    )
    entry = when(doc_frequency < size, struct(doc_frequency, "company", "token"))
    shared_tokens = sort_array(collect_list(entry))
    ranked = materialize_and_clean_shuffle(
        join_table(
            member_tokens,
            materialize_and_clean_shuffle(token_stats.filter(doc_frequency > 1)),
            ["node", "token"],
            "left",
        )
        .groupBy(_MEMBER_COLUMNS)
        .agg(
            shared_tokens.alias("shared"), count_if(doc_frequency == size).alias("all")
        )
        .withColumn("excess", excess - col("all") * (token_weight // 2))
    )
    hubs = materialize_and_clean_shuffle(
        ranked.groupBy("node").agg(F.min(struct(excess, "label")).alias("hub"))
    )
    min_overlap = ceil((excess + col("hub.excess")) / token_weight)
    merged_label = when(min_overlap <= 0, col("hub.label")).otherwise(col("label"))
    new_columns = {"united": merged_label, "needs": greatest(min_overlap, lit(1))}
    return join_table(ranked, hubs, "node").withColumns(new_columns)


def _children(ranked: DataFrame) -> DataFrame:
    """Assign each member to a child node per prefix token, keeping the tokens from that one on.

    Shingles covering one changed word occur in the same documents, so only the first gets a child.
    """
    num_shared = F.size("shared")

    def get_suffix_start(entry: Column, index: Column) -> Column:
        is_new_member_set = ~entry["company"].eqNullSafe(
            get("shared", index - 1)["company"]
        )
        return when(is_new_member_set & (index + col("needs") <= num_shared), index)

    starts = explode(array_compact(transform("shared", get_suffix_start)))
    return ranked.withColumn("at", starts).select(
        col("node").alias("above"),
        xxhash64("node", get("shared", "at")["token"]).alias("node"),
        "member",
        col("united").alias("label"),
        "excess",
        F.slice(col("shared.token"), col("at") + 1, num_shared).alias("tokens"),
    )
