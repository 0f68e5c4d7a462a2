"""Near-duplicate document detection by Jaccard similarity of word shingles.

1. Deduplicate documents with identical shingle sets.
2. Group the remaining documents into candidate clusters with a Chosen Path search.
3. Verify edges within each cluster against the full sets. Only edges that merge two components
   are kept, so a group of n duplicates needs O(n) edges instead of one per pair.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starsift.llm.batches import Batches
from starsift.llm.blocks import map_units
from starsift.llm.chosen_path import ChosenPath
from starsift.llm.components import EDGE_SCHEMA, connected_components
from starsift.llm.differences import DifferenceSearch
from starsift.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    materialize_and_clean_shuffle,
    join_document_attributes,
)
from starsift.llm.shingles import SUMMARY_SCHEMA, shingle_sets, summarize, merge_labels
from starsift.operators.joins import join_table
from starsift.operators.ordering import deduplicate_by_max, invert_order
from starsift.sources.tables import union_all

SHINGLE_WORDS = 5

# A task compares two blocks of a cluster at a time. These limits bound its runtime and memory.
BLOCK_DOCUMENTS = 2048
BLOCK_BYTES = 2**22

# First-pass cost is independent of block size, and small blocks distribute evenly across tasks.
_FIRST_PASS_DOCUMENTS = 64


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    search: ChosenPath = ChosenPath(),
    block_documents: int = BLOCK_DOCUMENTS,
    other_versions: DataFrame | None = None,
) -> DataFrame:
    """Link documents whose similarity is at least ``search.threshold`` into connected components.

    ``other_versions`` provides additional texts for the same ids, which are also used for matching.

    Adds ``n_shingles``; ``component_id``, the smallest ``doc_id`` in the connected component; and
    ``kept``, true for the document with that id. Texts that are null or contain no words have no
    shingles or edges. Rows that share an id, including duplicate rows, count as one document and
    are kept or dropped together. Rows with a null id are never linked, have no component and are
    kept. Texts are never truncated. Empty input gives empty output, and other columns pass through
    unless an added column has the same name.
    """
    versions = union_all(
        select_keyed_texts(df) for df in (docs, other_versions) if df is not None
    )
    texts = versions.withColumn("doc_id", col("doc_id").cast("bigint"))
    summaries = materialize_and_clean_shuffle(
        texts.mapInArrow(
            lambda batches: summarize(batches, shingle_words),
            f"doc_id bigint, text_key bigint, {SUMMARY_SCHEMA}",
        )
    )
    distinct_sets, duplicate_edges = _deduplicate_shingle_sets(summaries)
    clusters = _with_roots(connected_components(search.candidate_links(distinct_sets)))
    members = materialize_and_clean_shuffle(
        texts.join(clusters.hint("shuffle_hash"), "doc_id")
        .select("doc_id", col("parent").alias("cluster"), "text")
        .distinct()
        .withColumn("bytes", octet_length("text"))
    )
    comparer = _Comparer(
        shingle_words, Fraction(search.threshold).limit_denominator(10_000)
    )
    components = _ClusterVerifier(comparer, block_documents).components_of(
        members, duplicate_edges
    )
    shingle_counts = summaries.select(*DOCUMENT_KEY, "n_shingles").distinct()

    def build_result(attrs: dict[str, Column]) -> Column:
        return struct(
            attrs["n_shingles"].alias("n_shingles"),
            coalesce(attrs["parent"], attrs["doc_id"]).alias("component_id"),
            attrs["parent"].isNull().alias("kept"),
        )

    return join_document_attributes(
        docs,
        materialize_and_clean_shuffle(
            join_table(shingle_counts, components, "doc_id", "left")
        ),
        build_result,
    )


def _deduplicate_shingle_sets(summaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the summary with the smallest id per shingle set, and edges from each id to it."""
    valid_summaries = summaries.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    representatives = materialize_and_clean_shuffle(
        deduplicate_by_max(valid_summaries, ["digest"], [invert_order("doc_id")])
    )
    parents = representatives.select("digest", col("doc_id").alias("parent"))
    return representatives, join_table(valid_summaries, parents, "digest").select(
        "doc_id", "parent"
    )


def _with_roots(components: DataFrame) -> DataFrame:
    return components.unionByName(
        components.select(col("parent").alias("doc_id"), "parent").distinct()
    )


@dataclass(frozen=True)
class _ClusterVerifier:
    """Finds exact connected components in clusters of any size, two bounded blocks at a time.

    The first pass compares every block of a cluster with its first block. This fully resolves
    small clusters and merges most of a large duplicate group. Large clusters that still have
    multiple components are then resolved with :class:`DifferenceSearch`.
    """

    comparer: "_Comparer"
    block_documents: int

    def components_of(self, members: DataFrame, known_edges: DataFrame) -> DataFrame:
        first_pass_blocks = _block_count(
            min(_FIRST_PASS_DOCUMENTS, self.block_documents)
        )
        block_counts = members.groupBy("cluster").agg(
            first_pass_blocks.alias("first_blocks")
        )
        multi_block_clusters = materialize_and_clean_shuffle(
            block_counts.filter(col("first_blocks") > 1)
        )
        members = join_table(members, multi_block_clusters, "cluster", "left").fillna(
            {"first_blocks": 1}
        )
        block = _block_index("first_blocks")
        last_block = col("first_blocks") - 1
        pair_ids = when(block == 0, sequence(least(lit(1), last_block), last_block))
        paired = members.withColumn("pair", explode(pair_ids.otherwise(array(block))))
        work_units = paired.select(
            xxhash64("cluster", "pair").alias("unit"), "doc_id", "text"
        )
        edges = map_units(work_units, self.comparer.link_units, EDGE_SCHEMA)
        components = connected_components(edges.unionByName(known_edges))
        if multi_block_clusters.isEmpty():
            return components
        labelled = join_table(
            members.filter(last_block > 0), components, "doc_id", "left"
        )
        labelled = labelled.withColumn("label", coalesce("parent", "doc_id"))
        shingle_words = self.comparer.shingle_words
        threshold = self.comparer.threshold
        merge_edges = DifferenceSearch(
            shingle_words, threshold, self.block_documents
        ).links(labelled)
        return (
            components
            if merge_edges is None
            else _relabel_components(components, connected_components(merge_edges))
        )


@dataclass(frozen=True)
class _Comparer:
    """Executor-side exact Jaccard comparison of full shingle sets."""

    shingle_words: int
    threshold: Fraction

    def link_units(self, batch: pa.RecordBatch, units: list[slice]) -> Batches:
        """Yield edges that connect similar texts within each work unit."""
        numerator, denominator = self.threshold.as_integer_ratio()
        set_iter = shingle_sets(batch["text"], self.shingle_words)
        doc_ids = batch["doc_id"].to_numpy()
        labels = doc_ids.copy()
        for unit in units:
            unit_sets = [next(set_iter) for _ in doc_ids[unit]]
            scaled_sizes = numerator * np.array(
                [len(shingles) for shingles in unit_sets]
            )
            merge_labels(
                unit_sets,
                labels[unit],
                np.ones(len(unit_sets), bool),
                scaled_sizes,
                numerator + denominator,
            )
        is_relabelled = doc_ids != labels
        yield pa.record_batch(
            {"doc_id": doc_ids[is_relabelled], "parent": labels[is_relabelled]}
        )


def _relabel_components(components: DataFrame, root_merges: DataFrame) -> DataFrame:
    """Relabel components using ``root_merges``, which maps old roots (smallest ids) to new ones."""
    joined = join_table(
        components, root_merges.toDF("parent", "above"), "parent", "left"
    )
    return joined.select(
        "doc_id", coalesce("above", "parent").alias("parent")
    ).unionByName(root_merges)


def _block_count(docs_per_block: int) -> Column:
    return ceil(greatest(count("*") / docs_per_block, F.sum("bytes") / BLOCK_BYTES))


def _block_index(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), block_count_col)
