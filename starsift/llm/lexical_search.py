"""BM25 ranking of all documents for each query item, without indexing the documents.

The search is reversed: an inverted index of the items' terms is broadcast, and every document's
term counts are streamed through it. Each task keeps the top-k documents per item in a bounded heap,
and only those heaps are shuffled and merged. A similar first pass collects the corpus statistics.

Scores are integers, so they don't depend on summation order.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    desc,
    floor,
    octet_length,
    pmod,
    xxhash64,
)

from starsift.functions.ratios import total
from starsift.llm.batches import (
    Batches,
    split_batches,
    counts_to_offsets,
    concat_ranges,
    build_keyed_batch,
    run_bounds,
    translate_bytes,
)
from starsift.llm.documents import sanitize_text, materialize_and_clean_shuffle
from starsift.llm.hashing import SparseRows, Words
from starsift.operators.ordering import top_per_group
from starsift.sources.tables import empty_table, union_all

HITS_PER_ITEM = 10

# An index covers the items that start within this many bytes of text. More require extra passes.
INDEX_BYTES = 2**24

HIT_COLUMN_TYPES = {
    "item_id": "bigint",
    "rank": "int",
    "doc_id": "bigint",
    "score": "bigint",
}

# Lower-cases A to Z and replaces non-alphanumeric ASCII characters with spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# A task scores documents in batches of about this many postings and score cells.
_CELLS_PER_BATCH = 2**20

# Sentinel term ids under which the statistics store the document count and the total term count.
_DOCUMENTS, _ALL_TERMS = -2, -1


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with ``k1`` in tenths and ``b`` in percent. Weights are in thousandths."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return each term's IDF weight, given its document frequency."""
        return np.floor(1000 * np.log((2 * num_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def dampings(
        self, lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization factor."""
        scaled_lengths = (
            lengths.astype(object) * self.b_percent * num_docs // max(total_terms, 1)
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))

    def saturated(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 10**9 * term_freqs // (1000 * term_freqs + length_norms)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    limit: int = HITS_PER_ITEM,
    scorer: Bm25 = Bm25(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the top ``limit`` documents with a positive ``score`` for each ``item_id``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, and only A to Z are
    lower-cased. A term repeated in an item counts each time. ``rank`` starts at 1, and ties go to
    the lowest ``doc_id``. Statistics cover all documents with at least one term, and texts are
    never truncated. A null or empty text has no terms, so such an item has no hits.

    Every row of ``docs`` is a document, including duplicates. A document with a null id counts in
    the statistics but is never returned. Items are deduplicated, and different texts with the same
    id, including null, are merged into one item. If either input is empty, so is the result. Other
    columns are ignored.
    """
    if limit < 1:
        raise ValueError("The limit must be at least 1.")
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    blocks = materialize_and_clean_shuffle(_assign_item_blocks(items, index_bytes))
    results = [empty_table(docs.sparkSession, HIT_COLUMN_TYPES)]
    for (block,) in sorted(blocks.select("block").distinct().collect()):
        index = _ItemIndex.of(blocks.where(col("block") == block).toArrow())
        partition_hits = _top_k_per_partition(texts, index, scorer, limit)
        top_hits = top_per_group(
            partition_hits, ["item_id"], [desc("score"), "doc_id"], limit, "rank"
        )
        results.append(
            materialize_and_clean_shuffle(
                top_hits.select(
                    [col(name).cast(dtype) for name, dtype in HIT_COLUMN_TYPES.items()]
                )
            )
        )
    return union_all(results)


def _assign_item_blocks(items: DataFrame, index_bytes: int) -> DataFrame:
    """Merge each item's ``text`` and assign a ``block`` whose items start within ``index_bytes``."""
    size = octet_length("text") + 64
    bucket = col("share")
    texts = items.select(
        col("item_id").cast("bigint").alias("item_id"), sanitize_text().alias("text")
    )
    # Hash the items into buckets with some headroom, then split any bucket that still overflows.
    num_buckets = max(
        math.ceil(1.1 * texts.agg(total(size)).first()[0] / index_bytes), 1
    )
    byte_offset = F.sum(size).over(Window.partitionBy(bucket).orderBy("item_id")) - size
    return (
        texts.groupBy("item_id")
        .agg(array_join(collect_set("text"), " ").alias("text"))
        .withColumn("share", pmod(xxhash64("item_id"), num_buckets))
        .select(
            "item_id",
            "text",
            (floor(byte_offset / index_bytes) * num_buckets + bucket).alias("block"),
        )
    )


def _top_k_per_partition(
    texts: DataFrame, index: "_ItemIndex", scorer: Bm25, limit: int
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    # Broadcast only the arrays, since executors don't have this module to unpickle the index class.
    broadcast_index = sc.broadcast(vars(index))
    term_stats = (
        texts.mapInArrow(
            lambda batches: _ItemIndex(**broadcast_index.value).tally(batches),
            "term int, n bigint",
        )
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(len(index.terms) + 2, np.int64)
    counts[term_stats["term"].to_numpy()] = term_stats["n"].to_numpy()
    broadcast_stats = sc.broadcast(counts)
    return texts.where(col("doc_id").isNotNull()).mapInArrow(
        lambda batches: _ItemIndex(**broadcast_index.value).best(
            batches, broadcast_stats.value, scorer, limit
        ),
        "item_id bigint, doc_id bigint, score bigint",
    )


@dataclass(frozen=True)
class _ItemIndex:
    """An inverted index from terms to query items.

    The postings of term ``t`` start at ``offsets[t]``, with item indices in ``items`` and term
    frequencies in ``repeats``.
    """

    item_ids: pa.Array
    terms: pa.Array
    offsets: np.ndarray
    items: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_ItemIndex":
        terms = _tokenize(block["text"].combine_chunks())
        coordinates = [(terms.codes, terms.owners)]
        postings = SparseRows.counting(
            coordinates, len(terms.vocabulary), len(block).bit_length()
        )
        items = postings.columns.astype(np.int32)
        term_freqs = postings.values.astype(np.int32)
        item_ids = block["item_id"].combine_chunks()
        return cls(item_ids, terms.vocabulary, postings.offsets, items, term_freqs)

    def tally(self, batches: Batches) -> Batches:
        """Yield a partition's document frequencies, document count and total term count."""
        doc_freqs = np.zeros(len(self.terms), np.int64)
        totals = np.zeros(2, np.int64)
        for batch in split_batches(batches):
            lengths, counts = self._count(batch["text"])
            np.add.at(doc_freqs, counts.columns, 1)
            totals += np.count_nonzero(lengths), lengths.sum()
        seen_terms = np.flatnonzero(doc_freqs)
        term_ids = np.append(seen_terms, [_DOCUMENTS, _ALL_TERMS]).astype(np.int32)
        yield pa.record_batch(
            {"term": term_ids, "n": np.append(doc_freqs[seen_terms], totals)}
        )

    def best(
        self, batches: Batches, statistics: np.ndarray, scorer: Bm25, limit: int
    ) -> Batches:
        """Yield a partition's top ``limit`` documents for each item."""
        num_docs = int(statistics[_DOCUMENTS])
        total_terms = int(statistics[_ALL_TERMS])
        idf = scorer.weights(statistics[: len(self.terms)], num_docs)
        heaps = _TopKHeaps(len(self.item_ids), limit)
        for batch in split_batches(batches):
            lengths, counts = self._count(batch["text"])
            length_norms = scorer.dampings(lengths, num_docs, total_terms)
            saturated_tf = scorer.saturated(
                counts.values, np.repeat(length_norms, np.diff(counts.offsets))
            )
            term_scores = SparseRows(
                counts.offsets, counts.columns, saturated_tf * idf[counts.columns]
            )
            for rows, scores in self._scores(term_scores):
                heaps.offer(batch["doc_id"].to_numpy()[rows], scores)
        items, doc_ids, scores = heaps.entries()
        item_keys = pa.record_batch({"item_id": self.item_ids})
        yield build_keyed_batch(item_keys, items, doc_id=doc_ids, score=scores)

    @cached_property
    def _numbers(self) -> pd.Index:
        return pd.Index(
            self.terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False), object
        )

    def _count(self, texts: pa.Array) -> tuple[np.ndarray, SparseRows]:
        """Return each text's length in terms and its frequencies of the indexed terms."""
        terms = _tokenize(texts)
        vocabulary = terms.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        term_ids = self._numbers.get_indexer(vocabulary)[terms.codes]
        coordinates = [(terms.owners[term_ids >= 0], term_ids[term_ids >= 0])]
        return terms.counts, SparseRows.counting(
            coordinates, len(texts), len(self.terms).bit_length()
        )

    def _scores(self, term_scores: SparseRows) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and document-by-item score matrix for each batch of documents."""
        num_items = len(self.item_ids)
        starts = self.offsets[term_scores.columns]
        sizes = self.offsets[term_scores.columns + 1] - starts
        doc_indices = np.repeat(
            np.arange(len(term_scores.offsets) - 1), np.diff(term_scores.offsets)
        )
        cumulative_cost = counts_to_offsets(sizes)[
            term_scores.offsets
        ] + num_items * np.arange(len(term_scores.offsets))
        for start, stop in pairwise(
            run_bounds(cumulative_cost[:-1] // _CELLS_PER_BATCH)
        ):
            cells = slice(term_scores.offsets[start], term_scores.offsets[stop])
            postings = concat_ranges(starts[cells], sizes[cells])
            scores = np.zeros((stop - start) * num_items, np.int64)
            flat_indices = (
                np.repeat((doc_indices[cells] - start) * num_items, sizes[cells])
                + self.items[postings]
            )
            contributions = (
                np.repeat(term_scores.values[cells], sizes[cells])
                * self.repeats[postings]
            )
            np.add.at(scores, flat_indices, contributions)
            yield slice(start, stop), scores.reshape(-1, num_items)


class _TopKHeaps:
    """One min-heap per item, holding at most ``limit`` ``(score, ~doc_id)`` entries."""

    def __init__(self, num_items: int, limit: int):
        self._limit = limit
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(num_items)]
        # The threshold a new entry must exceed: the heap's minimum if it is full, otherwise 0.
        self._bars = np.tile([0, np.iinfo(np.int64).max], (num_items, 1))

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Push each document (one row of ``scores``) onto the heaps whose threshold it exceeds."""
        for inverted_id, row in zip((~doc_ids).tolist(), scores):
            qualifying_items = np.flatnonzero(
                row + (inverted_id > self._bars[:, 1]) > self._bars[:, 0]
            )
            for item, score in zip(
                qualifying_items.tolist(), row[qualifying_items].tolist()
            ):
                heap = self._heaps[item]
                push = heapq.heappush if len(heap) < self._limit else heapq.heapreplace
                push(heap, (score, inverted_id))
                if len(heap) == self._limit:
                    self._bars[item] = heap[0]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item indices, document ids and scores of all heap entries."""
        entries = [
            (item, *entry) for item, heap in enumerate(self._heaps) for entry in heap
        ]
        items, scores, inverted_ids = np.array(entries, np.int64).reshape(-1, 3).T
        return items, ~inverted_ids, scores


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(translate_bytes(texts, _TERM_TRANSLATION_TABLE))
