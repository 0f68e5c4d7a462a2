"""Frequent phrase mining with the Partition algorithm (Savasere, Omiecinski and Navathe, 1995).

A phrase that occurs ``s`` times across ``n`` shards occurs at least ``s / n`` times in one of them.
The first pass therefore mines each shard in memory at that local support threshold, and the union
of the results contains every frequent phrase. The second pass counts those candidates over the
whole corpus.

The local threshold falls as the shard count grows, and with ``s`` shards nothing is pruned. Shards
are therefore few and large, stored at five bytes per word. Two optimisations keep the cost linear
when many shards are needed. Shards emit packed arrays of digests and counts instead of words, and a
candidate is pruned if it cannot reach the minimum support even with the highest possible count in
the shards that did not report it. Only phrases that pass a bit filter of the remaining candidates
are decoded to text. They are counted by their words, so hash collisions cannot change the result.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    get,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from starsift.functions.ratios import total
from starsift.llm.batches import (
    Batches,
    split_batches,
    chunk_slices,
    run_bounds,
    translate_bytes,
)
from starsift.llm.bit_filter import BitFilter
from starsift.llm.documents import sanitize_text, materialize_and_clean_shuffle
from starsift.llm.hashing import GOLDEN_RATIO_64, Words, hash_strings, mix64
from starsift.llm.language_id import UNDETERMINED
from starsift.operators.joins import join_table
from starsift.session import temporary_conf_defaults

MIN_COUNT = 100
MAX_WORDS = 5

# Mining a shard takes about as much memory as its text, plus a fixed overhead for counting.
SHARD_BYTES = 192 * 2**20

# Lower-cases A to Z and maps every segment delimiter to a line feed.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_SEGMENT_TRANSLATION_TABLE = bytes.maketrans(
    _SEGMENT_DELIMITERS, b"\n" * len(_SEGMENT_DELIMITERS)
).lower()

# A shard's digests are range-partitioned by their leading bits, into this many arrays per shard of
# the language.
_ARRAYS_PER_SHARD = 8

_FILTER_BITS_PER_CANDIDATE = 32
_MAX_SURPLUS = 2**15 - 1

# Limits on a task's working memory: digests in the first pass, and text and rows in the second.
_SORTED_AT_ONCE = 2**21
_COUNT_CHUNK_BYTES = 2**21
_HELD_COUNTS = 2**20
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}

_SHARD_PLAN_COLUMNS = ("lang", "shards", "unseen")


def count_frequent_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Count each ``phrase`` of up to ``max_words`` words with at least ``min_count`` occurrences.

    Phrases are counted per ``lang``, and the result is materialized.

    Texts are split into segments at ``.,;:!?`` and line breaks, and segments into words at spaces
    and tabs. Only A to Z are lower-cased. A phrase is a sequence of consecutive words in one
    segment, joined by spaces, and ``uses`` includes overlapping occurrences. The empty phrase holds
    the language's total word count.

    Null text is treated as empty and a null language as ``und``. Rows are not deduplicated, and
    texts are never truncated. Empty input gives an empty result, and other columns are ignored.
    """
    if min(min_count, max_words, shard_bytes) < 1:
        raise ValueError("The count, the words and the bytes must each be at least 1.")
    lang = make_valid_utf8(coalesce("lang", lit(UNDETERMINED))).alias("lang")
    texts = docs.select(lang, "doc_id", sanitize_text().alias("text"))
    plan = _plan_shards(texts, min_count, shard_bytes)
    candidates = _candidates(
        join_table(texts, plan, "lang"), min_count, _Miner(max_words, shard_bytes)
    )
    with temporary_conf_defaults(docs.sparkSession, _SMALL_BATCH_CONF):
        candidate_filter = BitFilter.of(
            materialize_and_clean_shuffle(candidates), _FILTER_BITS_PER_CANDIDATE
        )
        return materialize_and_clean_shuffle(
            texts.drop("doc_id")
            .coalesce(max(plan.agg(total("shards")).first()[0], 1))
            .mapInArrow(
                lambda batches: _count(batches, candidate_filter, max_words),
                "lang string, phrase string, uses bigint",
            )
            .groupBy("lang", "phrase")
            .agg(F.sum("uses").alias("uses"))
            .where(col("uses") >= min_count)
        )


def _plan_shards(texts: DataFrame, min_count: int, shard_bytes: int) -> DataFrame:
    """Choose the fewest ``shards`` per ``lang`` that fit in memory and give enough parallelism.

    ``unseen`` is the highest count a shard leaves unreported: one less than its support threshold.
    """
    sizes = materialize_and_clean_shuffle(
        texts.groupBy("lang").agg(F.sum(octet_length("text") + 1).alias("bytes"))
    )
    parallelism = min(
        texts.sparkSession.sparkContext.defaultParallelism, math.ceil(min_count / 5)
    )
    target_bytes = min(
        sizes.agg(total("bytes")).first()[0] // parallelism + 1, shard_bytes
    )
    shards = ceil(col("bytes") / target_bytes)
    return sizes.select("lang", shards, floor((min_count - 1) / shards)).toDF(
        *_SHARD_PLAN_COLUMNS
    )


def _candidates(texts: DataFrame, min_count: int, miner: "_Miner") -> DataFrame:
    """Return a 32-bit ``digest`` of each locally frequent phrase that may be globally frequent."""
    shards, unseen = col("shards"), col("unseen")
    shard = xxhash64("lang", pmod(xxhash64("doc_id", "text"), shards)).alias("shard")
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.select(
            shard,
            *_SHARD_PLAN_COLUMNS,
            (min_count - shards * unseen).alias("gap"),
            "text"
        )
        .repartition(num_partitions, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            miner.mine,
            "range bigint, gap bigint, digests array<int>, surplus array<short>",
        )
        .repartition(num_partitions, "range")
        .select("range", "gap", "surplus", posexplode("digests").alias("at", "digest"))
        .groupBy("range", "gap", "digest")
        .agg(F.sum(get("surplus", "at")).alias("surplus"))
        .where(col("surplus") >= least("gap", lit(_MAX_SURPLUS)))
        .select("digest")
    )


@dataclass(frozen=True)
class _Places:
    """Per word position: its hash, and the maximum length (``room``) of a frequent phrase there."""

    hashes: np.ndarray
    room: np.ndarray

    @classmethod
    def of(cls, words: Words, lang: str, max_words: int) -> "_Places":
        hashes = mix64(hash_strings(words.vocabulary) ^ hash_strings(pa.array([lang])))
        remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(
            len(words.codes)
        )
        max_lengths = np.minimum(remaining, max_words).astype(
            np.min_scalar_type(max_words)
        )
        return cls(hashes.astype(np.uint32)[words.codes], max_lengths)

    def tally(
        self, length: int, bucket: int, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return digests and counts of phrases whose first and last words hash to ``bucket``."""
        last_hashes = self.hashes[length - 1 :]
        in_bucket = (self.hashes[: len(last_hashes)] + (last_hashes >> 1)) % np.uint32(
            num_buckets
        ) == bucket
        starts = np.flatnonzero(in_bucket & (self.room[: len(last_hashes)] >= length))
        digests, counts = np.unique(self._digests(starts, length), return_counts=True)
        return digests, counts.astype(np.int32)

    def narrow(
        self, length: int, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the start positions of phrases whose digest satisfies ``predicate``.

        Also applies Apriori pruning: no phrase is more frequent than its subphrases, so ``room`` is
        zeroed unless both a position and the next one match.
        """
        starts = np.flatnonzero(self.room >= length)
        matched = np.zeros(len(self.room) + 1, bool)
        matched[starts] = predicate(self._digests(starts, length))
        self.room[~(matched[:-1] & matched[1:])] = 0
        return np.flatnonzero(matched)

    def _digests(self, starts: np.ndarray, length: int) -> np.ndarray:
        digests = np.full(len(starts), length, np.uint64)
        for offset in range(length):
            digests = (
                digests * np.uint64(GOLDEN_RATIO_64) + self.hashes[starts + offset]
            )
        return mix64(digests)


@dataclass(frozen=True)
class _Miner:
    """Runs the first pass on a partition whose rows are sorted by ``shard``."""

    max_words: int
    shard_bytes: int

    def mine(self, batches: Batches) -> Batches:
        """Yield each shard's frequent phrase digests and ``surplus`` (count minus ``unseen``)."""
        runs = (
            batch[start:stop]
            for batch in batches
            for start, stop in pairwise(run_bounds(batch["shard"].to_numpy()))
        )
        for _, shard in groupby(runs, lambda run: run["shard"][0].as_py()):
            buffer, buffer_bytes, can_prune = [], 0, True
            for chunk in split_batches(shard):
                metadata = chunk.drop_columns("text")[:1].to_pylist()[0]
                if buffer_bytes > 1.25 * self.shard_bytes:
                    # The shard exceeds the memory limit, so the remainder must be emitted unpruned.
                    yield from self._report(buffer, metadata, can_prune)
                    buffer, buffer_bytes, can_prune = [], 0, False
                buffer.append(
                    _Places.of(_words(chunk["text"]), metadata["lang"], self.max_words)
                )
                buffer_bytes += buffer[-1].hashes.nbytes + buffer[-1].room.nbytes
            yield from self._report(buffer, metadata, can_prune)

    def _report(
        self, buffer: list[_Places], metadata: dict, can_prune: bool
    ) -> Batches:
        threshold = metadata["unseen"] * can_prune
        for length in range(1, self.max_words + 1):
            num_buckets = (
                sum(np.count_nonzero(chunk.room >= length) for chunk in buffer)
                // _SORTED_AT_ONCE
                + 1
            )
            frequent = []
            for bucket in range(num_buckets):
                digests, counts = _merge_counts(
                    [chunk.tally(length, bucket, num_buckets) for chunk in buffer]
                )
                digests, counts = (
                    digests[counts > threshold],
                    counts[counts > threshold],
                )
                yield _pack_digests(digests, counts - threshold, metadata)
                frequent += [digests] if threshold else []
            if frequent:
                frequent_index = pd.Index(np.concatenate(frequent)).unique()
                for chunk in buffer:
                    chunk.narrow(
                        length, lambda digests: frequent_index.get_indexer(digests) >= 0
                    )


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    digests, counts = map(np.concatenate, zip(*partials))
    partials.clear()
    order = np.argsort(digests, kind="stable")
    digests = digests[order]
    run_starts = run_bounds(digests)[:-1]
    return digests[run_starts], np.add.reduceat(counts[order], run_starts)


def _pack_digests(
    digests: np.ndarray, surplus: np.ndarray, metadata: dict
) -> pa.RecordBatch:
    """Pack sorted digests into one row per ``range`` of their high 32 bits, storing the low 32."""
    ranges = (digests >> 32) * np.uint64(metadata["shards"] * _ARRAYS_PER_SHARD) >> 32
    bounds = run_bounds(ranges)
    lang_hash = hash_strings(pa.array([metadata["lang"]]))
    surplus = np.minimum(surplus, _MAX_SURPLUS).astype(np.int16)
    columns = {
        "range": (ranges[bounds[:-1]] + lang_hash).view(np.int64),
        "gap": np.full(len(bounds) - 1, metadata["gap"]),
        "digests": pa.ListArray.from_arrays(bounds, digests.astype(np.int32)),
        "surplus": pa.ListArray.from_arrays(bounds, surplus),
    }
    return pa.record_batch(columns)


class _PhraseCounter:
    """Counts one language's phrases, each keyed by the ids of its prefix and its last word."""

    def __init__(self, lang: str, max_words: int):
        self._lang = lang
        self._vocabulary = pa.array([], pa.string())
        self._keys = [np.zeros(0, np.int64)] * max_words
        self._uses = [np.zeros(0, np.int64)] * max_words
        self._words = 0

    def __len__(self) -> int:
        return sum(map(len, self._keys)) + 1

    def add(self, words: Words, candidate_filter: BitFilter) -> None:
        positions = _Places.of(words, self._lang, len(self._keys))
        self._words += len(words.codes)
        # The id of the phrase starting at each position, among phrases of the previous length.
        phrase_ids = np.zeros(len(words.codes), np.int64)
        for level, existing_keys in enumerate(self._keys):
            starts = positions.narrow(level + 1, candidate_filter.may_hold)
            if not level:
                codes = self._encoded(words, starts)
            keys = phrase_ids[starts] << 32 | codes[starts + level]
            key_ids, self._keys[level] = pd.factorize(
                np.concatenate([existing_keys, keys])
            )
            phrase_ids[starts] = key_ids[len(existing_keys) :]
            counts = np.bincount(phrase_ids[starts], minlength=len(self._keys[level]))
            counts[: len(existing_keys)] += self._uses[level]
            self._uses[level] = counts

    def spelled(self) -> Batches:
        """Yield the decoded phrases with their counts, starting with the empty phrase."""
        phrases = pa.array([""])
        yield self._rows(phrases, [self._words])
        for level, (keys, counts) in enumerate(zip(self._keys, self._uses)):
            parts = phrases.take(keys >> 32), self._vocabulary.take(keys & (2**32 - 1))
            phrases = pc.binary_join_element_wise(*parts, " " if level else "")
            yield self._rows(phrases, counts)

    def _encoded(self, words: Words, positions: np.ndarray) -> np.ndarray:
        """Add the words at ``positions`` to the vocabulary and return a code for every word."""
        used_codes = pd.unique(words.codes[positions])
        codes = np.zeros(len(words.vocabulary), np.int32)
        vocabularies = [
            self._vocabulary,
            words.vocabulary.take(used_codes).cast(pa.string()),
        ]
        encoded = pa.concat_arrays(vocabularies).dictionary_encode()
        codes[used_codes] = encoded.indices.to_numpy()[len(self._vocabulary) :]
        self._vocabulary = encoded.dictionary
        return codes[words.codes]

    def _rows(self, phrases: pa.Array, uses: Sequence[int]) -> pa.RecordBatch:
        columns = {
            "lang": pa.repeat(self._lang, len(uses)),
            "phrase": phrases,
            "uses": uses,
        }
        return pa.record_batch(columns)


def _count(batches: Batches, candidate_filter: BitFilter, max_words: int) -> Batches:
    """Run the second pass: count likely candidates, flushing partial counts to bound memory."""
    counters: dict[str, _PhraseCounter] = {}
    for lang, texts in _chunks_by_language(batches):
        if sum(map(len, counters.values())) > _HELD_COUNTS:
            yield from counters.pop(
                max(counters, key=lambda key: len(counters[key]))
            ).spelled()
        counters.setdefault(lang, _PhraseCounter(lang, max_words)).add(
            _words(texts), candidate_filter
        )
    for counter in counters.values():
        yield from counter.spelled()


def _chunks_by_language(batches: Batches) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_slices(texts, _COUNT_CHUNK_BYTES):
                yield lang.as_py(), texts[chunk]


def _words(texts: pa.Array) -> Words:
    """Split texts into segments and tokenize each segment into words."""
    return Words.of(
        pc.split_pattern(
            translate_bytes(texts, _SEGMENT_TRANSLATION_TABLE), "\n"
        ).flatten()
    )
