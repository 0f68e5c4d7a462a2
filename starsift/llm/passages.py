"""Passage-level deduplication within and across documents.

Texts are split into units, which are normalised and hashed. Digests are grouped over the whole
corpus, and only the earliest occurrence of each is kept.

Units are lines or paragraphs. These miss passages pasted into the middle of a line, so sliding
word windows are compared as well. Grouping every window would shuffle one row per word. Instead,
each window is assigned an anchor (a minimizer): the shorter n-gram within it that has the smallest
hash. Identical windows always share an anchor, and adjacent windows usually do. Only windows whose
anchor occurs more than once are hashed.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    size,
    struct,
    when,
)

from starsift.llm.batches import (
    Batches,
    split_batches,
    counts_to_offsets,
    concat_ranges,
    build_keyed_batch,
    run_bounds,
)
from starsift.llm.documents import (
    DOCUMENT_KEY,
    document_key_schema,
    select_keyed_texts,
    sanitize_text,
    materialize_and_clean_shuffle,
    join_texts,
    join_document_attributes,
)
from starsift.llm.hashing import SpanHasher, Words
from starsift.operators.joins import join_table

WINDOW_WORDS = 50

# Delimiter regex for each unit type.
UNIT_DELIMITERS = {"line": r"\n", "paragraph": r"\n[ \t\r]*\n"}

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    window_words: int | None = WINDOW_WORDS,
) -> DataFrame:
    """Remove repeated text, keeping its earliest occurrence by ``doc_id`` and then by position.

    Removes runs of duplicate units totalling at least ``min_words`` words (by default, every
    duplicate unit). Also removes any previously seen sequence of ``window_words`` words; pass
    ``None`` to disable this. Texts are compared word by word using 64-bit digests, after NFKC
    normalisation and lower-casing.

    Adds ``clean_text``; ``removed_spans``, the ``start`` and exclusive ``end`` of each removed span
    as zero-based code point offsets into the original text; ``n_removed_words``; and
    ``longest_cut_words``, which distinguishes copied passages from boilerplate lines. Removed spans
    include trailing whitespace. Null and empty texts are unchanged. Null ids sort first, and
    different texts with the same id are ordered by hash. Duplicate rows count as one document and
    get the same result. Texts are never truncated. Empty input gives empty output, and other
    columns pass through unless an added column has the same name.
    """
    processor = _PassageProcessor(UNIT_DELIMITERS[unit], min_words, window_words)
    digest_schema = f"{document_key_schema(docs)}, start int, digest bigint"
    units = select_keyed_texts(docs).mapInArrow(
        processor.units, f"{digest_schema}, size int, is_anchor boolean"
    )
    repeats = materialize_and_clean_shuffle(
        _repeats_per_document(materialize_and_clean_shuffle(units), min_words)
    )
    windows = join_texts(docs, repeats).mapInArrow(processor.windows, digest_schema)

    # Collect each window's first occurrence to avoid a join on digests, which may be skewed.
    doc_key = struct(*DOCUMENT_KEY).alias("document")
    first_occurrences = (
        windows.groupBy("digest")
        .agg(F.min(struct(*DOCUMENT_KEY, "start")).alias("first"))
        .select("first.*")
        .groupBy(doc_key)
        .agg(collect_list("start").alias("firsts"))
    )
    doc_attributes = materialize_and_clean_shuffle(
        repeats.select(doc_key, "*")
        .join(first_occurrences, "document", "left")
        .drop("document")
    )

    @arrow_udf(f"text string, spans {_SPANS_TYPE}, words bigint, longest bigint")
    def remove_spans(
        texts: pa.Array, units: pa.Array, anchored: pa.Array, first_starts: pa.Array
    ) -> pa.Array:
        return processor.cut(texts, units, anchored, first_starts)

    def build_result(attrs: Mapping[str, Column]) -> Column:
        affected_text = when(attrs["units"].isNotNull(), sanitize_text())
        result = remove_spans(
            affected_text, attrs["units"], attrs["anchored"], attrs["firsts"]
        )
        return struct(
            coalesce(result["text"], "text").alias("clean_text"),
            result["spans"].alias("removed_spans"),
            result["words"].alias("n_removed_words"),
            result["longest"].alias("longest_cut_words"),
        )

    return join_document_attributes(docs, doc_attributes, build_result)


def _repeats_per_document(units: DataFrame, min_words: int) -> DataFrame:
    """Collect each document's duplicate ``units`` and window runs ``anchored`` on a duplicate."""
    position = struct(*DOCUMENT_KEY, "start")
    is_anchor = col("is_anchor")
    text_units = units.filter(~is_anchor)
    anchors = units.filter(is_anchor)
    first_occurrences = materialize_and_clean_shuffle(
        text_units.groupBy("digest")
        .agg(F.min(position).alias("first"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    duplicate_units = join_table(text_units, first_occurrences, "digest").filter(
        position != col("first")
    )
    duplicate_anchors = materialize_and_clean_shuffle(
        anchors.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    span = struct("start", "size")
    duplicate_word_count = aggregate("units", lit(0), lambda acc, x: acc + x["size"])
    return (
        duplicate_units.select(units.columns)
        .unionByName(join_table(anchors, duplicate_anchors, "digest", "left_semi"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_set(when(~is_anchor, span)).alias("units"),
            collect_set(when(is_anchor, span)).alias("anchored"),
        )
        .filter((size("anchored") > 0) | (duplicate_word_count >= min_words))
    )


@dataclass(frozen=True)
class _PassageProcessor:
    """Executor-side text processing. Positions are zero-based word offsets within a document."""

    unit_end: str
    min_words: int
    window_words: int | None

    def units(self, batches: Batches) -> Batches:
        """Yield each unit with its word count, and each anchor with its window count."""
        for batch in split_batches(batches):
            unit_lists = pc.split_pattern_regex(batch["text"], self.unit_end)
            unit_words = Words.of(unit_lists.flatten())
            words = Words(
                unit_words.vocabulary,
                unit_words.codes,
                unit_words.offsets[unit_lists.offsets.to_numpy()],
            )
            hasher = _build_span_hasher(words)
            starts = unit_words.offsets[:-1][unit_words.counts > 0]
            sizes = unit_words.counts[unit_words.counts > 0]
            spans_by_kind = {False: (starts, sizes, hasher(starts, starts + sizes))}
            if self.window_words:
                spans_by_kind[True] = self._anchors(words, hasher)
            for is_anchor, (starts, sizes, digests) in spans_by_kind.items():
                row_indices = words.owners[starts]
                yield build_keyed_batch(
                    batch.select(DOCUMENT_KEY),
                    row_indices,
                    start=(starts - words.offsets[row_indices]).astype(np.int32),
                    digest=digests,
                    size=sizes.astype(np.int32),
                    is_anchor=np.full(len(starts), is_anchor),
                )

    def windows(self, batches: Batches) -> Batches:
        """Yield digests of candidate duplicate windows not fully covered by removed units."""
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            candidate_starts = [
                self._open_windows(self._in_repeated_units(units, word_count), anchored)
                for units, anchored, word_count in zip(
                    batch["units"], batch["anchored"], words.counts
                )
            ]
            row_indices = np.repeat(
                np.arange(len(batch)), [len(starts) for starts in candidate_starts]
            )
            starts = np.concatenate(candidate_starts)
            batch_offsets = words.offsets[row_indices] + starts
            digests = _build_span_hasher(words)(
                batch_offsets, batch_offsets + (self.window_words or 0)
            )
            keys = batch.select(DOCUMENT_KEY)
            yield build_keyed_batch(
                keys, row_indices, start=starts.astype(np.int32), digest=digests
            )

    def cut(
        self,
        texts: pa.Array,
        units: pa.Array,
        anchored: pa.Array,
        first_starts: pa.Array,
    ) -> pa.Array:
        """Return cleaned texts, removed spans and removed word counts. Null texts stay null."""
        span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
        results = (
            self._cut_one(text.as_py(), *attrs) if text.is_valid else (None, [], 0, 0)
            for text, *attrs in zip(texts, units, anchored, first_starts)
        )
        count_fields = {"words": pa.int64(), "longest": pa.int64()}
        result_type = pa.struct(
            {"text": pa.string(), "spans": pa.list_(span_type), **count_fields}
        )
        return pa.array(results, result_type, size=len(texts))

    def _cut_one(
        self,
        text: str,
        units: pa.ListScalar,
        anchored: pa.ListScalar,
        first_starts: pa.ListScalar,
    ) -> tuple[str, list[tuple[int, int]], int, int]:
        word_starts = _word_starts(text)
        is_removed = self._in_repeated_units(units, len(word_starts) - 1)
        duplicate_starts = self._open_windows(is_removed, anchored)
        if first_starts.is_valid:
            duplicate_starts = np.setdiff1d(
                duplicate_starts, first_starts.values.to_numpy(), assume_unique=True
            )
        is_removed |= _coverage_mask(
            duplicate_starts, self.window_words or 0, len(is_removed)
        )
        word_bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        char_bounds = word_starts[word_bounds].tolist()
        sizes = np.diff(word_bounds)[::2].tolist()
        retained_spans = zip([0, *char_bounds[1::2]], [*char_bounds[::2], len(text)])
        clean_text = "".join(text[start:end] for start, end in retained_spans)
        return (
            clean_text,
            list(zip(char_bounds[::2], char_bounds[1::2])),
            sum(sizes),
            max(sizes, default=0),
        )

    def _anchors(self, words: Words, hasher: SpanHasher) -> tuple[np.ndarray, ...]:
        """Return the first window offset, window count and digest of each anchor."""
        ngram_size = max(2 * self.window_words // 5, 1)
        positions = np.arange(max(len(words.codes) - ngram_size + 1, 0))
        digests = hasher(positions, positions + ngram_size)
        # Pack the position into the low 32 bits so ties resolve to the leftmost n-gram. Only the
        # position is read back from the sliding minimum.
        sliding_min = digests >> 32 << 32 | positions
        width = 1
        ngrams_per_window = self.window_words - ngram_size + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            width = width + step
        starts = words.window_starts(self.window_words)
        anchor_positions = sliding_min[starts] & (2**32 - 1)
        bounds = run_bounds(anchor_positions)
        return (
            starts[bounds[:-1]],
            np.diff(bounds),
            digests[anchor_positions[bounds[:-1]]],
        )

    def _in_repeated_units(self, units: pa.ListScalar, word_count: int) -> np.ndarray:
        """Return a mask of the words in runs of duplicate units at least ``min_words`` long."""
        is_duplicate = _coverage_mask(*_starts_and_sizes(units), word_count)
        run_lengths = np.diff(run_bounds(is_duplicate))
        return is_duplicate & np.repeat(run_lengths >= self.min_words, run_lengths)

    def _open_windows(
        self, is_removed: np.ndarray, anchored: pa.ListScalar
    ) -> np.ndarray:
        starts = concat_ranges(*_starts_and_sizes(anchored))
        retained_cumsum = counts_to_offsets(~is_removed)
        return starts[
            retained_cumsum[starts + (self.window_words or 0)] > retained_cumsum[starts]
        ]


def _build_span_hasher(words: Words) -> SpanHasher:
    return SpanHasher(
        words.hashes(pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKC")))
    )


def _word_starts(text: str) -> np.ndarray:
    """Return the code point offset of each word, followed by the length of the text."""
    code_points = np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32)
    is_whitespace = (code_points == ord(" ")) | (
        (code_points >= ord("\t")) & (code_points <= ord("\r"))
    )
    return np.append(np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text))


def _starts_and_sizes(spans: pa.ListScalar) -> list[np.ndarray]:
    return [field.to_numpy() for field in spans.values.flatten()]


def _coverage_mask(
    starts: np.ndarray, sizes: np.ndarray | int, length: int
) -> np.ndarray:
    """Return a mask of the positions covered by at least one span."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=length + 1) for bounds in (starts, starts + sizes)
    )
    return np.cumsum(start_counts - end_counts)[:length] > 0
