"""Line-level deduplication by exact match or bounded edit distance.

Two lines are within ``k`` edits if and only if they can be made equal by inserting ``k`` gap
markers into each, where each marker replaces zero or one character. These gap variants are hashed
and used as join keys. A variant encodes its gap positions, so all lines that share it are near
duplicates of each other. Each is compared only with the earliest, avoiding all-pairs comparison.

Uses only built-in Spark functions, so all processing runs in the JVM.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    inline,
    least,
    levenshtein,
    lit,
    ltrim,
    overlay,
    posexplode,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from starsift.functions.arrays import binary_search_last, let
from starsift.llm.documents import (
    DOCUMENT_KEY,
    hint_hash_join,
    select_keyed_texts,
    sanitize_text,
    join_texts,
    join_document_attributes,
)
from starsift.operators.joins import join_table
from starsift.operators.sizing import repartition_if_small
from starsift.sources.scratch import materialize

MAX_EDITS = 1
MIN_CHARS = 10

_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
_PADDING = " \t\r"
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"

# Lines never contain a newline, so it is safe to use as the gap marker.
_GAP_MARKER = "\n"

# Subranges per split of a gap range. A higher fanout needs fewer shuffles but produces more rows.
_SPLIT_FANOUT = 16


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove every line that is within ``max_edits`` of an earlier line in any document.

    An edit inserts, deletes or replaces one code point. Lines are split on line feeds, ordered by
    ``doc_id`` and then position, and trimmed before comparison. Lines shorter than ``min_chars``
    are often similar by chance, so they are removed only as exact duplicates. Short lines with no
    letter or digit, such as blank lines or a closing bracket, are formatting and are always kept.

    Adds ``clean_text``, ``n_lines``, ``n_removed_lines`` and ``n_new_lines`` (the number of lines
    that were compared and retained). Null text stays null and has no lines. Null ids sort first,
    and different texts with the same id are ordered by hash. Duplicate rows count as one document
    and get the same result. Texts are never truncated. Empty input gives empty output, and other
    columns pass through unless an added column has the same name.
    """
    if max_edits < 0 or min_chars <= max_edits:
        raise ValueError("max_edits must be at least 0 and below min_chars.")
    first_occurrences = materialize(_first_occurrences(docs, max_edits, min_chars))
    retained_keys = first_occurrences.select(_LINE_KEY)
    if max_edits:
        candidates = materialize(
            _fetch_lines(docs, _find_candidate_lines(first_occurrences))
        )
        near_duplicates = materialize(_find_near_duplicate_lines(candidates, max_edits))
        retained_keys = _unpack_line_key(
            join_table(
                _pack_line_key(retained_keys), near_duplicates, "place", "left_anti"
            )
        )
    retained_by_doc = materialize(_collect_line_numbers(retained_keys))
    return join_document_attributes(
        docs, retained_by_doc, lambda attrs: _rebuild_text(attrs["line_nos"], min_chars)
    )


def find_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the ``originals`` that have had lines removed in ``docs``.

    Excludes originals with a null id, or with a matching id but different content.
    """
    line_hashes = transform(_split_lines(col("text")), lambda line: xxhash64(line))
    retained_hashes = materialize(docs.select("doc_id", line_hashes.alias("left")))
    has_removed_lines = size("left") < size(_split_lines(col("text")))
    is_subset = size(array_except("left", line_hashes)) == 0
    originals = originals.select(col("doc_id").alias("original_id"), "text")
    join_condition = (
        (col("original_id") == col("doc_id")) & has_removed_lines & is_subset
    )
    return originals.join(
        hint_hash_join(retained_hashes), join_condition, "left_semi"
    ).toDF("doc_id", "text")


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _trim_line(line: Column) -> Column:
    # rtrim with a custom character set decodes the whole line, so apply it only when needed.
    is_padded = reduce(operator.or_, map(line.endswith, _PADDING))
    padding = lit(_PADDING)
    return ltrim(when(is_padded, rtrim(line, padding)).otherwise(line), padding)


def _is_dedup_eligible(line: Column, length: Column, min_chars: int) -> Column:
    return (length >= min_chars) | line.rlike(_LETTER_OR_DIGIT)


def _pack_line_key(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Pack the line key into a struct that sorts in line order and is a null-safe join key."""
    return df.select(struct(*_LINE_KEY).alias("place"), *extra_cols)


def _unpack_line_key(df: DataFrame) -> DataFrame:
    return df.select("place.*")


def _collect_line_numbers(line_keys: DataFrame) -> DataFrame:
    return line_keys.groupBy(*DOCUMENT_KEY).agg(
        collect_set("line_no").alias("line_nos")
    )


def _first_occurrences(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return each distinct line's earliest line key and its segment keys (null for short lines)."""
    line, length = col("line"), col("length")
    segments = when(length >= min_chars, _segment_keys(line, length, max_edits))
    entry = struct(*_LINE_KEY, segments.alias("segments"))
    return (
        select_keyed_texts(docs)
        .select(
            *DOCUMENT_KEY,
            posexplode(transform(_split_lines(col("text")), _trim_line)).alias(
                "line_no", "line"
            ),
        )
        .withColumn("length", F.length(line))
        .filter(_is_dedup_eligible(line, length, min_chars))
        .select(xxhash64(line), xxhash64("length", line), entry)
        .toDF("digest", "check", "entry")
        .groupBy("digest", "check")
        .agg(F.min("entry").alias("first"))
        .select("first.*")
    )


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    If the shorter line is split into ``max_edits + 1`` segments, at least one appears unchanged in
    the other line at nearly the same position. The matching line's length is unknown, so this
    hashes every substring that could align with a segment of a line up to ``max_edits`` shorter.
    The shift range follows Li et al., "Pass-Join" (2011).
    """
    num_segments, keys = max_edits + 1, []
    for length_diff in range(num_segments):
        shorter_length = length - length_diff
        for segment_idx in range(num_segments):
            start, stop = (
                floor(shorter_length * i / num_segments).cast("int")
                for i in (segment_idx, segment_idx + 1)
            )
            segments_after = max_edits - segment_idx
            for shift in range(
                max(-segment_idx, length_diff - segments_after),
                min(segment_idx, length_diff + segments_after) + 1,
            ):
                segment = substring(line, start + shift + 1, stop - start)
                keys.append(xxhash64(shorter_length, lit(segment_idx), segment))
    return array(*keys)


def _find_candidate_lines(first_occurrences: DataFrame) -> DataFrame:
    """Return the keys of lines that may have a near duplicate. Only these need gap variants."""
    segment_keys = first_occurrences.select(
        *_LINE_KEY, explode("segments").alias("segment")
    )
    return _filter_duplicate_keys(segment_keys, "segment").select(_LINE_KEY)


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    return join_table(df, materialize(duplicate_keys), key, "left_semi")


def _fetch_lines(docs: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Look up the trimmed ``line`` for each distinct line key, returned as ``place``."""

    def extract_lines(lines: Column) -> Column:
        return transform(
            "line_nos",
            lambda i: struct(i.alias("line_no"), _trim_line(lines[i]).alias("line")),
        )

    matched_docs = join_texts(docs, materialize(_collect_line_numbers(line_keys)))
    matched_lines = matched_docs.select(
        *DOCUMENT_KEY, inline(let(_split_lines(col("text")), extract_lines))
    )
    return _pack_line_key(matched_lines, "line").distinct()


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return keys of lines that share a variant with an earlier line, verified by edit distance."""
    # Window partitions stay small: lines are distinct, so those sharing a variant differ only at
    # its gaps.
    earliest_key = F.min("place").over(Window.partitionBy("variant"))
    candidates = materialize(
        _generate_gap_variants(lines, max_edits)
        .select("place", earliest_key.alias("earlier"))
        .filter(col("earlier") != col("place"))
        .distinct()
    )
    earlier_lines = lines.toDF("earlier", "earlier_line")
    return (
        join_table(join_table(candidates, lines, "place"), earlier_lines, "earlier")
        .filter(_within_edit_distance(col("line"), col("earlier_line"), max_edits))
        .select("place")
    )


def _within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the edit distance between two lines is at most ``max_edits``.

    Strips the common prefix and suffix first, because Spark's ``levenshtein`` takes quadratic time
    even with a threshold, which is too slow for long lines.
    """

    def strip_common_affix(
        pair: Column, take_affix: Callable, take_rest: Callable
    ) -> Column:
        min_length = least(F.length(pair[0]), F.length(pair[1]))
        affix_length = binary_search_last(
            min_length, lambda n: take_affix(pair[0], n) == take_affix(pair[1], n)
        )
        return let(
            affix_length,
            lambda n: transform(pair, lambda line: take_rest(line, F.length(line) - n)),
        )

    without_prefix = let(
        array(left, right), lambda pair: strip_common_affix(pair, F.left, F.right)
    )
    without_affixes = let(
        without_prefix, lambda pair: strip_common_affix(pair, F.right, F.left)
    )
    return let(
        without_affixes, lambda pair: levenshtein(pair[0], pair[1], max_edits) >= 0
    )


def _generate_gap_variants(lines: DataFrame, num_gaps: int) -> DataFrame:
    """Generate a ``variant`` hash for each placement of ``num_gaps`` gaps that may have a match.

    The last gap is found by range refinement and never inserted explicitly. All variants with that
    gap in the same range (``stretch``) share the surrounding text, so the range is pruned if no
    other line has that text. Remaining ranges are split repeatedly, down to single positions. The
    row count per line is therefore logarithmic in its length, unless it has near duplicates that
    differ at positions throughout the line.
    """
    line = col("line")
    deleted_chars = explode(array(lit(0), lit(1)))
    for _ in range(num_gaps - 1):
        lines = materialize(
            lines.withColumn("at", explode(sequence(lit(1), F.length(line) + 1)))
            .withColumn("deleted", deleted_chars)
            .select(
                "place", overlay(line, lit(_GAP_MARKER), "at", "deleted").alias("line")
            )
            .distinct()
        )
    gap_ranges = (
        repartition_if_small(lines)
        .select("place", line.alias("stretch"), deleted_chars.alias("deleted"))
        .withColumn(
            "positions", F.length("stretch").cast("bigint") - col("deleted") + 1
        )
        .withColumn("variant", xxhash64("positions"))
    )
    while not gap_ranges.filter(col("positions") > _SPLIT_FANOUT).isEmpty():
        gap_ranges = materialize(
            _filter_duplicate_keys(
                materialize(_split_gap_ranges(gap_ranges)), "variant"
            )
        )
    return _split_gap_ranges(gap_ranges).select("place", "variant")


def _split_gap_ranges(gap_ranges: DataFrame) -> DataFrame:
    """Split each range of gap ``positions`` into subranges and hash the text around each one."""
    range_text = col("stretch")
    num_positions = col("positions")
    part = col("part")
    num_parts = least(num_positions, lit(_SPLIT_FANOUT))
    start, stop = (floor(num_positions * i / num_parts) for i in (part, part + 1))
    context = F.left(range_text, start), substring(
        range_text, stop + col("deleted"), num_positions - stop
    )
    return gap_ranges.withColumn(
        "part", explode(sequence(lit(0), num_parts - 1))
    ).select(
        "place",
        substring(range_text, start + 1, stop - start - 1 + col("deleted")).alias(
            "stretch"
        ),
        "deleted",
        (stop - start).alias("positions"),
        xxhash64("variant", part, *context).alias("variant"),
    )


def _rebuild_text(new_line_nos: Column, min_chars: int) -> Column:
    unique_line_nos = coalesce(new_line_nos, array().cast("array<int>"))

    def rebuild_from_lines(lines: Column) -> Column:
        formatting_line_nos = transform(
            lines,
            lambda line, i: when(
                ~_is_dedup_eligible(line, F.length(_trim_line(line)), min_chars), i
            ),
        )
        retained_line_nos = sort_array(
            concat(
                unique_line_nos, F.filter(formatting_line_nos, lambda i: i.isNotNull())
            )
        )
        return let(retained_line_nos, lambda line_nos: build_result(lines, line_nos))

    def build_result(lines: Column, retained_line_nos: Column) -> Column:
        text = array_join(transform(retained_line_nos, lambda i: lines[i]), "\n")
        has_text = col("text").isNotNull()
        return struct(
            when(has_text, text).alias("clean_text"),
            when(has_text, size(lines)).otherwise(0).cast("bigint").alias("n_lines"),
            (size(lines) - size(retained_line_nos))
            .cast("bigint")
            .alias("n_removed_lines"),
            size(unique_line_nos).cast("bigint").alias("n_new_lines"),
        )

    return let(_split_lines(sanitize_text()), rebuild_from_lines)
