"""Detect benchmark questions in a corpus, including variants with other numbers, names and units.

The corpus and benchmark are split into sliding token windows, hashed both verbatim and as
templates, and joined on the hash. A bounded-size bit filter of the benchmark hashes prunes nearly
all corpus windows before the join, with no false negatives.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    get,
    least,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)

from starsift.llm.batches import Batches, split_batches, build_keyed_batch
from starsift.llm.bit_filter import BitFilter
from starsift.llm.documents import (
    DOCUMENT_KEY,
    document_key_schema,
    select_keyed_texts,
    sanitize_text,
    materialize_and_clean_shuffle,
    join_document_attributes,
)
from starsift.llm.templates import SlotWords, Templates
from starsift.operators.joins import join_table

WINDOW_TOKENS = 13

# In shorter items, changing a name changes the question: "Who wrote <name>?" is not a template.
MIN_TEMPLATE_TOKENS = 6

# Fixed tokens required to distinguish a template match from an unrelated run of numbers and names.
MIN_FIXED_TOKENS = 3

# Sentinel for a fixed (non-slot) token in a window's slot back references.
_FIXED_TOKEN_REF = -1

_FILTER_BITS_PER_WINDOW = 4096
_WINDOW_SCHEMA = "position int, verbatim boolean, digest bigint, refs array<int>"
_COUNT_COLUMNS = ("verbatim_windows", "template_windows", "inconsistent_windows")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_fixed_tokens: int = MIN_FIXED_TOKENS,
    slot_words: SlotWords = SlotWords(),
) -> DataFrame:
    """Flag documents that share ``window`` consecutive tokens with a ``benchmark`` item.

    Matching ignores case and punctuation. Items shorter than a window must match in full, and items
    under six tokens must match verbatim. Only items with no tokens, such as null items, can never
    match.

    All template windows that align with a document are evaluated together. They must contain at
    least ``min_fixed_tokens`` fixed tokens, and the slots must be consistent: the document repeats
    a slot value exactly where the matched part of the item does.

    Adds ``contaminated``; the counts ``verbatim_windows``, ``template_windows`` and, for matches
    that fail the slot check, ``inconsistent_windows``; and the lowest matching ``item_id``, or
    null. Null or empty text is never flagged. Duplicate documents get identical results; duplicate
    items count once. Text is never truncated. Empty input produces empty output, and other columns
    pass through unless an added column has the same name.
    """
    item_windows = materialize_and_clean_shuffle(
        _benchmark_windows(benchmark, window, slot_words)
    )
    window_types = sorted(
        map(tuple, item_windows.select("width", "verbatim").distinct().collect())
    )
    bit_filter = BitFilter.of(item_windows, _FILTER_BITS_PER_WINDOW)
    doc_windows = select_keyed_texts(docs).mapInArrow(
        lambda batches: _candidate_windows(
            batches, window_types, slot_words, bit_filter
        ),
        f"{document_key_schema(docs)}, {_WINDOW_SCHEMA}",
    )
    matches = join_table(doc_windows, item_windows, ["verbatim", "digest"])
    return join_document_attributes(
        docs,
        materialize_and_clean_shuffle(
            _aggregate_document_matches(matches, min_fixed_tokens)
        ),
        _contamination_result,
    )


def _benchmark_windows(
    benchmark: DataFrame, window: int, slot_words: SlotWords
) -> DataFrame:
    """Return the benchmark's token windows, deduplicated across items."""
    is_template = ~col("verbatim")
    return (
        benchmark.select(col("item_id").cast("bigint"), sanitize_text().alias("text"))
        .mapInArrow(
            lambda batches: _widest_windows(batches, window, slot_words),
            f"item_id bigint, {_WINDOW_SCHEMA}",
        )
        .groupBy(
            "verbatim",
            "digest",
            size("refs").alias("width"),
            when(is_template, col("position")).alias("item_position"),
            when(is_template, col("refs")).alias("item_refs"),
        )
        .agg(F.min("item_id").alias("item_id"))
    )


def _widest_windows(batches: Batches, window: int, slot_words: SlotWords) -> Batches:
    """Yield each text's windows of ``window`` tokens, or the whole text if it is shorter."""
    for batch in split_batches(batches):
        templates = Templates.of(batch["text"], slot_words)
        max_widths = np.minimum(templates.tokens.counts, window)[
            templates.tokens.owners
        ]
        for width in np.unique(max_widths).tolist():
            starts = templates.tokens.window_starts(width)
            starts = starts[max_widths[starts] == width]
            yield from _window_rows(batch, templates, starts, width, verbatim=True)
            if width >= min(MIN_TEMPLATE_TOKENS, window):
                yield from _window_rows(batch, templates, starts, width, verbatim=False)


def _candidate_windows(
    batches: Batches,
    window_types: list[tuple[int, bool]],
    slot_words: SlotWords,
    bit_filter: BitFilter,
) -> Batches:
    """Yield windows that pass the bit filter, for each (width, verbatim) pair in the benchmark."""
    for batch in split_batches(batches):
        templates = Templates.of(batch["text"], slot_words)
        for width, verbatim in window_types:
            starts = templates.tokens.window_starts(width)
            is_candidate = bit_filter.may_hold(
                templates.digests(starts, width, verbatim)
            )
            yield from _window_rows(
                batch, templates, starts[is_candidate], width, verbatim
            )


def _window_rows(
    batch: pa.RecordBatch,
    templates: Templates,
    starts: np.ndarray,
    width: int,
    verbatim: bool,
) -> Batches:
    token_indices = starts[:, None] + np.arange(width)
    if not verbatim:
        # Drop slot-only windows: they add no fixed tokens and would match any table of numbers.
        token_indices = token_indices[~templates.is_slot[token_indices].all(axis=1)]
    if len(starts := token_indices[:, 0]):
        row_indices = templates.tokens.owners[starts]
        refs = np.where(
            templates.is_slot[token_indices],
            templates.back_references[token_indices],
            _FIXED_TOKEN_REF,
        ).ravel()
        yield build_keyed_batch(
            batch.drop_columns("text"),
            row_indices,
            position=(starts - templates.tokens.offsets[row_indices]).astype(np.int32),
            verbatim=np.full(len(starts), verbatim),
            digest=templates.digests(starts, width, verbatim),
            refs=pa.ListArray.from_arrays(np.arange(len(starts) + 1) * width, refs),
        )


def _aggregate_document_matches(matches: DataFrame, min_fixed_tokens: int) -> DataFrame:
    """Aggregate matches per document, evaluating windows at the same alignment offset together."""
    position = col("position")

    def get_conflict_position(doc_ref: Column, index: Column) -> Column:
        item_ref = get("item_refs", index)
        nearest_ref = least(nullif(doc_ref, lit(0)), nullif(item_ref, lit(0)))
        return when(doc_ref != item_ref, position + index - nearest_ref)

    last_conflict = coalesce(
        array_max(transform("refs", get_conflict_position)), lit(-1)
    )
    fixed_positions = array_compact(
        transform(
            "refs",
            lambda doc_ref, index: when(doc_ref == _FIXED_TOKEN_REF, position + index),
        )
    )
    alignment_keys = [*DOCUMENT_KEY, "verbatim", "shift"]
    verbatim = col("verbatim")
    consistent = col("consistent")
    count_conditions = dict(
        zip(_COUNT_COLUMNS, (verbatim, ~verbatim & consistent, ~consistent))
    )
    return (
        matches.withColumn("shift", position - col("item_position"))
        .groupBy(*alignment_keys, "position")
        .agg(
            F.min(struct(last_conflict.alias("disputed"), "item_id")).alias("best"),
            first(when(~verbatim, fixed_positions)).alias("fixed"),
        )
        .groupBy(alignment_keys)
        .agg(
            # Ignore conflicts with slots that precede the matched span.
            (F.max("best.disputed") < F.min(position)).alias("consistent"),
            F.count("*").alias("windows"),
            F.min("best.item_id").alias("item_id"),
            size(array_distinct(flatten(collect_list("fixed")))).alias("fixed_tokens"),
        )
        .filter(verbatim | (col("fixed_tokens") >= min_fixed_tokens))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *(
                F.sum(when(condition, col("windows"))).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.min(when(consistent, col("item_id"))).alias("item_id"),
        )
    )


def _contamination_result(found: Mapping[str, Column]) -> Column:
    counts = {name: coalesce(found[name], lit(0)) for name in _COUNT_COLUMNS}
    return struct(
        (counts["verbatim_windows"] + counts["template_windows"] > 0).alias(
            "contaminated"
        ),
        *(count.alias(name) for name, count in counts.items()),
        found["item_id"].alias("item_id"),
    )
