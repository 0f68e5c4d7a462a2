"""Format conversations as training text, with a loss flag on every segment.

A :class:`ChatTemplate` defines the markers, the roles to train on, and a finite-state machine whose
state is the previous turn's role. Since a turn depends only on that state, long conversations are
processed in parallel chunks and are never collected into a single row.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    floor,
    inline,
    lag,
    lead,
    lit,
    regexp_replace,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.errors import InvalidInputError
from starsift.functions.arrays import nested_literal
from starsift.llm.batches import Batches
from starsift.llm.documents import sanitize_text
from starsift.operators.joins import join_table
from starsift.operators.ordering import add_sequential_ids
from starsift.sources.scratch import materialize

CHUNK_TURNS = 1024

# Null or duplicate turn numbers can skew a chunk. Split it above this multiple of the chunk size.
_SKEW_THRESHOLD = 64

_CHUNK_KEY = ["conversation", "chunk", "part"]
_TURN_ORDER = ["turn", "role", "text"]

_SUMMARY_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint, valid boolean"""


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format and allowed role transitions. Defaults to ChatML.

    A turn is ``turn_start``, the role, a newline, the text, ``turn_end`` and a newline. Roles and
    texts are escaped by doubling backslashes and inserting one into any embedded marker, so a
    message can't inject a turn and can be restored exactly. Markers must have at least two
    characters and contain no backslash or newline.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    first_roles: Sequence[str] = ("system", "user")
    next_roles: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    last_roles: Sequence[str] = ("assistant",)
    trained_roles: Sequence[str] = ("assistant",)
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^\\\n]{2,}", marker)
            for marker in (self.turn_start, self.turn_end)
        ):
            raise ValueError(
                "A marker needs two characters and holds no backslash or line break."
            )

    def escaped(self, text: Column) -> Column:
        markers = (self.turn_start, self.turn_end)
        patterns = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
        ]
        # A trailing marker prefix could combine with the following turn_end to form a full marker.
        patterns += [
            rf"{re.escape(marker[0])}(?={re.escape(marker[1:prefix_len])}\z)"
            for marker in markers
            for prefix_len in range(1, len(marker))
            if self.turn_end.startswith(marker[prefix_len:])
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescaped(text: str) -> str:
        return re.sub(r"\\(.?)", r"\1", text, flags=re.DOTALL)

    def violation(self, prev_role: Column, role: Column, is_last: Column) -> Column:
        """Return the role-order violation, or null if valid. ``prev_role`` is null at the start."""
        transitions = nested_literal(
            dict(self.next_roles), "map<string, array<string>>"
        )
        is_allowed = coalesce(array_contains(transitions[prev_role], role), lit(False))
        return (
            when(prev_role.isNull() & ~role.isin(*self.first_roles), "bad_first_role")
            .when(prev_role.isNotNull() & ~is_allowed, "bad_transition")
            .when(is_last & ~role.isin(*self.last_roles), "bad_last_role")
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    chunk_turns: int = CHUNK_TURNS,
) -> DataFrame:
    """Format each row of ``conv_id``, ``turn``, ``role`` and ``text`` as three segments.

    A segment has ``conv_id``; 0-based ``turn_no`` and ``segment_no``; ``role``; ``kind`` (header,
    content or footer); ``text``; the ``loss`` flag; and the turn's ``violation``, if any.
    Concatenating a conversation's segments in order gives its training text. Out-of-order turns are
    flagged but still formatted, and the state machine continues from their role.

    Null texts and roles become empty strings. Null turns sort last, ties are broken by role and
    text, and duplicate rows count as separate turns; any resulting skew is spread across tasks.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, text is never
    truncated, and empty input gives empty output.
    """
    rows = turns.select(
        struct(col("conv_id").cast("bigint").alias("id")).alias("conversation"),
        coalesce(floor(col("turn") / chunk_turns), lit(2**63 - 1)).alias("chunk"),
        lit(0).cast("bigint").alias("part"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    is_crowded = col("turns") > _SKEW_THRESHOLD * chunk_turns
    boundaries = materialize(_chunk_borders(rows, is_crowded))
    if not (skewed_chunks := boundaries.where(is_crowded)).isEmpty():
        rows = _split_skewed_chunks(
            rows, materialize(skewed_chunks.select(_CHUNK_KEY)), chunk_turns
        )
        boundaries = materialize(_chunk_borders(rows, is_crowded))

    window = Window.partitionBy(_CHUNK_KEY).orderBy(_TURN_ORDER)
    role = col("role")
    prev_role = coalesce(lag(role).over(window), "state_before")
    is_last = lead(role).over(window).isNull() & col("next_chunk").isNull()
    turn_no = coalesce("turns_before", lit(0)) + row_number().over(window) - 1

    is_trained_role = role.isin(*template.trained_roles)
    role_line = template.escaped(concat(role, lit("\n")))
    header = concat(
        lit(template.turn_start), regexp_replace(role_line, r"\n(?!\z)", r"\\$0")
    )
    segment_specs = {
        "header": (header, lit(False)),
        "content": (template.escaped(col("text")), is_trained_role),
        "footer": (
            lit(f"{template.turn_end}\n"),
            is_trained_role & lit(template.train_on_turn_end),
        ),
    }
    segments = [
        struct(
            (col("turn_no") * len(segment_specs) + index).alias("segment_no"),
            lit(kind).alias("kind"),
            text.alias("text"),
            loss.alias("loss"),
        )
        for index, (kind, (text, loss)) in enumerate(segment_specs.items())
    ]
    return (
        join_table(rows, boundaries, _CHUNK_KEY, "left")
        .withColumns(
            {
                "turn_no": turn_no,
                "violation": template.violation(prev_role, role, is_last),
            }
        )
        .select(
            col("conversation.id").alias("conv_id"),
            "turn_no",
            "role",
            inline(array(*segments)),
            "violation",
        )
    )


def audit_conversations(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit formatted conversations by parsing their text into turns using only the markers.

    Returns one row per conversation: ``n_turns``; ``turns_sha256``, over each turn's unescaped role
    and text, each followed by a newline; ``loss_chars`` and ``loss_sha256``, over the unescaped
    loss-flagged text; ``formatted_chars``; and ``valid``, true if no turn has a violation. Hashing
    is sequential, so each conversation is streamed through a single task, one turn at a time.
    """
    schema = StructType.fromDDL(_SUMMARY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        summaries = (
            dict(
                zip(
                    arrow_schema.names,
                    (conv_id, *_summarize_conversation(conv_rows, template)),
                )
            )
            for conv_id, conv_rows in groupby(rows, lambda row: row[0])
        )
        while summary_batch := list(islice(summaries, 4096)):
            yield pa.RecordBatch.from_pylist(summary_batch, arrow_schema)

    return (
        segments.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment_no")
        .select("conv_id", "text", "loss", col("violation").isNull())
        .mapInArrow(audit_partition, schema)
    )


def _split_skewed_chunks(
    rows: DataFrame, skewed_chunks: DataFrame, turns_per_part: int
) -> DataFrame:
    """Split ``skewed_chunks`` into consecutive parts using a single distributed sort."""
    # Salting lets even identical rows land in different range partitions.
    skewed_rows = join_table(
        rows.withColumn("salt", spark_partition_id()),
        skewed_chunks,
        _CHUNK_KEY,
        "left_semi",
    )
    numbered = add_sequential_ids(
        skewed_rows, [*_CHUNK_KEY, *_TURN_ORDER, "salt"], "number"
    )
    split_rows = numbered.withColumn("part", floor(col("number") / turns_per_part))
    return join_table(rows, skewed_chunks, _CHUNK_KEY, "left_anti").unionByName(
        split_rows.select(rows.columns)
    )


def _chunk_borders(rows: DataFrame, is_crowded: Column) -> DataFrame:
    """Get the turn offset, previous role and next chunk for chunks with skew or adjacent chunks."""
    window = Window.partitionBy("conversation").orderBy("chunk", "part")
    return (
        rows.groupBy(_CHUNK_KEY)
        .agg(count("*").alias("turns"), F.max(struct("turn", "role")).alias("last"))
        .select(
            *_CHUNK_KEY,
            "turns",
            (F.sum("turns").over(window) - col("turns")).alias("turns_before"),
            lag("last.role").over(window).alias("state_before"),
            lead("chunk").over(window).alias("next_chunk"),
        )
        .where(
            col("state_before").isNotNull() | col("next_chunk").isNotNull() | is_crowded
        )
    )


def _summarize_conversation(segments: Iterator[tuple], template: ChatTemplate) -> tuple:
    start = re.escape(template.turn_start)
    end = re.escape(template.turn_end)
    turn_pattern = re.compile(rf"{start}((?:[^\\\n]|\\.)*)\n(.*?){end}\n", re.DOTALL)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    buffer, valid = "", True
    for _, text, loss, is_allowed in segments:
        formatted_chars += len(text)
        valid &= is_allowed
        if loss:
            unescaped_text = template.unescaped(text)
            loss_hash.update(unescaped_text.encode())
            loss_chars += len(unescaped_text)
        buffer += text
        while turn_match := turn_pattern.match(buffer):
            role, content = map(template.unescaped, turn_match.groups())
            turns_hash.update(f"{role}\n{content}\n".encode())
            turn_count = turn_count + 1
            buffer = buffer[turn_match.end() :]
    if buffer:
        raise InvalidInputError(
            f"This is no whole turn of the template: {buffer[:80]!r}"
        )
    return (
        turn_count,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        valid,
    )
