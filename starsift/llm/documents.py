"""Helpers for adding results to a DataFrame without altering or colliding with other columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode_outer,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from starsift.operators.sizing import can_broadcast
from starsift.session import temporary_conf_defaults
from starsift.sources.scratch import materialize

# Text offsets are keyed by both id and text hash, so they remain valid if an id is reused.
# Sorting by this key, null ids first, also orders documents from earliest to latest.
DOCUMENT_KEY = ("doc_id", "text_key")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_key() -> dict[str, Column]:
    """Return the column expressions that compute :data:`DOCUMENT_KEY`, by name."""
    return {"doc_id": col("doc_id"), "text_key": xxhash64("text")}


def document_key_schema(docs: DataFrame) -> str:
    """Return the DDL for the :data:`DOCUMENT_KEY` columns, for use in a task's output schema."""
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key bigint"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key and sanitized text of each document."""
    key_columns = [expr.alias(name) for name, expr in document_key().items()]
    return docs.select(*key_columns, sanitize_text().alias("text"))


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once per row.

    The struct is wrapped in a generator because Spark would otherwise inline the whole expression
    into any downstream filter on one of its fields.
    """
    temp_name = unused_column_name(df, "result")
    with_struct = df.withColumn(temp_name, explode_outer(array(struct_expr)))
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a narrow materialized table as the hash join build side, to avoid sorting texts."""
    return broadcast(df) if can_broadcast(df) else df.hint("shuffle_hash")


def join_document_attributes(
    docs: DataFrame,
    attributes: DataFrame,
    build_result: Callable[[Mapping[str, Column]], Column],
    key_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left-join ``attributes`` and add the fields of the struct ``build_result`` derives from them.

    ``attributes`` must be materialized, with at most one row per ``doc_id``, or per document key if
    it has the full key. Its columns are null for unmatched documents. For rows that are not
    documents, pass custom join keys in ``key_exprs``.
    """
    key_exprs = key_exprs or document_key()
    aliases = {
        column: unused_column_name(docs, f"fact_{column}")
        for column in attributes.columns
    }
    attribute_columns = {column: col(name) for column, name in aliases.items()}
    key_aliases = {
        key: unused_column_name(docs, f"own_{key}")
        for key in key_exprs
        if key in attribute_columns
    }
    keyed = docs.withColumns(
        {name: key_exprs[key] for key, name in key_aliases.items()}
    )
    join_conditions = [
        col(name).eqNullSafe(attribute_columns[key])
        for key, name in key_aliases.items()
    ]
    joined = keyed.join(
        hint_hash_join(attributes).toDF(*aliases.values()), join_conditions, "left"
    )
    return with_struct_fields(joined, build_result(attribute_columns)).drop(
        *aliases.values(), *key_aliases.values()
    )


def join_texts(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join the sanitized ``text`` onto a materialized table by document key."""
    join_key = struct(*DOCUMENT_KEY).alias("document")
    texts = select_keyed_texts(docs).select(join_key, "text")
    return texts.join(
        hint_hash_join(attributes).select(join_key, "*"), "document"
    ).drop("document")


def materialize_and_clean_shuffle(
    df: DataFrame, folder: str | None = None
) -> DataFrame:
    """Materialize ``df`` and delete the shuffle files used to compute it.

    Spark otherwise retains them until the application's next garbage collection, so a multi-step
    job would need disk space for all of its shuffles at once.
    """
    with temporary_conf_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, folder)
