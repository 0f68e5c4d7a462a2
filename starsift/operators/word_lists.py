"""Replace the words of each text using a lookup table.

A small table is inlined in the query plan as a literal, so lookups run per row in the JVM without
a shuffle. A larger table falls back to an explode and join, with the same results.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from starsift.functions.arrays import nested_literal, lookup_sharded
from starsift.operators.joins import join_table
from starsift.sources.scratch import materialize

MAX_INLINE_WORDS = 50_000

# Maps a word and its lookup value (null if not found) to the word's replacement.
Replacement = Callable[[Column, Column], Column]


def replace_words(
    df: DataFrame,
    words: Column,
    lookup_df: DataFrame,
    replace_fn: Replacement,
    max_inline_words: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Add ``_replaced`` by applying ``replace_fn`` to each word and its value in ``lookup_df``."""
    hashed = lookup_df.select(F.hash("word").alias("hash"), "word", "value")
    entries = hashed.limit(max_inline_words + 1).collect()
    if len(entries) > max_inline_words:
        return _replace_by_join(df, words, lookup_df, replace_fn)
    shards = [{} for _ in range(len(entries) + 1)]
    for entry in entries:
        shards[entry.hash % len(shards)][entry.word] = entry.asDict(recursive=True)[
            "value"
        ]
    table = nested_literal(
        shards, f"array<map<string, {dict(lookup_df.dtypes)['value']}>>"
    )
    replaced = transform(
        words, lambda word: replace_fn(word, lookup_sharded(table, len(shards), word))
    )
    return df.withColumn("_replaced", replaced)


def _replace_by_join(
    df: DataFrame, words: Column, lookup_df: DataFrame, replace_fn: Replacement
) -> DataFrame:
    keyed = materialize(
        df.withColumns({"_words": words, "_row": monotonically_increasing_id()})
    )
    indexed_result = struct(
        "place", replace_fn(col("word"), col("value")).alias("result")
    )
    sorted_results = sort_array(
        collect_list(when(col("place").isNotNull(), indexed_result))
    )
    replaced = (
        keyed.filter(col("_words").isNotNull())
        .select("_row", posexplode_outer("_words").alias("place", "word"))
        .transform(join_table, materialize(lookup_df), "word", "left")
        .groupBy("_row")
        .agg(sorted_results["result"].alias("_replaced"))
    )
    return keyed.join(replaced, "_row", "left").select(*df.columns, "_replaced")
