"""Collocation extraction: frequent phrases whose words co-occur far more often than by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from starsift.llm.documents import materialize_and_clean_shuffle
from starsift.llm.frequent_phrases import (
    MAX_WORDS,
    MIN_COUNT,
    SHARD_BYTES,
    count_frequent_phrases,
)
from starsift.operators.joins import join_table
from starsift.operators.ordering import top_per_group

PHRASES_PER_LANGUAGE = 2000
ABSORBED_PERCENT = 100


def find_collocations(
    docs: DataFrame,
    limit: int = PHRASES_PER_LANGUAGE,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    absorbed_percent: int = ABSORBED_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the ``limit`` highest-scoring collocations for each ``lang``.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. Each is scored
    by its lowest-scoring two-way split, with ties going to the first split. ``score`` is the exact
    floor of 1000 times the ratio of observed to expected frequency, computed from the phrase's
    ``uses``, the split's ``left_uses`` and ``right_uses``, and the language's ``n_words``. A phrase
    is excluded if a longer phrase containing it accounts for at least ``absorbed_percent`` of its
    occurrences. ``rank`` starts at 1 and orders by descending score, then descending frequency,
    then phrase in byte order.

    Words and phrases are defined as in :func:`count_frequent_phrases`. Null text is treated as
    empty, a null language as ``und``, and duplicate rows are each counted. Text is never truncated.
    Empty input produces empty output, and other columns are ignored.
    """
    counts = count_frequent_phrases(docs, min_count, max_words, shard_bytes)
    words, frequency = col("words"), col("uses")
    phrases = counts.withColumn("words", split("phrase", " ")).filter(size(words) > 1)

    # One-word extensions suffice: if any longer phrase subsumes a phrase, one of those does too.
    subphrase = explode(
        array(_split_phrase(size(words) - 1)[0], _split_phrase(lit(1))[1])
    ).alias("phrase")
    extension_counts = (
        phrases.select("lang", subphrase, frequency)
        .groupBy("lang", "phrase")
        .agg(F.max(frequency).alias("most"))
    )
    is_not_subsumed = col("most").isNull() | (
        100 * col("most") < absorbed_percent * frequency
    )
    candidates = phrases.join(extension_counts, ["lang", "phrase"], "left").filter(
        is_not_subsumed
    )
    splits = candidates.withColumn("cut", explode(sequence(lit(1), size(words) - 1)))
    left, right = _split_phrase(col("cut"))
    splits = materialize_and_clean_shuffle(
        splits.select(
            "lang", "phrase", frequency, "cut", left.alias("left"), right.alias("right")
        )
    )

    word_totals = materialize_and_clean_shuffle(
        counts.filter(col("phrase") == "").select("lang", frequency.alias("n_words"))
    )
    splits = join_table(splits, word_totals, "lang")
    for side in ("left", "right"):
        splits = join_table(
            splits, counts.toDF("lang", side, f"{side}_uses"), ["lang", side]
        )
    score = call_function(
        "div",
        _decimal_product("uses", "n_words") * 1000,
        _decimal_product("left_uses", "right_uses"),
    )
    min_score_split = F.min(
        struct(score.alias("score"), "cut", "left_uses", "right_uses")
    )
    scored = splits.groupBy("lang", "phrase", frequency, "n_words").agg(
        min_score_split.alias("weakest")
    )
    return _best(scored.select("*", "weakest.*"), limit).select(
        "lang",
        "rank",
        "phrase",
        frequency,
        "left_uses",
        "right_uses",
        "n_words",
        "score",
    )


def _split_phrase(after: Column) -> tuple[Column, Column]:
    """Split ``words`` into two phrases: the first ``after`` words and the remainder."""
    parts = F.slice("words", 1, after), F.slice("words", after + 1, size("words"))
    return array_join(parts[0], " "), array_join(parts[1], " ")


def _decimal_product(first: str, second: str) -> Column:
    return col(first).cast("decimal(19, 0)") * col(second).cast("decimal(19, 0)")


def _best(scored: DataFrame, limit: int) -> DataFrame:
    """Select the top phrases with a salted two-stage rank, so no task sorts a whole language."""
    num_partitions = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_by = [desc("score"), desc("uses"), "phrase"]
    salted = scored.withColumn("share", pmod(xxhash64("phrase"), num_partitions))
    top_per_salt = top_per_group(salted, ["lang", "share"], order_by, limit, "rank")
    return top_per_group(top_per_salt, ["lang"], order_by, limit, "rank")
