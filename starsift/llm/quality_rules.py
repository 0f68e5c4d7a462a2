"""Rule-based quality filtering using text statistics and per-language reference distributions.

Prose in a given language has stable character-class and common-word distributions; navigation
menus, all-caps text and spam deviate from them. Both histograms are compared with the language's
reference by Jensen-Shannon distance. Everything uses built-in Spark functions and runs in the JVM,
and document text is never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    explode_outer,
    lit,
    median,
    octet_length,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from starsift.functions.arrays import let
from starsift.llm import histograms, text_counts
from starsift.llm.documents import sanitize_text, unused_column_name, with_struct_fields
from starsift.operators.joins import join_table
from starsift.operators.ordering import top_per_group
from starsift.sources.scratch import materialize

COMMON_WORDS = 24
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SHORT_WORD_BYTES = 6
_WORD_BUCKETS = 2**12


@dataclass(frozen=True)
class QualityThresholds:
    """Rejection thresholds, and the minimum sample sizes for comparing histograms."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_judged_chars: int = 100
    min_judged_words: int = 30
    max_char_distance: float = 0.18
    max_word_distance: float = 0.22


def build_language_references(
    docs: DataFrame, common_words: int = COMMON_WORDS
) -> DataFrame:
    """Build one row of reference histograms per ``lang``, treating null as a separate language.

    ``char_counts`` holds each character class's median count per thousand characters, which is
    robust to low-quality outliers. ``word_counts`` holds the count of each of the language's
    ``common_words``, followed by the total for all other words. Common words are the most frequent
    unnormalised words that contain no comma, with ties broken by sort order.
    """
    texts = docs.select("lang", sanitize_text().alias("text"))
    # Spark's exact median keeps a count per distinct value; rounding caps the cardinality at 1,001.
    class_indices = range(text_counts.CLASS_COUNT)
    medians = [median(F.round(1000 * col("shares")[i])) for i in class_indices]
    proportions = histograms.normalize_counts(
        text_counts.count_char_classes(col("text"))
    )
    char_stats = (
        texts.select("lang", explode_outer(array(proportions)).alias("shares"))
        .groupBy("lang")
        .agg(array(*medians).alias("char_counts"))
    )
    ranked = sort_array(collect_list(struct("rank", "word", "count")))
    total = col("ranked")[0]
    top_words = F.slice("ranked", 2, common_words)
    word_stats = (
        _most_common_words(texts, common_words)
        .groupBy(col("lang").alias("of_lang"))
        .agg(ranked.alias("ranked"))
    )
    return char_stats.join(word_stats, col("lang").eqNullSafe(col("of_lang"))).select(
        "lang",
        "char_counts",
        top_words["word"].alias("common_words"),
        histograms.append_remainder(top_words["count"], total["count"]).alias(
            "word_counts"
        ),
    )


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Check each full ``text`` against the :func:`build_language_references` row for its ``lang``.

    Words are delimited by ASCII whitespace. Adds ``n_words``; ``word_chars`` (code points in
    words); ``n_symbols``; ``n_dup_lines`` (non-blank lines that duplicate an earlier line);
    ``n_repeat_words`` (words covered by a repeated trigram); ``base_failed`` (too few or mostly
    repeated words); ``char_distance`` and ``word_distance`` (0 to 1); and ``kept``. Distance
    thresholds are widened to allow for sampling noise in short texts.

    A distance is null, and never causes rejection, if the text is below the minimum length or its
    language has no reference. For a null language only character histograms are compared, since
    such texts share no common words. Null text has no words and fails. Rows are evaluated
    independently, so duplicate rows get identical results. Empty input yields empty output, and
    existing columns are preserved unless an output column has the same name.
    """
    prefixes = ("language", "reference", "text", "coded")
    temp_cols = {prefix: unused_column_name(docs, prefix) for prefix in prefixes}
    _, reference, text, encoded = map(col, temp_cols.values())
    join_key = struct(col("lang").alias("lang"))
    keyed_references = references.select(join_key, struct("*"))
    lookup = materialize(
        keyed_references.toDF(temp_cols["language"], temp_cols["reference"])
    )
    max_common_words = (
        lookup.agg(F.max(size(reference["common_words"]))).first()[0] or 0
    )

    def encode_words(words: Column) -> Column:
        ranks = text_counts.common_word_ranks(words, reference["common_words"])
        return struct(
            text_counts.packed_windows(words).alias("windows"), ranks.alias("ranks")
        )

    # Encode words as integers up front. Spark codegen only covers the later steps outside a lambda.
    windows = encoded["windows"]
    ranks = encoded["ranks"]
    sorted_encoding = struct(
        sort_array(windows).alias("windows"), array_remove(ranks, 0).alias("ranks")
    )
    rank_counts = histograms.rank_histogram(ranks, max_common_words)
    counted_encoding = struct(windows.alias("windows"), rank_counts.alias("uses"))
    encoded_docs = (
        join_table(
            docs.withColumn(temp_cols["language"], join_key),
            lookup,
            temp_cols["language"],
            "left",
        )
        .withColumn(temp_cols["text"], sanitize_text())
        .withColumn(temp_cols["coded"], let(text_counts.tokenize(text), encode_words))
        .withColumn(temp_cols["coded"], sorted_encoding)
        .withColumn(temp_cols["coded"], counted_encoding)
    )
    word_counts = F.slice(encoded["uses"], 1, array_size(reference["common_words"]))
    metrics = struct(
        size(windows).alias("n_words"),
        text_counts.count_duplicate_lines(text).alias("n_dup_lines"),
        text_counts.count_words_in_repeated_windows(text, windows).alias(
            "n_repeat_words"
        ),
        text_counts.count_char_classes(text).alias("char_counts"),
        histograms.append_remainder(word_counts, size(windows)).alias("word_counts"),
    )
    result = let(
        metrics, lambda row_metrics: _evaluate_rules(row_metrics, reference, thresholds)
    )
    return with_struct_fields(encoded_docs, result).drop(*temp_cols.values())


def _most_common_words(texts: DataFrame, limit: int) -> DataFrame:
    """Return each language's top ``limit`` words, plus its total word ``count`` at ``rank`` 0.

    Long words make up most of the vocabulary but are rarely frequent. They are therefore counted
    by hash bucket first, and individually only if the bucket's count reaches the top-k cutoff.
    """
    word, count = col("word"), col("count")
    normalized = texts.withColumn("text", text_counts.single_line(col("text")))
    words = text_counts.split_words(col("text"))
    tokens = normalized.select("lang", explode_outer(words).alias("word"))
    bucket = when(
        octet_length(word) > _SHORT_WORD_BYTES, pmod(F.hash(word), _WORD_BUCKETS)
    )
    tokens = tokens.withColumn("bucket", bucket)
    short_word = when(col("bucket").isNull(), word).alias("word")
    grouped = tokens.groupBy("lang", "bucket", short_word)
    counts = materialize(grouped.agg(F.count(word).alias("count")))

    def select_top_words(word_counts: DataFrame) -> DataFrame:
        eligible = word_counts.filter(~word.contains(",")).select("lang", word, count)
        return top_per_group(eligible, ["lang"], [count.desc(), word], limit, "rank")

    top_words = materialize(select_top_words(counts))
    join_key = struct("lang").alias("key")
    cutoffs = top_words.filter(col("rank") == limit).select(
        join_key, count.alias("bar")
    )
    buckets = join_table(
        counts.filter("bucket IS NOT NULL").select(join_key, "*"),
        cutoffs,
        "key",
        "left",
    )
    candidate_buckets = materialize(buckets.filter(count >= coalesce("bar", lit(0))))
    if not candidate_buckets.isEmpty():
        candidates = join_table(
            tokens.select(join_key, "*"),
            candidate_buckets,
            ["key", "bucket"],
            "left_semi",
        )
        top_words = select_top_words(
            candidates.groupBy("lang", word).count().unionByName(top_words.drop("rank"))
        )
    totals = counts.groupBy("lang").agg(
        F.sum(count).alias("count"), lit(0).alias("rank")
    )
    return top_words.unionByName(totals, allowMissingColumns=True)


def _evaluate_rules(
    metrics: Column, reference: Column, thresholds: QualityThresholds
) -> Column:
    char_counts = metrics["char_counts"]
    count_exprs = (
        metrics["n_words"],
        histograms.total(char_counts) - char_counts[text_counts.SPACES],
        char_counts[text_counts.SYMBOLS],
        metrics["n_dup_lines"],
        metrics["n_repeat_words"],
    )
    counts = {
        name: expr.cast("bigint") for name, expr in zip(COUNT_COLUMNS, count_exprs)
    }
    is_repetitive = (
        100 * counts["n_repeat_words"]
        > thresholds.max_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < thresholds.min_words) | is_repetitive

    def build_result(checks: Column) -> Column:
        char_check, word_check = checks[0], checks[1]
        return struct(
            *(count.alias(name) for name, count in counts.items()),
            base_failed.alias("base_failed"),
            (~(base_failed | char_check["too_far"] | word_check["too_far"])).alias(
                "kept"
            ),
            char_check["distance"].alias("char_distance"),
            word_check["distance"].alias("word_distance"),
        )

    ref_char_counts = reference["char_counts"]
    ref_word_counts = when(reference["lang"].isNotNull(), reference["word_counts"])
    word_counts = metrics["word_counts"]
    comparisons = array(
        _compare_histograms(
            char_counts,
            ref_char_counts,
            thresholds.min_judged_chars,
            thresholds.max_char_distance,
        ),
        _compare_histograms(
            word_counts,
            ref_word_counts,
            thresholds.min_judged_words,
            thresholds.max_word_distance,
        ),
    )
    return let(comparisons, build_result)


def _compare_histograms(
    counts: Column, reference: Column, min_size: int, max_distance: float
) -> Column:
    def check_distance(
        sample_size: Column, num_bins: Column, distance: Column
    ) -> Column:
        # A random sample's expected squared distance is num_bins / (8 ln 2 sample_size); allow 3x.
        threshold = sqrt(max_distance**2 + 0.54 * try_divide(num_bins, sample_size))
        exceeds_threshold = coalesce(distance > threshold, lit(False))
        return struct(distance.alias("distance"), exceeds_threshold.alias("too_far"))

    def compare_to_reference(observed: Column) -> Column:
        sample_size = histograms.total(observed)
        distance = when(
            sample_size >= min_size,
            histograms.jensen_shannon_distance(observed, reference),
        )
        return let(
            distance, lambda value: check_distance(sample_size, size(observed), value)
        )

    return let(counts, compare_to_reference)
