"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
)

from starsift.llm.batches import Batches, chunk_slices
from starsift.llm.documents import (
    sanitize_text,
    unused_column_name,
    materialize_and_clean_shuffle,
    with_struct_fields,
)
from starsift.llm.hashing import GOLDEN_RATIO_64, SparseRows
from starsift.operators.joins import join_table
from starsift.operators.ordering import add_sequential_ids

UNDETERMINED = "und"

# Below this confidence score, a text's language is considered ambiguous.
MIN_SCORE = 0.65

# A broadcast matrix has at most this many cells (128 MB). More languages require extra passes.
MATRIX_CELLS = 2**25

# A task flushes partial n-gram counts once it has buffered this many (64 MB).
_MAX_COUNT_CELLS = 2**23

# Each language's n-gram distribution is interpolated with the pooled distribution at this weight.
# Unlike additive smoothing, this doesn't favour languages with little training text.
_SMOOTHING_WEIGHT = 0.01

# Overlapping n-grams are highly correlated, so the raw posterior is 1 for nearly any text. The
# score is tempered to an effective sample size of one n-gram per character, capped at this value,
# so a mixed-language text gets low confidence regardless of its length.
_INDEPENDENT_NGRAMS = 20

_CHUNK_BYTES = 2**17

# A text's most likely language so far, its tempered log likelihood, and the sum of all languages'
# likelihoods relative to the best one.
_BEST_LANGUAGE_SCHEMA = "lang: string, top: double, mass: double"


@dataclass(frozen=True)
class CharacterNGrams:
    """Character n-grams of length up to ``longest``, hashed into ``2**bits`` buckets.

    Letters are lower-cased, and the characters between two words collapse to a single space.
    """

    longest: int = 4
    bits: int = 17

    def hits(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and hash bucket of every n-gram, one n-gram length at a time."""
        text_indices, characters = _normalized_code_points(texts)
        hashes = np.zeros(len(characters) + 1, np.uint32)
        for offset in range(self.longest):
            hashes = ((hashes ^ (hashes >> 15))[:-1] + characters[offset:]) * np.uint32(
                GOLDEN_RATIO_64 >> 32
            )
            in_same_text = text_indices[: len(hashes)] == text_indices[offset:]
            yield text_indices[offset:][in_same_text], hashes[in_same_text] >> (
                32 - self.bits
            )


@dataclass(frozen=True)
class LanguageModel:
    """Materialized n-gram ``counts`` per ``lang`` and ``bucket``, with per-language ``totals``."""

    counts: DataFrame
    totals: DataFrame
    grams: CharacterNGrams

    @property
    def languages(self) -> list[str]:
        return sorted(row.lang for row in self.totals.collect())

    def matrices(
        self, max_cells: int
    ) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Yield batches of languages with their log priors and per-bucket log probabilities."""
        num_languages, num_docs = self.totals.agg(
            count("*"), F.sum("documents")
        ).first()
        num_buckets = 2**self.grams.bits
        lang_index = col("number")
        probs = join_table(self.counts, self.totals, "lang").select(
            lang_index.cast("int"),
            "bucket",
            (col("hits") / col("all_hits")).alias("share"),
        )
        # Sum as decimals so the result doesn't depend on row order.
        prob_sum = (
            F.sum(col("share").cast("decimal(28, 18)")).cast("double").alias("share")
        )
        pooled = _collect_matrix(
            probs.groupBy(lit(0).alias("row"), "bucket").agg(prob_sum), 1, num_buckets
        )
        pooled = (pooled + 1 / num_buckets) / (num_languages + 1)
        for start in range(0, num_languages, step := max(max_cells // num_buckets, 1)):
            in_batch = lang_index.between(start, start + step - 1)
            rows = sorted(self.totals.filter(in_batch).collect())
            lang_probs = _collect_matrix(
                probs.filter(in_batch).withColumn("number", lang_index - start),
                len(rows),
                num_buckets,
            )
            log_priors = np.log([row.documents / num_docs for row in rows])
            smoothed = (1 - _SMOOTHING_WEIGHT) * lang_probs + _SMOOTHING_WEIGHT * pooled
            yield [row.lang for row in rows], log_priors, np.log(smoothed, out=smoothed)


def fit_language_model(
    examples: DataFrame, ngrams: CharacterNGrams = CharacterNGrams()
) -> LanguageModel:
    """Count the n-grams of each full ``text`` by ``lang``, for any number of languages.

    Rows with a null in either column, or the language ``und``, are skipped. Rows are not
    deduplicated. Counts are pre-aggregated per task, so the shuffle doesn't grow with text size.
    """
    hits = col("hits")
    is_ngram = col("bucket") < 2**ngrams.bits
    counts = materialize_and_clean_shuffle(
        examples.filter((col("lang") != UNDETERMINED) & col("text").isNotNull())
        .select("lang", sanitize_text().alias("text"))
        .mapInArrow(
            lambda batches: _count(batches, ngrams),
            "lang string, bucket int, hits bigint",
        )
        .groupBy("lang", "bucket")
        .agg(F.sum(hits).alias("hits"))
    )
    totals = counts.groupBy("lang").agg(
        F.sum(when(is_ngram, hits)).alias("all_hits"),
        F.sum(when(~is_ngram, hits)).alias("documents"),
    )
    indexed_totals = add_sequential_ids(totals.dropna(), ["lang"], "number", after=-1)
    return LanguageModel(counts.filter(is_ngram), indexed_totals, ngrams)


def identify_language(
    docs: DataFrame, model: LanguageModel, matrix_cells: int = MATRIX_CELLS
) -> DataFrame:
    """Add ``lang_pred`` and its tempered posterior ``score``, based only on the full ``text``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Ties go to the language that sorts first, and identical texts get identical
    results. Empty input gives an empty result. Other columns pass through unless an added column
    has the same name.
    """
    state_column = unused_column_name(docs, "leader")
    broadcast_matrix = None
    initial_state = struct(lit(UNDETERMINED), lit(-np.inf), lit(0.0)).cast(
        f"struct<{_BEST_LANGUAGE_SCHEMA}>"
    )
    scored = docs.withColumn(state_column, initial_state)
    state = col(state_column)
    for matrix in model.matrices(matrix_cells):
        if broadcast_matrix:
            scored = materialize_and_clean_shuffle(scored)
            broadcast_matrix.destroy()
        broadcast_matrix = docs.sparkSession.sparkContext.broadcast(matrix)
        scored = scored.withColumn(
            state_column, _update_best_language(state, broadcast_matrix, model.grams)
        )
    score = coalesce(try_divide(lit(1.0), state["mass"]), lit(0.0))
    prediction = struct(state["lang"].alias("lang_pred"), score.alias("score"))
    return with_struct_fields(scored, prediction).drop(state_column)


def _collect_matrix(cells: DataFrame, *shape: int) -> np.ndarray:
    """Collect (row, column, ``share``) entries into a dense matrix. ``shape`` bounds their size."""
    float_cells = cells.withColumn("share", col("share").cast("float"))
    rows, columns, values = (
        column.to_numpy() for column in float_cells.toArrow().columns
    )
    matrix = np.zeros(shape, np.float32)
    matrix[rows, columns] = values
    return matrix


def _update_best_language(
    state: Column, broadcast_matrix: Broadcast, ngrams: CharacterNGrams
) -> Column:
    """Update each text's best-language state by scoring the languages in ``broadcast_matrix``."""

    @arrow_udf(f"struct<{_BEST_LANGUAGE_SCHEMA}>")
    def update_state(texts: pa.Array, states: pa.Array) -> pa.Array:
        return _update_best_language_batch(broadcast_matrix, ngrams, texts, states)

    return update_state(sanitize_text(), state)


def _update_best_language_batch(
    broadcast_matrix: Broadcast,
    ngrams: CharacterNGrams,
    texts: pa.Array,
    states: pa.Array,
) -> pa.Array:
    languages, log_priors, log_probabilities = broadcast_matrix.value
    best_langs, max_scores, exp_sums = (
        np.array(field.to_numpy(False)) for field in states.flatten()
    )
    for chunk in chunk_slices(texts, _CHUNK_BYTES):
        counts = SparseRows.counting(
            ngrams.hits(texts[chunk]), len(texts[chunk]), ngrams.bits
        )
        nonempty_rows = np.flatnonzero(np.diff(counts.offsets))
        log_likelihoods = np.stack(
            [counts.dot(row) for row in log_probabilities], axis=1
        )
        scale = _INDEPENDENT_NGRAMS / counts.row_sums(counts.values)[nonempty_rows]
        log_joint = (log_likelihoods[nonempty_rows] + log_priors) * np.minimum(
            scale, 1 / ngrams.longest
        )[:, None]
        indices = nonempty_rows + chunk.start
        new_max = np.maximum(log_joint.max(axis=1), max_scores[indices])
        candidates = np.array(languages, object)[log_joint.argmax(axis=1)]
        best_langs[indices] = np.where(
            new_max > max_scores[indices], candidates, best_langs[indices]
        )
        exp_sums[indices] = exp_sums[indices] * np.exp(
            max_scores[indices] - new_max
        ) + np.exp(log_joint - new_max[:, None]).sum(axis=1)
        max_scores[indices] = new_max
    fields = [
        pa.array(best_langs, pa.string()),
        pa.array(max_scores),
        pa.array(exp_sums),
    ]
    return pa.StructArray.from_arrays(fields, ["lang", "top", "mass"])


def _count(batches: Batches, ngrams: CharacterNGrams) -> Batches:
    """Count a partition's n-grams by language and bucket. An extra last bucket counts documents."""
    num_buckets, counts_by_lang = 2**ngrams.bits, {}

    def flush_counts(language: str) -> pa.RecordBatch:
        buckets = np.flatnonzero(counts := counts_by_lang.pop(language))
        columns = [
            pa.repeat(language, len(buckets)),
            buckets.astype(np.int32),
            counts[buckets],
        ]
        return pa.record_batch(columns, names=["lang", "bucket", "hits"])

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            if len(counts_by_lang) * num_buckets > _MAX_COUNT_CELLS:
                yield flush_counts(next(iter(counts_by_lang)))
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_lang.setdefault(
                language, np.zeros(num_buckets + 1, np.int64)
            )
            counts[num_buckets] += len(texts)
            for chunk in chunk_slices(texts, _CHUNK_BYTES):
                for _, buckets in ngrams.hits(texts[chunk]):
                    counts[:num_buckets] += np.bincount(buckets, minlength=num_buckets)
    yield from map(flush_counts, list(counts_by_lang))


def _normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each normalized character's text index and code point. Skip texts without letters."""
    padded = [f" {text} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    starts = np.cumsum(lengths) - lengths
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )

    counts = np.bincount(code_points)
    translation = np.full(len(counts), ord(" "), np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        # Treat combining marks as part of the word: many scripts use them for vowels.
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            translation[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )

    characters = translation[code_points]
    keep_mask = characters != ord(" ")
    keep_mask[1:] |= characters[:-1] != ord(" ")
    keep_mask[starts] = True
    keep_mask &= np.repeat(
        np.logical_or.reduceat(is_letter[code_points], starts), lengths
    )
    return (
        np.repeat(np.arange(len(padded), dtype=np.uint32), lengths)[keep_mask],
        characters[keep_mask],
    )
