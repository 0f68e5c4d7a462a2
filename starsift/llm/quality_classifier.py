"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL.

Follow-the-regularised-leader (McMahan et al., 2013) is an online optimiser with per-coordinate
learning rates. Training is distributed by parameter averaging: each epoch broadcasts the current
state, trains on all shards in parallel, and averages their updates.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from starsift.llm.batches import Batches, split_batches, chunk_slices
from starsift.llm.documents import sanitize_text, with_struct_fields
from starsift.llm.hashing import SpanHasher, SparseRows, Words, mix64
from starsift.operators.joins import join_table
from starsift.sources.scratch import cached, materialize

MAX_EXAMPLES = 200_000

_EXAMPLES_PER_SHARD = 4_000

# Column 0 is the intercept; the other reserved columns one-hot encode the word count's bit length.
_FIXED_COLUMNS = 34

# Word shapes keep punctuation and symbols but collapse runs of capitals, other letters and digits.
_WORD_SHAPES = {r"[\p{Lu}\p{Lt}]+": "A", r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a", r"\pN+": "0"}


@dataclass(frozen=True)
class WordNGrams:
    """Feature hasher that maps n-grams of up to ``longest`` words to ``2**bits`` columns.

    N-grams are built from both lowercased words and word shapes such as ``Aa.`` or ``A!!``, which
    also flag a repeat of the previous word. Shapes generalise to low-quality text made of
    out-of-vocabulary words.
    """

    longest: int = 2
    bits: int = 18

    def features(self, texts: pa.Array) -> SparseRows:
        """Return length-normalised features: the square roots of relative n-gram frequencies."""
        words = Words.of(texts)
        rows = np.arange(len(texts))
        shapes = words.vocabulary
        for pattern, shape in _WORD_SHAPES.items():
            shapes = pc.replace_substring_regex(shapes, pattern, shape)
        shape_hashes = words.hashes(shapes)
        bigram_starts = words.window_starts(2)
        shape_hashes[bigram_starts + 1] += (
            words.codes[bigram_starts] == words.codes[bigram_starts + 1]
        )

        coordinates = [
            (rows, np.zeros_like(rows)),
            (rows, np.frexp(words.counts)[1] + 1),
        ]
        for token_hashes in (
            words.hashes(pc.utf8_lower(words.vocabulary)),
            mix64(shape_hashes),
        ):
            hasher = SpanHasher(token_hashes)
            for width in range(1, self.longest + 1):
                starts = words.window_starts(width)
                columns = hasher(starts, starts + width) & (2**self.bits - 1)
                coordinates.append(
                    (words.owners[starts], np.maximum(columns, _FIXED_COLUMNS))
                )
        counts = SparseRows.counting(coordinates, len(texts), self.bits)
        totals = np.repeat(words.counts * self.longest, np.diff(counts.offsets))
        totals[counts.columns < _FIXED_COLUMNS] = 1
        return replace(counts, values=np.sqrt(counts.values / totals))


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-weight learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``.

    The state has two rows: the adjusted gradient sums (``z``) and the squared gradient sums (``n``).
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 4

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the regularised weights. A weight is exactly 0 when ``abs(z) <= l1``."""
        z, n = state
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one example."""
        active_state = state[:, columns]
        weights = self.weights(active_state)
        gradients = (_sigmoid(weights @ values) - label) * values
        z, n = active_state
        new_n = n + gradients**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[:, columns] = z + gradients - sigma * weights, new_n


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per feature column of ``grams``."""

    weights: np.ndarray
    grams: WordNGrams

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in a small batch."""
        return _sigmoid(self.grams.features(texts).dot(self.weights))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    grams: WordNGrams = WordNGrams(),
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on the full text of the documents whose ``quality`` in ``labels`` is 0 or 1.

    Labels are deduplicated and randomly downsampled to at most ``max_examples``. A document with
    both labels yields one example per class, and null text is treated as empty. With no training
    examples, every score is 0.5.
    """
    sampled_labels = materialize(
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", "quality", xxhash64("doc_id", "quality").alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
    )
    num_shards = sampled_labels.count() // _EXAMPLES_PER_SHARD + 1
    examples = (
        join_table(
            docs.select("doc_id", sanitize_text().alias("text")),
            sampled_labels,
            "doc_id",
        )
        .repartition(num_shards, "draw")
        .sortWithinPartitions("draw", "text")
        .mapInArrow(
            lambda batches: _featurize_examples(batches, grams),
            "label int, columns array<int>, values array<float>",
        )
    )
    state = np.zeros((2, 2**grams.bits))
    with cached(examples):
        for _ in range(learner.epochs):
            state = _train_epoch(examples, state, learner)
    return QualityModel(learner.weights(state), grams)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    Both depend only on the full ``text``, so identical texts get identical scores. Null text is
    treated as empty. Empty input yields empty output, and existing columns are preserved unless an
    output column has the same name.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    grams = model.grams

    @arrow_udf("score double, predicted int")
    def predict_quality(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(broadcast_weights.value, grams)
        scores = np.concatenate(
            [local_model.score(texts[chunk]) for chunk in chunk_slices(texts)]
        )
        predicted = (scores >= 0.5).astype(np.int32)
        return pa.StructArray.from_arrays([scores, predicted], ["score", "predicted"])

    return with_struct_fields(docs, predict_quality(sanitize_text()))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _featurize_examples(batches: Batches, grams: WordNGrams) -> Batches:
    for batch in split_batches(batches):
        features = grams.features(batch["text"])
        yield pa.record_batch(
            {
                "label": batch["quality"].cast(pa.int32()),
                "columns": pa.ListArray.from_arrays(
                    features.offsets, features.columns.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    features.offsets, features.values.astype(np.float32)
                ),
            }
        )


def _train_epoch(examples: DataFrame, state: np.ndarray, learner: Ftrl) -> np.ndarray:
    """Run one pass over each shard and average the resulting states, weighted by example count."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
    updates = (
        examples.mapInArrow(
            lambda batches: _compute_shard_updates(
                batches, broadcast_state.value, learner
            ),
            "column bigint, sums double, squares double, examples bigint",
        )
        .groupBy("column")
        .agg(*(F.sum(name).alias(name) for name in ("sums", "squares", "examples")))
        .toArrow()
    )
    broadcast_state.destroy()
    columns, z_deltas, n_deltas, counts = (
        column.to_numpy() for column in updates.columns
    )
    averaged_state = state.copy()
    # Every shard emits the intercept column, so the maximum count is the total number of examples.
    averaged_state[:, columns] += np.stack([z_deltas, n_deltas]) / counts.max(initial=1)
    return averaged_state


def _compute_shard_updates(
    batches: Batches, start: np.ndarray, learner: Ftrl
) -> Batches:
    state, count = start.copy(), 0
    for batch in batches:
        columns, values = (
            batch[name].values.to_numpy() for name in ("columns", "values")
        )
        spans = pairwise(batch["columns"].offsets.to_pylist())
        for label, (begin, end) in zip(batch["label"].to_pylist(), spans):
            learner.learn(state, columns[begin:end], values[begin:end], label)
        count += len(batch)
    changed = np.union1d(np.flatnonzero((state != start).any(axis=0)), [0])
    z_deltas, n_deltas = (state - start)[:, changed] * count
    yield pa.record_batch(
        {
            "column": changed,
            "sums": z_deltas,
            "squares": n_deltas,
            "examples": [count] * len(changed),
        }
    )
