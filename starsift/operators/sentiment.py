"""Classify reviews as positive or negative with a pluggable sentiment model."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, struct, substring, when

from starsift.operators.lexicon import Lexicon

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"

# Text is truncated to this many code points, the input size of common language
# models, so that labels from different models are comparable.
MODEL_INPUT_CHARS = 512


class SentimentModel(Protocol):
    """Interface for sentiment classifiers that run on Spark."""

    def with_verdict(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``verdict``, a struct of the predicted ``label`` and its confidence ``score``."""


@dataclass(frozen=True)
class LexiconSentiment:
    """Classifier that sums word polarities.

    A sum of zero or more is labelled positive, and confidence increases with its magnitude.
    """

    lexicon: Lexicon

    def with_verdict(self, df: DataFrame, text: Column) -> DataFrame:
        polarity = col("polarity")
        prediction = struct(
            when(polarity >= 0, POSITIVE).otherwise(NEGATIVE).alias("label"),
            (1 / (1 + exp(-F.abs(polarity)))).alias("score"),
        )
        scored = self.lexicon.with_polarity(df, text)
        return scored.select(*df.columns, prediction.alias("verdict"))


def model_input(text: Column | str) -> Column:
    """Truncate text to the sentiment model input length."""
    return substring(text, 1, MODEL_INPUT_CHARS)


def with_sentiment(
    reviews: DataFrame, model: SentimentModel, text_column: str = "review"
) -> DataFrame:
    """Add ``sentiment_label`` and ``sentiment_score`` (4 decimals). Both are null for null text."""
    has_text = col(text_column).isNotNull()
    columns = {
        "sentiment_label": when(has_text, col("verdict.label")),
        "sentiment_score": when(has_text, F.round("verdict.score", 4)),
    }
    return (
        model.with_verdict(reviews, model_input(text_column))
        .withColumns(columns)
        .drop("verdict")
    )


def is_positive() -> Column:
    return col("sentiment_label") == POSITIVE


def is_negative() -> Column:
    return col("sentiment_label") == NEGATIVE
