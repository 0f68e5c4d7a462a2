"""Lexicon-based lemmatization, stop word removal and polarity scoring."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    when,
)

from starsift.functions.text import extract_alpha_words, words
from starsift.operators.word_lists import MAX_INLINE_WORDS, Replacement, replace_words

MIN_TERM_LENGTH = 2

# Sentinel for words to remove. Non-alphabetic words already map to the same value.
_DROP = ""


@dataclass(frozen=True)
class Lexicon:
    """A table of ``word``, ``lemma``, ``surface_stop``, ``term_stop`` and ``polarity``."""

    table: DataFrame
    max_inline_words: int = MAX_INLINE_WORDS

    def with_lemmas(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``lemmas``: the lemmatized alphabetic words, excluding surface stop words."""
        value = when(col("surface_stop"), _DROP).otherwise(col("lemma"))
        lookup = self.table.select("word", value.alias("value")).dropna()
        replaced = self._replace_words(
            df,
            extract_alpha_words(text),
            lookup,
            lambda word, lemma: coalesce(lemma, word),
        )
        return replaced.select(
            *df.columns, array_remove("_replaced", _DROP).alias("lemmas")
        )

    def with_tokens(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``tokens``: the lemmas that meet ``MIN_TERM_LENGTH``, excluding term stop words."""

        def drop_if_short(lemma: Column) -> Column:
            return when(length(lemma) < MIN_TERM_LENGTH, _DROP).otherwise(lemma)

        stop_words = self.table.filter("term_stop").select(col("word").alias("stop"))
        is_stop_word = col("surface_stop") | col("stop").isNotNull()
        value = when(is_stop_word, _DROP).otherwise(drop_if_short(col("lemma")))
        lookup = (
            self.table.join(
                stop_words, coalesce("lemma", "word") == col("stop"), "left"
            )
            .select("word", value.alias("value"))
            .dropna()
        )
        replaced = self._replace_words(
            df,
            extract_alpha_words(text),
            lookup,
            lambda word, token: coalesce(token, drop_if_short(word)),
        )
        return replaced.select(
            *df.columns, array_remove("_replaced", _DROP).alias("tokens")
        )

    def with_polarity(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``polarity``: the summed polarity of the unlemmatized words, or null for null text."""
        lookup = self.table.filter(col("polarity") != 0).select(
            "word", col("polarity").cast("bigint").alias("value")
        )
        replaced = self._replace_words(
            df, words(text), lookup, lambda _, polarity: coalesce(polarity, lit(0))
        )
        total_polarity = aggregate(
            "_replaced", lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return replaced.select(*df.columns, total_polarity.alias("polarity"))

    def _replace_words(
        self,
        df: DataFrame,
        word_array: Column,
        lookup: DataFrame,
        replacement: Replacement,
    ) -> DataFrame:
        return replace_words(df, word_array, lookup, replacement, self.max_inline_words)
