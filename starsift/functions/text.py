"""Per-row tokenization and term extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    transform,
    unhex,
)

# A word is a maximal run of Unicode letters, numbers and underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# Consume non-alphabetic words instead of using a lookbehind, so non-BMP letters are not split.
_ALPHA_OR_WORD_PATTERN = rf"(\p{{L}}++)(?![\p{{N}}_])|{WORD_PATTERN}"


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, preserving order."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def extract_alpha_words(text: Column) -> Column:
    """Tokenize like :func:`words`, but map non-alphabetic words such as ``2fa`` to empty strings.

    Null text gives an empty array.
    """
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(_ALPHA_OR_WORD_PATTERN), 1
    )


def digest(text: Column | str) -> Column:
    """Return the SHA-256 digest, to shuffle in place of the text when only equality matters."""
    return unhex(sha2(text, 256))


def mark_word_boundaries(text: Column) -> Column:
    """Wrap each word in angle brackets so that marked phrases match only on word boundaries."""
    return regexp_replace(text, WORD_PATTERN, "<$0>")


def make_bigrams(tokens: Column) -> Column:
    """Join each pair of adjacent tokens with a space."""
    bigrams = transform(
        tokens, lambda token, i: concat(token, lit(" "), get(tokens, i + 1))
    )
    return F.slice(bigrams, 1, greatest(size(tokens) - 1, lit(0)))


def terms(tokens: Column) -> Column:
    """Return all unigrams and bigrams, including duplicates."""
    return concat(tokens, make_bigrams(tokens))


def single_deletion_variants(word: Column) -> Column:
    """Return the word and its single-character deletions. Words one edit apart share a variant."""
    positions = sequence(lit(1), length(word) + 1)
    return array_distinct(
        transform(positions, lambda pos: overlay(word, lit(""), pos, 1))
    )
