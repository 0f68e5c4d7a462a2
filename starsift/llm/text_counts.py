"""Column expressions for per-row character, word and repetition counts."""

from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    call_function,
    coalesce,
    element_at,
    find_in_set,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from starsift.functions.arrays import let
from starsift.llm.histograms import append_remainder

# ASCII whitespace other than the space character.
_CONTROL_WHITESPACE = "\t\n\x0b\x0c\r"

# The character classes are whitespace, lowercase or caseless letters, these patterns, and "other".
# The patterns match symbols typical of markup and spam, uppercase letters, digits and punctuation.
_CHAR_CLASS_PATTERNS = (
    "[#*$%&|<>]",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    "[.,;:'\"()\\-’“”«»。、，]",
)
CLASS_COUNT = len(_CHAR_CLASS_PATTERNS) + 3
SPACES, SYMBOLS = 0, 2
_LETTER_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]"

# Java regexes match explicitly listed characters with a lookup table, so stripping these first
# leaves little input for the slower Unicode classes.
_PLAIN_TEXT_PATTERN = f"[{ascii_lowercase} ]+"

# In longer texts, positions leave too few hash bits to avoid collisions, so words are compared too.
_HASH_ONLY_MAX_WORDS = 2**13


def single_line(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space and trim the result."""
    spaced = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), _CONTROL_WHITESPACE, text
    )
    return trim(spaced)


def split_words(spaced: Column) -> Column:
    """Split text already normalised by :func:`single_line` into words."""
    tokens = split(spaced, " ")
    has_empty_token = spaced.contains("  ") | (spaced == "")
    return when(has_empty_token, array_remove(tokens, "")).otherwise(tokens)


def tokenize(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return let(single_line(text), split_words)


def _count_occurrences(text: Column, ascii_characters: str) -> Column:
    stripped = reduce(lambda acc, char: replace(acc, lit(char)), ascii_characters, text)
    return octet_length(text) - octet_length(stripped)


def count_char_classes(text: Column) -> Column:
    """Count the code points in each character class."""

    def build_histogram(parts: Column) -> Column:
        length = parts["size"]
        spaces = parts["blanks"]
        stripped = parts["rest"]
        letters = (
            length - spaces - F.length(regexp_replace(stripped, _LETTER_PATTERN, ""))
        )
        pattern_counts = (
            regexp_count(stripped, lit(pattern)) for pattern in _CHAR_CLASS_PATTERNS
        )
        whitespace = spaces + _count_occurrences(stripped, _CONTROL_WHITESPACE)
        return append_remainder(array(whitespace, letters, *pattern_counts), length)

    length = F.length(text)
    spaces = _count_occurrences(text, " ")
    stripped = regexp_replace(text, _PLAIN_TEXT_PATTERN, "")
    return let(
        struct(length.alias("size"), spaces.alias("blanks"), stripped.alias("rest")),
        build_histogram,
    )


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^ {_CONTROL_WHITESPACE}]")
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def common_word_ranks(words: Column, common_words: Column) -> Column:
    """Return each word's 1-based rank in ``common_words``, or 0 if it is absent."""

    def lookup_ranks(common_words_csv: Column) -> Column:
        return transform(words, lambda word: find_in_set(word, common_words_csv))

    return let(array_join(common_words, ","), lookup_ranks)


def _position_bits(words: Column) -> Column:
    return coalesce(F.length(F.bin(size(words))), lit(0))


def packed_windows(words: Column) -> Column:
    """Pack each three-word window into a long: hash in the high bits, position in the low bits.

    Sorting makes equal windows adjacent, and longs sort many times faster than structs. The last
    two windows are truncated, so they match no other window.
    """

    def pack_window(word: Column, pos: Column, bits: Column) -> Column:
        digest = xxhash64(word, get(words, pos + 1), get(words, pos + 2))
        return call_function("shiftleft", digest, bits).bitwiseOR(pos)

    def pack_all_windows(bits: Column) -> Column:
        return transform(words, lambda word, pos: pack_window(word, pos, bits))

    return let(_position_bits(words), pack_all_windows)


def count_words_in_repeated_windows(text: Column, windows: Column) -> Column:
    """Count the words covered by a repeated window, given sorted :func:`packed_windows`."""

    def find_candidate_pairs(bits: Column) -> Column:
        def get_adjacent(index: Column) -> list[Column]:
            return [element_at(windows, index), get(windows, index)]

        def has_same_hash(index: Column) -> Column:
            left, right = get_adjacent(index)
            return call_function("shiftright", left.bitwiseXOR(right), bits) == 0

        def unpack_positions(index: Column) -> Column:
            modulus = call_function("shiftleft", lit(1), bits)
            return array(
                [pmod(window, modulus).cast("int") for window in get_adjacent(index)]
            )

        indices = when(size(windows) > 1, sequence(lit(1), size(windows) - 1))
        return transform(F.filter(indices, has_same_hash), unpack_positions)

    def verify_pairs(words: Column) -> Column:
        return F.filter(
            candidate_pairs,
            lambda pair: F.slice(words, pair[0] + 1, 3)
            == F.slice(words, pair[1] + 1, 3),
        )

    candidate_pairs = let(_position_bits(windows), find_candidate_pairs)
    verified_pairs = let(tokenize(text), verify_pairs)
    long_text_pairs = when(size(windows) > _HASH_ONLY_MAX_WORDS, verified_pairs)
    repeat_starts = array_distinct(flatten(long_text_pairs.otherwise(candidate_pairs)))
    covered = flatten(
        transform(repeat_starts, lambda pos: array(pos, pos + 1, pos + 2))
    )
    return coalesce(array_size(array_distinct(covered)), lit(0))
