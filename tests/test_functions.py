"""Test column expressions against hand-computed values and exact arithmetic."""

from datetime import date
from fractions import Fraction
from itertools import groupby
from math import floor

import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, map_entries, transform

from starsift.functions import arrays, cells, ratios, text
from tests.support import TEXT_STRATEGY, make_df


def evaluate(spark, expression, schema, rows):
    """Evaluate the expression on each row and return the values in input order."""
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def evaluate_on_texts(spark, function, texts):
    values = evaluate(
        spark, function(col("cell")), {"cell": "string"}, [[sample] for sample in texts]
    )
    return dict(zip(texts, values))


def test_missing_value_markers_require_exact_match(spark):
    expected = {
        "N/A": None,
        "": None,
        "nan": None,
        "none": "none",
        " N/A": " N/A",
        "NAN": "NAN",
    }
    assert evaluate_on_texts(spark, cells.missing_to_null, expected) == expected


def test_parse_number_accepts_only_plain_decimals(spark):
    expected = {"4": 4.0, "4.0": 4.0, "-1.5": -1.5, "007": 7.0}
    expected |= dict.fromkeys(
        ["five", "4/5", "1e3", " 4", "4\n", "4.", ".5", "+4", "٤", "4d"]
    )
    assert evaluate_on_texts(spark, cells.parse_number, expected) == expected


def test_parse_date_does_not_convert_time_zones(spark):
    expected = {
        "2024-03-01T01:00:00+03:00": date(2024, 3, 1),
        "2024-12-31 23:59:59.5Z": date(2024, 12, 31),
        "03/04/2024": date(2024, 3, 4),
        "0001-01-01": date(1, 1, 1),
    }
    expected |= dict.fromkeys(
        ["2024-02-30", "0000-01-01", "2024-3-1", "2024-03-01 24:00:00", None]
    )
    assert evaluate_on_texts(spark, cells.parse_date, expected) == expected


@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_plain_decimal_format_round_trips_exactly(spark, numbers):
    round_trip = cells.parse_number(cells.format_plain_decimal(col("number")))
    assert evaluate(spark, round_trip, {"number": "double"}, zip(numbers)) == numbers


@given(st.lists(st.tuples(st.integers(0, 10**13), st.integers(1, 10**12)), min_size=50))
def test_ratios_round_half_up_without_double_rounding(spark, pairs):
    pairs = [(201, 200), (202, 201), *pairs]
    ratio = ratios.rounded_ratio(col("top"), col("bottom"), 2)
    expected = [floor(Fraction(*pair) * 100 + Fraction(1, 2)) / 100 for pair in pairs]
    assert (
        evaluate(spark, ratio, {"top": "bigint", "bottom": "bigint"}, pairs) == expected
    )


def test_ratios_are_null_for_zero_denominator_and_round_negative_ties_away_from_zero(
    spark,
):
    ratio = ratios.rounded_ratio(col("top"), col("bottom"), 2)
    pairs = [(0, 0), (None, 0), (-201, 200)]
    assert evaluate(spark, ratio, {"top": "bigint", "bottom": "bigint"}, pairs) == [
        None,
        None,
        -1.01,
    ]


def test_fraction_sort_key_preserves_order_beyond_double_precision(spark):
    n = 10**12
    pairs = [(n, n - 1), (n - 1, n - 2), (1, 3), (n // 4, 3 * n // 4)]
    assert n / (n - 1) == (n - 1) / (n - 2)
    sort_key = ratios.fraction_sort_key(col("top"), col("bottom"))
    smaller, larger, one_third, unreduced_third = evaluate(
        spark, sort_key, {"top": "bigint", "bottom": "bigint"}, pairs
    )
    assert smaller < larger and one_third == unreduced_third


@given(st.lists(TEXT_STRATEGY, min_size=50))
def test_word_extraction_matches_reference_regex(spark, texts):
    expected_words = {
        sample: regex.findall(r"[\p{L}\p{N}_]+", sample.lower()) for sample in texts
    }
    expected_alpha = {
        sample: [word * word.isalpha() for word in words]
        for sample, words in expected_words.items()
    }
    assert evaluate_on_texts(spark, text.words, texts) == expected_words
    assert evaluate_on_texts(spark, text.extract_alpha_words, texts) == expected_alpha


def test_terms_are_unigrams_and_bigrams(spark):
    expected = {"": [], "a": ["a"], "a a a": ["a", "a", "a", "a a", "a a"]}
    assert (
        evaluate_on_texts(
            spark, lambda column: text.terms(text.words(column)), expected
        )
        == expected
    )


def test_run_length_counts_consecutive_equal_elements(spark):
    def compute_run_lengths(column):
        ends = arrays.run_ends(text.words(column))
        return transform(ends, lambda _, run_index: arrays.run_length(ends, run_index))

    texts = ["", "a", "a a", "a b b c c c a"]
    expected = {
        sample: [len(list(run)) for _, run in groupby(sample.split())]
        for sample in texts
    }
    assert evaluate_on_texts(spark, compute_run_lengths, texts) == expected


def test_sharded_lookup_finds_all_keys_and_returns_null_for_missing_keys(spark):
    entries = {f"word{number}": number for number in range(100)}
    shards = arrays.to_shards(
        map_entries(arrays.nested_literal(entries, "map<string, int>")), 7
    )
    expected = {**entries, "word": None, "": None, None: None}
    assert (
        evaluate_on_texts(
            spark, lambda key: arrays.lookup_sharded(shards, 7, key), expected
        )
        == expected
    )
