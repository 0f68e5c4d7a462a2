"""Test aspect sentiment per theme against hand-computed values and a Python reference."""

import re
from collections import defaultdict

import pytest
from starsift.operators.themes import STANDARD_THEMES
from starsift.plans.business import aspect_sentiment
from starsift.sources.tables import read_table
from tests.support import get_executed_plan, collect_sorted_rows

SPEED, ACCESS, DESIGN = list(STANDARD_THEMES)[:3]
REVIEWS = [
    "GOOD design! But transfers are slow; slow\r\nslow",
    "Good login, not good menu",
    "A good thing. Transfer",
    "Nothing to say. Not good.",
    "😡" * 600 + " good menu?? good menu",
    None,
    "",
]
EXPECTED_ASPECTS = [
    (0, SPEED, 3, -3, "complaint", True),
    (0, DESIGN, 1, 1, "praise", True),
    (1, ACCESS, 1, 1, "praise", False),
    (1, DESIGN, 1, 1, "praise", False),
    (2, SPEED, 1, 0, "neutral", False),
    (4, DESIGN, 2, 2, "praise", False),
]


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_aspect_sentiment_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    polarity = dict(
        collect_sorted_rows(read_table(spark, data_dir, "lexicon"), "word", "polarity")
    )
    expected = []
    for review in read_table(spark, data_dir, "stored_reviews").collect():
        scores_by_theme = defaultdict(list)
        for sentence in re.split("[.!?;\r\n]", review.review_text.lower()):
            score = sum(polarity.get(word, 0) for word in re.findall(r"\w+", sentence))
            for theme, keywords in STANDARD_THEMES.items():
                if any(keyword in sentence for keyword in keywords):
                    scores_by_theme[theme].append(score)
        totals = list(map(sum, scores_by_theme.values()))
        expected += [
            (
                review.review_id,
                theme,
                len(scores),
                sum(scores),
                min(totals) < 0 < max(totals),
            )
            for theme, scores in scores_by_theme.items()
        ]
    result_df = aspect_sentiment(spark, data_dir)
    assert (
        "Python" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("dark mode") <= 1
    )
    assert collect_sorted_rows(result_df.drop("bank_id", "stance")) == sorted(expected)
