"""Tag reviews with business themes using ordered keyword rules.

Keywords match as substrings of the lower-cased review, even inside a word: 'ui' matches 'quick'.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, when

# Maps each theme to its lower-case keywords, in priority order.
Themes = Mapping[str, Sequence[str]]

GENERAL_THEME = "General Feedback"
FEATURE_THEME = "Feature Requests"

# Default themes and keywords for banking-app reviews.
STANDARD_THEMES: Themes = {
    "Transaction Performance": (
        "slow",
        "transfer",
        "loading",
        "delay",
        "waiting",
        "pending",
        "sent",
        "money",
        "transaction",
        "timeout",
        "speed",
        "fast",
        "lag",
        "freeze",
        "crash",
        "stuck",
    ),
    "Account Access Issues": (
        "login",
        "sign in",
        "password",
        "otp",
        "code",
        "verification",
        "error",
        "unable",
        "locked",
        "blocked",
        "forgot",
        "reset",
        "authenticate",
        "access",
        "denied",
    ),
    "UI & Design": (
        "interface",
        "ui",
        "ux",
        "beautiful",
        "ugly",
        "clean",
        "navigation",
        "screen",
        "display",
        "design",
        "layout",
        "theme",
        "dark mode",
        "color",
        "icon",
        "menu",
    ),
    "Customer Support": (
        "help",
        "agent",
        "support",
        "call",
        "branch",
        "complain",
        "service",
        "refund",
        "response",
        "resolve",
        "contact",
        "staff",
        "hotline",
        "chat",
    ),
    FEATURE_THEME: (
        "fingerprint",
        "biometric",
        "budget",
        "notification",
        "alert",
        "update",
        "version",
        "add",
        "feature",
        "wish",
        "need",
        "should",
        "please",
        "improve",
        "want",
    ),
}


def mentions_any(lower_text: Column, keywords: Sequence[str]) -> Column:
    """Return whether the lower-cased text contains any of the keywords."""
    return reduce(
        operator.or_, (lower_text.contains(keyword) for keyword in keywords), lit(False)
    )


def with_theme(
    reviews: DataFrame,
    text_col: str = "review",
    output_col: str = "identified_theme",
    themes: Themes = STANDARD_THEMES,
) -> DataFrame:
    """Add the first matching theme, defaulting to ``GENERAL_THEME`` for unmatched or null text."""
    lower_text = col("_lowered")
    matches = (
        when(mentions_any(lower_text, keywords), theme)
        for theme, keywords in themes.items()
    )
    return (
        reviews.withColumn("_lowered", lower(text_col))
        .withColumn(output_col, coalesce(*matches, lit(GENERAL_THEME)))
        .drop("_lowered")
    )


def with_theme_bits(
    reviews: DataFrame, text_col: str = "review_text", themes: Themes = STANDARD_THEMES
) -> DataFrame:
    """Add a ``theme_bits`` bitmask, where bit ``i`` is set if the text matches theme ``i``."""
    lower_text = col("_lowered")
    bits = (
        when(mentions_any(lower_text, keywords), 1 << index).otherwise(0)
        for index, keywords in enumerate(themes.values())
    )
    return (
        reviews.withColumn("_lowered", lower(text_col))
        .withColumn("theme_bits", sum(bits, lit(0).cast("bigint")))
        .drop("_lowered")
    )
