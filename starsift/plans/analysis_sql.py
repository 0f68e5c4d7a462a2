"""DuckDB reference queries for :mod:`starsift.plans.analysis`."""

from starsift.plans.shared_sql import (
    CLEANED_SQL,
    round_half_up_sql,
    sentiment_sql,
    theme_case_sql,
)

ANALYZE_REVIEWS = f"""
WITH cleaned AS ({CLEANED_SQL})
SELECT row_number() OVER (ORDER BY ingest_seq) AS review_id, * EXCLUDE (ingest_seq),
    {theme_case_sql('review')} AS identified_theme
FROM ({sentiment_sql('cleaned', 'ingest_seq', 'review')})"""

SCORE_SENTIMENT = f"""
SELECT ingest_seq, sentiment_label, sentiment_score
FROM ({sentiment_sql('raw_reviews', 'ingest_seq', 'review')})"""

ASSIGN_THEME = f"SELECT ingest_seq, {theme_case_sql('review')} AS identified_theme FROM raw_reviews"

THEME_BY_BANK = f"""
SELECT bank,
    count(*) FILTER (theme = 'Transaction Performance') AS transaction_performance,
    count(*) FILTER (theme = 'Account Access Issues') AS account_access_issues,
    count(*) FILTER (theme = 'UI & Design') AS ui_design,
    count(*) FILTER (theme = 'Customer Support') AS customer_support,
    count(*) FILTER (theme = 'Feature Requests') AS feature_requests,
    count(*) FILTER (theme = 'General Feedback') AS general_feedback
FROM (SELECT bank, {theme_case_sql('review')} AS theme FROM ({CLEANED_SQL}))
WHERE bank IS NOT NULL GROUP BY bank"""

SENTIMENT_COUNTS = """
SELECT sentiment_label, count(*) AS review_count,
    row_number() OVER (ORDER BY count(*) DESC, sentiment_label) AS count_rank
FROM staged_reviews WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label"""

SENTIMENT_BY_BANK = """
SELECT bank, count(*) FILTER (sentiment_label = 'POSITIVE') AS positive_count,
    count(*) FILTER (sentiment_label = 'NEGATIVE') AS negative_count,
    count(*) - positive_count - negative_count AS other_count
FROM staged_reviews WHERE bank IS NOT NULL AND sentiment_label IS NOT NULL GROUP BY bank"""

ANALYSIS_COVERAGE = f"""
SELECT count(*) AS total_reviews, count(sentiment_label) AS labelled_reviews,
    {round_half_up_sql('100 * labelled_reviews', 'total_reviews', 1)} AS labelled_pct,
    count(*) FILTER (identified_theme <> 'General Feedback') AS themed_reviews,
    {round_half_up_sql('100 * themed_reviews', 'total_reviews', 1)} AS themed_pct
FROM staged_reviews"""
