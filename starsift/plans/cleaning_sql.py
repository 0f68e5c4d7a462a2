"""DuckDB reference queries for :mod:`starsift.plans.cleaning`."""

from starsift.plans.shared_sql import (
    CLEANED_SQL,
    NULL_MARKERS_SQL,
    PARSED_RAW_SQL,
    round_half_up_sql,
    null_if_missing_sql,
)

CLEAN_REVIEWS = CLEANED_SQL

STAGE_FILE_ROUND_TRIP = f"""
SELECT ingest_seq, {null_if_missing_sql('review')} AS review, {null_if_missing_sql('rating')} AS rating,
    {null_if_missing_sql('review_date')} AS review_date, {null_if_missing_sql('bank')} AS bank,
    {null_if_missing_sql('source')} AS source
FROM raw_reviews"""

NORMALIZE_DATES = f"SELECT ingest_seq, review_date, date_form FROM ({PARSED_RAW_SQL})"

CLEANING_AUDIT = f"""
SELECT initial_rows, null_dropped, initial_rows - null_dropped - final_rows AS duplicate_dropped,
    final_rows, initial_rows - final_rows AS removed_rows,
    {round_half_up_sql('100 * removed_rows', 'initial_rows', 1)} AS loss_pct
FROM (
    SELECT count(*) AS initial_rows,
        count(*) FILTER (review IS NULL OR rating IS NULL) AS null_dropped,
        (SELECT count(*) FROM ({CLEANED_SQL})) AS final_rows
    FROM ({PARSED_RAW_SQL}))"""

CLEANING_REJECTS = f"""
SELECT ingest_seq, bank, reason, CASE WHEN reason = 'duplicate' THEN first_seq END AS kept_seq
FROM (
    SELECT *,
        CASE WHEN review IS NULL THEN 'no_review' WHEN rating IS NULL THEN 'no_rating'
            ELSE 'duplicate' END AS reason,
        min(ingest_seq) FILTER (rating IS NOT NULL) OVER (PARTITION BY review, bank) AS first_seq
    FROM ({PARSED_RAW_SQL}))
WHERE reason <> 'duplicate' OR ingest_seq > first_seq"""

DATASET_SUMMARY = f"""
SELECT 'raw' AS stage, count(*) AS review_count, count(DISTINCT bank) AS bank_count
FROM ({PARSED_RAW_SQL})
UNION ALL SELECT 'clean', count(*), count(DISTINCT bank) FROM ({CLEANED_SQL})"""

RAW_COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT bank, unnest(['review', 'rating', 'review_date', 'source']) AS column_name,
        unnest([review, rating, review_date, source]) AS cell
    FROM ({STAGE_FILE_ROUND_TRIP})),
counted AS (
    SELECT *, count(cell) OVER (PARTITION BY bank, column_name, cell) AS copies FROM cells)
SELECT bank, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell)) AS max_chars,
    first(cell ORDER BY copies DESC, cell) AS top_value, max(copies) AS top_count
FROM counted GROUP BY ALL"""

REPEATED_TEXT_SPAM = rf"""
SELECT trim(regexp_replace(lower(review), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded_text,
    count(*) AS copies, count(DISTINCT bank) AS bank_count, count(DISTINCT review) AS spellings,
    min(ingest_seq) AS first_seq
FROM raw_reviews WHERE review NOT IN {NULL_MARKERS_SQL} AND bank NOT IN {NULL_MARKERS_SQL}
GROUP BY folded_text HAVING bank_count >= 2 AND length(folded_text) >= 30"""

INCREMENTAL_CLEAN = f"""
WITH usable AS (
    SELECT *, fetched_at < TIMESTAMP '2024-10-01' AS early FROM store_feed
    WHERE lang = 'en' AND score IS NOT NULL AND content NOT IN {NULL_MARKERS_SQL})
SELECT feed_seq, app_id, content AS review, score AS rating, posted_at::DATE AS review_date,
    CASE WHEN early THEN 'kept'
        WHEN bool_or(early) OVER (PARTITION BY app_id, content) THEN 'replaced'
        ELSE 'inserted' END AS outcome
FROM usable
QUALIFY row_number() OVER (
    PARTITION BY app_id, content ORDER BY posted_at DESC NULLS LAST, feed_seq) = 1"""
