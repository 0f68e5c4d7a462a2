"""DuckDB SQL equivalents of the queries in :mod:`starsift.plans.streams`."""

from starsift.plans.shared_sql import (
    ACCEPTED_SQL,
    NULL_MARKERS_SQL,
    PARSED_RAW_SQL,
    round_half_up_sql,
    sentiment_sql,
    term_ctes,
    theme_case_sql,
)

_DISTINCT_RECORDS = "(SELECT DISTINCT * FROM store_feed)"
_RATED_RECORDS = (
    f"(FROM {_DISTINCT_RECORDS} WHERE posted_at IS NOT NULL AND score BETWEEN 1 AND 5)"
)
_ENGLISH_TEXT_RECORDS = f"(FROM {_DISTINCT_RECORDS} WHERE lang = 'en' AND content NOT IN {NULL_MARKERS_SQL})"

STREAM_COLLECT = f"""
SELECT bank, feed_seq, country, content AS review, score AS rating, posted_at,
    'Google Play' AS source
FROM {_DISTINCT_RECORDS} JOIN app_registry USING (app_id) WHERE lang = 'en' AND country IN ('et', 'us')
QUALIFY country = min(country) OVER (PARTITION BY app_id)"""

STREAM_CLEAN = f"""
SELECT * EXCLUDE (date_form), count(*) OVER (PARTITION BY review, bank) AS copies
FROM ({PARSED_RAW_SQL}) WHERE review IS NOT NULL AND rating IS NOT NULL
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY review, bank)"""

STREAM_ANALYZE = f"""
WITH usable AS (FROM {_ENGLISH_TEXT_RECORDS} WHERE score IS NOT NULL)
SELECT feed_seq, app_id, score AS rating, posted_at::DATE AS review_date, sentiment_label,
    sentiment_score, {theme_case_sql('content')} AS identified_theme
FROM ({sentiment_sql('usable', 'feed_seq', 'content')})"""

STREAM_LOAD_BATCHES = f"""
WITH afterwards AS (
    SELECT bank_id, rating, false AS added FROM stored_reviews
    UNION ALL SELECT bank_id, rating, true FROM ({ACCEPTED_SQL}))
SELECT bank_name, count(rating) AS review_count, count(*) FILTER (added) AS added_count,
    count(rating) AS distinct_ids, {round_half_up_sql('sum(rating)', 'count(rating)', 2)} AS avg_rating
FROM banks LEFT JOIN afterwards USING (bank_id) GROUP BY bank_id, bank_name"""

STREAM_LATEST_REVIEWS = """
SELECT app_id, review_key, feed_seq, content, score, posted_at,
    min(fetched_at) OVER review AS first_fetched_at, max(fetched_at) OVER review AS last_fetched_at
FROM store_feed WINDOW review AS (PARTITION BY app_id, review_key)
QUALIFY row_number() OVER (review ORDER BY posted_at DESC NULLS LAST, feed_seq DESC) = 1"""

STREAM_DAILY_RATINGS = f"""
SELECT app_id, posted_at::DATE AS review_date, count(*) AS record_count, avg(score) AS avg_rating,
    count(*) FILTER (fetched_at > posted_at + INTERVAL 24 HOUR) AS late_count
FROM {_RATED_RECORDS} GROUP BY ALL"""

STREAM_COMPLAINT_ALERTS = f"""
SELECT app_id, window_start, window_start + INTERVAL 24 HOUR AS window_end,
    count(*) AS record_count, count(*) FILTER (score <= 2) AS low_count
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, posted_at) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM {_RATED_RECORDS})
GROUP BY app_id, window_start HAVING low_count >= 3 AND 4 * low_count >= 3 * record_count"""

STREAM_COMPLAINT_BURSTS = f"""
WITH complaints AS (
    SELECT app_id, {theme_case_sql('content')} AS theme, posted_at FROM {_RATED_RECORDS}
    WHERE lang = 'en' AND score <= 2),
gaps AS (
    SELECT *, posted_at > INTERVAL 60 MINUTE
        + lag(posted_at) OVER (PARTITION BY app_id, theme ORDER BY posted_at) AS opens
    FROM complaints),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY app_id, theme ORDER BY posted_at) AS burst
    FROM gaps)
SELECT app_id, theme, min(posted_at) AS first_at, max(posted_at) AS last_at,
    count(*) AS complaint_count
FROM numbered GROUP BY app_id, theme, burst HAVING count(*) >= 2"""

STREAM_TOP_TERMS = f"""
WITH {term_ctes(f'SELECT feed_seq AS id, content AS text, app_id FROM {_ENGLISH_TEXT_RECORDS}')}
SELECT app_id,
    row_number() OVER (PARTITION BY app_id ORDER BY sum(term_count) DESC, term) AS term_rank,
    term, count(*) AS record_count, sum(term_count)::BIGINT AS total_count
FROM terms JOIN documents USING (id) GROUP BY app_id, term HAVING count(*) >= 2
QUALIFY term_rank <= 8"""
