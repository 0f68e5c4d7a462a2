"""DuckDB SQL equivalents of the queries in :mod:`starsift.plans.full_runs`."""

from starsift.operators.lineage import FATES
from starsift.plans.collection_sql import COLLECT_FROM_PAGES, COLLECT_REVIEWS
from starsift.plans.shared_sql import (
    NULL_MARKERS_SQL,
    sentiment_sql,
    theme_case_sql,
    null_if_missing_sql,
)

_STAGE_CTES = f"""
WITH collected AS (SELECT * REPLACE ({null_if_missing_sql('bank')} AS bank) FROM ({COLLECT_REVIEWS})),
cleaned AS (
    SELECT * FROM collected WHERE review NOT IN {NULL_MARKERS_SQL} AND rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review, bank ORDER BY ingest_seq) = 1),
matched AS (SELECT cleaned.*, bank_id FROM cleaned JOIN banks ON bank = bank_name),
loaded AS (FROM matched WHERE NOT EXISTS (FROM matched WHERE rating NOT BETWEEN 1 AND 5))"""

FEED_TO_WAREHOUSE = f"""{_STAGE_CTES}
SELECT row_number() OVER (ORDER BY ingest_seq) AS review_id, bank_id, review AS review_text, rating,
    posted_at::DATE AS review_date, sentiment_label,
    sentiment_score::DECIMAL(5, 4) AS sentiment_score, {theme_case_sql('review')} AS identified_theme,
    source
FROM ({sentiment_sql('loaded', 'ingest_seq', 'review')})"""

RESUME_AFTER_STOP = f"""{_STAGE_CTES}
SELECT 1 AS stage_no, 'collect' AS stage, 1 AS finished_in_run,
    (SELECT count(*) FROM store_feed) AS rows_in, count(*) AS rows_out,
    count(DISTINCT bank) AS banks_out
FROM collected
UNION ALL
SELECT 2, 'clean', 1, (SELECT count(*) FROM collected), count(*), count(DISTINCT bank) FROM cleaned
UNION ALL
SELECT 3, 'analyze', 2, count(*), count(*), count(DISTINCT bank) FROM cleaned
UNION ALL
SELECT 4, 'load', 2, (SELECT count(*) FROM cleaned), count(*), count(DISTINCT bank) FROM loaded"""

FEED_LINEAGE = f"""
WITH regions AS (
    SELECT app_id, min(country) AS region FROM store_feed
    WHERE lang = 'en' AND country IN ('et', 'us') GROUP BY app_id),
records AS (
    SELECT *, {null_if_missing_sql('bank')} AS owner,
        CASE WHEN list_pos IS NULL THEN 'unregistered' WHEN lang <> 'en' THEN 'other_language'
            WHEN country IS DISTINCT FROM region THEN 'other_region'
            WHEN score IS NULL OR content IS NULL OR content IN {NULL_MARKERS_SQL} THEN 'incomplete'
            END AS dropped
    FROM (SELECT DISTINCT * FROM store_feed)
    LEFT JOIN app_registry USING (app_id) LEFT JOIN regions USING (app_id)),
complete AS (
    SELECT *, min(place) OVER (PARTITION BY content, owner) AS first_place
    FROM (SELECT *, row_number() OVER (ORDER BY list_pos, posted_at DESC NULLS LAST, feed_seq)
              AS place
          FROM records WHERE dropped IS NULL)),
matched AS (FROM complete WHERE place = first_place AND owner IN (SELECT bank_name FROM banks)),
loaded AS (
    SELECT place, row_number() OVER (ORDER BY place) AS review_id FROM matched
    WHERE NOT EXISTS (FROM matched WHERE score NOT BETWEEN 1 AND 5))
SELECT c.feed_seq, c.list_pos, c.bank,
    CASE WHEN c.place > c.first_place THEN 'duplicate' WHEN review_id IS NOT NULL THEN 'loaded'
        WHEN c.place IN (SELECT place FROM matched) THEN 'load_rejected'
        ELSE 'unknown_bank' END AS fate,
    CASE WHEN c.place > c.first_place THEN kept.feed_seq END AS kept_seq, review_id
FROM complete c JOIN complete kept ON kept.place = c.first_place
LEFT JOIN loaded ON loaded.place = c.first_place
UNION ALL
SELECT feed_seq, list_pos, bank, dropped, NULL, NULL FROM records WHERE dropped IS NOT NULL"""

FEED_FUNNEL = f"""
SELECT bank, count(*) AS records,
    {", ".join(f"count(*) FILTER (fate = '{outcome}') AS {outcome}" for outcome in FATES)}
FROM ({FEED_LINEAGE}) GROUP BY bank"""

REVIEW_SOURCES = f"""
WITH merged AS (
    SELECT DISTINCT review_id, bank, feed_seq, review_key, score,
        feed_seq = coalesce(kept_seq, feed_seq) AS is_kept,
        feed_seq = max(feed_seq) OVER (PARTITION BY review_id, review_key) AS is_last
    FROM ({FEED_LINEAGE}) JOIN store_feed USING (feed_seq) WHERE review_id IS NOT NULL)
SELECT review_id, bank, max(score) FILTER (is_kept) AS rating, count(*) AS record_count,
    count(DISTINCT review_key) AS key_count, avg(score) FILTER (is_last) AS mean_rating
FROM merged GROUP BY review_id, bank"""


def _stage_file_stats_sql(run_no: int, page_filter: str) -> str:
    """Return SQL for the statistics of the three stage files that a run produces.

    Only pages matching ``page_filter`` are read. The result is empty if the run collects nothing.
    """
    pages_sql = f"(FROM feed_pages WHERE {page_filter})"
    return f"""
    WITH raw AS (
        SELECT {null_if_missing_sql('review')} AS review, {null_if_missing_sql('bank')} AS bank, rating
        FROM ({COLLECT_FROM_PAGES.replace('feed_pages', pages_sql)})),
    cleaned AS (
        SELECT row_number() OVER (ORDER BY review, bank) AS id, review FROM raw
        WHERE review IS NOT NULL AND rating IS NOT NULL GROUP BY review, bank)
    SELECT {run_no} AS made_in, * FROM (
        SELECT 'analyzed_reviews.csv' AS file_name, count(*) AS rows, sum(length(review)) AS chars,
            count(*) FILTER (sentiment_label = 'POSITIVE') AS positive
        FROM ({sentiment_sql('cleaned', 'id', 'review')})
        UNION ALL SELECT 'cleaned_reviews.csv', count(*), sum(length(review)), 0 FROM cleaned
        UNION ALL SELECT 'raw_reviews.csv', count(*), sum(length(review)), 0 FROM raw)
    WHERE EXISTS (FROM raw)"""


REPUBLISH_STAGE_FILES = f"""
WITH made AS (
    ({_stage_file_stats_sql(1, "fetched_at < '2024-10-01'")}) UNION ALL ({_stage_file_stats_sql(2, 'true')})
    UNION ALL ({_stage_file_stats_sql(3, 'http_status IS DISTINCT FROM 200')})),
paths AS (
    FROM (VALUES (1), (2), (3)) AS runs(run_no),
        (VALUES ('raw_reviews.csv', false), ('cleaned_reviews.csv', false),
            ('analyzed_reviews.csv', true)) AS files(file_name, labelled))
SELECT run_no, paths.file_name,
    CASE WHEN made_in = run_no THEN 'published' ELSE 'kept' END AS outcome,
    coalesce(rows, 0) AS row_count, coalesce(chars, 0)::BIGINT AS text_chars,
    CASE WHEN labelled THEN coalesce(positive, 0) END AS positive_count,
    row_count - positive_count AS negative_count
FROM paths LEFT JOIN made ON made.file_name = paths.file_name AND made_in <= run_no
QUALIFY row_number() OVER (PARTITION BY run_no, paths.file_name ORDER BY made_in DESC) = 1"""
