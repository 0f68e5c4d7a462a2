"""DuckDB SQL equivalents of the queries in :mod:`starsift.plans.collection`."""

from starsift.plans.shared_sql import NULL_MARKERS_SQL

COLLECT_REVIEWS = """
WITH kept AS (
    SELECT * FROM store_feed WHERE lang = 'en' AND country IN ('et', 'us')
    QUALIFY country = min(country) OVER (PARTITION BY app_id))
SELECT row_number() OVER (ORDER BY list_pos, posted_at DESC NULLS LAST, feed_seq) AS ingest_seq,
    content AS review, score AS rating, posted_at, bank, 'Google Play' AS source
FROM kept JOIN app_registry USING (app_id)"""


def _json_string_field(field: str) -> str:
    return f"CASE WHEN json_type(item, '$.{field}') = 'VARCHAR' THEN item ->> '$.{field}' END"


_PAGE_CTES = rf"""
bodies AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS parsed
    FROM feed_pages),
judged AS (
    SELECT *, json_extract(parsed, '$[*]') AS items,
        coalesce(json_type(parsed) = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(parsed, '$[*]')), false) AS good
    FROM bodies),
records AS (
    SELECT page_id, record_no, crawl_id, app_id, country,
        {_json_string_field('id')} AS review_key, {_json_string_field('content')} AS content,
        CASE WHEN json_type(item, '$.score') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(item ->> '$.score' AS INTEGER) END AS score,
        CASE WHEN regexp_full_match({_json_string_field('at')},
                '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){{2}}')
            AND NOT starts_with(item ->> '$.at', '0000')
            THEN TRY_CAST(item ->> '$.at' AS TIMESTAMP) END AS posted_at
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS record_no
          FROM judged WHERE good AND lang = 'en'))"""

FEED_SCAN = f"WITH {_PAGE_CTES} SELECT * EXCLUDE (crawl_id) FROM records"

COLLECT_FROM_PAGES = f"""
WITH {_PAGE_CTES},
usable AS (
    SELECT crawl_id, app_id, country FROM judged WHERE lang = 'en' AND country IN ('et', 'us')
    GROUP BY ALL HAVING bool_and(good) AND sum(len(items)) > 0),
chosen AS (SELECT crawl_id, app_id, min(country) AS country FROM usable GROUP BY ALL)
SELECT bank, page_id, record_no, crawl_id, country, content AS review, score AS rating, posted_at,
    'Google Play' AS source
FROM records JOIN chosen USING (crawl_id, app_id, country) JOIN app_registry USING (app_id)"""

CRAWL_HEALTH = f"""
WITH {_PAGE_CTES},
crawls AS (
    SELECT app_id, country, lang, count(*) AS fetched, count(*) FILTER (NOT good) AS bad,
        coalesce(sum(len(items)) FILTER (good), 0) AS held
    FROM judged GROUP BY crawl_id, app_id, country, lang)
SELECT app_id, country, lang, count(*) AS crawl_count, count(*) FILTER (bad > 0) AS failed_crawls,
    count(*) FILTER (bad = 0 AND held = 0) AS empty_crawls, sum(fetched)::BIGINT AS page_count,
    sum(bad)::BIGINT AS bad_pages, coalesce(sum(held) FILTER (bad > 0), 0)::BIGINT AS lost_records
FROM crawls GROUP BY app_id, country, lang"""

REGION_FALLBACK = """
SELECT bank, app_id, et_rows, us_rows,
    CASE WHEN et_rows > 0 THEN 'et' WHEN us_rows > 0 THEN 'us' END AS chosen_country,
    CASE WHEN et_rows > 0 THEN et_rows ELSE us_rows END AS kept_rows,
    all_rows - kept_rows AS ignored_rows
FROM (
    SELECT bank, app_id, count(feed_seq) AS all_rows,
        count(*) FILTER (lang = 'en' AND country = 'et') AS et_rows,
        count(*) FILTER (lang = 'en' AND country = 'us') AS us_rows
    FROM app_registry LEFT JOIN store_feed USING (app_id) GROUP BY ALL)"""

COLLECTION_COUNTS = f"""
SELECT bank, count(*) AS review_count,
    row_number() OVER (ORDER BY count(*) DESC, bank) AS count_rank,
    (SELECT count(*) FROM raw_reviews) AS total_reviews
FROM raw_reviews WHERE bank NOT IN {NULL_MARKERS_SQL} GROUP BY bank"""

REVIEW_HISTORY = """
WITH counted AS (
    FROM store_feed WHERE posted_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY app_id, review_key, posted_at ORDER BY feed_seq DESC) = 1),
starts AS (
    FROM counted WINDOW review AS (PARTITION BY app_id, review_key ORDER BY posted_at)
    QUALIFY row_number() OVER review = 1 OR content IS DISTINCT FROM lag(content) OVER review
        OR score IS DISTINCT FROM lag(score) OVER review)
SELECT app_id, review_key, row_number() OVER review AS version_no, feed_seq, content, score,
    posted_at AS valid_from, lead(posted_at) OVER review AS valid_to
FROM starts WINDOW review AS (PARTITION BY app_id, review_key ORDER BY posted_at)"""
