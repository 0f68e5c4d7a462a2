"""DuckDB SQL equivalents of the queries in :mod:`starsift.plans.loading`."""

from starsift.operators.changes import COMPARED
from starsift.plans.shared_sql import ACCEPTED_SQL, VALIDATED_SQL, round_half_up_sql

_MEAN_RATING = round_half_up_sql("sum(rating)", "count(rating)", 2)

LOAD_WAREHOUSE = f"""
SELECT row_number() OVER (ORDER BY batch_id, row_no) AS review_id, * EXCLUDE (batch_id, row_no)
FROM ({ACCEPTED_SQL})"""

LOAD_DATABASE = f"""
SELECT bank_id, bank_name, count(row_no) AS review_count, {_MEAN_RATING} AS avg_rating,
    review_count - count(review_date) AS null_dates,
    review_count - count(sentiment_label) AS null_labels,
    coalesce(sum(length(review_text)), 0)::BIGINT AS text_chars
FROM banks LEFT JOIN ({ACCEPTED_SQL}) USING (bank_id) GROUP BY bank_id, bank_name"""

GUARDED_REFRESH = f"""
WITH checked AS ({VALIDATED_SQL}),
counts AS (
    SELECT bank_id, bank_name,
        CASE WHEN EXISTS (FROM checked WHERE len(broken) > 0) THEN 'rejected' ELSE 'replaced' END
            AS outcome,
        (SELECT count(*) FROM stored_reviews s WHERE s.bank_id = b.bank_id) AS rows_before,
        (SELECT count(*) FROM checked c WHERE c.bank_id = b.bank_id) AS rows_offered,
        (SELECT count(*) FROM checked c WHERE c.bank_id = b.bank_id AND len(broken) > 0)
            AS rows_invalid
    FROM banks b)
SELECT *, CASE outcome WHEN 'rejected' THEN rows_before ELSE rows_offered END AS rows_after
FROM counts"""

LOAD_AUDIT = f"""
SELECT batch_id, count(*) AS total_rows, count(*) - count(bank_id) AS skipped_rows,
    count(*) FILTER (len(broken) > 0) AS invalid_rows,
    CASE WHEN invalid_rows > 0 THEN 0 ELSE count(bank_id) END AS inserted_rows,
    CASE WHEN invalid_rows > 0 THEN 'refused' ELSE 'loaded' END AS outcome
FROM ({VALIDATED_SQL}) GROUP BY batch_id"""

UNMATCHED_REVIEWS = f"""
SELECT batch_id, review_id, bank, review,
    CASE WHEN bank IS NULL THEN 'no_bank' ELSE 'unknown_bank' END AS reason
FROM ({VALIDATED_SQL}) WHERE bank_id IS NULL"""

BANK_NAME_REPAIRS = rf"""
WITH unknown AS (
    SELECT bank, count(*) AS skipped_rows, regexp_replace(lower(bank), '[^\pL\pN]', '', 'g') AS a
    FROM ({UNMATCHED_REVIEWS}) WHERE bank IS NOT NULL GROUP BY bank),
known AS (SELECT *, regexp_replace(lower(bank_name), '[^\pL\pN]', '', 'g') AS b FROM banks),
near AS (
    SELECT DISTINCT bank, bank_id, bank_name, (a <> b)::INTEGER AS edits
    FROM unknown, known, range(length(a) + 1) AS places(i)
    WHERE a[:i] = b[:i] AND (a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:]))
SELECT bank, skipped_rows, bank_id, bank_name, edits FROM unknown LEFT JOIN near USING (bank)
QUALIFY row_number() OVER (PARTITION BY bank ORDER BY edits, bank_name, bank_id) = 1"""

CONSTRAINT_VIOLATIONS = f"""
SELECT rule_name, count(batch_id) AS violations, count(DISTINCT batch_id) AS batch_count
FROM (
    SELECT unnest(['text_null', 'rating_null', 'rating_range', 'label_length', 'score_range',
        'theme_length', 'source_length']) AS rule_name)
LEFT JOIN (SELECT batch_id, unnest(broken) AS rule_name FROM ({VALIDATED_SQL})) USING (rule_name)
GROUP BY rule_name"""

REVIEWS_PER_BANK = """
SELECT bank_name, count(review_id) AS review_count
FROM banks LEFT JOIN stored_reviews USING (bank_id) GROUP BY bank_id, bank_name"""

AVG_RATING_PER_BANK = f"""
SELECT bank_name, {_MEAN_RATING} AS avg_rating
FROM banks JOIN stored_reviews USING (bank_id) GROUP BY bank_name"""

NULL_AUDIT = """
SELECT count(*) AS total_reviews, count(*) - count(review_text) AS null_text,
    count(*) - count(rating) AS null_rating, count(*) - count(sentiment_label) AS null_sentiment
FROM stored_reviews"""

SENTIMENT_DISTRIBUTION = """
SELECT bank_name, sentiment_label, count(*) AS review_count
FROM banks JOIN stored_reviews USING (bank_id) GROUP BY ALL"""

WAREHOUSE_UPSERT = f"""
WITH winners AS (
    SELECT * FROM ({ACCEPTED_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY bank_id, review_text ORDER BY batch_id DESC, row_no) = 1)
SELECT *, 'kept' AS outcome FROM stored_reviews ANTI JOIN winners USING (bank_id, review_text)
UNION ALL
SELECT review_id, winners.* EXCLUDE (batch_id, row_no), 'updated'
FROM stored_reviews JOIN winners USING (bank_id, review_text)
UNION ALL
SELECT row_number() OVER (ORDER BY batch_id, row_no)
        + (SELECT coalesce(max(review_id), 0) FROM stored_reviews),
    * EXCLUDE (batch_id, row_no), 'inserted'
FROM winners ANTI JOIN stored_reviews USING (bank_id, review_text)"""

CASCADE_DELETE = """
SELECT * FROM stored_reviews
WHERE bank_id NOT IN (SELECT bank_id FROM bank_changes WHERE change_kind = 'delete')"""

BANK_DIMENSION_MERGE = """
WITH latest AS (
    SELECT * FROM bank_changes
    QUALIFY row_number() OVER (PARTITION BY bank_id ORDER BY changed_at DESC, change_seq DESC) = 1)
SELECT *, 'kept' AS outcome FROM banks ANTI JOIN latest USING (bank_id)
UNION ALL
SELECT bank_id, bank_name, app_name,
    CASE WHEN bank_id IN (SELECT bank_id FROM banks) THEN 'updated' ELSE 'inserted' END
FROM latest WHERE change_kind <> 'delete'"""

DIMENSION_VIOLATIONS = f"""
WITH merged AS (
    SELECT *, count(bank_name) OVER (PARTITION BY bank_name) AS holders
    FROM ({BANK_DIMENSION_MERGE}))
SELECT 'bank_name_null' AS rule_name, count(*) AS violations FROM merged WHERE bank_name IS NULL
UNION ALL SELECT 'bank_name_length', count(*) FROM merged WHERE length(bank_name) > 100
UNION ALL SELECT 'bank_name_repeated', count(*) FROM merged WHERE holders > 1
UNION ALL SELECT 'app_name_null', count(*) FROM merged WHERE app_name IS NULL
UNION ALL SELECT 'app_name_length', count(*) FROM merged WHERE length(app_name) > 255
UNION ALL SELECT 'orphan_review', count(*) FROM stored_reviews ANTI JOIN merged USING (bank_id)"""

RETHEME_BACKFILL = """
SELECT review_id, identified_theme AS old_theme, coalesce(theme, 'General Feedback') AS new_theme,
    rule_id, old_theme IS DISTINCT FROM new_theme AS changed
FROM stored_reviews LEFT JOIN theme_rules ON contains(lower(review_text), lower(keyword))
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY priority, rule_id) = 1"""

MONTHLY_EXPORT = """
SELECT bank_name, coalesce(strftime(review_date, '%Y-%m'), 'undated') AS review_month,
    count(*) AS review_count, min(review_id) AS min_review_id, max(review_id) AS max_review_id,
    sum(length(review_text))::BIGINT AS text_chars
FROM stored_reviews JOIN banks USING (bank_id) GROUP BY ALL"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN a.{column} IS DISTINCT FROM b.{column} THEN '{column}' END"
    for column in COMPARED
)
_DUPLICATE_RANK_EXPR = "row_number() OVER (PARTITION BY bank_id, review_text ORDER BY review_id) AS copy_no"

REFRESH_CHANGES = f"""
SELECT a.review_id AS old_review_id, b.review_id AS new_review_id, bank_id,
    CASE WHEN b.review_id IS NULL THEN 'removed' WHEN a.review_id IS NULL THEN 'added'
        WHEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) = '' THEN 'same' ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns
FROM (SELECT *, {_DUPLICATE_RANK_EXPR} FROM stored_reviews) a
FULL JOIN (SELECT *, {_DUPLICATE_RANK_EXPR} FROM ({LOAD_WAREHOUSE})) b USING (bank_id, review_text, copy_no)"""

ONBOARD_BANKS = f"""
WITH listed AS (
    FROM app_registry QUALIFY row_number() OVER (PARTITION BY bank ORDER BY list_pos) = 1),
used AS (SELECT bank_id FROM banks UNION ALL SELECT bank_id FROM stored_reviews),
added AS (
    SELECT (SELECT coalesce(max(bank_id), 0) FROM used) + row_number() OVER (ORDER BY list_pos)
        AS bank_id, bank AS bank_name, app_id AS app_name
    FROM listed
    WHERE bank NOT IN (SELECT bank_name FROM banks)
        AND length(bank) <= 100 AND length(app_id) <= 255),
extended AS (FROM banks UNION ALL BY NAME FROM added),
appended AS (
    SELECT batch_id, row_no AS review_id, (SELECT coalesce(max(review_id), 0) FROM stored_reviews)
        + row_number() OVER (ORDER BY batch_id, row_no) AS new_review_id
    FROM ({ACCEPTED_SQL.replace('JOIN banks', 'JOIN extended')}) SEMI JOIN added USING (bank_id))
SELECT batch_id, review_id, bank_id,
    CASE WHEN new_review_id IS NOT NULL THEN 'loaded' WHEN bank_id IS NULL THEN 'unmatched'
        ELSE 'refused' END AS outcome, new_review_id
FROM ({UNMATCHED_REVIEWS})
LEFT JOIN added ON bank = bank_name LEFT JOIN appended USING (batch_id, review_id)"""
