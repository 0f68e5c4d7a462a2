"""DuckDB SQL equivalents of the queries in :mod:`starsift.plans.wording`."""

from starsift.plans.shared_sql import term_ctes

_TERM_CTES = term_ctes("""SELECT *, review_id AS id, review_text AS text,
        date_trunc('month', review_date)::DATE AS month_start
    FROM stored_reviews""")

DISTINCTIVE_TERMS = f"""
WITH {_TERM_CTES},
sizes AS (
    SELECT bank_id, count(*) AS own_size, sum(count(*)) OVER () - count(*) AS other_size
    FROM documents GROUP BY bank_id),
counts AS (
    SELECT bank_id, term, count(*) AS own_count,
        (sum(count(*)) OVER (PARTITION BY term) - count(*))::BIGINT AS other_count
    FROM terms JOIN documents USING (id) GROUP BY bank_id, term)
SELECT bank_id,
    row_number() OVER (PARTITION BY bank_id
        ORDER BY (own_count + 1) / (other_count + 1) DESC, own_count DESC, term) AS term_rank,
    term, own_count, other_count,
    ((own_count + 1) / (own_size + 2)) / ((other_count + 1) / (other_size + 2)) AS lift
FROM counts JOIN sizes USING (bank_id) WHERE own_count >= 2 QUALIFY term_rank <= 10"""

EMERGING_TERMS = f"""
WITH {_TERM_CTES},
sizes AS (SELECT bank_id, month_start, count(*) AS size FROM documents GROUP BY ALL),
counts AS (
    SELECT bank_id, month_start, term, count(*) AS review_count
    FROM terms JOIN documents USING (id) GROUP BY ALL),
sizes_before AS (
    SELECT bank_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, size AS previous_size
    FROM sizes),
counts_before AS (
    SELECT bank_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, term,
        review_count AS earlier
    FROM counts),
compared AS (
    SELECT *, coalesce(earlier, 0) AS previous_count,
        review_count * previous_size - previous_count * size AS ahead
    FROM counts JOIN sizes USING (bank_id, month_start)
    JOIN sizes_before USING (bank_id, month_start)
    LEFT JOIN counts_before USING (bank_id, month_start, term))
SELECT bank_id, month_start,
    row_number() OVER (PARTITION BY bank_id, month_start ORDER BY ahead DESC, term) AS term_rank,
    term, review_count, previous_count, ahead / (size * previous_size) AS gain
FROM compared WHERE review_count >= 2 AND ahead > 0 QUALIFY term_rank <= 5"""

FEATURE_REQUEST_RANKING = f"""
WITH {_TERM_CTES},
phrases AS (
    SELECT bank_id, term AS phrase,
        count(*) FILTER (identified_theme = 'Feature Requests') AS request_count,
        count(*) AS review_count,
        avg(rating) FILTER (identified_theme = 'Feature Requests') AS avg_rating
    FROM terms JOIN documents USING (id) WHERE contains(term, ' ') GROUP BY ALL)
SELECT bank_id,
    row_number() OVER (PARTITION BY bank_id ORDER BY request_count DESC, phrase) AS request_rank,
    * EXCLUDE (bank_id)
FROM phrases WHERE request_count >= 2 AND request_count * 2 > review_count
QUALIFY request_rank <= 10"""

KEYWORD_CENTRALITY = f"""
WITH RECURSIVE {_TERM_CTES},
arcs AS MATERIALIZED (
    SELECT bank_id, word, other,
        count(*) / sum(count(*)) OVER (PARTITION BY bank_id, word) AS share
    FROM (
        SELECT bank_id, unnest([token, next_token]) AS word, unnest([next_token, token]) AS other
        FROM tokens JOIN documents USING (id) WHERE token <> next_token)
    GROUP BY bank_id, word, other HAVING count(*) >= 2),
steps(step, bank_id, word, link_count, score) AS (
    SELECT 0, bank_id, word, count(*), 1::DOUBLE FROM arcs GROUP BY bank_id, word
    UNION ALL
    SELECT step + 1, bank_id, other, count(*), 0.15 + 0.85 * sum(score * share)
    FROM steps JOIN arcs USING (bank_id, word) WHERE step < 20 GROUP BY step, bank_id, other)
SELECT * EXCLUDE (step) FROM steps WHERE step = 20"""

KEYWORD_GROUPS = f"""
WITH RECURSIVE {_TERM_CTES},
held AS (
    SELECT id, bank_id, term AS word, count(*) OVER (PARTITION BY bank_id, term) AS reviews
    FROM terms JOIN documents USING (id) WHERE NOT contains(term, ' ')),
links AS MATERIALIZED (
    SELECT a.bank_id, a.word, b.word AS other
    FROM held a JOIN held b ON a.id = b.id AND a.word <> b.word
    GROUP BY a.bank_id, a.word, b.word, a.reviews, b.reviews
    HAVING count(*) >= 2 AND 5 * count(*) >= a.reviews + b.reviews - count(*)),
reached(bank_id, word, origin) AS (
    SELECT bank_id, word, word FROM links
    UNION
    SELECT bank_id, other, origin FROM reached JOIN links USING (bank_id, word)
    WHERE origin < other)
SELECT bank_id, word, min(origin) AS group_word,
    count(*) OVER (PARTITION BY bank_id, min(origin)) AS group_size
FROM reached GROUP BY bank_id, word"""

REVIEW_SEARCH = f"""
WITH sought AS (
    WITH {term_ctes('SELECT rule_id AS id, keyword AS text, theme FROM theme_rules')}
    SELECT DISTINCT theme, token FROM lemmas JOIN documents USING (id)),
{term_ctes('SELECT review_id AS id, review_text AS text, bank_id FROM stored_reviews')},
counts AS (
    SELECT id, token, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df,
        sum(count(*)) OVER (PARTITION BY id) AS size, (SELECT count(*) FROM documents) AS n,
        sum(count(*)) OVER () AS all_sizes
    FROM lemmas GROUP BY id, token),
scores AS (
    SELECT theme, bank_id, id, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
        / (tf + 1.2 * (0.25 + 0.75 * (size / (all_sizes / n))))) AS score
    FROM counts JOIN sought USING (token) JOIN documents USING (id) GROUP BY ALL)
SELECT theme, bank_id,
    row_number() OVER (PARTITION BY theme, bank_id ORDER BY round(score, 9) DESC, id) AS hit_rank,
    id AS review_id, score
FROM scores QUALIFY hit_rank <= 10"""
