"""DuckDB reference queries for :mod:`starsift.plans.business`."""

from starsift.plans.shared_sql import (
    THEME_KEYWORDS,
    WORD_PATTERN_SQL,
    round_half_up_sql,
    sentiment_sql,
    theme_case_sql,
)

BANK_SCORECARD = """
WITH complaints AS (
    SELECT bank_id, identified_theme AS top_complaint FROM stored_reviews
    WHERE sentiment_label = 'NEGATIVE' AND identified_theme <> 'General Feedback'
    GROUP BY bank_id, identified_theme
    QUALIFY row_number() OVER (PARTITION BY bank_id ORDER BY count(*) DESC, identified_theme) = 1)
SELECT bank_name, count(review_id) AS review_count,
    count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
    count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
    count(*) FILTER (rating = 5) AS stars_5, avg(rating) AS avg_rating,
    count(*) FILTER (sentiment_label = 'POSITIVE') / nullif(count(sentiment_label), 0)
        AS positive_share,
    top_complaint,
    CASE WHEN review_count > 0 THEN rank() OVER (ORDER BY avg_rating DESC NULLS LAST) END
        AS rating_rank
FROM banks LEFT JOIN stored_reviews USING (bank_id) LEFT JOIN complaints USING (bank_id)
GROUP BY bank_id, bank_name, top_complaint"""

SCENARIO_ROLLUP = """
SELECT CASE WHEN bank_id IS NULL AND scenario IS NULL THEN 'total' WHEN bank_id IS NULL
        THEN 'scenario' WHEN scenario IS NULL THEN 'bank' ELSE 'bank_scenario' END AS grain,
    bank_id, scenario, count(*) AS review_count,
    count(*) FILTER (sentiment_label = 'NEGATIVE') AS negative_count, avg(rating) AS avg_rating
FROM (
    SELECT *, CASE
        WHEN identified_theme IN ('Transaction Performance', 'Account Access Issues')
            THEN 'Retaining Users'
        WHEN identified_theme IN ('Feature Requests', 'UI & Design') THEN 'Enhancing Features'
        WHEN identified_theme = 'Customer Support' THEN 'Managing Complaints'
        ELSE 'Other' END AS scenario
    FROM stored_reviews)
GROUP BY CUBE (bank_id, scenario) HAVING count(*) > 0"""

MONTHLY_TREND = """
WITH dated AS (
    SELECT *, date_trunc('month', review_date)::DATE AS month_start
    FROM stored_reviews WHERE review_date IS NOT NULL),
months AS (
    SELECT bank_id, month_start, count(*) AS review_count, avg(rating) AS avg_rating,
        count(*) FILTER (sentiment_label = 'NEGATIVE') / nullif(count(sentiment_label), 0)
            AS negative_share
    FROM dated GROUP BY ALL)
SELECT *,
    (SELECT avg(rating) FROM dated d WHERE d.bank_id = m.bank_id
        AND datediff('month', d.month_start, m.month_start) = 1) AS previous_avg_rating,
    (SELECT avg(rating) FROM dated d WHERE d.bank_id = m.bank_id
        AND datediff('month', d.month_start, m.month_start) BETWEEN 0 AND 2) AS trailing_avg_rating
FROM months m"""

NEGATIVE_SPIKE_DAYS = """
WITH negative AS (
    SELECT *, count(identified_theme) OVER (PARTITION BY bank_id, review_date, identified_theme)
        AS theme_count
    FROM stored_reviews WHERE review_date IS NOT NULL AND sentiment_label = 'NEGATIVE'),
days AS (
    SELECT bank_id, review_date, count(*) AS negative_count,
        first(identified_theme ORDER BY theme_count DESC, identified_theme) AS top_theme
    FROM negative GROUP BY ALL)
SELECT bank_id, review_date, negative_count, earlier / 28 AS baseline,
    negative_count >= 3 AND negative_count * 28 > 3 * earlier AS is_spike, top_theme
FROM (
    SELECT *, (SELECT count(*) FROM negative n WHERE n.bank_id = d.bank_id
        AND d.review_date - n.review_date BETWEEN 1 AND 28) AS earlier
    FROM days d)"""

RELEASE_RATINGS = r"""
WITH latest AS (
    SELECT * FROM store_feed
    QUALIFY row_number() OVER (
        PARTITION BY app_id, review_key ORDER BY posted_at DESC NULLS LAST, feed_seq DESC) = 1)
SELECT app_id, app_version, count(*) AS review_count, avg(score) AS avg_rating,
    count(*) FILTER (score <= 2) AS low_count,
    lag(app_version) OVER releases AS previous_version,
    lag(avg(score)) OVER releases AS previous_avg_rating
FROM latest WHERE score BETWEEN 1 AND 5 AND regexp_full_match(app_version, '\d{1,9}(\.\d{1,9}){2}')
GROUP BY app_id, app_version
WINDOW releases AS (
    PARTITION BY app_id ORDER BY string_split(app_version, '.')::INTEGER[], app_version)"""

RATING_REVISIONS = """
WITH histories AS (
    SELECT app_id, min(posted_at) < max(posted_at) AS edited,
        list(score ORDER BY posted_at, feed_seq) AS stars
    FROM store_feed WHERE score BETWEEN 1 AND 5 AND posted_at IS NOT NULL
    GROUP BY app_id, review_key)
SELECT app_id, count(*) AS review_count, count(*) FILTER (edited) AS edited_count,
    count(*) FILTER (edited AND stars[-1] > stars[1]) AS raised_count,
    count(*) FILTER (edited AND stars[-1] < stars[1]) AS lowered_count,
    avg(stars[-1] - stars[1]) FILTER (edited) AS avg_change
FROM histories GROUP BY app_id"""

PAIN_POINTS_AND_DRIVERS = """
SELECT bank_id, CASE sentiment_label WHEN 'NEGATIVE' THEN 'pain_point' ELSE 'driver' END AS kind,
    row_number() OVER (of_kind ORDER BY count(*) DESC, identified_theme) AS theme_rank,
    identified_theme, count(*) AS review_count, avg(rating) AS avg_rating,
    count(*) / sum(count(*)) OVER of_kind AS share
FROM stored_reviews
WHERE identified_theme <> 'General Feedback' AND sentiment_label IN ('POSITIVE', 'NEGATIVE')
GROUP BY bank_id, sentiment_label, identified_theme
WINDOW of_kind AS (PARTITION BY bank_id, sentiment_label)
QUALIFY theme_rank <= 3"""

REPRESENTATIVE_REVIEWS = """
WITH different AS (
    SELECT * FROM stored_reviews
    WHERE identified_theme IS NOT NULL AND sentiment_label IS NOT NULL
        AND sentiment_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bank_id, identified_theme, sentiment_label, review_text
        ORDER BY sentiment_score DESC, review_date DESC NULLS LAST, review_id) = 1)
SELECT bank_id, identified_theme, sentiment_label,
    row_number() OVER (PARTITION BY bank_id, identified_theme, sentiment_label
        ORDER BY sentiment_score DESC, review_date DESC NULLS LAST, review_id) AS quote_rank,
    review_id, review_text, sentiment_score
FROM different QUALIFY quote_rank <= 3"""

RATING_SENTIMENT_AGREEMENT = """
SELECT bank_id,
    CASE WHEN sentiment_score >= 0.99 THEN 'high' WHEN sentiment_score >= 0.8 THEN 'medium'
        WHEN sentiment_score IS NULL THEN 'unscored' ELSE 'low' END AS band,
    count(*) AS review_count, count(*) FILTER (rating = 3) AS neutral_count,
    count(*) FILTER (sentiment_label = 'POSITIVE' AND rating > 3
        OR sentiment_label = 'NEGATIVE' AND rating < 3) AS agree_count,
    review_count - neutral_count - agree_count AS conflict_count,
    agree_count / nullif(agree_count + conflict_count, 0) AS agreement
FROM stored_reviews WHERE sentiment_label IN ('POSITIVE', 'NEGATIVE') GROUP BY bank_id, band"""

SENTIMENT_MODEL_COMPARISON = f"""
WITH labelled AS (
    SELECT review_id, bank_id, review_text, sentiment_label = 'POSITIVE' AS a
    FROM stored_reviews WHERE sentiment_label IN ('POSITIVE', 'NEGATIVE')),
cells AS (
    SELECT bank_id, count(*) FILTER (a AND b) AS both_positive,
        count(*) FILTER (NOT a AND NOT b) AS both_negative,
        count(*) FILTER (a AND NOT b) AS only_stored_positive,
        count(*) FILTER (b AND NOT a) AS only_lexicon_positive,
        avg((a = b)::INT) AS observed,
        avg(a::INT) * avg(b::INT) + (1 - avg(a::INT)) * (1 - avg(b::INT)) AS chance
    FROM (SELECT *, sentiment_label = 'POSITIVE' AS b
          FROM ({sentiment_sql('labelled', 'review_id', 'review_text')}))
    GROUP BY bank_id)
SELECT * EXCLUDE (observed, chance), round(observed, 9) AS agreement,
    round((observed - chance) / nullif(1 - chance, 0), 9) AS kappa
FROM cells"""

_KEYWORD_HITS_CTES = f"""
rules AS (FROM {THEME_KEYWORDS}),
hits AS (
    SELECT review_id, bank_id, lower(review_text) AS text, rules.*
    FROM stored_reviews JOIN rules ON contains(lower(review_text), keyword))"""

THEME_KEYWORD_HITS = rf"""
WITH {_KEYWORD_HITS_CTES},
judged AS (
    SELECT keyword, review_id,
        contains('#' || regexp_replace(text, '[^\pL\pN_]', '#\0#', 'g') || '#',
            '#' || replace(keyword, ' ', '# #') || '#') AS whole,
        priority > min(priority) OVER (PARTITION BY review_id) AS overruled,
        count(*) OVER (PARTITION BY review_id) = 1 AS sole
    FROM hits)
SELECT keyword, theme, count(review_id) AS hit_count, count(*) FILTER (whole) AS whole_word_count,
    count(*) FILTER (overruled) AS overruled_count, count(*) FILTER (sole) AS sole_count
FROM rules LEFT JOIN judged USING (keyword) GROUP BY ALL"""

THEME_RULE_ACCURACY = f"""
WITH tagged AS (
    SELECT identified_theme AS by_model, {theme_case_sql('review_text')} AS by_rule
    FROM stored_reviews WHERE identified_theme IS NOT NULL),
themes AS (SELECT by_model AS theme FROM tagged UNION SELECT by_rule FROM tagged)
SELECT theme, count(*) FILTER (by_model = theme) AS stored_count,
    count(*) FILTER (by_rule = theme) AS rule_count,
    count(*) FILTER (by_model = by_rule) AS both_count,
    both_count / nullif(rule_count, 0) AS rule_precision,
    both_count / nullif(stored_count, 0) AS rule_recall
FROM themes JOIN tagged ON theme IN (by_model, by_rule) GROUP BY theme"""

THEME_OVERLAP = f"""
WITH {_KEYWORD_HITS_CTES},
pairs AS (
    SELECT DISTINCT a.theme AS first_theme, b.theme AS second_theme
    FROM rules a JOIN rules b ON a.priority < b.priority),
touched AS (
    SELECT review_id, bank_id, list(theme) AS themes
    FROM stored_reviews LEFT JOIN hits USING (review_id, bank_id) GROUP BY ALL)
SELECT bank_id, first_theme, second_theme,
    count(*) FILTER (list_contains(themes, first_theme)) AS first_count,
    count(*) FILTER (list_contains(themes, second_theme)) AS second_count,
    count(*) FILTER (list_has_all(themes, [first_theme, second_theme])) AS both_count,
    both_count / nullif(first_count + second_count - both_count, 0) AS jaccard
FROM touched, pairs GROUP BY bank_id, first_theme, second_theme"""

ASPECT_SENTIMENT = rf"""
WITH sentences AS (
    SELECT review_id, bank_id, unnest(parts) AS sentence, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_split_to_array(lower(review_text), '[.!?;\r\n]') AS parts
          FROM stored_reviews)),
polarities AS (
    SELECT review_id, place, sum(polarity) AS z
    FROM (SELECT *, unnest(regexp_extract_all(sentence, {WORD_PATTERN_SQL})) AS word FROM sentences)
    JOIN lexicon USING (word) GROUP BY ALL),
touched AS (
    SELECT DISTINCT review_id, bank_id, place, theme
    FROM sentences JOIN {THEME_KEYWORDS} ON contains(sentence, keyword)),
sums AS (
    SELECT review_id, theme, bank_id, count(*) AS sentence_count,
        coalesce(sum(z), 0)::BIGINT AS polarity
    FROM touched LEFT JOIN polarities USING (review_id, place) GROUP BY ALL)
SELECT *, CASE sign(polarity) WHEN 1 THEN 'praise' WHEN 0 THEN 'neutral' ELSE 'complaint' END
        AS stance,
    min(polarity) OVER review < 0 AND max(polarity) OVER review > 0 AS mixed
FROM sums WINDOW review AS (PARTITION BY review_id)"""

ASPECT_SCORECARD = f"""
SELECT bank_id, theme, count(*) AS review_count, count(*) FILTER (polarity > 0) AS praise_count,
    count(*) FILTER (polarity < 0) AS complaint_count,
    sign(praise_count - complaint_count)
        * {round_half_up_sql('100 * abs(praise_count - complaint_count)', 'review_count', 1)} AS net_pct,
    count(*) FILTER (polarity < 0 AND sentiment_label = 'POSITIVE') AS overlooked,
    count(*) FILTER (polarity < 0 AND identified_theme IS DISTINCT FROM theme) AS misfiled
FROM ({ASPECT_SENTIMENT}) JOIN stored_reviews USING (review_id, bank_id) GROUP BY bank_id, theme"""

ASPECT_COMPLAINTS = rf"""
WITH sentences AS (
    SELECT bank_id, trim(part, ' ') AS sentence, count(DISTINCT review_id) AS review_count,
        min(review_id) AS example_id
    FROM (SELECT *, unnest(regexp_split_to_array(lower(review_text), '[.!?;\r\n]')) AS part
          FROM stored_reviews) GROUP BY ALL),
negative AS (
    SELECT bank_id, sentence, review_count, example_id, sum(polarity)::BIGINT AS z
    FROM (SELECT *, unnest(regexp_extract_all(sentence, {WORD_PATTERN_SQL})) AS word FROM sentences)
    JOIN lexicon USING (word) GROUP BY ALL HAVING z < 0),
touched AS (
    SELECT DISTINCT negative.*, theme
    FROM negative JOIN {THEME_KEYWORDS} ON contains(sentence, keyword))
SELECT bank_id, theme,
    row_number() OVER (PARTITION BY bank_id, theme ORDER BY review_count DESC, z, sentence) AS rank,
    sentence, review_count, z AS polarity, example_id
FROM touched QUALIFY rank <= 3"""
