"""DuckDB SQL fragments shared by the ``_sql`` modules."""

from starsift.functions.cells import NULL_MARKERS
from starsift.operators.themes import STANDARD_THEMES

NULL_MARKERS_SQL = "(" + ", ".join(f"'{marker}'" for marker in NULL_MARKERS) + ")"

THEME_KEYWORDS = "(VALUES {}) AS theme_keywords(priority, theme, keyword)".format(
    ", ".join(
        f"({priority}, '{theme}', '{keyword}')"
        for priority, (theme, keywords) in enumerate(STANDARD_THEMES.items())
        for keyword in keywords
    )
)

WORD_PATTERN_SQL = r"'[\p{L}\p{N}_]+'"


def null_if_missing_sql(column: str) -> str:
    return f"CASE WHEN {column} NOT IN {NULL_MARKERS_SQL} THEN {column} END"


def round_half_up_sql(numerator: str, denominator: str, decimal_places: int) -> str:
    scale = 10**decimal_places
    adjusted_numerator = f"{2 * scale} * {numerator} + {denominator}"
    return f"(({adjusted_numerator}) // (2 * nullif({denominator}, 0))) / {scale}"


def theme_case_sql(text_col: str) -> str:
    branches = " ".join(
        f"WHEN regexp_matches(lower({text_col}), '{'|'.join(keywords)}') THEN '{theme}'"
        for theme, keywords in STANDARD_THEMES.items()
    )
    return f"CASE {branches} ELSE 'General Feedback' END"


def sentiment_sql(table_name: str, key_col: str, text_col: str) -> str:
    """Return SQL that adds a lexicon-based sentiment label and score to a table.

    ``key_col`` must uniquely identify each row.
    """
    return f"""
    SELECT r.*,
        CASE WHEN {text_col} IS NULL THEN NULL WHEN coalesce(z, 0) >= 0 THEN 'POSITIVE'
            ELSE 'NEGATIVE' END AS sentiment_label,
        CASE WHEN {text_col} IS NOT NULL THEN round(1 / (1 + exp(-abs(coalesce(z, 0)))), 4) END
            AS sentiment_score
    FROM {table_name} r LEFT JOIN (
        SELECT {key_col}, sum(polarity) AS z
        FROM (SELECT {key_col}, unnest(regexp_extract_all(lower({text_col}[:512]), {WORD_PATTERN_SQL})) AS word
              FROM {table_name})
        JOIN lexicon USING (word) GROUP BY {key_col}
    ) USING ({key_col})"""


def term_ctes(documents_sql: str) -> str:
    """Return CTEs that tokenize and lemmatize documents and count their unigrams and bigrams.

    ``documents_sql`` must select ``id`` and ``text``; other columns are kept in ``documents``.
    """
    return rf"""
    documents AS ({documents_sql}),
    words AS (
        SELECT id, unnest(found) AS word, generate_subscripts(found, 1) AS place
        FROM (SELECT id, regexp_extract_all(lower(text), {WORD_PATTERN_SQL}) AS found FROM documents)),
    lemmas AS (
        SELECT id, place, coalesce(lemma, word) AS token
        FROM words LEFT JOIN lexicon USING (word)
        WHERE regexp_full_match(word, '\p{{L}}+') AND surface_stop IS NOT TRUE),
    tokens AS (
        SELECT id, token, lead(token) OVER (PARTITION BY id ORDER BY place) AS next_token
        FROM lemmas LEFT JOIN lexicon ON token = word
        WHERE length(token) >= 2 AND term_stop IS NOT TRUE),
    terms AS (
        SELECT id, term, count(*) AS term_count
        FROM (SELECT id, unnest([token, token || ' ' || next_token]) AS term FROM tokens)
        WHERE term IS NOT NULL GROUP BY ALL)"""


PARSED_RAW_SQL = rf"""
SELECT ingest_seq, {null_if_missing_sql('review')} AS review,
    CASE WHEN regexp_full_match(rating, '-?\d+(\.\d+)?') THEN rating::DOUBLE END AS rating,
    CASE WHEN day >= DATE '0001-01-01' THEN day END AS review_date,
    {null_if_missing_sql('bank')} AS bank, {null_if_missing_sql('source')} AS source,
    CASE WHEN written IS NULL OR written IN {NULL_MARKERS_SQL} THEN 'missing'
        WHEN day >= DATE '0001-01-01' THEN form ELSE 'unreadable' END AS date_form
FROM (
    SELECT * EXCLUDE (review_date), review_date AS written,
        CASE WHEN regexp_full_match(written, '\d{{4}}-\d\d-\d\d') THEN 'day'
            WHEN regexp_full_match(written, '\d\d/\d\d/\d{{4}}') THEN 'slash'
            WHEN regexp_full_match(written, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                || '(\.\d+)?(Z|[+-]\d\d:\d\d)?') THEN 'timestamp' END AS form,
        TRY_CAST(CASE
            WHEN form = 'slash' THEN written[7:] || '-' || written[:2] || '-' || written[4:5]
            WHEN form IS NOT NULL THEN written[:10] END AS DATE) AS day
    FROM raw_reviews)"""

CLEANED_SQL = f"""
SELECT * EXCLUDE (date_form) FROM ({PARSED_RAW_SQL}) WHERE review IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review, bank ORDER BY ingest_seq) = 1"""

VALIDATED_SQL = """
SELECT s.*, bank_id, CASE WHEN bank_id IS NULL THEN [] ELSE list_distinct([
    CASE WHEN review IS NULL THEN 'text_null' END,
    CASE WHEN rating IS NULL OR isnan(rating) THEN 'rating_null'
        WHEN trunc(rating) NOT BETWEEN 1 AND 5 THEN 'rating_range' END,
    CASE WHEN length(sentiment_label) > 20 THEN 'label_length' END,
    CASE WHEN NOT isnan(sentiment_score) AND abs(sentiment_score) >= 9.99995 THEN 'score_range' END,
    CASE WHEN length(identified_theme) > 100 THEN 'theme_length' END,
    CASE WHEN length(source) > 50 THEN 'source_length' END]) END AS broken
FROM staged_reviews s LEFT JOIN banks ON bank = bank_name"""

ACCEPTED_SQL = f"""
SELECT batch_id, review_id AS row_no, bank_id, review AS review_text,
    TRY_CAST(trunc(rating) AS INTEGER) AS rating, review_date, sentiment_label,
    TRY_CAST(sentiment_score::VARCHAR AS DECIMAL(5, 4)) AS sentiment_score, identified_theme, source
FROM ({VALIDATED_SQL}) WHERE bank_id IS NOT NULL
QUALIFY max(len(broken)) OVER (PARTITION BY batch_id) = 0"""
