"""DuckDB SQL equivalents of the queries in :mod:`starsift.plans.keywords`."""

from starsift.plans.shared_sql import (
    CLEANED_SQL,
    THEME_KEYWORDS,
    term_ctes,
    theme_case_sql,
)


def _tfidf_ctes(documents_sql: str) -> str:
    """Return the TF-IDF CTEs for a query with ``id``, ``text`` and ``corpus`` columns."""
    return f"""
    WITH {term_ctes(documents_sql)},
    sizes AS (SELECT corpus, count(*) AS size FROM documents GROUP BY corpus),
    vocabulary AS (
        SELECT corpus, term, count(*) AS review_count, sum(term_count)::BIGINT AS total_count,
            row_number() OVER (PARTITION BY corpus ORDER BY total_count DESC, term) AS term_rank,
            ln((1 + size) / (1 + review_count)) + 1 AS idf
        FROM terms JOIN documents USING (id) JOIN sizes USING (corpus)
        GROUP BY corpus, term, size HAVING review_count >= 2 QUALIFY term_rank <= 200),
    weights AS (
        SELECT id, corpus, term,
            term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY id)) AS weight
        FROM terms JOIN documents USING (id) JOIN vocabulary USING (corpus, term)),
    scores AS (
        SELECT corpus, term, size, sum(weight) / size AS mean
        FROM weights JOIN sizes USING (corpus) GROUP BY corpus, term, size),
    keywords AS (
        SELECT corpus, term AS keyword, round(mean, 4) AS score,
            row_number() OVER (PARTITION BY corpus ORDER BY round(mean, 10) DESC, term)
                AS keyword_rank
        FROM scores)"""


_TFIDF_BY_BANK = _tfidf_ctes(
    f"SELECT ingest_seq AS id, review AS text, bank AS corpus FROM ({CLEANED_SQL})"
)

_TFIDF_BY_LABEL = _tfidf_ctes(
    """SELECT review_id AS id, review_text AS text, struct_pack(bank_id, sentiment_label) AS corpus
    FROM stored_reviews WHERE sentiment_label IS NOT NULL"""
)

_TFIDF_BY_THEME = _tfidf_ctes(
    f"""SELECT review_id AS id, review_text AS text, {theme_case_sql('review_text')} AS corpus
    FROM stored_reviews"""
)

NORMALIZE_TEXT = f"""
WITH {term_ctes('SELECT ingest_seq AS id, review AS text FROM raw_reviews')}
SELECT id AS ingest_seq, coalesce(string_agg(token, ' ' ORDER BY place), '') AS normalized_text,
    count(token) AS word_count
FROM documents LEFT JOIN lemmas USING (id) GROUP BY id"""

TERM_COUNTS = f"""{_TFIDF_BY_BANK}
SELECT id AS ingest_seq, term, corpus AS bank, term_count
FROM terms JOIN documents USING (id) WHERE corpus IS NOT NULL"""

VOCABULARY = f"""{_TFIDF_BY_BANK}
SELECT corpus AS bank, term, term_rank, review_count, total_count, idf FROM vocabulary"""

TFIDF_WEIGHTS = f"{_TFIDF_BY_BANK} SELECT id AS ingest_seq, term, corpus AS bank, weight FROM weights"

TERM_SCORES = f"""{_TFIDF_BY_BANK}
SELECT corpus AS bank, term, size AS bank_size, mean AS score FROM scores"""

TOP_KEYWORDS = f"""{_TFIDF_BY_BANK}
SELECT corpus AS bank, keyword_rank, keyword, score FROM keywords WHERE keyword_rank <= 8"""

KEYWORD_DIGEST = f"""{_TFIDF_BY_BANK}
SELECT sizes.corpus AS bank,
    coalesce(string_agg(printf('%s (%.4f)', keyword, score), ', ' ORDER BY keyword_rank), '')
        AS digest,
    count(keyword) AS keyword_count
FROM sizes LEFT JOIN keywords ON sizes.corpus = keywords.corpus AND keyword_rank <= 8
GROUP BY sizes.corpus"""

KEYWORD_EVIDENCE = f"""{_TFIDF_BY_BANK}
SELECT corpus AS bank, keyword,
    row_number() OVER (PARTITION BY corpus, keyword ORDER BY round(weight, 10) DESC, id)
        AS evidence_rank,
    id AS ingest_seq, text AS review, weight
FROM keywords JOIN weights USING (corpus) JOIN documents USING (id, corpus)
WHERE keyword = term AND keyword_rank <= 8 QUALIFY evidence_rank <= 3"""

BANK_SIMILARITY = f"""{_TFIDF_BY_BANK},
unit AS (
    SELECT corpus, term, mean / sqrt(sum(mean * mean) OVER (PARTITION BY corpus)) AS part
    FROM scores),
pairs AS (
    SELECT a.corpus AS bank, b.corpus AS other_bank, count(*) AS shared_terms,
        sum(a.part * b.part) AS similarity
    FROM unit a JOIN unit b ON a.term = b.term AND a.corpus <> b.corpus GROUP BY ALL)
SELECT bank,
    row_number() OVER (PARTITION BY bank ORDER BY round(similarity, 10) DESC, other_bank)
        AS neighbour_rank,
    other_bank, shared_terms, similarity
FROM pairs QUALIFY neighbour_rank <= 3"""

KEYWORDS_BY_SENTIMENT = f"""{_TFIDF_BY_LABEL}
SELECT corpus.bank_id, corpus.sentiment_label, keyword_rank, keyword, score
FROM keywords WHERE keyword_rank <= 5"""

KEYWORDS_BY_THEME = f"""{_TFIDF_BY_THEME}
SELECT corpus AS theme, keyword_rank, keyword, score,
    EXISTS (FROM {THEME_KEYWORDS} WHERE contains(keywords.keyword, theme_keywords.keyword))
        AS covered
FROM keywords WHERE keyword_rank <= 20"""
