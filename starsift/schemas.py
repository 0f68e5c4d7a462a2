"""Schemas of the tables that jobs read and write, as mappings of column name to Spark type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# The marketplace recorded for collected reviews, and for files that have no source column.
DEFAULT_SOURCE = "Google Play"

STORE_FEED: Schema = {
    "feed_seq": "bigint",
    "review_key": "string",
    "app_id": "string",
    "country": "string",
    "lang": "string",
    "content": "string",
    "score": "int",
    "posted_at": "timestamp_ntz",
    "fetched_at": "timestamp_ntz",
    "app_version": "string",
}

FEED_PAGES: Schema = {
    "page_id": "bigint",
    "crawl_id": "bigint",
    "app_id": "string",
    "country": "string",
    "lang": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

COLLECTED_REVIEWS: Schema = {
    "ingest_seq": "bigint",
    "review": "string",
    "rating": "int",
    "posted_at": "timestamp_ntz",
    "bank": "string",
    "source": "string",
}

PAGE_REVIEWS: Schema = {
    "ingest_seq": "bigint",
    "bank": "string",
    "page_id": "bigint",
    "record_no": "bigint",
    "crawl_id": "bigint",
    "country": "string",
    "review": "string",
    "rating": "int",
    "posted_at": "timestamp_ntz",
    "source": "string",
}

RAW_REVIEWS: Schema = {
    "ingest_seq": "bigint",
    "review": "string",
    "rating": "string",
    "review_date": "string",
    "bank": "string",
    "source": "string",
}

CLEANED_REVIEWS: Schema = {**RAW_REVIEWS, "rating": "double", "review_date": "date"}

ANALYZED_REVIEWS: Schema = {
    "review_id": "bigint",
    "review": "string",
    "rating": "double",
    "review_date": "date",
    "bank": "string",
    "source": "string",
    "sentiment_label": "string",
    "sentiment_score": "double",
    "identified_theme": "string",
}

STAGED_REVIEWS: Schema = {"batch_id": "bigint", **ANALYZED_REVIEWS}

STORED_REVIEWS: Schema = {
    "review_id": "bigint",
    "bank_id": "bigint",
    "review_text": "string",
    "rating": "int",
    "review_date": "date",
    "sentiment_label": "string",
    "sentiment_score": "decimal(5,4)",
    "identified_theme": "string",
    "source": "string",
}

REVIEW_VERSIONS: Schema = {
    "app_id": "string",
    "review_key": "string",
    "version_no": "bigint",
    "feed_seq": "bigint",
    "content": "string",
    "score": "int",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}

APP_REGISTRY: Schema = {"list_pos": "bigint", "bank": "string", "app_id": "string"}

BANKS: Schema = {"bank_id": "bigint", "bank_name": "string", "app_name": "string"}

BANK_CHANGES: Schema = {
    "change_seq": "bigint",
    "bank_id": "bigint",
    "change_kind": "string",
    "bank_name": "string",
    "app_name": "string",
    "changed_at": "timestamp_ntz",
}

THEME_RULES: Schema = {
    "rule_id": "bigint",
    "priority": "int",
    "theme": "string",
    "keyword": "string",
}

LEXICON: Schema = {
    "word": "string",
    "lemma": "string",
    "surface_stop": "boolean",
    "term_stop": "boolean",
    "polarity": "int",
}

TABLES: Mapping[str, Schema] = {
    "store_feed": STORE_FEED,
    "feed_pages": FEED_PAGES,
    "raw_reviews": RAW_REVIEWS,
    "staged_reviews": STAGED_REVIEWS,
    "stored_reviews": STORED_REVIEWS,
    "app_registry": APP_REGISTRY,
    "banks": BANKS,
    "bank_changes": BANK_CHANGES,
    "theme_rules": THEME_RULES,
    "lexicon": LEXICON,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
