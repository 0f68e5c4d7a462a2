"""Queries that compare banks, track rating trends and audit labels and themes."""

from pyspark.sql import DataFrame, SparkSession

from starsift.insights import agreement, aspects, ratings, theme_audit, voices
from starsift.operators.sentiment import LexiconSentiment
from starsift.plans.inputs import read_lexicon, read_texts
from starsift.sources.tables import read_table


def bank_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare banks by volume, star distribution, mean rating, positive share and top complaint."""
    reviews = read_table(spark, data_dir, "stored_reviews")
    return ratings.scorecard(read_table(spark, data_dir, "banks"), reviews)


def scenario_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reviews by scenario (retention, features, complaints), per bank and overall."""
    return ratings.scenario_totals(read_table(spark, data_dir, "stored_reviews"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's monthly review volume, mean rating and negative share."""
    return ratings.by_month(read_table(spark, data_dir, "stored_reviews"))


def negative_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily spikes in each bank's negative reviews and report each day's top theme."""
    return ratings.negative_days(read_table(spark, data_dir, "stored_reviews"))


def release_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app release's ratings with those of the previous release."""
    return ratings.by_release(read_table(spark, data_dir, "store_feed"))


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edited reviews per app, and how many had their rating raised or lowered."""
    return ratings.revisions(read_table(spark, data_dir, "store_feed"))


def pain_points_and_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's top three negative and top three positive themes by review count."""
    return voices.leading_themes(read_table(spark, data_dir, "stored_reviews"))


def representative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-confidence distinct reviews per bank, theme and sentiment."""
    return voices.quotes(read_table(spark, data_dir, "stored_reviews"))


def rating_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between sentiment labels and ratings per bank and confidence band."""
    return agreement.with_ratings(read_table(spark, data_dir, "stored_reviews"))


def sentiment_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexicon labels with stored labels per bank, including Cohen's kappa."""
    model = LexiconSentiment(read_lexicon(spark, data_dir))
    return agreement.with_model(read_texts(spark, data_dir, "stored_reviews"), model)


def theme_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each theme keyword's total, whole-word, overruled and sole matches."""
    return theme_audit.keyword_hits(read_texts(spark, data_dir, "stored_reviews"))


def theme_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the keyword rules against each stored theme."""
    return theme_audit.against_stored(read_texts(spark, data_dir, "stored_reviews"))


def theme_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise theme co-occurrence per bank, which first-match tagging hides."""
    return theme_audit.overlap(read_texts(spark, data_dir, "stored_reviews"))


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of mentioning each theme on a review's rating, per bank."""
    return theme_audit.star_effects(read_texts(spark, data_dir, "stored_reviews"))


def _load_aspects(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    reviews = read_texts(spark, data_dir, "stored_reviews")
    reviews = reviews.select("review_id", "bank_id", "review_text", *extra_cols)
    return aspects.aspects(reviews, read_lexicon(spark, data_dir))


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aspect-based sentiment for each stored review and theme it mentions."""
    return _load_aspects(spark, data_dir).select(
        "review_id", "theme", "bank_id", "sentence_count", "polarity", "stance", "mixed"
    )


def aspect_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count praise and complaints per bank and theme, and complaints that stored labels miss."""
    return aspects.stances_per_bank(
        _load_aspects(spark, data_dir, "sentiment_label", "identified_theme")
    )


def aspect_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent complaints per bank and theme."""
    reviews = read_texts(spark, data_dir, "stored_reviews")
    return aspects.commonest_complaints(reviews, read_lexicon(spark, data_dir))
