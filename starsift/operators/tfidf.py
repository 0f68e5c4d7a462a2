"""TF-IDF fitted separately for each group of reviews, for example per bank.

Texts are tokenized once. Only pre-aggregated term counts and sums are shuffled: each review is
joined to its group's vocabulary, then converted to an L2-normalized vector within its own row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    format_string,
    get,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starsift.functions.arrays import (
    lookup_sharded,
    run_ends,
    run_length,
    to_shards,
    l2_normalize,
)
from starsift.functions.cells import all_not_null
from starsift.functions.text import terms
from starsift.operators.joins import join_table
from starsift.operators.ordering import top_per_group
from starsift.operators.terms import (
    Tokenizer,
    count_terms_per_group,
    tokenize,
    explode_with_position,
)
from starsift.sources.scratch import materialize

MAX_TERMS = 200
MIN_REVIEWS = 2
KEYWORDS_PER_GROUP = 8

# Floating-point sums vary slightly with summation order, so rankings round to this many decimals.
COMPARISON_DECIMALS = 10

_SHARDS = 32
_VOCABULARY_COLUMNS = ["term_rank", "term", "review_count", "total_count", "idf"]


def fit_vocabulary(
    documents: DataFrame,
    groups: Sequence[str],
    max_terms: int = MAX_TERMS,
    min_reviews: int = MIN_REVIEWS,
    list_groups: bool = False,
) -> DataFrame:
    """Return each group's most frequent terms in at least ``min_reviews``, with smoothed IDF.

    ``group_size`` includes reviews with no terms. Groups with a null key get no terms.
    With ``list_groups``, every group, including null ones, also gets a row with ``term_rank`` 0.
    """
    # Add an empty-string sentinel term to every review, so its count equals the group size.
    sentinel = array(lit(""))
    term_array = when(
        all_not_null(*groups), concat(sentinel, terms(col("tokens")))
    ).otherwise(sentinel)
    is_sentinel = col("term") == ""
    doc_freq = col("review_count")
    counts = count_terms_per_group(documents, groups, term_array).filter(
        is_sentinel | (doc_freq >= min_reviews)
    )
    order = [is_sentinel.desc(), desc("total_count"), "term"]
    return (
        top_per_group(counts, groups, order, max_terms + 1, "place")
        .withColumn("group_size", F.max(doc_freq).over(Window.partitionBy(*groups)))
        .filter(lit(list_groups) | (all_not_null(*groups) & ~is_sentinel))
        .select(
            *groups,
            "term",
            (col("place") - 1).alias("term_rank"),
            "review_count",
            "total_count",
            (log((col("group_size") + 1) / (doc_freq + 1)) + 1).alias("idf"),
            "group_size",
        )
    )


@dataclass(frozen=True)
class Tfidf:
    """Materialized ``documents`` and a ``fitted`` vocabulary row per group (possibly empty)."""

    documents: DataFrame
    fitted: DataFrame
    groups: list[str]
    max_terms: int

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        tokenizer: Tokenizer,
        groups: Sequence[str] = ("bank",),
        text_col: str = "review",
        ids: Sequence[str] = (),
        max_terms: int = MAX_TERMS,
        min_reviews: int = MIN_REVIEWS,
    ) -> "Tfidf":
        """Fit a model per group. The ``ids`` columns are passed through to per-review results."""
        documents = materialize(tokenize(reviews, tokenizer, text_col, *ids, *groups))
        rank_entry = struct(
            col("term").alias("key"), col("term_rank").cast("int").alias("value")
        )
        is_term = col("term_rank") > 0
        fitted = (
            fit_vocabulary(documents, groups, max_terms, min_reviews, list_groups=True)
            .groupBy(*groups, "group_size")
            .agg(
                sort_array(
                    collect_list(when(is_term, struct(*_VOCABULARY_COLUMNS)))
                ).alias("entries"),
                to_shards(collect_list(when(is_term, rank_entry)), _SHARDS).alias(
                    "ranks"
                ),
            )
        )
        return cls(documents, materialize(fitted), list(groups), max_terms)

    @property
    def models(self) -> DataFrame:
        """The rows of ``fitted`` with a non-empty vocabulary."""
        return self.fitted.filter(size("entries") > 0)

    def vocabulary(self) -> DataFrame:
        """Return one row per group and vocabulary term; see :func:`fit_vocabulary`."""
        return self.models.select(*self.groups, "group_size", inline("entries"))

    def vectors(self) -> DataFrame:
        """Return an L2-normalized TF-IDF vector for each review whose group has a vocabulary.

        ``terms``, ``term_ranks`` and ``weights`` are parallel arrays, empty if no term matches.
        """
        ranks = transform(
            terms(col("tokens")),
            lambda term: coalesce(lookup_sharded(col("ranks"), _SHARDS, term), lit(0)),
        )
        ends = col("ends")
        weights = transform(
            "term_ranks",
            lambda rank, run_index: run_length(ends, run_index) * get("idfs", rank - 1),
        )
        models = self.models.select(
            "*", col("entries.term").alias("names"), col("entries.idf").alias("idfs")
        )
        return (
            join_table(self.documents, models, self.groups)
            .withColumn("found", sort_array(array_remove(ranks, 0)))
            .withColumn("ends", run_ends(col("found")))
            .withColumn(
                "term_ranks", transform(ends, lambda end: get("found", end - 1))
            )
            .withColumn("weights", weights)
            .select(
                *self._carried(),
                "group_size",
                transform("term_ranks", lambda rank: get("names", rank - 1)).alias(
                    "terms"
                ),
                "term_ranks",
                l2_normalize(col("weights")).alias("weights"),
            )
        )

    def weights(self) -> DataFrame:
        """Return one row per review and matching vocabulary ``term``, with its ``weight``."""
        return self._cells("terms", "term").select(*self._carried(), "term", "weight")

    def scores(self) -> DataFrame:
        """Average each vocabulary term's weight over its group's reviews, using 0 where absent."""
        join_keys = [*self.groups, "term_rank"]
        mean = col("weight") / col("group_size")
        return (
            self._cells("term_ranks", "term_rank")
            .groupBy(*join_keys)
            .agg(F.sum("weight").alias("weight"))
            .join(self.vocabulary(), join_keys)
            .select(*self.groups, "term", "group_size", mean.alias("score"))
        )

    def keywords(self, limit: int = KEYWORDS_PER_GROUP) -> DataFrame:
        """Return each group's top-scoring terms. Groups with too little text are omitted."""
        order = [F.round("score", COMPARISON_DECIMALS).desc(), "term"]
        return top_per_group(
            self.scores(), self.groups, order, limit, "keyword_rank"
        ).select(
            *self.groups,
            "keyword_rank",
            col("term").alias("keyword"),
            F.round("score", 4).alias("score"),
        )

    def groups_without_keywords(self) -> DataFrame:
        """Return the groups with too little text for any keyword, and their ``review_count``."""
        return (
            self.documents.filter(all_not_null(*self.groups))
            .groupBy(*self.groups)
            .agg(count("*").alias("review_count"))
            .join(self.models, self.groups, "left_anti")
        )

    def digest(self, limit: int = KEYWORDS_PER_GROUP) -> DataFrame:
        """Format each group's keywords like ``slow (0.3812), login (0.3500)``; empty if none."""
        formatted = format_string("%s (%.4f)", "keyword", "score").alias("shown")
        sorted_keywords = sort_array(collect_list(struct("keyword_rank", formatted)))[
            "shown"
        ]
        digests = (
            self.keywords(limit)
            .groupBy(*self.groups)
            .agg(
                array_join(sorted_keywords, ", ").alias("digest"),
                count("*").alias("keyword_count"),
            )
        )
        return (
            self.fitted.select(*self.groups)
            .join(digests, self.groups, "left")
            .fillna({"digest": "", "keyword_count": 0})
        )

    def _carried(self) -> list[str]:
        return [name for name in self.documents.columns if name != "tokens"]

    def _cells(self, array_col: str, output_col: str) -> DataFrame:
        """Explode the vectors' ``array_col`` into ``output_col``, with each entry's ``weight``."""
        exploded = explode_with_position(self.vectors(), array_col, output_col)
        return exploded.withColumn("weight", get("weights", col("place")))
