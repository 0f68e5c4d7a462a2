"""Predefined queries that run each operator with its defaults on a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length

from starsift.llm import warc
from starsift.llm.collocations import find_collocations
from starsift.llm.decontamination import find_contamination
from starsift.llm.embedding_dedup import find_similar_vectors
from starsift.llm.language_id import fit_language_model, identify_language
from starsift.llm.lexical_search import rank_documents
from starsift.llm.line_dedup import remove_repeated_lines
from starsift.llm.mixing import mix_sources, tempered_weights
from starsift.llm.near_duplicates import find_near_duplicates
from starsift.llm.passages import WINDOW_WORDS, remove_repeated_passages
from starsift.llm.quality_classifier import fit_quality_model, score_quality
from starsift.llm.quality_rules import apply_quality_rules, build_language_references
from starsift.llm.tables import read_corpus
from starsift.operators.joins import join_table
from starsift.sources.scratch import materialize, scratch_folder


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    pages = read_corpus(spark, sf_dir, "pages")
    index = warc.write_archives(pages, scratch_folder(spark, "archive"))
    payload_bytes = octet_length("payload").cast("bigint")
    records = warc.read_records(index).select("record.*")
    records = materialize(
        records.withColumn("payload_bytes", payload_bytes).drop("payload")
    )
    responses = records.filter(col("record_type") == "response")
    revisits = records.filter(col("record_type") == "revisit").drop("payload_bytes")
    join_keys = ["refers_to", "payload_digest"]
    originals = join_table(
        responses.withColumn("refers_to", col("page_id")),
        materialize(revisits.select(join_keys).distinct()),
        join_keys,
    )
    payload_sizes = materialize(
        originals.select(*join_keys, "payload_bytes").distinct()
    )
    return responses.unionByName(join_table(revisits, payload_sizes, join_keys)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different slot values."""
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return find_contamination(_texts(spark, sf_dir), benchmark).drop("text")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in a mix that weights sources by the square root of their size."""
    docs = read_corpus(spark, sf_dir, "documents")
    return mix_sources(docs, tempered_weights(docs))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using language references from the same corpus."""
    docs = read_corpus(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return apply_quality_rules(docs, build_language_references(docs)).drop(
        "text", "lang"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with one of five folds ``held_out`` from training."""
    docs = read_corpus(spark, sf_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, with one of three folds ``held_out`` from training."""
    docs = _texts(spark, sf_dir)
    held_out = _assign_fold(3) == 1
    model = fit_quality_model(
        docs, read_corpus(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over four-word shingles."""
    return find_near_duplicates(_texts(spark, sf_dir), shingle_words=4).drop("text")


def without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and 50-word passages, keeping the first occurrence of each."""
    cleaned = remove_repeated_passages(_texts(spark, sf_dir)).drop("text")
    return cleaned.withColumn(
        "has_repeated_passage", col("longest_cut_words") >= WINDOW_WORDS
    )


def without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are within edit distance 1 of an earlier line."""
    return remove_repeated_lines(_texts(spark, sf_dir)).drop("text")


def similar_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link and group same-label embeddings at a cosine similarity threshold of 0.93."""
    groups = find_similar_vectors(read_corpus(spark, sf_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def documents_per_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    return rank_documents(
        _texts(spark, sf_dir), read_corpus(spark, sf_dir, "benchmark")
    )


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words, with supporting counts."""
    phrases = find_collocations(read_corpus(spark, sf_dir, "documents"))
    return phrases.toDF("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus(spark, sf_dir, "documents").select("doc_id", "text")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
