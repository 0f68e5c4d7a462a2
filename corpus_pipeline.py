"""Build a training mix from raw documents: language ID, deduplication, decontamination and mixing.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return only the columns of the documents schema and drop any others, regardless of name. No stage
truncates text, and empty input gives empty output. Ties are broken by the smallest id, and
duplicate rows are kept or dropped together.

To write the mix to a new directory: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from starsift.jobs.reporting import log
from starsift.llm.decontamination import find_contamination
from starsift.llm.documents import materialize_and_clean_shuffle
from starsift.llm.language_id import MIN_SCORE, fit_language_model, identify_language
from starsift.llm.line_dedup import find_original_texts, remove_repeated_lines
from starsift.llm.mixing import mix_sources, tempered_weights
from starsift.llm.near_duplicates import find_near_duplicates
from starsift.llm.tables import read_corpus
from starsift.operators.sizing import repartition_if_small
from starsift.session import build_session
from starsift.sources.scratch import scratch_folder, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or a low language score, and fill in null ``lang`` values.

    Null and empty texts are dropped, and long texts are scored in full. The model is trained on the
    documents' own labels; with no training data, all documents are kept. Extra columns are dropped.
    """
    model = fit_language_model(docs)
    if model.totals.isEmpty():
        log.warning(
            "No document has both a language and a letter, so none is dropped for that."
        )
        return docs.select(COLUMNS)
    return (
        identify_language(docs, model)
        .filter(col("score") >= MIN_SCORE)
        .withColumn("lang", coalesce("lang", "lang_pred"))
        .select(COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars``, and drop documents with only duplicate lines.

    Null and empty texts are kept, and long lines are compared in full. Extra columns are dropped.
    """
    n_chars = length("clean_text").cast("bigint")
    return (
        remove_repeated_lines(docs)
        .filter((col("n_new_lines") > 0) | (col("n_removed_lines") == 0))
        .withColumns({"text": col("clean_text"), "n_chars": n_chars})
        .select(COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Line deduplication has already removed the lines a near duplicate shared with its original, so
    modified documents are compared using both their current and their source text. Null and empty
    texts and null ids are kept, and long texts are compared in full. Extra columns are dropped.
    """
    docs = docs.select(COLUMNS)
    originals = materialize_and_clean_shuffle(
        find_original_texts(docs, read_corpus(spark, sf_dir, "documents"))
    )
    return (
        find_near_duplicates(docs, other_versions=originals)
        .filter("kept")
        .select(COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different slot values.

    Null and empty texts are kept, and long texts are searched in full. Extra columns are dropped.
    """
    flagged = find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return flagged.filter(~col("contaminated")).select(COLUMNS)


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``slot`` in a mix weighted by the square root of source size.

    An exhausted source's weight is redistributed to the rest, and null counts as its own source.
    Text is not used. Extra columns pass through unless an added column has the same name.
    """
    return mix_sources(docs, tempered_weights(docs)).drop("selected")


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Sort the result by ``slot`` for training.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, and
    the stage's intermediate tables are then deleted.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = scratch_folder(spark, name)
        with scratch_scope(spark):
            docs = repartition_if_small(
                materialize_and_clean_shuffle(stage(spark, docs, sf_dir), output_dir)
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the mix, as Parquet in training order"
    )
    args = parser.parse_args()
    run(build_session(), args.data).orderBy("slot", "doc_id").write.parquet(args.output)
