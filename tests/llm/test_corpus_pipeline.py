"""Test the pipeline on a synthetic corpus with documents for each filtering stage to remove."""

import random

import corpus_pipeline
from starsift.llm.line_dedup import find_original_texts
from starsift.llm.tables import TABLE_SCHEMAS
from starsift.sources.scratch import materialize
from tests.llm.support import documents, random_text, table, with_conflicting_columns
from tests.support import collect_sorted_rows

RNG = random.Random(1)
QUESTION = random_text(RNG, 20)
FOOTER = "all rights reserved by the owner"
TEXTS = [random_text(RNG, 200) for _ in range(6)]
LINES = [random_text(RNG, 10) for _ in range(20)]
ROWS = [
    (0, f"{TEXTS[0]}\n{FOOTER}", "en", "web"),
    (1, f"{TEXTS[1]}\n{FOOTER}s", None, "web"),
    (2, None, "en", "web"),
    (3, "12 + 7", "en", "web"),
    (4, TEXTS[0], "en", "books"),
    (5, f"{TEXTS[1]} and a few more words", "en", "books"),
    (6, f"{TEXTS[2]} {QUESTION}", "en", "books"),
    (7, TEXTS[3], "en", None),
    (8, random_text(RNG, 100_000), "en", "books"),
    (9, "", None, None),
    *[(10, TEXTS[4], "en", "books")] * 2,
    (None, TEXTS[5], "en", "web"),
    (11, "\n".join(LINES), "en", "web"),
    (12, "\n".join([*LINES[1:], random_text(RNG, 10)]), "en", "web"),
]


def collect_doc_ids(docs):
    return {row.doc_id for row in docs.select("doc_id").collect()}


def write_data_dir(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, TABLE_SCHEMAS["benchmark"], [(1, QUESTION)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = write_data_dir(spark, tmp_path, ROWS)
    docs, removed_ids = documents(spark, ROWS), {}
    conflicting_columns = (
        "score",
        "kept",
        "clean_text",
        "contaminated",
        "left",
        "original_id",
        "slot",
    )
    for name, stage in corpus_pipeline.STAGES:
        stage_output = materialize(
            stage(spark, with_conflicting_columns(docs, *conflicting_columns), data_dir)
        )
        removed_ids[name] = collect_doc_ids(docs) - collect_doc_ids(stage_output)
        assert name == "mixing" or stage_output.dtypes == documents(spark, []).dtypes
        docs = stage_output
    assert removed_ids == {
        "language_id": {2, 3, 9},
        "line_dedup": {4},
        "near_dedup": {5, 12},
        "decontamination": {6},
        "mixing": set(),
    }
    assert collect_sorted_rows(
        docs.filter("doc_id = 1"), "text", "lang", "n_chars"
    ) == [(TEXTS[1], "en", len(TEXTS[1]))]
    pipeline_output = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_rows(pipeline_output) == collect_sorted_rows(
        docs, *pipeline_output.columns
    )


def test_finds_original_text_only_for_documents_with_removed_lines(spark):
    originals = documents(
        spark, [(1, "a\nb"), (2, "a\nb"), (3, "a\nb"), (4, None), (5, "a\nb")]
    )
    docs = documents(
        spark, [*[(1, "b")] * 2, (2, "a\nb"), (3, "other"), (4, None), (6, "a")]
    )
    assert collect_sorted_rows(find_original_texts(docs, originals)) == [(1, "a\nb")]


def test_language_filter_passes_through_unlabeled_corpus(spark):
    docs = documents(spark, [row[:2] for row in ROWS])
    assert collect_sorted_rows(
        corpus_pipeline.filter_by_language(spark, docs, "unused")
    ) == collect_sorted_rows(docs)


def test_mixing_continues_after_source_is_exhausted(spark):
    sources = ["web"] * 22_500 + ["books"] * 10_000 + [None]
    docs = documents(
        spark, [(doc_id, None, None, source) for doc_id, source in enumerate(sources)]
    )
    rows = corpus_pipeline.mix_documents(spark, docs, "unused").collect()
    assert len(rows) == len(sources)
    assert {row.doc_id for row in rows} == set(range(len(sources)))
    assert all(row.release <= row.slot < row.deadline for row in rows)

    order = [source for _, source in sorted({(row.slot, row.source) for row in rows})]
    assert len(order) == len({row.slot for row in rows})
    after_exhaustion = order[order.index(None) + 1 :][:2000]
    assert (
        abs(after_exhaustion.count("web") - 1200) <= 2
        and abs(after_exhaustion.count("books") - 800) <= 2
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()
