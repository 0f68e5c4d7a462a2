"""Test contamination detection with synthetic benchmark items injected into synthetic documents."""

import random

import pyarrow.parquet as pq

from starsift.llm import queries
from starsift.llm.decontamination import find_contamination
from starsift.llm.tables import TABLE_SCHEMAS
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    random_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the old market and meets {1} at the gate of it, and then both of "
    "them sit down under a tree for {4} minutes. How far has {2} walked by the time they get up?"
)
ITEMS = [
    (10, QUESTION_TEMPLATE.format("Ada", "Bo", "Ada", 5, 30, "km")),
    (11, QUESTION_TEMPLATE.format("Ada", "Bo", "Ada", 5, 30, "km")),
    (12, "Which bird builds the largest nest on earth?"),
    (13, "Say yes."),
    (14, None),
    (15, " ".join(map(str, range(20)))),
]


def test_flags_verbatim_and_template_matches_but_not_inconsistent_substitutions(spark):
    rng = random.Random(1)
    variant = QUESTION_TEMPLATE.format(
        "Chen", "Dara", "Chen", "1,200.5", "two", "miles"
    )
    texts = {
        1: f"{random_text(rng, 200_000)} {ITEMS[0][1]} {random_text(rng, 30)}",
        2: ITEMS[0][1].upper().replace(",", " -").replace(" ", "\n"),
        3: f"Chen and Dara {random_text(rng, 20)} {variant}",
        4: QUESTION_TEMPLATE.format("Chen", "Dara", "Dara", 7, 9, "miles"),
        5: "So, which bird builds the largest nest on Earth",
        6: "Which bird builds the largest nest? Say no.",
        7: " ".join(map(str, range(100, 130))),
        8: None,
        9: "",
    }
    rows = [*texts.items(), (3, texts[3]), (None, ITEMS[2][1])]
    docs = with_conflicting_columns(documents(spark, rows), "Contaminated", "item_id")
    result = collect_and_check_passthrough(
        find_contamination(
            docs, table(spark, TABLE_SCHEMAS["benchmark"], ITEMS), window=24
        )
    )
    assert [(row.doc_id, row.item_id) for row in result if row.contaminated] == [
        (None, 12),
        (1, 10),
        (2, 10),
        (3, 10),
        (3, 10),
        (5, 12),
    ]
    window_counts = {
        row.doc_id: (
            row.verbatim_windows,
            row.template_windows,
            row.inconsistent_windows,
        )
        for row in result
    }
    assert (window_counts[3], window_counts[4], window_counts[7]) == (
        (0, 17, 0),
        (0, 0, 17),
        (0, 0, 0),
    )
    assert len(result) == len(rows)


def test_detects_short_unsegmented_and_number_heavy_items(spark):
    race_template = "{} ran {} in {} and {} ran {} in {}. Who is faster?"
    chinese = "小明有五个苹果他给了小红两个苹果之后又买了三个请问他现在一共有几个苹果"
    items = [
        "Who wrote Pride and Prejudice?",
        chinese,
        "Say yes.",
        " ".join(map(str, range(20))),
    ]
    items.append(
        race_template.format("Ada", "5 km", "30 minutes", "Bo", "8 km", "45 minutes")
    )
    expected = {
        "Quiz: Who wrote Pride and Prejudice? Austen.": 0,
        "Who wrote Romeo and Juliet?": None,
        chinese: 1,
        f"今天的题目是{chinese}请回答": 1,
        "They will say yes": 2,
        "Totals: " + " ".join(map(str, range(100, 130))): None,
        race_template.format(
            "Cy", "12 miles", "2 hours", "Di", "7 miles", "3 hours"
        ): 4,
        race_template.format(
            "Cy", "12 miles", "2 hours", "Cy", "7 miles", "3 hours"
        ): None,
    }
    benchmark = table(spark, TABLE_SCHEMAS["benchmark"], enumerate(items))
    result = find_contamination(documents(spark, enumerate(expected)), benchmark)
    assert dict(collect_sorted_rows(result, "text", "item_id")) == expected


def contains_item(document, item):
    """Return whether the document contains the item, checking every alignment of their typed tokens."""
    width = min(len(item), 13)
    for offset in range(-len(item), len(document)):
        pairs = [
            (token, document[i])
            for i, token in enumerate(item, offset)
            if 0 <= i < len(document)
        ]
        matched = set()
        for start in range(len(pairs) - width + 1):
            window = pairs[start : start + width]
            if all(item_token == doc_token for item_token, doc_token in window):
                return True
            matches_template = all(
                a[0] == b[0] and (a[0] != "fixed" or a == b) for a, b in window
            )
            if (
                matches_template
                and width >= 6
                and any(kind == "fixed" for (kind, _), _ in window)
            ):
                matched.update(range(start, start + width))
        slots = {pairs[i] for i in matched if pairs[i][0][0] != "fixed"}
        one_to_one = (
            len(slots) == len(dict(slots)) == len({doc_token for _, doc_token in slots})
        )
        if one_to_one and sum(pairs[i][0][0] == "fixed" for i in matched) >= 3:
            return True
    return False


def test_matches_reference_on_random_slot_substitutions(spark):
    rng = random.Random(2)
    values = {
        "number": ["3", "17", "2.5", "twelve", "40", "9"],
        "name": ["Ada", "Bo", "Chen", "Dara", "Eve"],
        "unit": ["km", "hours", "kg", "%", "$"],
        "fixed": words(rng, 3000),
    }

    def generate_tokens(count, fixed_weight):
        kinds = rng.choices(list(values), [1, 1, 1, fixed_weight], k=count)
        return [(kind, rng.choice(values[kind])) for kind in kinds]

    def substitute_slots(item):
        substitutions = {
            kind: dict(zip(options, rng.sample(options, len(options))))
            for kind, options in values.items()
        }
        variant = [
            (kind, word if kind == "fixed" else substitutions[kind][word])
            for kind, word in item
        ]
        if rng.random() < 0.5:
            kind, _ = variant[i := rng.randrange(len(variant))]
            variant[i] = kind, (
                rng.choice(values[kind]) if kind != "fixed" else variant[i][1]
            )
        return variant[rng.choice([0, 0, 4]) :]

    items = [
        generate_tokens(rng.randint(4, 24), rng.choice([0.6, 2, 6])) for _ in range(30)
    ]
    texts = [
        generate_tokens(3, 99) + substitute_slots(item) + generate_tokens(3, 99)
        for item in items * 8
    ] + items
    docs, benchmark = (
        [(i, " ".join(word for _, word in tokens)) for i, tokens in enumerate(rows)]
        for rows in (texts, items)
    )
    expected = [
        (doc_id, any(contains_item(text, item) for item in items))
        for doc_id, text in enumerate(texts)
    ]
    result = find_contamination(
        documents(spark, docs), table(spark, TABLE_SCHEMAS["benchmark"], benchmark)
    )
    assert collect_sorted_rows(result, "doc_id", "contaminated") == expected
    assert 80 < sum(contaminated for _, contaminated in expected) < 220


def test_partial_match_checks_only_matched_slots(spark):
    suffix = "sit down under a tree for 8 hours. How far has Eve walked by the time they get up?"
    benchmark = table(spark, TABLE_SCHEMAS["benchmark"], ITEMS)
    result = find_contamination(documents(spark, [(1, suffix)]), benchmark)
    assert collect_sorted_rows(result, "contaminated", "verbatim_windows") == [
        (True, 0)
    ]


def test_flags_only_documents_containing_benchmark_items(spark, medium_data):
    items = pq.read_table(f"{medium_data}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    expected = [
        (doc["doc_id"], any(item in doc["text"] for item in items)) for doc in docs
    ]
    result = queries.contamination(spark, medium_data)
    assert collect_sorted_rows(result, "doc_id", "contaminated") == sorted(expected)


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark, empty_benchmark = (
        table(spark, TABLE_SCHEMAS["benchmark"], rows) for rows in (ITEMS, [])
    )
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
    assert (
        not find_contamination(documents(spark, ITEMS[:1]), empty_benchmark)
        .first()
        .contaminated
    )
