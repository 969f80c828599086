"""The benchmark items in this file are synthetic test data."""

import re
from hashlib import sha256

import pytest

from beaconframe.llm.decontamination import (
    BenchmarkIndex,
    cut_contaminated_spans,
    drop_contaminated,
    remove_contaminated_spans,
)
from beaconframe.llm.reports import benchmark_overlap
from beaconframe.llm.tables import BENCHMARK_SCHEMA
from beaconframe.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    document,
    documents,
    own_columns,
    generate_prose,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows

QUESTION = "Which of the 12 rivers in Élan flows north, and why does it?"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION.replace(" ", "_")),
    (10, QUESTION),
    (2, "blue moon"),
    (None, "nameless item"),
    (3, "?!"),
    (4, None),
    (5, generate_prose(1000, 3000)),
]
TEXTS = [
    f"> Quiz: {QUESTION} Answer below.",
    "WHICH-of-the\n12 rivers (in) Élan flows north and so on",
    "which of the 12 rivers in Élan flows north",
    "which of the 12 rivers in élan flows north and why does it",
    "Blue moon, blue moon; blue moons",
    "a nameless item",
    "so blue",
    generate_prose(1000, 3000),
]
ROWS = [document(doc_id, text) for doc_id, text in enumerate(TEXTS)]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def _reference_reports(rows):
    item_ids_by_ngram = {}
    for item_id, text in BENCHMARK_ITEMS:
        words = _words(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text, *_ in rows:
        words = _words(text)
        matched_positions = set()
        matched_item_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 10, len(words)) + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[start:end])):
                    matched_positions.update(range(start, end))
                    matched_item_ids.update(item_ids - {None})
        digest = sha256(
            ",".join(sorted(map(str, matched_item_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_item_ids
        ), digest, bool(matched_positions)


@pytest.fixture(scope="module")
def index(spark):
    return BenchmarkIndex.of(
        with_colliding_columns(
            create_local_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        )
    )


def test_overlap_report_matches_reference_even_with_saturated_hash_set(
    either_path, base
):
    rows = ROWS + ROWS[:1] * 20 + EDGE_CASE_DOCUMENTS
    documents(either_path, rows).write.parquet(f"{base}/documents.parquet")
    create_local_df(either_path, BENCHMARK_ITEMS, BENCHMARK_SCHEMA).write.parquet(
        f"{base}/benchmark.parquet"
    )
    expected = list(_reference_reports(rows))
    assert [row[2:4] for row in expected[:7]] == [
        (13, 2),
        (10, 2),
        (0, 0),
        (0, 0),
        (4, 1),
        (2, 0),
        (0, 0),
    ]
    assert_same_rows(benchmark_overlap(either_path, base), expected)


def test_drop_contaminated_preserves_clean_rows(spark, index):
    clean_rows = own_columns(
        drop_contaminated(documents(spark, ROWS + EDGE_CASE_DOCUMENTS), index)
    )
    assert_same_rows(clean_rows, [ROWS[2], ROWS[3], ROWS[6], *EDGE_CASE_DOCUMENTS])


def test_cut_contaminated_spans_removes_only_matched_words(spark, index):
    cleaned_texts = {
        0: "> Quiz: Answer below.",
        1: "so on",
        4: "blue moons",
        5: "a ",
        7: "",
    }
    expected = [
        (doc_id, cleaned_texts.get(doc_id, text), *rest)
        for doc_id, text, *rest in ROWS + EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        own_columns(
            cut_contaminated_spans(documents(spark, ROWS + EDGE_CASE_DOCUMENTS), index)
        ),
        expected,
    )


def test_empty_inputs_produce_no_matches(spark, index):
    assert remove_contaminated_spans(documents(spark, []), index).collect() == []
    empty_index = BenchmarkIndex.of(create_local_df(spark, [], BENCHMARK_SCHEMA))
    assert remove_contaminated_spans(
        documents(spark, ROWS[:1]), empty_index
    ).collect() == [(0, 16, [], [])]
