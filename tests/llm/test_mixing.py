from collections import Counter

import pytest
from pyspark.sql import functions as F

from beaconframe.llm.mixing import MixConfig, mix_documents, plan_mix
from beaconframe.llm.reports import training_mix_config
from beaconframe.runtime import session_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    own_columns,
    generate_prose,
    split_words,
)
from tests.support.compare import assert_same_rows

# Sources are in code point order, so their weights are 1, 2, 3, 1, 2. Each document has ten words.
DOC_COUNTS_BY_SOURCE = {"B": 60, "a": 8, "b": 1, "é": 16, None: 15}
ROWS = [
    document(doc_id, generate_prose(doc_id, 10), source=source)
    for doc_id, source in enumerate(Counter(DOC_COUNTS_BY_SOURCE).elements())
]


def _totals(pairs):
    totals = Counter()
    for key, amount in pairs:
        totals[key] += amount
    return totals


@pytest.fixture(scope="module")
def planned(spark):
    return plan_mix(documents(spark, ROWS), training_mix_config()).collect()


def test_shortfall_from_capped_sources_is_redistributed_iteratively(planned):
    """Of 1,000 words, "b" is allocated 333 but capped at 30. Only redistribution pushes "a" over its cap of 240."""
    targets = {"B": 182.5, "a": 240, "b": 30, "é": 182.5, None: 365}
    assert {row.source: row.target for row in planned} == targets
    assert {row.source: row.source_size for row in planned} == {
        key: 10 * n for key, n in DOC_COUNTS_BY_SOURCE.items()
    }
    assert _totals((row.source, row.taken) for row in planned) == targets | {
        "B": 183,
        "é": 183,
    }


def test_source_is_sampled_in_hash_order_and_truncated_once(spark, planned):
    sort_keys = dict(
        spark.range(len(ROWS))
        .select("id", F.shiftrightunsigned(F.xxhash64(F.lit(0), "id"), 1))
        .collect()
    )
    sorted_rows = sorted(planned, key=lambda row: sort_keys[row.doc_id])
    assert [row.taken for row in sorted_rows if row.source == "B"] == [10] * 18 + [
        3
    ] + [0] * 41
    assert [row.taken for row in sorted_rows if row.source is None] == [30] * 6 + [
        25
    ] + [20] * 8


def test_mix_is_independent_of_partitioning_and_row_order(spark, planned):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert_same_rows(
            plan_mix(documents(spark, ROWS[::-1]), training_mix_config()), planned
        )


def test_mixed_documents_match_word_budget_exactly(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        document(1, generate_prose(1, 40_000), source="book"),
        document(2, "no weight", source="other"),
    ]
    total_words = sum(len(split_words(row[1])) for row in rows)
    weight = F.when(F.col("source").isin("web", "book"), 1).when(F.isnull("source"), 5)
    mixed = own_columns(
        mix_documents(documents(spark, rows), MixConfig(weight, max_epochs=2))
    )

    words_per_source = (total_words - 240 + 1) // 2
    assert _totals((row[3], len(split_words(row[1]))) for row in mixed) == {
        None: 240,
        "web": words_per_source,
        "book": words_per_source,
    }
    assert [row for row in mixed if row[3] is None] == [
        row for row in rows if row[0] is None
    ] * 2
    truncated_rows = [row for row in mixed if row not in rows]
    assert sorted(row[3] for row in truncated_rows) == ["book", "web"]
    for doc_id, text, _, _, n_chars in truncated_rows:
        assert n_chars == len(text) and any(
            row[0] == doc_id and row[1].startswith(f"{text} ") for row in rows
        )


def test_mix_matches_plan_when_budget_ends_within_duplicate_rows(either_path):
    """These weights cut off "B" at a document boundary, "a" at an epoch boundary, and "same" inside a duplicate."""
    rows = (
        ROWS
        + [document(500, generate_prose(500, 10), source="same")] * 20
        + [document(501, None, source="silent")]
    )
    weight = F.expr(
        "CASE source WHEN 'B' THEN 690 WHEN 'a' THEN 160 WHEN 'same' THEN 255 WHEN 'é' THEN 95 END"
    )
    docs = documents(either_path, rows)
    config = MixConfig(weight)
    mixed = own_columns(mix_documents(docs, config))
    word_counts = _totals((row[0], len(split_words(row[1]))) for row in mixed)
    assert word_counts == _totals(
        (row.doc_id, row.taken) for row in plan_mix(docs, config).collect()
    )
    assert (
        sorted(len(split_words(row[1])) for row in mixed if row[0] == 500)
        == [5] + [10] * 25
    )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_DOCUMENTS[:3]], ids=["no rows", "no words"]
)
def test_plan_allocates_no_words_for_empty_input(spark, rows):
    plan_df = plan_mix(documents(spark, rows), training_mix_config())
    assert_same_rows(plan_df, [(row[0], 0, 0, 0.0, 0, row[3]) for row in rows])
