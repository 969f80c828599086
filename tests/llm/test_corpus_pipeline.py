from itertools import accumulate

import pytest

import corpus_pipeline
from beaconframe.llm.tables import BENCHMARK_SCHEMA, DOCUMENT_SCHEMA
from beaconframe.runtime import create_local_df, materialize_as_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    own_columns,
    generate_prose,
    split_words,
)
from tests.support.compare import assert_same_rows

BENCHMARK_ITEM = generate_prose(500, 24)
CLEAN_DOCS = [
    document(doc_id, generate_prose(100 + doc_id, 300), source=f"s{doc_id % 3}")
    for doc_id in range(20)
]
# Deliberately bad documents, one kind for each filtering stage.
LOW_QUALITY_DOCS = [
    document(30, generate_prose(30).upper()),
    document(31, "again and " * 50),
]
DUPLICATE_DOCS = [
    document(40, CLEAN_DOCS[0][1]),
    document(41, CLEAN_DOCS[1][1].replace(" ", "  ")),
]
CONTAMINATED_DOCS = [
    document(50, f"{generate_prose(50)} {BENCHMARK_ITEM} {generate_prose(51)}")
]
CLEAN_EDGE_CASE_DOCS = [
    row for row in EDGE_CASE_DOCUMENTS if len(split_words(row[1])) >= 20
]


@pytest.fixture
def folder(spark, base):
    create_local_df(spark, [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA).write.parquet(
        f"{base}/benchmark.parquet"
    )
    return base


def test_each_stage_drops_only_its_targeted_documents(spark, folder):
    docs = documents(
        spark,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_DOCUMENTS,
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(docs := materialize_as_table(stage(spark, docs, folder)))
    filtered, deduplicated, decontaminated, mixed = map(own_columns, stage_outputs[:-1])

    assert_same_rows(
        filtered, CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + CLEAN_EDGE_CASE_DOCS
    )
    assert_same_rows(
        deduplicated, {*CLEAN_DOCS, *CONTAMINATED_DOCS, *CLEAN_EDGE_CASE_DOCS}
    )
    assert_same_rows(decontaminated, {*CLEAN_DOCS, *CLEAN_EDGE_CASE_DOCS})
    words_before_mix, words_after_mix = (
        sum(len(split_words(row[1])) for row in rows)
        for rows in (decontaminated, mixed)
    )
    assert words_after_mix == words_before_mix and mixed.count(CLEAN_DOCS[0]) == 3

    shard_index = sorted(stage_outputs[-1].collect(), key=lambda row: row.start)
    assert_same_rows([row[:1] for row in shard_index], [row[:1] for row in mixed])
    assert [row.start for row in shard_index] == [
        0,
        *accumulate(row.n_tokens for row in shard_index[:-1]),
    ]


def test_pipeline_handles_empty_corpus(spark, folder):
    create_local_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.collect() == []
    )
