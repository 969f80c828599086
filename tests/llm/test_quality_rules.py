import math
from itertools import product

import numpy as np
import pytest

from beaconframe.llm.quality_rules import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
    filter_by_quality,
)
from beaconframe.llm.reports import quality_verdicts
from beaconframe.llm.tables import read_labels
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    own_columns,
    generate_prose,
    split_words,
)
from tests.support.compare import assert_same_rows

CLEAN_DOCS = [
    document(doc_id, generate_prose(doc_id, 200, lang), lang)
    for doc_id, lang in enumerate(["en", "fr"] * 20)
]
# Deliberately corrupted prose, with a different defect in each entry.
LOW_QUALITY_TEXTS = {
    "markup": " ".join(f"{word}$$$" for word in split_words(generate_prose(100))),
    "shouting": generate_prose(101).upper(),
    "numbers": " ".join(
        f"{word} {i * 7919}" for i, word in enumerate(split_words(generate_prose(102)))
    ),
    "keywords": " ".join(
        word for word in split_words(generate_prose(103, 300)) if len(word) > 5
    ),
}
LOW_QUALITY_DOCS = [
    document(100 + i, text) for i, text in enumerate(LOW_QUALITY_TEXTS.values())
]


@pytest.fixture(scope="module")
def references(spark):
    """Fit references on a corpus in which a third of the rows are duplicates of one low-quality text."""
    return fit_references(
        documents(
            spark,
            CLEAN_DOCS
            + LOW_QUALITY_DOCS
            + LOW_QUALITY_DOCS[:1] * 28
            + EDGE_CASE_DOCUMENTS,
        )
    )


def _collect_quality_results(spark, references, texts, lang="en"):
    rows = [document(doc_id, text, lang) for doc_id, text in enumerate(texts)]
    return sorted(evaluate_quality(documents(spark, rows), references).collect())


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_distributions():
    distances = jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 9], [5, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_references_are_fit_per_language_and_exclude_low_quality_text(references):
    assert [reference.lang for reference in references] == ["en", "fr"]
    for reference in references:
        assert reference.common_words[0] == COMMON_WORDS[reference.lang][0]
        assert reference.class_shares[0] > 0.7 and reference.class_shares[5] == 0


def test_each_defect_type_fails_the_expected_rule(spark, references):
    results = dict(
        zip(
            LOW_QUALITY_TEXTS,
            _collect_quality_results(spark, references, LOW_QUALITY_TEXTS.values()),
        )
    )
    assert not any(row.base_failed or row.kept for row in results.values())
    assert (
        results["keywords"].class_distance
        < 0.2
        < 0.4
        < results["keywords"].word_distance
    )
    assert (
        results["shouting"].word_distance
        < 0.25
        < 0.7
        < results["shouting"].class_distance
    )


def test_base_rules_at_boundary_values(spark, references):
    def make_repetitive_text(num_words):
        """Build a text of ``num_words`` words in which a 15-word phrase appears twice."""
        return " ".join(
            [f"r{i}" for i in range(15)] * 2 + [f"w{i}" for i in range(num_words - 30)]
        )

    texts = [
        generate_prose(1, 19),
        generate_prose(1, 20),
        make_repetitive_text(99),
        make_repetitive_text(100),
        "é <b>\n\né <b>\n\né <b> ",
    ]
    results = _collect_quality_results(spark, references, texts)
    assert [row.base_failed for row in results] == [True, False, True, False, True]
    assert [row.n_repeat_words for row in results] == [0, 0, 30, 30, 0]
    assert results[-1][1:] == (6, 12, 6, 1, 0, True, False, None, None)


def test_keeps_short_unknown_language_and_mislabelled_texts(spark, references):
    (short,) = _collect_quality_results(
        spark, references, [" ".join(split_words(LOW_QUALITY_TEXTS["keywords"])[:30])]
    )
    (unknown,) = _collect_quality_results(
        spark, references, [LOW_QUALITY_TEXTS["keywords"]], lang="fi"
    )
    (mislabelled,) = _collect_quality_results(
        spark, references, [generate_prose(1, 300, "fr")], lang="en"
    )
    assert (
        short.kept and short.word_distance is None and short.class_distance is not None
    )
    assert (
        unknown.kept and unknown.word_distance is None and unknown.class_distance < 0.2
    )
    assert mislabelled.kept and mislabelled.word_distance < 0.2


def _get_passing_ids(spark, rows):
    docs = documents(spark, rows)
    return {
        row.doc_id
        for row in filter_by_quality(docs, fit_references(docs))
        .select("doc_id")
        .collect()
    }


def test_underrepresented_language_is_still_filtered(spark):
    english_rows = [document(0, generate_prose(0, 10_000))] * 300
    french_rows = [
        document(doc_id, generate_prose(doc_id, 200, "fr"), "fr")
        for doc_id in range(1, 12)
    ]
    assert _get_passing_ids(
        spark,
        [
            *english_rows,
            *french_rows,
            document(100, LOW_QUALITY_TEXTS["keywords"], "fr"),
        ],
    ) == set(range(12))


@pytest.mark.parametrize("lang", ["fi", None])
def test_falls_back_to_character_classes_without_language_reference(
    spark, references, lang
):
    results = _collect_quality_results(
        spark,
        references,
        [
            generate_prose(1),
            LOW_QUALITY_TEXTS["markup"],
            LOW_QUALITY_TEXTS["shouting"],
            LOW_QUALITY_TEXTS["numbers"],
        ],
        lang,
    )
    assert [row.kept for row in results] == [True, False, False, False]


def test_languages_are_pooled_if_all_are_too_small(spark):
    rows = [
        document(doc_id, generate_prose(doc_id, 200), f"tag{doc_id}")
        for doc_id in range(12)
    ]
    assert _get_passing_ids(spark, rows + LOW_QUALITY_DOCS[:3]) == set(range(12))


def test_low_quality_language_tag_does_not_weaken_filtering_of_other_tags(spark):
    # Synthetic all-caps and gibberish texts, each long enough to get its own language reference.
    gibberish = " ".join(map("".join, product("abcdefghijklmn", repeat=3)))
    outlier_rows = [
        document(200, generate_prose(200, 2500).upper(), "loud"),
        document(201, gibberish, "noise"),
    ]
    assert _get_passing_ids(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + outlier_rows) - {
        200,
        201,
    } == {row[0] for row in CLEAN_DOCS}


def test_filter_keeps_clean_rows_including_edge_cases(spark, references):
    passing_rows = own_columns(
        filter_by_quality(
            documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCUMENTS),
            references,
        )
    )
    assert_same_rows(
        passing_rows,
        CLEAN_DOCS
        + [row for row in EDGE_CASE_DOCUMENTS if len(split_words(row[1])) >= 20],
    )


def test_empty_input_produces_no_references_or_results(spark):
    assert fit_references(documents(spark, [])) == []
    assert evaluate_quality(documents(spark, []), []).collect() == []
    assert _collect_quality_results(spark, [], [generate_prose(1)])[0].kept


def test_quality_results_agree_with_unseen_labels(spark, data_folders):
    data_dir = data_folders["sample"]
    labelled_rows = (
        quality_verdicts(spark, data_dir)
        .join(read_labels(spark, data_dir), "doc_id")
        .collect()
    )
    assert (
        np.mean(
            [
                row.kept
                for row in labelled_rows
                if row.quality == 1 and not row.base_failed
            ]
        )
        > 0.99
    )
    assert np.mean([row.kept for row in labelled_rows if row.quality == 0]) < 0.1
