"""Quality rules that check whether a document's character and word distributions resemble prose.

Two histograms are compared with each language's reference by Jensen-Shannon distance: character classes
and common-word frequencies. Markup, all-caps text and tables fail the first check; keyword lists and
gibberish, which lack stop words, fail the second.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from beaconframe.llm.tables import sanitize_text
from beaconframe.llm.tasks import (
    Batches,
    to_list_array,
    map_partitions,
    make_text_udf,
    slice_text_batches,
)
from beaconframe.llm.words import (
    CHARACTER_CLASSES,
    Words,
    class_histograms,
    line_counts,
)
from beaconframe.runtime import materialize_as_table

VERDICT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, class_distance double, word_distance double
"""
_TRIM_PUNCTUATION = ".,;:!?¡¿\"'()«»“”„‘’"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality checks. Distances use base-2 logarithms and range from 0 to 1.

    Short texts are subject to sampling noise: the squared distance for ``n`` samples over ``k`` bins
    is about ``(k - 1) / (8 n ln 2)``. Each squared threshold is therefore raised by ``chance_allowance``
    times that amount, with ``n`` as the word count. Below ``min_chars_for_classes`` or
    ``min_words_for_words`` the histogram is unreliable, so the corresponding check is skipped.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_class_distance: float = 0.2
    max_word_distance: float = 0.15
    chance_allowance: float = 2.0
    min_chars_for_classes: int = 80
    min_words_for_words: int = 40


@dataclass(frozen=True)
class LanguageReference:
    """Reference character-class and common-word distributions for a language.

    ``word_shares`` are relative to the total word count; ``1 - sum(word_shares)`` covers all other words.

    A reference that is not ``shared`` applies only to documents with the same ``lang``. A reference
    whose ``lang`` is None pools all languages and has no common words.
    """

    lang: str | None
    class_shares: tuple[float, ...]
    common_words: tuple[str, ...]
    word_shares: tuple[float, ...]
    shared: bool = True


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    n_common_words: int = 20,
    min_language_words: int = 2000,
) -> list[LanguageReference]:
    """Fit a reference per ``lang`` from the documents that pass the length and repetition checks.

    The input need not be clean: class shares are medians over distinct histograms, so they are robust to
    a minority of junk and to any number of duplicates. A null ``lang`` is treated as "". Common words
    must contain a letter, and ties are broken alphabetically. Every language with at least
    ``min_language_words`` words gets a reference, regardless of the corpus size.

    A spurious language tag may contain only junk, and must not let similar junk pass under other tags.
    A reference is therefore shared only if its class distribution is within ``max_class_distance`` of the
    whole corpus, and a text with none of its common words would exceed ``max_word_distance``. If no
    reference is shared, the pooled reference is added as a fallback.
    """
    texts = docs.select(
        sanitize_text().alias("text"), sanitize_text("lang").alias("lang")
    )
    schema = "lang string, word string, classes array<bigint>, words bigint"
    partial_counts = map_partitions(
        texts, lambda batches: _compute_reference_counts(batches, rules), schema
    )
    total_counts = materialize_as_table(
        partial_counts.groupBy("lang", "word", "classes").agg(
            F.sum("words").alias("words")
        )
    )

    histograms = total_counts.filter(F.isnotnull("classes"))
    class_counts = [F.col("classes")[i] for i in range(len(CHARACTER_CLASSES))]
    # An exact median holds every distinct value in memory, so round the shares to limit cardinality.
    medians = F.array(
        *(F.median(F.round(count / sum(class_counts), 3)) for count in class_counts)
    )
    language_stats = (
        histograms.rollup("lang")
        .agg(medians.alias("class_shares"), F.sum("words").alias("total"))
        .filter(F.col("total") >= min_language_words)
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("words"), "word")
    )
    top_words = (
        total_counts.filter(F.col("word").rlike(r"\p{L}"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= n_common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "words"))).alias(
                "common"
            )
        )
    )
    rows_by_lang = {
        row.lang: row
        for row in language_stats.join(top_words, "lang", "left").collect()
    }
    if not rows_by_lang:
        return []
    pooled = LanguageReference(None, tuple(rows_by_lang.pop(None).class_shares), (), ())
    references = [
        _build_reference(row, pooled, rules)
        for _, row in sorted(rows_by_lang.items())
        if row.common
    ]
    return (
        references
        if any(reference.shared for reference in references)
        else [*references, pooled]
    )


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id`` and the ``VERDICT_SCHEMA`` columns for every row, without a shuffle.

    ``base_failed`` flags texts that are too short (including null and empty ones) or too repetitive;
    these are always rejected. Each distance is the minimum over the text's own language reference and
    all shared references, so a mislabelled ``lang`` is tolerated. If the text is too short for a check or
    there are no references, the distance is null and the check is skipped. If the text's ``lang`` has no
    reference, its stop words are unknown, so only the character-class distance is checked.
    """
    return docs.select(
        "doc_id", _build_verdict_column(docs, references, rules).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    return docs.filter(_build_verdict_column(docs, references, rules)["kept"])


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Compute the distance between each row of counts and the reference, normalising both to sum to 1."""
    observed = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    expected = reference / (reference.sum() or 1)
    return np.sqrt(
        np.maximum(
            _entropy((observed + expected) / 2)
            - (_entropy(observed) + _entropy(expected)) / 2,
            0,
        )
    )


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(axis=-1)


def _build_reference(
    stats: Row, pooled: LanguageReference, rules: QualityRules
) -> LanguageReference:
    words, shares = zip(
        *((entry.word, entry.words / stats.total) for entry in stats.common)
    )
    (corpus_distance,) = jensen_shannon_distance(
        np.array([stats.class_shares]), np.array(pooled.class_shares)
    )
    (gibberish_distance,) = jensen_shannon_distance(
        np.array([[0, 1]]), np.array([sum(shares), max(0.0, 1 - sum(shares))])
    )
    is_shared = (
        corpus_distance <= rules.max_class_distance
        and gibberish_distance > rules.max_word_distance
    )
    return LanguageReference(
        stats.lang, tuple(stats.class_shares), words, shares, bool(is_shared)
    )


def _build_verdict_column(
    docs: DataFrame, references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    verdict_udf = make_text_udf(
        docs.sparkSession,
        lambda *columns: _evaluate_batch(*columns, references, rules),
        VERDICT_SCHEMA,
    )
    return verdict_udf(sanitize_text(), sanitize_text("lang"))


def _evaluate_batch(
    texts: pa.Array,
    langs: pa.Array,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> dict:
    words = Words(texts)
    class_counts = class_histograms(texts)
    n_repeat_words, base_failed = _apply_base_rules(words, rules)

    class_distance = word_distance = np.full(len(texts), np.nan)
    has_reference = np.zeros(len(texts), bool)
    for reference, observed in zip(references, _word_histograms(words, references)):
        is_same_lang = pc.is_in(langs, pa.array([reference.lang], langs.type)).to_numpy(
            zero_copy_only=False
        )
        expected = np.array(
            [*reference.word_shares, max(0.0, 1 - sum(reference.word_shares))]
        )
        ref_word_distance = jensen_shannon_distance(observed, expected)
        ref_class_distance = jensen_shannon_distance(
            class_counts, np.array(reference.class_shares)
        )
        word_distance = np.fmin(
            word_distance,
            np.where(is_same_lang | reference.shared, ref_word_distance, np.nan),
        )
        class_distance = np.fmin(
            class_distance,
            np.where(is_same_lang | reference.shared, ref_class_distance, np.nan),
        )
        has_reference |= is_same_lang
    class_distance = np.where(
        class_counts.sum(axis=1) >= rules.min_chars_for_classes, class_distance, np.nan
    )
    word_distance = np.where(
        has_reference & (words.counts >= rules.min_words_for_words),
        word_distance,
        np.nan,
    )

    tolerance_per_bin = rules.chance_allowance / (
        8 * np.log(2) * np.maximum(words.counts, 1)
    )
    n_word_bins = max(
        (len(reference.common_words) for reference in references), default=0
    )
    class_check_failed = (
        class_distance**2
        > rules.max_class_distance**2 + tolerance_per_bin * (len(CHARACTER_CLASSES) - 1)
    )
    word_check_failed = (
        word_distance**2 > rules.max_word_distance**2 + tolerance_per_bin * n_word_bins
    )
    return {
        "n_words": words.counts,
        "word_chars": class_counts.sum(axis=1)
        - class_counts[:, CHARACTER_CLASSES.index("space")],
        "n_symbols": class_counts[:, CHARACTER_CLASSES.index("markup")],
        "n_dup_lines": line_counts(texts)[1],
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~(base_failed | class_check_failed | word_check_failed),
        "class_distance": class_distance,
        "word_distance": word_distance,
    }


def _apply_base_rules(
    words: Words, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    n_repeat_words = words.in_repeated_windows(rules.repeat_window)
    return n_repeat_words, (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )


def _normalize_words(words: Words) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words.distinct, _TRIM_PUNCTUATION))


def _word_histograms(
    words: Words, references: Sequence[LanguageReference]
) -> Iterator[np.ndarray]:
    """Yield per-text histograms for each reference: one bin per common word and a last bin for all others."""
    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )
    normalized = _normalize_words(words)
    vocab_array = pa.array(vocabulary, normalized.type)
    vocab_indices = (
        pc.index_in(normalized, vocab_array).fill_null(-1).to_numpy()[words.codes]
    )
    pair_keys, pair_counts = np.unique(
        (words.owners << 32 | vocab_indices)[vocab_indices >= 0], return_counts=True
    )
    text_indices, vocab_indices = np.divmod(pair_keys, 2**32)
    for reference in references:
        bins = (
            pc.index_in(vocab_array, pa.array(reference.common_words, normalized.type))
            .fill_null(-1)
            .to_numpy()[vocab_indices]
        )
        histograms = np.zeros(
            (len(words.counts), len(reference.common_words) + 1), np.int64
        )
        histograms[text_indices, bins] = pair_counts
        histograms[:, -1] = words.counts - histograms[:, :-1].sum(axis=1)
        yield histograms


def _compute_reference_counts(batches: Batches, rules: QualityRules) -> Iterator[dict]:
    """Yield a character-class histogram per valid text and word counts per batch slice, in a single pass."""
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        langs = batch["lang"].dictionary_encode()
        is_valid = ~_apply_base_rules(words, rules)[1]
        class_counts = class_histograms(batch["text"])[is_valid]
        yield {
            "lang": batch["lang"].filter(is_valid),
            "word": pa.nulls(len(class_counts)),
            "classes": to_list_array(
                class_counts.ravel(), np.full(len(class_counts), len(CHARACTER_CLASSES))
            ),
            "words": words.counts[is_valid],
        }
        lang_codes = langs.indices.to_numpy().astype(np.int64)[words.owners]
        pair_keys, pair_counts = np.unique(
            (lang_codes << 32 | words.codes)[is_valid[words.owners]], return_counts=True
        )
        yield {
            "lang": langs.dictionary.take(pair_keys >> 32),
            "word": _normalize_words(words).take(pair_keys % 2**32),
            "classes": pa.nulls(len(pair_keys)),
            "words": pair_counts,
        }
