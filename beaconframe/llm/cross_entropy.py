"""Score documents by the cross-entropy difference between a target model and a background model.

The method is from Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010).
Both are bigram models over a shared vocabulary, with exact counts from the whole corpus.

The vocabulary and the bigram table grow with the corpus, so both stay distributed. Documents are stored
in chunks, each with its own dictionary of 64-bit word hashes. Each chunk sends its word counts to the
shards that own those words; each shard sums the counts, assigns vocabulary ids and responds. Bigrams are
aggregated the same way. Pre-aggregation means a word or bigram is shuffled once per chunk, however frequent.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from struct import Struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from beaconframe.llm.tables import sanitize_text
from beaconframe.llm.tasks import (
    Batches,
    to_list_array,
    map_partitions,
    slice_text_batches,
)
from beaconframe.llm.words import Words, hash_strings
from beaconframe.runtime import materialize_as_table

SCORE_SCHEMA = """
    doc_id bigint, is_target boolean, n_tokens bigint, target_loss double, background_loss double, score double
"""
CHUNK_TOKENS = 2**20

_CHUNK_SCHEMA = "doc_ids array<bigint>, is_target array<boolean>, lengths array<bigint>, words binary, tokens binary"
_MESSAGE_SCHEMA = "chunk bigint, shard bigint, body binary"
_WORD_RESPONSE_SCHEMA = f"{_MESSAGE_SCHEMA}, new_words bigint, unknown_target bigint, unknown_background bigint"
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SHAPE_HEADER = Struct("<II")


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters shared by the target and background models.

    The vocabulary contains every ASCII-lowercased word that occurs at least ``min_word_count`` times in
    the target, with no size limit. All other words map to a single unknown token.
    A bigram's probability is ``(count + smoothing * unigram probability) / (context count + smoothing)``.
    Background counts are scaled to the target's size so that both models are smoothed equally.
    """

    min_word_count: int = 2
    smoothing: float = 2000.0


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    settings: ModelSettings = ModelSettings(),
    chunk_tokens: int = CHUNK_TOKENS,
) -> DataFrame:
    """Score every row into ``SCORE_SCHEMA``, with ``is_target`` rows as the target and all rows as the background.

    Losses are in bits per token. ``score`` is target loss minus background loss, so lower is closer to the
    target. Scoring is leave-one-out: a document's own counts are excluded, but those of its duplicates are
    not. Tokens are the words plus an end marker, so null and empty texts have one token. A model with no
    training data is uniform. ``chunk_tokens`` controls task size and does not affect the results.
    """
    target_flag = F.coalesce(is_target, F.lit(False)).alias("is_target")
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text"), target_flag
    )

    encoded_df = map_partitions(
        texts_df, lambda batches: _encode_chunks(batches, chunk_tokens), _CHUNK_SCHEMA
    )
    chunks_df = materialize_as_table(
        encoded_df.withColumn("chunk", F.monotonically_increasing_id())
    )
    sizes = _collect_sums(
        chunks_df.select(F.inline(F.arrays_zip("is_target", "lengths"))),
        target_texts="int(is_target)",
        texts="1",
        target_tokens="int(is_target) * lengths",
        tokens="lengths",
    )
    n_shards = max(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        sizes.tokens // chunk_tokens,
    )

    def assign_word_ids(shard: pa.Table) -> pa.Table:
        return _aggregate_word_counts(shard, n_shards, settings.min_word_count)

    word_requests_df = map_partitions(
        chunks_df, lambda batches: _count_words(batches, n_shards), _MESSAGE_SCHEMA
    )
    words_df = materialize_as_table(
        word_requests_df.groupBy("shard").applyInArrow(
            assign_word_ids, _WORD_RESPONSE_SCHEMA
        )
    )
    vocab_stats = _collect_sums(
        words_df,
        known="new_words",
        target="unknown_target",
        background="unknown_background",
    )
    corpus = _CorpusStats(
        _FIRST_WORD + vocab_stats.known,
        (sizes.target_tokens, sizes.tokens),
        np.array(
            [
                [sizes.target_texts, vocab_stats.target],
                [sizes.texts, vocab_stats.background],
            ]
        ),
    )

    def count_bigrams(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        return _count_bigrams(
            chunk["chunk"][0].as_py(), _Chunk.of(chunk, 0), responses, n_shards
        )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_chunk(
            _Chunk.of(chunk, 0), responses, corpus, n_shards, settings.smoothing
        )

    words_df = words_df.select("chunk", "shard", "body")
    bigram_requests_df = (
        chunks_df.groupBy("chunk")
        .cogroup(words_df.groupBy("chunk"))
        .applyInArrow(count_bigrams, _MESSAGE_SCHEMA)
    )
    bigrams_df = bigram_requests_df.groupBy("shard").applyInArrow(
        _aggregate_bigram_counts, _MESSAGE_SCHEMA
    )
    totals_df = bigrams_df.withColumn("on_words", F.lit(False)).union(
        words_df.withColumn("on_words", F.lit(True))
    )
    return (
        chunks_df.groupBy("chunk")
        .cogroup(totals_df.groupBy("chunk"))
        .applyInArrow(score_chunk, SCORE_SCHEMA)
    )


class _CorpusStats(NamedTuple):
    """Vocabulary size, plus total, boundary and unknown token counts in (target, background) order."""

    distinct_tokens: int
    sizes: tuple[int, int]
    special_counts: np.ndarray


class _Chunk(NamedTuple):
    """A batch of whole documents, each ending in a boundary token that is also the next one's initial context.

    Token ids from ``_FIRST_WORD`` up refer to ``words``, the chunk-local dictionary of word hashes.
    """

    doc_ids: pa.Array
    is_target: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, row_index: int) -> "_Chunk":
        lengths = batch["lengths"][row_index].values.to_numpy()
        words, tokens = (
            _unpack(batch[name][row_index].as_py())[0] for name in ("words", "tokens")
        )
        is_target = batch["is_target"][row_index].values.to_numpy(zero_copy_only=False)
        return cls(
            batch["doc_ids"][row_index].values, is_target, lengths, words, tokens
        )

    def in_target(self) -> np.ndarray:
        return np.repeat(self.is_target, self.lengths)

    def contexts(self) -> np.ndarray:
        return np.roll(self.tokens, 1)

    def uses(self, codes: np.ndarray) -> np.ndarray:
        """Count occurrences of each code, given one code per token. Return two rows: target and background."""
        background = np.bincount(codes)
        return np.array(
            [
                np.bincount(codes[self.in_target()], minlength=len(background)),
                background,
            ]
        )

    def in_vocabulary(
        self, responses: pa.Table, n_shards: int
    ) -> tuple["_Chunk", np.ndarray, np.ndarray]:
        """Map out-of-vocabulary words to unknown. Return the chunk, its global token ids and corpus word counts."""
        word_stats = _gather_shard_responses(
            responses, _assign_shards(n_shards, self.words), 3
        )
        global_ids = np.r_[_BOUNDARY, _UNKNOWN, word_stats[0]]
        tokens = np.where(global_ids == _UNKNOWN, _UNKNOWN, np.arange(len(global_ids)))[
            self.tokens
        ]
        return self._replace(tokens=tokens), global_ids, word_stats[1:]

    def bigrams(self, global_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct bigrams as two rows of global ids, and each token's index into them."""
        pairs, codes = np.unique(
            self.contexts() * len(global_ids) + self.tokens, return_inverse=True
        )
        return global_ids[np.array(np.divmod(pairs, len(global_ids)))], codes


def _collect_sums(df: DataFrame, **exprs: str) -> Row:
    return df.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in exprs.items())
    ).first()


def _pack(matrix: np.ndarray) -> bytes:
    """Serialize an int64 matrix, grouping bytes by significance so that small values compress well."""
    planes = (
        np.ascontiguousarray(matrix, "<i8")
        .view(np.uint8)
        .reshape(*matrix.shape, 8)
        .transpose(0, 2, 1)
    )
    return _SHAPE_HEADER.pack(*matrix.shape) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def _unpack(packed: bytes) -> np.ndarray:
    n_rows, n_cols = _SHAPE_HEADER.unpack_from(packed)
    planes = np.frombuffer(
        pa.decompress(packed[_SHAPE_HEADER.size :], 8 * n_rows * n_cols, "zstd"),
        np.uint8,
    )
    return (
        planes.reshape(n_rows, 8, n_cols)
        .transpose(0, 2, 1)
        .ravel()
        .view("<i8")
        .reshape(n_rows, n_cols)
    )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first occurrence, and each input's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _assign_shards(n_shards: int, *key_parts: np.ndarray) -> np.ndarray:
    hashes = np.uint64(0)
    for part in key_parts:
        hashes = (hashes ^ part.view(np.uint64)) * _GOLDEN_RATIO
    # Use the narrowest dtype because it sorts fastest.
    return ((hashes >> 32) * n_shards >> 32).astype(np.min_scalar_type(n_shards))


def _build_shard_requests(
    chunk_id: int, shard_ids: np.ndarray, matrix: np.ndarray
) -> dict:
    """Build one request per shard, containing the columns of ``matrix`` assigned to it."""
    shards, sizes = np.unique(shard_ids, return_counts=True)
    payloads = _pack_messages(matrix[:, np.argsort(shard_ids, kind="stable")], sizes)
    return {
        "chunk": np.full(len(shards), chunk_id),
        "shard": shards.astype(np.int64),
        "body": payloads,
    }


def _gather_shard_responses(
    responses: pa.Table, shard_ids: np.ndarray, n_rows: int
) -> np.ndarray:
    """Reassemble shard responses in the column order originally passed to ``_build_shard_requests``."""
    matrix = np.empty((n_rows, len(shard_ids)), np.int64)
    if len(shard_ids):
        matrix[:, np.argsort(shard_ids, kind="stable")] = _unpack_messages(
            responses.sort_by("shard")
        )[0]
    return matrix


def _pack_messages(matrix: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.array(
        [
            _pack(matrix[:, end - size : end])
            for size, end in zip(sizes, np.cumsum(sizes))
        ],
        pa.binary(),
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined matrix and each message's column count. Inverse of ``_pack_messages``."""
    parts = [_unpack(payload) for payload in messages["body"].to_pylist()]
    return np.hstack(parts), np.array([part.shape[1] for part in parts])


def _encode_chunks(batches: Batches, chunk_tokens: int) -> Iterator[dict]:
    def serialize_chunk(parts: list[tuple]) -> dict:
        doc_ids, *arrays = zip(*parts)
        is_target, counts, hashes = map(np.concatenate, arrays)
        words, codes = _factorize(hashes)
        tokens = np.insert(codes + _FIRST_WORD, np.cumsum(counts), _BOUNDARY)
        list_columns = {
            "doc_ids": pa.concat_arrays(doc_ids),
            "is_target": is_target,
            "lengths": counts + 1,
        }
        packed_columns = {
            "words": [_pack(words[None])],
            "tokens": [_pack(tokens[None])],
        }
        return {
            name: to_list_array(values, [len(values)])
            for name, values in list_columns.items()
        } | packed_columns

    parts, buffered_tokens = [], 0
    for batch in slice_text_batches(batches):
        words = Words(pc.ascii_lower(batch["text"]))
        hashes = hash_strings(words.distinct).view(np.int64)[words.codes]
        if parts and buffered_tokens + len(hashes) + len(batch) > chunk_tokens:
            yield serialize_chunk(parts)
            parts, buffered_tokens = [], 0
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        parts.append(
            (pa.concat_arrays([batch["doc_id"]]), is_target, words.counts, hashes)
        )
        buffered_tokens += len(hashes) + len(batch)
    if parts:
        yield serialize_chunk(parts)


def _iter_chunks(batches: Batches) -> Iterator[tuple[int, _Chunk]]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch["chunk"][row_index].as_py(), _Chunk.of(batch, row_index)


def _count_words(batches: Batches, n_shards: int) -> Iterator[dict]:
    for chunk_id, chunk in _iter_chunks(batches):
        counts = chunk.uses(chunk.tokens)[:, _FIRST_WORD:]
        yield _build_shard_requests(
            chunk_id,
            _assign_shards(n_shards, chunk.words),
            np.vstack([chunk.words, counts]),
        )


def _count_bigrams(
    chunk_id: int, chunk: _Chunk, responses: pa.Table, n_shards: int
) -> pa.Table:
    chunk, global_ids, _ = chunk.in_vocabulary(responses, n_shards)
    pairs, codes = chunk.bigrams(global_ids)
    return pa.table(
        _build_shard_requests(
            chunk_id,
            _assign_shards(n_shards, *pairs),
            np.vstack([pairs, chunk.uses(codes)]),
        )
    )


def _totals(group_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(group_ids, row) for row in counts], np.int64)


def _aggregate_word_counts(
    shard: pa.Table, n_shards: int, min_word_count: int
) -> pa.Table:
    """Return one response per chunk with the global ids and corpus counts of its words.

    Summed over all responses, the other columns give the vocabulary size and the unknown token counts.
    """
    matrix, sizes = _unpack_messages(shard)
    _, first_indices, codes = np.unique(
        matrix[0], return_index=True, return_inverse=True
    )
    totals = _totals(codes, matrix[1:])
    in_vocab = totals[0] >= max(min_word_count, 1)
    # Interleave ids across shards so that no shard needs the others' vocabulary sizes.
    global_ids = np.where(
        in_vocab,
        _FIRST_WORD + (np.cumsum(in_vocab) - 1) * n_shards + shard["shard"][0].as_py(),
        _UNKNOWN,
    )
    payloads = _pack_messages(
        np.vstack([global_ids, totals * in_vocab])[:, codes], sizes
    )
    request_ids = np.repeat(np.arange(len(sizes)), sizes)
    new_words = np.bincount(request_ids[first_indices[in_vocab]], minlength=len(sizes))
    columns = [
        shard["chunk"],
        shard["shard"],
        payloads,
        new_words,
        *_totals(request_ids, matrix[1:] * ~in_vocab[codes]),
    ]
    return pa.table(
        columns,
        ["chunk", "shard", "body", "new_words", "unknown_target", "unknown_background"],
    )


def _aggregate_bigram_counts(shard: pa.Table) -> pa.Table:
    """Return one response per chunk with the corpus counts of its bigrams, in request order."""
    matrix, sizes = _unpack_messages(shard)
    contexts, tokens = (_factorize(global_ids)[1] for global_ids in matrix[:2])
    codes = _factorize(contexts * len(tokens) + tokens)[1]
    payloads = _pack_messages(_totals(codes, matrix[2:])[:, codes], sizes)
    return pa.table(
        {"chunk": shard["chunk"], "shard": shard["shard"], "body": payloads}
    )


def _score_chunk(
    chunk: _Chunk,
    responses: pa.Table,
    corpus: _CorpusStats,
    n_shards: int,
    smoothing: float,
) -> pa.Table:
    chunk, global_ids, word_counts = chunk.in_vocabulary(
        responses.filter(responses["on_words"]), n_shards
    )
    pairs, codes = chunk.bigrams(global_ids)
    unigram_counts = np.hstack([corpus.special_counts, word_counts])
    bigram_counts = _gather_shard_responses(
        responses.filter(pc.invert(responses["on_words"])),
        _assign_shards(n_shards, *pairs),
        2,
    )
    doc_indices = np.repeat(np.arange(len(chunk.lengths)), chunk.lengths)
    doc_bigram_counts = _count_within_document(doc_indices, codes)
    doc_token_counts = _count_within_document(doc_indices, chunk.tokens)
    doc_context_counts = np.roll(doc_token_counts, 1)
    contexts = chunk.contexts()

    def compute_loss(
        model_index: int, in_training_set: np.ndarray | bool, scale: float
    ) -> np.ndarray:
        def leave_one_out(
            total: np.ndarray | int, doc_counts: np.ndarray
        ) -> np.ndarray:
            return (total - doc_counts * in_training_set) * scale

        counts = unigram_counts[model_index]
        size = leave_one_out(corpus.sizes[model_index], chunk.lengths[doc_indices])
        probs = (
            smoothing
            * (leave_one_out(counts[chunk.tokens], doc_token_counts) + 1)
            / (size + corpus.distinct_tokens)
        )
        probs += leave_one_out(bigram_counts[model_index][codes], doc_bigram_counts)
        probs /= leave_one_out(counts[contexts], doc_context_counts) + smoothing
        return -np.bincount(doc_indices, np.log2(probs)) / chunk.lengths

    target_size, background_size = corpus.sizes
    target_loss = compute_loss(0, chunk.in_target(), 1.0)
    background_loss = compute_loss(1, True, target_size / background_size)
    columns = [
        chunk.doc_ids,
        chunk.is_target,
        chunk.lengths,
        target_loss,
        background_loss,
        target_loss - background_loss,
    ]
    return pa.table(
        columns,
        ["doc_id", "is_target", "n_tokens", "target_loss", "background_loss", "score"],
    )


def _count_within_document(doc_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(
        doc_indices << 32 | codes, return_inverse=True, return_counts=True
    )
    return counts.astype(np.int32)[inverse]
