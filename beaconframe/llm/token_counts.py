"""Count byte-level BPE tokens without materializing them."""

import json
import re
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from beaconframe.llm.pieces import PieceCache, Pieces
from beaconframe.llm.tables import sanitize_text
from beaconframe.llm.tasks import make_text_udf

# Fast path: Latin letters with an optional leading space are always one word, so pre-tokenization can be skipped.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Vocabulary files map these bytes to the same code point, and all other bytes to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# Symbols 0 to 255 are the bytes. This sentinel never merges, and marks word boundaries and consumed positions.
_NO_SYMBOL = 256


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, without a shuffle.

    Counts match the ``tokenizers`` library with no special tokens added. A special token that appears
    in a text counts as one token, and a null or empty text has zero. The tokenizer file is read once
    on the driver and broadcast to the executors.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(
        TokenCounter(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    count_udf = make_text_udf(spark, lambda texts: counter.value.count(texts), "bigint")
    text = sanitize_text()
    return docs.select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        count_udf(text).alias("n_tokens"),
    )


class MergeTable:
    """BPE merge ranks indexed by symbol id. Symbol ids are internal and are not the vocabulary's token ids."""

    def __init__(self, merges: list[tuple[str, str]]):
        symbol_ids = _CHAR_TO_BYTE | {"": _NO_SYMBOL}
        self._products = [
            symbol_ids.setdefault(left + right, len(symbol_ids))
            for left, right in merges
        ]
        self._ranks: list[dict[int, int]] = [{} for _ in symbol_ids]
        for rank, (left, right) in enumerate(merges):
            self._ranks[symbol_ids[left]][symbol_ids[right]] = rank

    def tokens_in(self, word: bytes) -> int:
        """Count tokens by repeatedly merging the lowest-ranked adjacent pair, leftmost first: O(n log n) for n bytes.

        The symbols form a doubly linked list. Heap entries made stale by a merge are deleted lazily:
        they are skipped when popped, because their pair no longer has that rank.
        """
        ranks, size = self._ranks, len(word)
        symbols = [*word, _NO_SYMBOL]
        prev_links = list(range(-1, size))
        next_links = list(range(1, size + 1))
        heap = [
            (rank, pos)
            for pos, byte in enumerate(word)
            if (rank := ranks[byte].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            num_merges += 1
            symbols[left] = merged = self._products[rank]
            symbols[right] = _NO_SYMBOL
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, (rank, left))
        return size - num_merges


class TokenCounter:
    """Counts tokens for a JSON tokenizer definition. Each Python worker has its own instance and cache."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _require_plain_byte_bpe(config)
        self._merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._pre_tokenizer = ByteLevel(add_prefix_space=False)
        self._memo: PieceCache[int] = PieceCache()

    @cached_property
    def _table(self) -> MergeTable:
        return MergeTable(self._merges)

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces = Pieces(texts)
        counts = self._memo.get(
            pieces.distinct, lambda uncached: map(self._count_piece, uncached)
        )
        return pieces.total_per_text(np.array(counts, np.int64))

    def _count_piece(self, piece: bytes) -> int:
        text = piece.decode()
        if _PLAIN_WORD_PATTERN.fullmatch(text):
            return self._table.tokens_in(piece)
        segments = self._special.split(text)
        words = (
            word
            for segment in segments
            for word, _ in self._pre_tokenizer.pre_tokenize_str(segment)
        )
        return (
            len(segments)
            - 1
            + sum(
                self._table.tokens_in(bytes(map(_CHAR_TO_BYTE.get, w))) for w in words
            )
        )


def _require_plain_byte_bpe(config: dict) -> None:
    """Reject tokenizer options that would make the counts silently differ from the ``tokenizers`` library."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or config["normalizer"]
    ):
        raise ValueError("only plain BPE without a normalizer can be counted")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("only the standard byte-level pre-tokenizer can be counted")
    for token in config["added_tokens"]:
        is_context_sensitive = any(map(token.get, ("single_word", "lstrip", "rstrip")))
        if is_context_sensitive or not re.fullmatch(r"</?[^\s!-/]+>", token["content"]):
            raise ValueError(
                f"the added token {token['content']!r} is not of the plain form <name>"
            )
