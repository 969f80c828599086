"""Pre-tokenize text into deduplicated pieces so that each distinct piece is tokenized only once.

Tokenizers that split on whitespace never emit a token that spans the end of a word. Texts can therefore
be split at those boundaries and the per-piece results recombined.
"""

import os
from collections.abc import Callable, Iterable
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa

from beaconframe.llm.words import as_bytes, get_bytes_and_offsets

Result = TypeVar("Result")

MAX_CACHE_BYTES = 192 * 2**20
_BYTES_PER_CACHE_ENTRY = 128
_LOWER_CASE_BIT = 0x20
# Non-ASCII whitespace in UTF-8: the two-byte sequences, and the prefixes of all three-byte sequences.
_TWO_BYTE_SPACES = (0xC285, 0xC2A0)
_THREE_BYTE_SPACE_STARTS = (0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE380)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Pieces:
    """Texts split where whitespace begins and where punctuation from ``!`` to ``/`` follows an ASCII letter.

    Pieces are dictionary-encoded: ``codes`` holds each piece's index into ``distinct``, in text order.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = get_bytes_and_offsets(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = _between(data[:-1] | _LOWER_CASE_BIT, "a", "z") & _between(
            data[1:], "!", "/"
        )
        is_split[_find_whitespace_starts(data)] = True
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        encoded = pieces.dictionary_encode()
        self.distinct = as_bytes(encoded.dictionary)
        self.codes = encoded.indices.to_numpy()
        self._first_pieces = np.searchsorted(splits, offsets)

    def total_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the pieces of each text, given one value per distinct piece."""
        return np.diff(np.r_[0, np.cumsum(values[self.codes])][self._first_pieces])


class PieceCache(Generic[Result]):
    """Cache of per-piece results that is cleared whenever its estimated size exceeds ``max_bytes``."""

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._known: dict[bytes, Result] = {}
        self._bytes = 0

    def get(
        self, pieces: list[bytes], compute: Callable[[list[bytes]], Iterable[Result]]
    ) -> list[Result]:
        results = list(map(self._known.get, pieces))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        misses = [pieces[index] for index in miss_indices]
        for index, piece, result in zip(miss_indices, misses, compute(misses)):
            results[index] = self._known[piece] = result
        self._bytes += _BYTES_PER_CACHE_ENTRY * len(misses) + 3 * sum(map(len, misses))
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        return results


def _between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _find_whitespace_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets of ASCII whitespace guaranteed to start a run, since whitespace runs must not be split."""
    is_space = (data == ord(" ")) | _between(data, "\t", "\r")
    starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    after_non_ascii = np.flatnonzero(data[starts - 1] >= 0x80)
    prev3, prev2, prev1 = (
        data.take(starts[after_non_ascii] - lag, mode="clip").astype(int)
        for lag in (3, 2, 1)
    )
    in_run = np.isin(prev2 << 8 | prev1, _TWO_BYTE_SPACES) | np.isin(
        prev3 << 8 | prev2, _THREE_BYTE_SPACE_STARTS
    )
    return np.delete(starts, after_non_ascii[in_run])
