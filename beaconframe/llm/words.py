"""Vectorized word, line and character operations on batches of texts.

A word is a run of characters other than ASCII whitespace.
"""

import unicodedata
from functools import cache, cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "punctuation",
    "markup",
    "other",
)
MARKUP = "#*$%&|<>"
# Same seed as Spark's xxhash64, so that hashes computed in Python and in SQL match.
HASH_SEED = 42

_BASIC_PLANE = 2**16


class Words:
    """The words of a batch of texts, flattened in order. ``owners`` holds the index of each word's text."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(texts)
        parts = split.flatten()
        is_word = pc.greater(pc.binary_length(parts), 0)
        self.values = parts.filter(is_word)
        self.owners = pc.list_parent_indices(split).filter(is_word).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(texts))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in ``distinct``."""
        return self._encoded.indices.to_numpy()

    def in_repeated_windows(self, ngram_size: int) -> np.ndarray:
        """Count, per text, the words covered by an n-gram of ``ngram_size`` words that repeats within that text.

        N-gram ids are exact rather than hashed: each step combines the ids of two shorter n-grams.
        An n-gram that occurs only once gets id -1, and longer n-grams that contain it are skipped.
        """
        ngram_ids = _label_duplicates(self.owners << 32 | self.codes)
        length = 1
        while length < ngram_size:
            step = min(length, ngram_size - length)
            prefix_ids = ngram_ids[:-step]
            suffix_ids = ngram_ids[step:]
            candidates = np.flatnonzero((prefix_ids >= 0) & (suffix_ids >= 0))
            ngram_ids = np.full(len(prefix_ids), -1)
            length = length + step
            ngram_ids[candidates] = _label_duplicates(
                prefix_ids[candidates] << 32 | suffix_ids[candidates]
            )
        is_covered = np.zeros(len(self.owners), bool)
        is_covered[np.flatnonzero(ngram_ids >= 0)[:, None] + np.arange(ngram_size)] = (
            True
        )
        return np.bincount(self.owners[is_covered], minlength=len(self.counts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's bytes."""
    return np.fromiter(
        map(xxh64_intdigest, as_bytes(strings), repeat(HASH_SEED)),
        np.uint64,
        len(strings),
    )


def as_bytes(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and each text's start offset followed by the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def class_histograms(texts: pa.Array) -> np.ndarray:
    """Count the code points in each of the ``CHARACTER_CLASSES``, returning one row per text."""
    code_points = np.frombuffer(
        str(get_bytes_and_offsets(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    num_classes = len(CHARACTER_CLASSES)
    bin_indices = np.repeat(
        np.arange(len(texts)) * num_classes, pc.utf8_length(texts).to_numpy()
    )
    bin_indices += _build_class_table().take(code_points, mode="clip")
    return np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines and how many of them duplicate an earlier line."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    has_word = pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(lines)), 0)
    text_indices = pc.list_parent_indices(split).filter(has_word).to_numpy()
    codes = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    counts = np.bincount(text_indices, minlength=len(texts))
    return counts, counts - np.bincount(
        np.unique(text_indices << 32 | codes) >> 32, minlength=len(texts)
    )


def _label_duplicates(keys: np.ndarray) -> np.ndarray:
    codes = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    return np.where(np.bincount(codes)[codes] > 1, codes, -1)


@cache
def _build_class_table() -> np.ndarray:
    """Build the class lookup table. Out-of-range code points, mostly emoji, clip to its last entry: ``other``."""
    return np.array(
        [
            CHARACTER_CLASSES.index(_classify_character(chr(code)))
            for code in range(_BASIC_PLANE)
        ],
        np.uint8,
    )


def _classify_character(character: str) -> str:
    """Return the character's class. Caseless letters and combining marks count as lowercase."""
    if character in " \t\n\v\f\r":
        return "space"
    if character in MARKUP:
        return "markup"
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return "upper"
    return {"L": "lower", "M": "lower", "N": "digit", "P": "punctuation"}.get(
        category[0], "other"
    )
