"""Simple-8b integer compression: pack as many ids as fit into each 64-bit word (Anh and Moffat, 2010).

The top 4 bits of a word select how its 60 payload bits are divided. Ids are stored as id + 1 because
zero is the escape marker: rare, large ids are moved to a separate list so that they don't force wider
slots for adjacent ids. Words never span block boundaries, so each block can be decoded independently.
"""

from dataclasses import dataclass

import numpy as np

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
IDS_PER_BLOCK = 1024
# Ids below this threshold fit four per word.
ESCAPE_THRESHOLD = 2**15 - 1

_PAYLOAD_BITS = np.uint64(60)
_SENTINEL_WIDTH = 255


@dataclass(frozen=True)
class PackedValues:
    """Simple-8b encoded values, in blocks of ``IDS_PER_BLOCK``.

    ``block_offsets`` holds the index of each block's first word, followed by the total word count.
    """

    words: np.ndarray
    block_offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "PackedValues":
        """Pack unsigned 32-bit values greedily."""
        best_selectors = _densest_selectors(values)
        word_starts = _word_starts(best_selectors)
        selectors = best_selectors[word_starts]
        words = selectors.astype(np.uint64) << _PAYLOAD_BITS
        for selector, word_indices, shifts in _group_by_selector(selectors):
            slots = values[
                word_starts[word_indices]
                + np.arange(SELECTOR_COUNTS[selector])[:, None]
            ].astype(np.uint64)
            words[word_indices] |= np.bitwise_or.reduce(slots << shifts)
        return cls(
            words,
            np.r_[
                np.searchsorted(word_starts, np.arange(0, len(values), IDS_PER_BLOCK)),
                len(words),
            ],
        )

    def unpack(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)``, reading only the blocks needed and batching words by selector."""
        first_block = start // IDS_PER_BLOCK
        end_block = -(-stop // IDS_PER_BLOCK)
        words = self.words[
            self.block_offsets[first_block] : self.block_offsets[end_block]
        ]
        selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
        word_starts = np.r_[0, np.cumsum(SELECTOR_COUNTS[selectors])]
        values = np.empty(word_starts[-1], np.uint32)
        for selector, word_indices, shifts in _group_by_selector(selectors):
            mask = np.uint64(2 ** int(SELECTOR_BIT_WIDTHS[selector]) - 1)
            values[
                word_starts[word_indices]
                + np.arange(SELECTOR_COUNTS[selector])[:, None]
            ] = (words[word_indices] >> shifts & mask)
        return values[
            start - first_block * IDS_PER_BLOCK : stop - first_block * IDS_PER_BLOCK
        ]


@dataclass(frozen=True)
class PackedIds:
    """Simple-8b encoded ids, with large ids stored separately in ``escapes``.

    ``escape_offsets`` holds the number of escapes that precede each block of ``slots``.
    """

    slots: PackedValues
    escapes: PackedValues
    escape_offsets: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "PackedIds":
        """Pack unsigned 32-bit ids."""
        escape_indices = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
        slots = ids + np.uint32(1)
        slots[escape_indices] = 0
        offsets = np.searchsorted(
            escape_indices, np.arange(0, len(ids) + 1, IDS_PER_BLOCK)
        )
        return cls(
            PackedValues.of(slots),
            PackedValues.of(ids[escape_indices] - np.uint32(ESCAPE_THRESHOLD)),
            offsets,
        )

    def unpack(self, start: int, stop: int) -> np.ndarray:
        block, offset_in_block = divmod(start, IDS_PER_BLOCK)
        slots = self.slots.unpack(start - offset_in_block, stop)
        escape_indices = np.flatnonzero(slots == 0)
        escape_start = int(self.escape_offsets[block])
        ids = slots - np.uint32(1)
        ids[escape_indices] = self.escapes.unpack(
            escape_start, escape_start + len(escape_indices)
        ) + np.uint32(ESCAPE_THRESHOLD)
        return ids[offset_in_block:]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    n_blocks = -(-len(values) // IDS_PER_BLOCK)
    bit_lengths = np.full(n_blocks * IDS_PER_BLOCK, _SENTINEL_WIDTH, np.uint8)
    bit_lengths[: len(values)] = np.frexp(values)[1]
    # max_widths[b, i] is the maximum bit length of the ``span`` values starting at i; two such spans cover a word.
    max_widths = np.pad(
        bit_lengths.reshape(-1, IDS_PER_BLOCK),
        ((0, 0), (0, SELECTOR_COUNTS[0])),
        constant_values=_SENTINEL_WIDTH,
    )
    span = 1
    selectors = np.full((n_blocks, IDS_PER_BLOCK), len(SELECTOR_COUNTS), np.uint8)
    for count, width in zip(
        SELECTOR_COUNTS[::-1].tolist(), SELECTOR_BIT_WIDTHS[::-1].tolist()
    ):
        while 2 * span <= count:
            max_widths = np.maximum(max_widths[:, :-span], max_widths[:, span:])
            span = 2 * span
        # Values that fit one selector also fit all sparser ones, so counting the selectors that fit gives the densest.
        selectors -= (
            np.maximum(
                max_widths[:, :IDS_PER_BLOCK],
                max_widths[:, count - span :][:, :IDS_PER_BLOCK],
            )
            <= width
        )
    return selectors.ravel()[: len(values)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, advancing through all blocks together one word at a time."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        positions = positions[
            (positions % IDS_PER_BLOCK > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _group_by_selector(selectors: np.ndarray):
    """Yield each selector in use, the indices of its words, and its slots' bit shifts as a column vector."""
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        shifts = (
            np.arange(SELECTOR_COUNTS[selector]) * SELECTOR_BIT_WIDTHS[selector]
        ).astype(np.uint64)
        yield selector, np.flatnonzero(selectors == selector), shifts[:, None]
