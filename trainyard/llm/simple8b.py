"""Simple-8b integer compression (Anh and Moffat, 2010): equal-width fields in 64-bit words.

The top four bits of a word select the layout of the remaining sixty. Values that are negative or
at least 2**60 - 1 are escaped: the word holds all ones and the value is stored in a separate list.
Every word can therefore be decoded independently of the others. Values are packed in blocks, whose
offsets give readers random access and let the writer vectorize packing across all blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from trainyard.llm.texts import counts_to_offsets

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

VALUES_PER_BLOCK = 1024

_PAYLOAD_BITS = 60
_ESCAPE = (1 << _PAYLOAD_BITS) - 1


class PackedIntegers(NamedTuple):
    """Packed integers. ``offsets`` has each block's value, word and escape offsets, then totals."""

    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> PackedIntegers:
        """Pack arbitrary 64-bit integers, greedily fitting as many as possible into each word."""
        n_blocks = -(-len(values) // VALUES_PER_BLOCK)
        # End every block with an escape sentinel so that no word crosses a block boundary.
        blocks = np.full((n_blocks, VALUES_PER_BLOCK + 1), _ESCAPE, np.uint64)
        block_sizes = np.minimum(
            len(values) - VALUES_PER_BLOCK * np.arange(n_blocks), VALUES_PER_BLOCK
        )
        fields = np.minimum(values.astype(np.int64).view(np.uint64), _ESCAPE)
        blocks[np.arange(VALUES_PER_BLOCK + 1) < block_sizes[:, None]] = fields
        escape_indices = np.flatnonzero(fields == _ESCAPE)

        padded_values = blocks.ravel()
        block_starts = np.arange(n_blocks + 1) * (VALUES_PER_BLOCK + 1)
        selectors = _choose_selectors(padded_values)
        word_starts = _find_word_starts(selectors, block_starts[:-1], block_sizes)
        value_offsets = counts_to_offsets(block_sizes)
        offsets = (
            value_offsets,
            word_starts.searchsorted(block_starts),
            escape_indices.searchsorted(value_offsets),
        )
        words = _words(padded_values, word_starts, selectors[word_starts])
        return cls(
            np.column_stack(offsets), words, values[escape_indices].astype(np.int64)
        )

    @classmethod
    def joined(cls, parts: Sequence[PackedIntegers]) -> PackedIntegers:
        """Concatenate the blocks of one or more parts."""
        sizes = [
            np.zeros((1, 3), np.int64),
            *(np.diff(part.offsets, axis=0) for part in parts),
        ]
        _, words, escapes = zip(*parts)
        return cls(
            np.vstack(sizes).cumsum(axis=0),
            np.concatenate(words),
            np.concatenate(escapes),
        )

    def values(self, start: int, stop: int) -> np.ndarray:
        """Return the values in ``[start, stop)``, decoding only the blocks that contain them."""
        start_offsets = self.offsets[
            self.offsets[:, 0].searchsorted(start, "right") - 1
        ]
        stop_offsets = self.offsets[self.offsets[:, 0].searchsorted(stop)]
        words = self.words[start_offsets[1] : stop_offsets[1]]
        selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
        word_starts = counts_to_offsets(SELECTOR_COUNTS[selectors])
        values = np.zeros(word_starts[-1], np.uint64)
        for selector, word_indices in _group_by_selector(selectors):
            fields = words[word_indices]
            positions = word_starts[word_indices]
            for slot in range(SELECTOR_COUNTS[selector]):
                values[slot:][positions] = fields & ((1 << SELECTOR_BITS[selector]) - 1)
                fields >>= SELECTOR_BITS[selector]
        values = values.view(np.int64)
        values[values == _ESCAPE] = self.escapes[start_offsets[2] : stop_offsets[2]]
        return values[start - start_offsets[0] : stop - start_offsets[0]]


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return, per position, the selector that packs the most values into a word starting there."""
    selectors = np.full(len(values), len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        fits = values < 1 << SELECTOR_BITS[selector]
        window_size = 1
        while window_size < SELECTOR_COUNTS[selector]:
            step = min(window_size, SELECTOR_COUNTS[selector] - window_size)
            fits = fits[:-step] & fits[step:]
            window_size = window_size + step
        if not fits.any():
            break
        # Values that fit this selector also fit every selector with fewer, wider fields.
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(
    selectors: np.ndarray, positions: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    """Return the start position of each word, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    block_ends = positions + block_sizes
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        positions, block_ends = (
            positions[positions < block_ends],
            block_ends[positions < block_ends],
        )
    return np.flatnonzero(is_start)


def _words(
    values: np.ndarray, word_starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector, word_indices in _group_by_selector(selectors):
        packed = words[word_indices]
        positions = word_starts[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            packed |= values[slot:][positions] << slot * SELECTOR_BITS[selector]
        words[word_indices] = packed
    return words


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group word indices by selector, skipping the selectors that encode runs of zeros."""
    used = np.flatnonzero(np.bincount(selectors)).tolist()
    return [
        (selector, np.flatnonzero(selectors == selector))
        for selector in used
        if SELECTOR_BITS[selector]
    ]
