"""Simple-8b: pack as many small integers into each 64-bit word as will fit.

The top 4 bits of a word are its selector, which gives the number of values in the 60-bit payload.
Words never span blocks of `BLOCK` values, so each block can be decoded from its offsets alone.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from sensorlake.llm.arrays import TOKEN_ID_DTYPE, concat_ranges

# Values per word and bits per value, indexed by selector (Anh and Moffat, 2010).
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = (60 // COUNTS).astype(np.uint8)

BLOCK = 1024

# Sentinel for the next entry in `escapes`, so a word with a rare large id still fits four values.
ESCAPE = (1 << 15) - 1

_PAYLOAD_BITS = np.uint64(60)
_NO_VALID_SELECTOR = 255


@dataclass(frozen=True)
class PackedValues:
    """Encoded values. Block b starts at word `block_words[b]` and at escape `block_escapes[b]`."""

    words: np.ndarray
    escapes: np.ndarray
    block_words: np.ndarray
    block_escapes: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode unsigned 32-bit integers, greedily packing as many as possible into each word."""
        escape_positions = np.flatnonzero(values >= ESCAPE)
        clipped = np.minimum(values, ESCAPE)
        best_selectors = _choose_selectors(clipped)
        block_bounds = np.append(np.arange(0, len(values), BLOCK), len(values))
        starts = _find_word_starts(best_selectors, block_bounds)
        selectors = best_selectors[starts]
        payloads = np.bitwise_or.reduceat(
            clipped.astype(np.uint64) << _compute_bit_shifts(selectors), starts
        )
        return cls(
            words=payloads | selectors.astype(np.uint64) << _PAYLOAD_BITS,
            escapes=values[escape_positions],
            block_words=np.searchsorted(starts, block_bounds),
            block_escapes=np.searchsorted(escape_positions, block_bounds),
        )

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the values in `[start, end)`, decoding only the blocks that contain them."""
        start_block = start // BLOCK
        end_block = -(-end // BLOCK)
        words = self.words[self.block_words[start_block] : self.block_words[end_block]]
        selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
        masks = ((np.uint64(1) << BITS) - np.uint64(1)).astype(TOKEN_ID_DTYPE)
        values = (
            np.repeat(words, COUNTS[selectors]) >> _compute_bit_shifts(selectors)
        ).astype(TOKEN_ID_DTYPE)
        values &= np.repeat(masks[selectors], COUNTS[selectors])
        escapes = self.escapes[
            self.block_escapes[start_block] : self.block_escapes[end_block]
        ]
        values[values == ESCAPE] = escapes
        return values[start - start_block * BLOCK : end - start_block * BLOCK]


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values into a word starting there."""
    bit_widths = np.frexp(values.astype(np.float32))[1].astype(np.uint8)
    bit_widths = np.pad(
        bit_widths, (0, -len(values) % BLOCK), constant_values=_NO_VALID_SELECTOR
    )
    max_widths = bit_widths.reshape(-1, BLOCK)
    best_selectors = np.full(max_widths.shape, len(COUNTS) - 1, np.uint8)
    for prev_count, count in pairwise(COUNTS[::-1].tolist()):
        max_widths = np.maximum(
            max_widths[:, : prev_count - count], max_widths[:, count - prev_count :]
        )
        best_selectors[:, : max_widths.shape[1]] -= max_widths <= 60 // count
    return best_selectors.ravel()


def _find_word_starts(
    best_selectors: np.ndarray, block_bounds: np.ndarray
) -> np.ndarray:
    """Return the position of each word's first value, vectorised across blocks."""
    is_start = np.zeros(len(best_selectors), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        unfinished = positions < ends
        positions = positions[unfinished]
        ends = ends[unfinished]
    return np.flatnonzero(is_start)


def _compute_bit_shifts(selectors: np.ndarray) -> np.ndarray:
    """Return the offset of each value's least significant bit within its word."""
    counts = COUNTS[selectors]
    return concat_ranges(0, counts).astype(np.uint8) * np.repeat(
        BITS[selectors], counts
    )
