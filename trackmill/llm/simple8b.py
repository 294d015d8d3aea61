"""Simple-8b integer compression (Anh and Moffat, 2010): bit-packs as many values as fit into each 64-bit word.

A word's top four bits are its selector. The other 60 hold equal-width values, starting at the least significant bit.
Each block of `BLOCK` values starts a new word, so blocks can be located by offset and decoded independently.
Values that are negative or need more than 60 bits are encoded as the `ESCAPE` word and stored in `escapes`.
"""

from typing import NamedTuple

import numpy as np

# Values per word and bit width per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = 60
ESCAPE = np.uint64(2**64 - 1)
BLOCK = 480

_ESCAPE_PAYLOAD = np.uint64(2**PAYLOAD_BITS - 1)
_LARGEST = (2**WIDTHS - 1).astype(np.uint64)


class EncodedBlocks(NamedTuple):
    """Encoded values. Block `i` is stored in `words[block_offsets[i]:block_offsets[i + 1]]`."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray


def encode(values: np.ndarray) -> EncodedBlocks:
    """Encode 64-bit integers, greedily choosing the selector that packs the most values into each word."""
    values = np.asarray(values, np.int64)
    payloads = np.minimum(values.view(np.uint64), _ESCAPE_PAYLOAD)
    best_selectors = _best_selectors(payloads)
    block_starts = np.arange(0, len(values), BLOCK)

    # Each word's start depends on the previous word, so vectorise across blocks rather than within them.
    is_word_start = np.zeros(len(values), bool)
    cursors = block_starts
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[best_selectors[cursors]]
        cursors = cursors[(cursors % BLOCK != 0) & (cursors < len(values))]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector, word_indices, slots, shifts in _group_by_selector(selectors):
        if WIDTHS[selector]:
            words[word_indices] |= np.bitwise_or.reduce(
                payloads[starts[word_indices] + slots] << shifts, axis=0
            )
    block_offsets = np.append(np.searchsorted(starts, block_starts), len(words))
    return EncodedBlocks(words, block_offsets, values[payloads == _ESCAPE_PAYLOAD])


def decode(encoded: EncodedBlocks, start: int, stop: int) -> np.ndarray:
    """Return the values in `[start, stop)`, decoding only their blocks. Raise `ValueError` if those are corrupt."""
    first_block = start // BLOCK
    end_block = -(-stop // BLOCK)
    if not 0 <= start <= stop or end_block >= len(encoded.block_offsets):
        raise ValueError(f"there are no values from {start} to {stop}")
    word_offsets = encoded.block_offsets[first_block : end_block + 1]
    words = encoded.words[word_offsets[0] : word_offsets[-1]]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    if (
        len(words) != word_offsets[-1] - word_offsets[0]
        or counts.sum() < stop - first_block * BLOCK
        or (
            starts[word_offsets[:-1] - word_offsets[0]]
            != np.arange(end_block - first_block) * BLOCK
        ).any()
    ):
        raise ValueError("the words do not agree with their block offsets")

    values = np.empty(counts.sum(), np.uint64)
    for selector, word_indices, slots, shifts in _group_by_selector(selectors):
        values[starts[word_indices] + slots] = (
            words[word_indices] >> shifts
        ) & _LARGEST[selector]
    values = values.view(np.int64)
    escape_positions = starts[words == ESCAPE]
    if len(escape_positions):
        escape_offset = np.count_nonzero(encoded.words[: word_offsets[0]] == ESCAPE)
        values[escape_positions] = encoded.escapes[
            escape_offset : escape_offset + len(escape_positions)
        ]
    return values[start - first_block * BLOCK : stop - first_block * BLOCK]


def _best_selectors(payloads: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    size = len(payloads)
    remaining_in_block = np.resize(np.arange(BLOCK, 0, -1, dtype=np.int16), size)
    best_selectors = np.full(size, len(COUNTS) - 1, np.uint8)
    window_max = payloads
    for selector in range(len(COUNTS) - 2, -1, -1):
        # Each count is at most twice the previous one, so two overlapping windows of that size cover this window.
        step = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:-step], window_max[step:])
        fits = (window_max <= _LARGEST[selector]) & (
            remaining_in_block[: len(window_max)] >= int(COUNTS[selector])
        )
        if not fits.any():
            break
        best_selectors[: len(fits)] -= fits
    return best_selectors


def _group_by_selector(selectors: np.ndarray):
    """Yield each selector in use, its word indices, and its slot indices and bit shifts as column vectors."""
    for selector in np.flatnonzero(np.bincount(selectors)):
        slots = np.arange(COUNTS[selector])[:, None]
        yield selector, np.flatnonzero(selectors == selector), slots, (
            slots * WIDTHS[selector]
        ).astype(np.uint64)
