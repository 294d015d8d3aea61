"""Task-level routines for finding duplicate byte windows: suffix bucketing and per-bucket radix sort.

A window is the first `window` bytes of a suffix. Its anchor (minimizer) is the fixed-width substring with the
smallest hash, and that hash is its bucket id. Equal windows therefore share a bucket, as do most adjacent windows.
Consecutive windows with the same anchor form a segment, which is shuffled as one string instead of one per window.
"""

from typing import NamedTuple

import numpy as np

from trackmill.llm.arrays import RaggedArray, run_start_mask, splitmix64

DIGIT_BYTES = 8
# Number of windows hashed at a time, chosen so the working set fits in the CPU cache.
TILE = 1 << 15

_BYTE_HASHES = splitmix64(np.arange(1, 257, dtype=np.uint64))
_MULTIPLIERS = splitmix64(np.arange(257, 321, dtype=np.uint64)) | np.uint64(3)


class Segments(NamedTuple):
    """Segments as parallel arrays: windows of text `row` starting in the byte range [`start`, `end`) map to `bucket`."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bucket: np.ndarray


def split_into_segments(texts: RaggedArray, window: int, anchor_width: int) -> Segments:
    """Assign every window of `texts` to exactly one segment. Windows within a segment are distinct."""
    data, offsets = texts
    starts = [np.empty(0, np.int64)]
    buckets = [np.empty(0, np.uint64)]
    for tile_start in range(0, len(data) - window + 1, TILE):
        # Tiles overlap by one window so that windows can be compared across tile boundaries.
        hashes = _substring_hashes(
            data[tile_start : tile_start + TILE + window], anchor_width
        )
        min_hashes = hashes
        for step in _doubling_steps(window - anchor_width + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        is_segment_start = run_start_mask(min_hashes)
        is_segment_start[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        is_segment_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [tile_start, tile_start + len(min_hashes)]
                    )
                )
            ]
            - tile_start
        ] = True
        is_segment_start[0] = tile_start == 0
        segment_starts = np.flatnonzero(is_segment_start)
        starts.append(tile_start + segment_starts)
        buckets.append(min_hashes[segment_starts])

    start = np.concatenate(starts)
    bucket = np.concatenate(buckets).view(np.int64)
    row = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(np.append(start, len(data))[1:], offsets[row + 1] - window + 1)
    in_bounds = start < end
    return Segments(
        row[in_bounds],
        (start - offsets[row])[in_bounds],
        (end - offsets[row])[in_bounds],
        bucket[in_bounds],
    )


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the `suffixes` (offsets into `data`) that share their first `depth` bytes with another in their bucket.

    Uses an MSD radix sort limited to `depth` bytes. Each pass sorts and splits every group of tied suffixes by the
    next digit. A suffix in a singleton group has its final rank and is dropped; the rest are returned in sorted
    order. Each bucket's suffixes must be contiguous in the input and at least `depth` bytes long.
    """
    padded = np.append(data, np.zeros(DIGIT_BYTES, np.uint8))
    digits_by_offset = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(
        np.uint64
    )
    is_group_start = run_start_mask(buckets)
    suffixes = suffixes.copy()
    for offset in range(0, depth, DIGIT_BYTES):
        digits = digits_by_offset[offset:][suffixes] >> (
            8 * max(0, offset + DIGIT_BYTES - depth)
        )
        digit_changed = run_start_mask(digits) & ~is_group_start
        if digit_changed.any():
            group_ids = np.cumsum(is_group_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[digit_changed]] = True
            unsorted_indices = np.flatnonzero(needs_sort[group_ids])
            sorted_indices = unsorted_indices[
                np.lexsort((digits[unsorted_indices], group_ids[unsorted_indices]))
            ]
            suffixes[unsorted_indices] = suffixes[sorted_indices]
            is_group_start[unsorted_indices] |= run_start_mask(digits[sorted_indices])
        is_tied = ~(is_group_start & np.append(is_group_start, True)[1:])
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = _BYTE_HASHES.take(data)
    for step, multiplier in zip(_doubling_steps(width), _MULTIPLIERS):
        left = hashes[:-step] * multiplier
        hashes = np.add(left, hashes[step:], out=left)
    return hashes


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that build a sliding aggregate over `width` positions by repeated doubling."""
    steps, covered = [], 1
    while covered < width:
        steps.append(min(covered, width - covered))
        covered += steps[-1]
    return steps
