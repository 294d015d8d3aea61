"""Shingle sets and their min-max signatures (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity, and
the same holds for the maximum. Keeping both gives two signature values per permutation. Both estimators are unbiased,
and because they are slightly negatively correlated, their mean has lower variance than an estimate from two minima.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackmill.llm.arrays import (
    RaggedArray,
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)

# A parity bitmap starts at PARITY_WORDS 64-bit words and doubles until it has at least BITS_PER_ELEMENT bits per element.
PARITY_WORDS, BITS_PER_ELEMENT = 16, 2


@dataclass(frozen=True)
class MinMaxHashing:
    """Locality-sensitive hashing (LSH) with min-max signatures for near-duplicate detection.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent` / 100. They become candidates if their signatures match in any of `n_bands` bands of `band_size` values.
    With the defaults, the false negative probability is 2e-6 at exactly 75% similarity and 5e-9 at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 48
    band_size: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.n_bands, self.band_size) < 1
            or self.n_bands % 2
        ):
            raise ValueError("the sizes must be positive, and the number of bands even")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case.

        A text with fewer than `shingle_words` words yields one shingle of all its words. A text with no words yields none.
        """
        tokens = TokenizedTexts.of(pc.ascii_lower(texts))
        n_words = tokens.codes.lengths
        # Zero-pad short texts so that every shingle is a fixed-length window.
        padded_lengths = np.where(
            n_words > 0, np.maximum(n_words, self.shingle_words), 0
        )
        offsets = lengths_to_offsets(padded_lengths)
        word_hashes = np.zeros(offsets[-1] + self.shingle_words, np.uint64)
        word_hashes[concat_ranges(offsets[:-1], n_words)] = tokens.vocabulary_hashes()[
            tokens.codes.values
        ]
        window_hashes = word_hashes[: offsets[-1]]
        for shift in range(1, self.shingle_words):
            window_hashes = (
                splitmix64(window_hashes) + word_hashes[shift : offsets[-1] + shift]
            )

        n_windows = np.maximum(padded_lengths - self.shingle_words + 1, 0)
        shingles = RaggedArray(
            splitmix64(window_hashes[concat_ranges(offsets[:-1], n_windows)]).view(
                np.int64
            ),
            lengths_to_offsets(n_windows),
        )
        for row in shingles.rows():
            row.sort()
        distinct_mask = run_start_mask(shingles.values)
        distinct_mask[shingles.offsets[:-1][n_windows > 0]] = True
        return RaggedArray(
            shingles.values[distinct_mask],
            lengths_to_offsets(distinct_mask)[shingles.offsets],
        )

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return one signature row per set: its minima under all permutations, then its maxima. Empty sets get zeros."""
        n_permutations = self.n_bands * self.band_size // 2
        nonempty_rows = np.flatnonzero(sets.lengths)
        elements = sets.values.astype(np.uint32)
        starts = sets.offsets[nonempty_rows]
        multipliers, increments = np.random.default_rng(self.seed).integers(
            0, 2**32, (2, n_permutations), np.uint32
        )
        signatures = np.zeros((2 * n_permutations, len(sets.lengths)), np.uint32)
        permuted = np.empty_like(elements)
        for index in range(n_permutations):
            np.add(
                np.multiply(elements, multipliers[index] | 1, out=permuted),
                increments[index],
                out=permuted,
            )
            signatures[index, nonempty_rows] = np.minimum.reduceat(permuted, starts)
            signatures[n_permutations + index, nonempty_rows] = np.maximum.reduceat(
                permuted, starts
            )
        return signatures.T

    def buckets(self, sets: RaggedArray) -> RaggedArray:
        """Return one LSH bucket hash per band for each set.

        No band contains both the minimum and maximum of a permutation, so the values within a band are independent.
        """
        bands = self.signatures(sets).reshape(-1, self.n_bands, self.band_size)
        hashes = splitmix64(np.arange(1, self.n_bands + 1, dtype=np.uint64))
        for index in range(self.band_size):
            hashes = splitmix64(hashes + bands[:, :, index])
        return RaggedArray(
            hashes.ravel().view(np.int64), np.arange(len(bands) + 1) * self.n_bands
        )


def parity_bitmaps(sets: RaggedArray) -> RaggedArray:
    """Build a bitmap of 64-bit words per set, where each element flips one bit (Sandes, Teodoro and Melo, 2020).

    Shared elements flip the same bits, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference. Bitmap width grows with set size to keep the bound tight for long texts. Widths
    are powers of two, so XORing the two halves of a bitmap gives the same set's bitmap at half the width.
    """
    min_widths = np.maximum(sets.lengths * BITS_PER_ELEMENT / 64, PARITY_WORDS)
    widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    row_indices = sets.owners()
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        words,
        offsets[row_indices] + (sets.values >> 6 & widths[row_indices] - 1),
        1 << (sets.values & 63),
    )
    return RaggedArray(words, offsets)


def fold_bitmaps(bitmaps: RaggedArray) -> RaggedArray:
    """XOR-fold the output of `parity_bitmaps` to the minimum width, `PARITY_WORDS`."""
    words = np.bitwise_xor.reduceat(
        bitmaps.values.reshape(-1, PARITY_WORDS), bitmaps.offsets[:-1] // PARITY_WORDS
    )
    return RaggedArray(words.ravel(), np.arange(len(bitmaps.offsets)) * PARITY_WORDS)
