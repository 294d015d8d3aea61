"""A hierarchical softmax tree (Morin and Bengio, 2005) for a vocabulary of any size.

Words are ranked from 1 by descending count. The root selects a word's octave, `floor(log2(rank))`, and a chain of
binary nodes selects the bits of the rank after the leading one. Frequent words therefore get short paths, and a path
depends only on the rank. The token count under each node is derived from a histogram of word counts.
The histogram is small: counts that sum to n have fewer than sqrt(2n) distinct values.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from trackmill.llm.arrays import run_start_mask

# Pseudocount for the last rank, which all out-of-vocabulary words share.
UNSEEN_COUNT = 0.5


class Level(NamedTuple):
    """One tree level on the paths of sorted ranks. `first` indexes the first rank whose path includes this level.

    The other fields have one entry per branch taken: the number of ranks that take it (`takers`), its parent node
    (`nodes`), 1 for right or -1 for left (`signs`), and the count-based odds against it (`odds`).
    """

    first: int
    takers: np.ndarray
    nodes: np.ndarray
    signs: np.ndarray
    odds: np.ndarray


class WordTree(NamedTuple):
    """An implicit tree, stored as the ranks where the word count changes and the cumulative token count before each."""

    steps: np.ndarray
    tokens_before: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, n_words: np.ndarray) -> Self:
        """Build the tree from a histogram of descending `counts`, where `n_words[i]` words occur `counts[i]` times."""
        counts = np.append(counts, UNSEEN_COUNT)
        n_words = np.append(n_words, 1)
        return cls(np.cumsum([1.0, *n_words]), np.cumsum([0.0, *(counts * n_words)]))

    @property
    def unseen_rank(self) -> int:
        """The out-of-vocabulary rank, one past that of the rarest word."""
        return int(self.steps[-1]) - 1

    def octave_counts(self) -> np.ndarray:
        """Return the token count of each octave."""
        start_ranks = 1 << np.arange(self.unseen_rank.bit_length())
        return self._tokens(start_ranks, 2 * start_ranks)

    def levels(self, ranks: np.ndarray) -> Iterator[Level]:
        """Yield the binary levels on the paths to ascending `ranks`, bottom-up. Frequent words' nodes have low ids."""
        height = 0
        while (first_index := int(ranks.searchsorted(2 << height))) < len(ranks):
            branches = ranks[first_index:] >> height
            run_starts = np.flatnonzero(run_start_mask(branches))
            run_lengths, branches = (
                np.diff(run_starts, append=len(branches)),
                branches[run_starts],
            )
            counts, sibling_counts = (
                self._tokens(branch << height, branch + 1 << height)
                for branch in (branches, branches ^ 1)
            )
            nodes = (1 << floor_log2(branches) + height) + (branches >> 1)
            yield Level(
                first_index,
                run_lengths,
                nodes,
                (2 * (branches & 1) - 1).astype(np.int8),
                sibling_counts / counts,
            )
            height += 1

    def _tokens(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return np.interp(end, self.steps, self.tokens_before) - np.interp(
            start, self.steps, self.tokens_before
        )


def floor_log2(ranks: np.ndarray) -> np.ndarray:
    """Return `floor(log2(rank))` for each rank."""
    return np.frexp(ranks)[1].astype(np.int64) - 1
