"""A small neural network that predicts a masked word from its left and right context.

The concatenated context embeddings pass through one hidden layer. Its output adjusts the count-based prior of every
branch on the word's path through a `WordTree`, down to the leaves. Words are identified by frequency rank. Frequent
words and their nodes have dedicated vectors, while all others share hash buckets.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import prod
from typing import NamedTuple

import numpy as np

from trackmill.llm.arrays import lengths_to_offsets, splitmix64
from trackmill.llm.word_tree import Level, WordTree, floor_log2

# Rank used to pad positions before the start and after the end of a text.
PADDING_RANK = 0
# Windows per batch, sized to keep all layers in the CPU cache.
BATCH_SIZE = 1 << 14
# Training takes a few large steps, so Adam's moment estimates decay quickly.
ADAM_BETAS = (0.5, 0.9)
# Adam's epsilon. Gradients are summed over windows, so one far below this has little evidence and gets a smaller update.
DAMPING = 1.0
# Learning rate multiplier for the dense layers, reduced because every window updates them.
DENSE_LEARNING_RATE = 0.1


class Layers(NamedTuple):
    """Per-layer views into the flat vector used to transfer weights and gradients."""

    embeddings: np.ndarray
    hidden: np.ndarray
    octaves: np.ndarray
    nodes: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. A window is a row of ranks: the masked word, then `reach` context words per side."""

    reach: int = 3
    n_inputs: int = 1 << 13
    embedding_size: int = 8
    hidden_size: int = 8
    n_nodes: int = 1 << 16

    def initial_weights(self, tree: WordTree, seed: int) -> np.ndarray:
        """Return weights that predict the unigram distribution, with all context positions weighted alike."""
        weights = np.zeros(sum(map(prod, self._shapes(tree))), np.float32)
        layers = self.layers(weights, tree)
        rng = np.random.default_rng(seed)
        # Rare words get few updates, so initialise them with less noise.
        stddevs = 3 / np.sqrt(100 + np.arange(self.n_inputs // 2))[:, None]
        layers.embeddings[: len(stddevs)] = rng.normal(
            0, stddevs, (len(stddevs), self.embedding_size)
        )
        tiled_identity = np.tile(
            np.eye(self.embedding_size, self.hidden_size), (2 * self.reach, 1)
        )
        layers.hidden[:] = rng.normal(tiled_identity, 0.1)
        return weights

    def layers(self, weights: np.ndarray, tree: WordTree) -> Layers:
        """Split the flat `weights` into per-layer views."""
        shapes = self._shapes(tree)
        parts = np.split(weights, list(accumulate(map(prod, shapes[:-1]))))
        return Layers(
            *(part.reshape(shape) for part, shape in zip(parts, shapes, strict=True))
        )

    def log_probabilities(
        self, weights: np.ndarray, tree: WordTree, windows: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each window's masked word."""
        return self._evaluate(self.layers(weights, tree), tree, windows, None)

    def add_gradient(
        self,
        weights: np.ndarray,
        tree: WordTree,
        windows: np.ndarray,
        gradient: np.ndarray,
    ) -> None:
        """Accumulate the gradient of the summed `log_probabilities` into `gradient`."""
        self._evaluate(
            self.layers(weights, tree), tree, windows, self.layers(gradient, tree)
        )

    def _evaluate(
        self,
        layers: Layers,
        tree: WordTree,
        windows: np.ndarray,
        gradient: Layers | None,
    ) -> np.ndarray:
        # Sort by masked word so that the windows in a batch share most of their tree nodes.
        order = np.argsort(windows[:, 0])
        log_probs = np.empty(len(windows), layers.hidden.dtype)
        for start in range(0, len(order), BATCH_SIZE):
            indices = order[start : start + BATCH_SIZE]
            log_probs[indices] = _evaluate_sorted(
                layers, tree, windows.take(indices, axis=0).astype(np.int64), gradient
            )
        return log_probs

    def _shapes(self, tree: WordTree) -> list[tuple[int, int]]:
        return [
            (self.n_inputs, self.embedding_size),
            (2 * self.reach * self.embedding_size, self.hidden_size),
            (tree.unseen_rank.bit_length(), self.hidden_size),
            (self.n_nodes, self.hidden_size),
        ]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), starting from the network's initial `weights`."""

    def __init__(self, network: WindowNetwork, tree: WordTree, seed: int):
        self.weights = network.initial_weights(tree, seed)
        self._mean, self._square = np.zeros((2, len(self.weights)))
        self._steps = 0
        self._rates = np.ones(len(self.weights))
        layer_rates = network.layers(self._rates, tree)
        layer_rates.hidden[:] = layer_rates.octaves[:] = DENSE_LEARNING_RATE

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Update the weights with one gradient ascent step."""
        beta1, beta2 = ADAM_BETAS
        self._steps += 1
        self._mean += (1 - beta1) * (gradient - self._mean)
        self._square += (1 - beta2) * (gradient * gradient - self._square)
        m_hat = self._mean / (1 - beta1**self._steps)
        v_hat = self._square / (1 - beta2**self._steps)
        self.weights += learning_rate * self._rates * m_hat / (np.sqrt(v_hat) + DAMPING)


def _evaluate_sorted(
    layers: Layers, tree: WordTree, windows: np.ndarray, gradient: Layers | None
) -> np.ndarray:
    ranks = windows[:, 0].copy()
    context_slots = _slots(windows[:, 1:].ravel(), len(layers.embeddings))
    inputs = layers.embeddings.take(context_slots, axis=0).reshape(len(windows), -1)
    hidden = np.tanh(inputs @ layers.hidden)

    target_indices = floor_log2(ranks), np.arange(len(ranks))
    octave_scores = np.exp(layers.octaves @ hidden.T)
    octave_scores *= (tree.octave_counts() / tree.tokens_before[-1]).astype(
        hidden.dtype
    )[:, None]
    totals = octave_scores.sum(axis=0)
    octave_log_probs = np.log(octave_scores[target_indices] / totals)
    if gradient:
        octave_scores /= -totals
        octave_scores[target_indices] += 1
        gradient.octaves[:] += octave_scores @ hidden
        hidden_grad = octave_scores.T @ layers.octaves

    # A path's inverse probability is the product of (1 + odds against the branch) over its branches.
    inverse_path_probs = np.ones(len(ranks))
    for level in tree.levels(ranks):
        slots = _slots(level.nodes, len(layers.nodes))
        states = hidden[level.first :]
        vectors = np.repeat(
            layers.nodes.take(slots, axis=0) * level.signs[:, None],
            level.takers,
            axis=0,
        )
        odds = np.repeat(level.odds.astype(hidden.dtype), level.takers) / np.exp(
            np.einsum("ij,ij->i", vectors, states)
        )
        inverse_path_probs[level.first :] *= 1 + odds
        if gradient:
            errors = (odds / (1 + odds))[:, None]
            hidden_grad[level.first :] += errors * vectors
            _scatter_add_rows(
                gradient.nodes, slots, _branch_sums(errors * states, level)
            )

    if gradient:
        hidden_grad *= 1 - hidden * hidden
        gradient.hidden[:] += inputs.T @ hidden_grad
        _scatter_add_rows(
            gradient.embeddings, context_slots, hidden_grad @ layers.hidden.T
        )
    return octave_log_probs - np.log(inverse_path_probs)


def _slots(ids: np.ndarray, n_slots: int) -> np.ndarray:
    """Map ids to slots. Ids below `n_slots // 2` map to themselves, and the rest are hashed into the upper half."""
    half, slots = n_slots // 2, ids.copy()
    hashed_indices = np.flatnonzero(ids >= half)
    slots[hashed_indices] = half + (
        splitmix64(ids[hashed_indices].view(np.uint64)) % half
    ).view(np.int64)
    return slots


def _branch_sums(rows: np.ndarray, level: Level) -> np.ndarray:
    return (
        np.add.reduceat(rows, lengths_to_offsets(level.takers)[:-1])
        * level.signs[:, None]
    )


def _scatter_add_rows(table: np.ndarray, slots: np.ndarray, rows: np.ndarray) -> None:
    flat_indices = slots[:, None] * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.ravel(), flat_indices.ravel(), rows.ravel().astype(table.dtype))
