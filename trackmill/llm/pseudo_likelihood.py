"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

Each word is masked in turn, and a `WindowNetwork` predicts it from its left and right context over the full corpus
vocabulary. A document's score is the sum of the log probabilities.

Training is synchronous and data-parallel. Each epoch reads every document once. A hash of the seed, epoch, `doc_id`
and position determines whether a word is masked, and in which step. Within a step, all tasks compute gradients with
the same weights, and the summed gradient is applied. The model is therefore independent of partitioning, up to
floating-point rounding, and adding executors trains the same model faster.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, greatest, lit

from trackmill.llm.arrays import RaggedArray, concat_ranges, splitmix64
from trackmill.llm.corpus import coalesce_to_cores, stage_blocks, select_texts
from trackmill.llm.window_network import PADDING_RANK, Adam, WindowNetwork
from trackmill.llm.word_ranks import (
    Vocabulary,
    count_vocabulary,
    rank_words,
    read_blocks,
)
from trackmill.llm.word_tree import WordTree
from trackmill.operators.skew import shuffle_partitions

# Maximum context windows a scoring task holds in memory at once, regardless of document length.
WINDOWS_PER_BATCH = 1 << 18
# Gradients are aggregated in this many chunks, so no single task receives every task's full gradient.
GRADIENT_CHUNKS = 256
GRADIENT_CHUNK_SCHEMA = "piece BIGINT, slopes BINARY"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `steps` is per epoch, and the learning rate decays linearly over the whole run."""

    epochs: int = 1
    steps: int = 10
    mask_rate: float = 0.15
    learning_rate: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class MaskedModel:
    """A fitted masked language model."""

    network: WindowNetwork
    weights: np.ndarray
    vocabulary: Vocabulary


def fit_masked_model(
    documents: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    training: TrainingConfig = TrainingConfig(),
) -> MaskedModel:
    """Build the vocabulary and train the network on all `documents`. Rows are not deduplicated."""
    vocabulary = count_vocabulary(select_texts(documents))
    return _fit_model(
        rank_words(select_texts(documents), vocabulary), vocabulary, network, training
    )


def score_pseudo_likelihood(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` (in nats) and `perplexity` (lower is more fluent) for each row.

    Null, empty or blank text has no tokens, so its `log_likelihood` is 0 (an empty sum) and its `perplexity` is 1.
    Long texts are not truncated. Duplicate rows are retained and receive the same score.
    """
    return _score_blocks(rank_words(select_texts(documents), model.vocabulary), model)


def score_corpus(
    documents: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Fit a model on `documents` and score them as in `score_pseudo_likelihood`, computing word ranks only once."""
    vocabulary = count_vocabulary(select_texts(documents))
    blocks = rank_words(select_texts(documents), vocabulary)
    return _score_blocks(blocks, _fit_model(blocks, vocabulary, network, training))


class _ContextWindows:
    """Context windows for each word in a batch, padded so that they never cross a document boundary."""

    def __init__(self, ranks: RaggedArray, reach: int):
        self._positions = np.arange(len(ranks.values)) + reach * (ranks.owners() + 1)
        self._padded = np.full(
            len(ranks.values) + reach * len(ranks.offsets), PADDING_RANK
        )
        self._padded[self._positions] = ranks.values
        self._steps = np.r_[0, -reach:0, 1 : reach + 1]

    def __getitem__(self, indexer: np.ndarray | slice) -> np.ndarray:
        return self._padded.take(self._positions[indexer, None] + self._steps)


def _fit_model(
    blocks: DataFrame,
    vocabulary: Vocabulary,
    network: WindowNetwork,
    training: TrainingConfig,
) -> MaskedModel:
    optimiser = Adam(network, vocabulary.tree, training.seed)
    for epoch in range(training.epochs):
        mask_fn = partial(
            _masked_windows,
            network.reach,
            _rank_dtype(vocabulary.tree),
            training,
            epoch,
        )
        windows = blocks.coalesce(shuffle_partitions(blocks)).mapInArrow(
            mask_fn, "windows BINARY, step BIGINT"
        )
        windows = stage_blocks(windows, "masked-windows", partition_by=["step"])
        for step in range(training.steps):
            gradient = _compute_gradient(
                windows.filter(col("step") == step),
                network,
                vocabulary.tree,
                optimiser.weights,
            )
            optimiser.step(
                gradient,
                training.learning_rate
                * (1 - (epoch + step / training.steps) / training.epochs),
            )
    return MaskedModel(network, optimiser.weights, vocabulary)


def _masked_windows(
    reach: int,
    rank_type: np.dtype,
    training: TrainingConfig,
    epoch: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    epoch_seed = np.random.SeedSequence([training.seed, epoch]).generate_state(
        1, np.uint64
    )
    for doc_ids, ranks in read_blocks(batches):
        doc_seeds = splitmix64(doc_ids.view(np.uint64) ^ epoch_seed).view(np.int64)
        draws = (
            splitmix64(concat_ranges(doc_seeds, ranks.lengths).view(np.uint64))
            / 2.0**64
        )
        masked = np.flatnonzero(draws < training.mask_rate)
        steps = (draws[masked] / training.mask_rate * training.steps).astype(int)
        windows = _ContextWindows(ranks, reach)
        for step in np.unique(steps).tolist():
            step_windows = windows[masked[steps == step]].astype(rank_type)
            yield pa.record_batch({"windows": [step_windows.tobytes()], "step": [step]})


def _compute_gradient(
    windows: DataFrame, network: WindowNetwork, tree: WordTree, weights: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood gradient, summed over all `windows`."""
    model_broadcast = windows.sparkSession.sparkContext.broadcast((weights, tree))
    rank_type = _rank_dtype(tree)
    n_weights = len(weights)

    def compute_partition_gradient(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gradient = np.zeros(n_weights)
        for batch in batches:
            rows = RaggedArray.from_binary(batch["windows"], rank_type).values.reshape(
                -1, 2 * network.reach + 1
            )
            network.add_gradient(*model_broadcast.value, rows, gradient)
        if gradient.any():
            yield _gradient_chunks_to_batch(
                dict(enumerate(np.array_split(gradient, GRADIENT_CHUNKS)))
            )

    chunks = (
        coalesce_to_cores(windows)
        .mapInArrow(compute_partition_gradient, GRADIENT_CHUNK_SCHEMA)
        .repartition("piece")
    )
    chunks = (
        coalesce_to_cores(chunks)
        .mapInArrow(_sum_gradient_chunks, GRADIENT_CHUNK_SCHEMA)
        .toArrow()
    )
    model_broadcast.destroy()
    if chunks.num_rows == 0:
        return np.zeros(n_weights)
    return RaggedArray.from_binary(
        chunks.sort_by("piece")["slopes"].combine_chunks(), "<f4"
    ).values


def _sum_gradient_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(np.float64)
    for batch in batches:
        for chunk_id, chunk in zip(
            batch["piece"].to_pylist(),
            RaggedArray.from_binary(batch["slopes"], "<f4").rows(),
        ):
            sums[chunk_id] += chunk
    if sums:
        yield _gradient_chunks_to_batch(sums)


def _gradient_chunks_to_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    rows = RaggedArray.from_rows([chunk.astype("<f4") for chunk in chunks.values()])
    return pa.record_batch({"piece": list(chunks), "slopes": rows.as_binary()})


def _score_blocks(blocks: DataFrame, model: MaskedModel) -> DataFrame:
    predict = partial(
        model.network.log_probabilities, model.weights, model.vocabulary.tree
    )
    reach = model.network.reach

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ranks in read_blocks(batches):
            windows = _ContextWindows(ranks, reach)
            log_probs = np.empty(len(ranks.values))
            for start in range(0, len(log_probs), WINDOWS_PER_BATCH):
                batch_slice = slice(start, start + WINDOWS_PER_BATCH)
                log_probs[batch_slice] = predict(windows[batch_slice])
            log_likelihoods = RaggedArray(log_probs, ranks.offsets).sums()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": ranks.lengths,
                    "log_likelihood": log_likelihoods,
                }
            )

    scored = blocks.mapInArrow(
        score_partition, "doc_id BIGINT, n_tokens BIGINT, log_likelihood DOUBLE"
    )
    return scored.withColumn(
        "perplexity", exp(-col("log_likelihood") / greatest("n_tokens", lit(1)))
    )


def _rank_dtype(tree: WordTree) -> np.dtype:
    return np.min_scalar_type(tree.unseen_rank)
