"""Tests that the masked model is normalised, learns from context, and matches a reference under any partitioning."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import rand

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    prose,
    read_sample_rows,
    normalise_null_rows,
)
from tests.support import sorted_rows
from trackmill.llm import corpus
from trackmill.llm.corpus import select_texts
from trackmill.llm.jobs import pseudo_likelihood_scores
from trackmill.llm.pseudo_likelihood import (
    TrainingConfig,
    fit_masked_model,
    score_corpus,
    score_pseudo_likelihood,
)
from trackmill.llm.window_network import WindowNetwork, _slots
from trackmill.llm.word_ranks import count_vocabulary, rank_words, read_blocks
from trackmill.llm.word_tree import UNSEEN_COUNT, WordTree

SMALL_NETWORK = WindowNetwork(reach=2, n_inputs=128, n_nodes=256)
SHORT_TRAINING = TrainingConfig(steps=3, mask_rate=0.5)
TREE = WordTree.of(np.array([90, 20, 3, 1]), np.array([1, 4, 30, 300]))


def reference_word_ranks(rows):
    """Return each word's frequency rank and the counts indexed by rank, with the out-of-vocabulary count last."""
    counts = Counter(word for _, text in rows for word in text.encode().lower().split())
    hashes = {
        word: np.uint64(xxhash.xxh3_64_intdigest(word)).view(np.int64)
        for word in counts
    }
    words = sorted(counts, key=lambda word: (-counts[word], hashes[word]))
    return {word: rank for rank, word in enumerate(words, 1)}, [
        0,
        *map(counts.get, words),
        UNSEEN_COUNT,
    ]


def reference_log_likelihood(model, ranks, counts, text):
    layers = model.network.layers(model.weights, model.vocabulary.tree)
    total = 0.0
    padded = [
        0,
        0,
        *(ranks.get(word, len(ranks) + 1) for word in text.encode().lower().split()),
        0,
        0,
    ]
    for position, rank in enumerate(padded[2:-2]):
        context = np.array(
            padded[position : position + 2] + padded[position + 3 : position + 5]
        )
        hidden = np.tanh(
            layers.embeddings[_slots(context, SMALL_NETWORK.n_inputs)].ravel()
            @ layers.hidden
        )
        unnormalised = [
            sum(counts[2**n : 2 ** (n + 1)]) * math.exp(row @ hidden)
            for n, row in enumerate(layers.octaves)
        ]
        log2_bucket = rank.bit_length() - 1
        total += math.log(unnormalised[log2_bucket] / sum(unnormalised))
        for height in range(log2_bucket):
            parent = rank >> height + 1
            left, right = (
                sum(counts[child << height : child + 1 << height])
                for child in (2 * parent, 2 * parent + 1)
            )
            right *= math.exp(
                layers.nodes[
                    _slots(
                        np.array([2**log2_bucket + parent]), SMALL_NETWORK.n_nodes
                    )[0]
                ]
                @ hidden
            )
            total += math.log((right if rank >> height & 1 else left) / (left + right))
    return total


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork(1, 6, 2, 3, 16)
    weights = rng.normal(0, 0.7, len(network.initial_weights(TREE, 0)))
    windows = rng.integers(1, TREE.unseen_rank + 1, (40, 3)) >> rng.integers(0, 5)
    gradient = 0 * weights
    windows[:, 0] |= 1

    def log_likelihood(perturbed_weights):
        return network.log_probabilities(perturbed_weights, TREE, windows).sum()

    network.add_gradient(weights, TREE, windows, gradient)
    numerical_gradient = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_probabilities_sum_to_one_and_vary_by_word_and_context():
    initial_weights = SMALL_NETWORK.initial_weights(TREE, 0)
    random_weights = np.random.default_rng(0).normal(0, 0.5, len(initial_weights))

    def predict_probs(weights, *context):
        windows = np.array(
            [(rank, *context) for rank in range(1, TREE.unseen_rank + 1)]
        )
        return np.exp(SMALL_NETWORK.log_probabilities(weights, TREE, windows))

    counts = np.repeat([90, 20, 3, 1, UNSEEN_COUNT], [1, 4, 30, 300, 1])
    assert predict_probs(initial_weights, 1, 2, 3, 4) == pytest.approx(
        counts / counts.sum(), rel=1e-5
    )
    probs_a = predict_probs(random_weights, 1, 2, 3, 4)
    probs_b = predict_probs(random_weights, 0, 300, 7, 7)
    assert (probs_a.sum(), probs_b.sum()) == pytest.approx((1, 1))
    assert len(np.unique(np.log(probs_a / probs_b).round(9))) == len(counts)


def test_rare_word_ranks_are_resolved_by_join(spark, at_scale):
    rows = [(seed, prose(seed, 5 * seed)) for seed in range(30)]
    ranks, _ = reference_word_ranks(rows)
    vocabulary = count_vocabulary(select_texts(documents(spark, rows)))
    rows.append((99, "THE unseen"))
    blocks = read_blocks(
        rank_words(select_texts(documents(spark, rows)), vocabulary, known_ranks=5)
        .toArrow()
        .to_batches()
    )
    actual = {
        doc_id: row.tolist()
        for block in blocks
        for doc_id, row in zip(block.doc_ids, block.ranks.rows())
    }
    assert actual == {
        doc_id: [ranks.get(w, len(ranks) + 1) for w in text.encode().lower().split()]
        for doc_id, text in rows
    }


def test_scores_match_reference_implementation(spark, either_plan):
    rows = [(seed, prose(seed, 5 * seed)) for seed in range(20)]
    model = fit_masked_model(documents(spark, rows), SMALL_NETWORK, SHORT_TRAINING)
    vocabulary = reference_word_ranks(rows)
    rows.append((99, "THE unseen of words"))
    scores = [
        score[2]
        for score in sorted_rows(score_pseudo_likelihood(documents(spark, rows), model))
    ]
    assert scores == pytest.approx(
        [reference_log_likelihood(model, *vocabulary, text) for _, text in rows],
        rel=1e-5,
    )


def test_scores_are_independent_of_partitioning_and_unused_columns(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BYTES_PER_CORE", 0)
    source_df = documents(spark, [(seed, prose(seed, 100)) for seed in range(200)])
    repartitioned_dfs = (
        source_df.repartition(1),
        source_df.repartition(4).withColumn("unused", rand()),
        source_df.repartition(64),
    )
    baseline, *others = (
        np.array(sorted_rows(score_corpus(df, SMALL_NETWORK, SHORT_TRAINING)))
        for df in repartitioned_dfs
    )
    for scores in others:
        assert scores == pytest.approx(baseline, rel=1e-5)


def test_bidirectional_context_distinguishes_equally_frequent_words(spark):
    def make_word_pairs(seed):
        """Generate pairs like "a3 b3", where only right context predicts "a" words and only left context "b" words."""
        return [
            f"{prefix}{number % 10}"
            for number in random.Random(seed).sample(range(150), 150)
            for prefix in "ab"
        ]

    network = WindowNetwork(1, 64, 32, 32, 64)
    training = TrainingConfig(epochs=2, steps=8, mask_rate=0.5)
    source_df = documents(
        spark, [(seed, " ".join(make_word_pairs(seed))) for seed in range(200)]
    )
    model = fit_masked_model(source_df, network, training)
    held_out = [
        (0, " ".join(make_word_pairs(1000))),
        (1, " ".join(random.Random(0).sample(make_word_pairs(1000), 300))),
    ]
    (*_, ordered_perplexity), (*_, shuffled_perplexity) = sorted_rows(
        score_pseudo_likelihood(documents(spark, held_out), model)
    )
    best_unidirectional_perplexity = math.sqrt(10)
    assert (
        ordered_perplexity < 0.5 * best_unidirectional_perplexity
        and shuffled_perplexity > 20
    )


def test_edge_case_rows(spark):
    scores = sorted_rows(
        score_corpus(
            documents(spark, edge_case_rows(), clashing=True),
            SMALL_NETWORK,
            SHORT_TRAINING,
        )
    )
    token_counts = sorted(
        (doc_id, len(text.encode().split()))
        for doc_id, text in normalise_null_rows(edge_case_rows())
    )
    assert [score[:2] for score in scores] == token_counts
    for _, n_tokens, log_likelihood, perplexity in scores:
        assert (
            -math.inf < log_likelihood < 0
            if n_tokens
            else (log_likelihood, perplexity) == (0, 1)
        )
    first_score, duplicate_score = (score[2] for score in scores if score[0] == 50)
    assert first_score == pytest.approx(duplicate_score)


def test_empty_table_and_null_text(spark):
    model = fit_masked_model(documents(spark, []), training=SHORT_TRAINING)
    assert score_pseudo_likelihood(documents(spark, []), model).collect() == []
    assert sorted_rows(
        score_pseudo_likelihood(documents(spark, [(1, None)]), model)
    ) == [(1, 0, 0.0, 1.0)]


def test_job_outperforms_unigram_baseline_on_sample_documents(spark, sample_dir):
    counts = Counter(
        word
        for _, text in read_sample_rows(sample_dir)
        for word in text.encode().lower().split()
    )
    n_tokens = counts.total()
    scores = pseudo_likelihood_scores(spark, sample_dir).collect()
    assert sum(score.n_tokens for score in scores) == n_tokens
    unigram_log_likelihood = sum(n * math.log(n / n_tokens) for n in counts.values())
    assert (
        sum(score.log_likelihood for score in scores)
        > unigram_log_likelihood + n_tokens / 3
    )
