"""Tests for the fixed quality thresholds and for the accuracy and monotonicity of the boosted trees."""

import numpy as np
import pytest

from tests.llm.corpora import (
    run_corpus_sql,
    documents,
    junk,
    labelled_corpus,
    edge_case_rows,
    prose,
    read_sample_rows,
    normalise_null_rows,
)
from tests.support import assert_same_table, sorted_rows
from trackmill.llm import jobs
from trackmill.llm.boosted_rules import fit_quality_trees, classify_documents
from trackmill.llm.boosting import BoostingConfig, fit_forest, sigmoid


@pytest.fixture(scope="module")
def trees(spark):
    return fit_quality_trees(*labelled_corpus(spark))


def make_non_monotonic_sample(n_samples, seed):
    """Generate data whose labels trend up with the first feature and down with the second, but not monotonically."""
    rng = np.random.default_rng(seed)
    features = rng.random((n_samples, 3))
    oscillations = np.sin(15 * features)
    margins = 4 * (features[:, 0] - features[:, 1]) + 2 * oscillations.sum(axis=1)
    return features, (rng.random(n_samples) < sigmoid(margins)).astype(float)


def probability_deltas(forest, feature_index):
    """Return the changes in predicted probability as one feature increases, from many random starting points."""
    points = np.repeat(np.random.default_rng(1).random((50, 1, 3)), 100, axis=1)
    points[:, :, feature_index] = np.linspace(-0.1, 1.1, 100)
    return np.diff(forest.probabilities(points.reshape(-1, 3)).reshape(50, 100))


def test_monotonic_constraints_are_enforced_only_on_selected_features():
    unconstrained, constrained = (
        fit_forest(*make_non_monotonic_sample(4000, 0), constraints)
        for constraints in (None, [1, -1, 0])
    )
    assert probability_deltas(unconstrained, 0).min() < -0.01
    assert (
        probability_deltas(constrained, 0).min() >= -1e-12
        and probability_deltas(constrained, 0).max() > 0.01
    )
    assert (
        probability_deltas(constrained, 1).max() <= 1e-12
        and probability_deltas(constrained, 1).min() < -0.01
    )
    assert (
        probability_deltas(constrained, 2).min() < -0.01
        and probability_deltas(constrained, 2).max() > 0.01
    )


def test_vectorized_scoring_matches_recursive_tree_traversal():
    forest = fit_forest(
        *make_non_monotonic_sample(1000, 0), settings=BoostingConfig(n_trees=10)
    )

    def traverse(node, row):
        left, right = forest.children[node]
        next_node = (
            right if row[forest.feature[node]] > forest.threshold[node] else left
        )
        return forest.value[node] if next_node == node else traverse(next_node, row)

    features, _ = make_non_monotonic_sample(100, 1)
    margins = [
        forest.bias + sum(traverse(root, row) for root in forest.roots)
        for row in features
    ]
    assert forest.probabilities(features) == pytest.approx(sigmoid(np.array(margins)))


def test_classifies_unseen_documents_by_quality(spark, trees):
    rows = [
        (seed, (prose if seed < 1040 else junk)(seed, 150))
        for seed in range(1000, 1060)
    ]
    predictions = sorted_rows(
        classify_documents(documents(spark, rows), trees), "doc_id", "kept"
    )
    assert predictions == [(seed, seed < 1040) for seed, _ in rows]


def test_base_rule_thresholds_are_inclusive(spark, trees):
    def make_text(n_unique, n_repeated):
        return " ".join(
            [f"w{number}" for number in range(n_unique)] + ["again"] * n_repeated
        )

    classified_df = classify_documents(
        documents(
            spark,
            enumerate(
                [
                    make_text(49, 0),
                    make_text(50, 0),
                    make_text(30, 30),
                    make_text(30, 31),
                ]
            ),
        ),
        trees,
    )
    assert sorted_rows(classified_df, "doc_id", "base_failed") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]
    assert classified_df.filter("base_failed AND kept").isEmpty()


def test_edge_case_rows(spark, trees):
    classified_df = classify_documents(
        documents(spark, edge_case_rows(), clashing=True), trees
    )
    word_counts = sorted(
        (doc_id, len(text.encode().split()))
        for doc_id, text in normalise_null_rows(edge_case_rows())
    )
    assert sorted_rows(classified_df, "doc_id", "n_words", "kept") == [
        (doc_id, n_words, n_words >= 50) for doc_id, n_words in word_counts
    ]


def test_empty_input(spark):
    untrained_model = fit_quality_trees(*labelled_corpus(spark, 0))
    assert classify_documents(documents(spark, []), untrained_model).collect() == []
    assert (
        classify_documents(documents(spark, [(1, prose(1, 60))]), untrained_model)
        .first()
        .kept
    )


def test_job_on_sample_data(spark, sample_dir):
    classified_df = jobs.quality_verdicts(spark, sample_dir)
    assert_same_table(
        classified_df.drop("kept", "score"),
        run_corpus_sql(sample_dir, jobs, "base_statistics"),
    )
    labels = dict(read_sample_rows(sample_dir, "labels", "quality"))
    held_out = sorted_rows(
        classified_df.filter(jobs._is_held_out() & ~classified_df.base_failed),
        "doc_id",
        "kept",
    )
    assert (
        np.mean(
            [
                is_kept == labels[doc_id]
                for doc_id, is_kept in held_out
                if doc_id in labels
            ]
        )
        > 0.97
    )
