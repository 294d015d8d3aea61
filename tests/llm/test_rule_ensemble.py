"""Tests for lasso convergence, rule sparsity and accuracy, and parity between Spark and NumPy scoring."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    junk,
    labelled_corpus,
    edge_case_rows,
    prose,
    read_sample_rows,
    normalise_null_rows,
)
from tests.support import get_executed_plan, sorted_rows
from trackmill.llm.boosting import sigmoid
from trackmill.llm.jobs import quality_scores
from trackmill.llm.rule_ensemble import (
    Condition,
    Rule,
    RuleEnsemble,
    fit_rule_ensemble,
    filter_by_quality,
    lasso_logistic,
    score_documents,
)
from trackmill.llm.text_statistics import FEATURES, compute_text_counts, feature_matrix


@pytest.fixture(scope="module")
def model(spark):
    return fit_rule_ensemble(*labelled_corpus(spark))


def reference_score(model, text):
    features = dict(
        zip(FEATURES, feature_matrix(compute_text_counts(pa.array([text])))[0])
    )
    matched_rules = [
        rule
        for rule in model.rules
        if all(
            condition.holds(features[condition.feature]) for condition in rule.limits
        )
    ]
    return sigmoid(model.intercept + sum(rule.weight for rule in matched_rules))


def test_lasso_converges_and_drops_uninformative_rules():
    rng, penalty = np.random.default_rng(0), 0.01
    rule_matrix = rng.random((5000, 20)) < 0.4
    labels = (
        rng.random(5000) < sigmoid(0.5 + 2 * rule_matrix[:, 0] - 3 * rule_matrix[:, 1])
    ).astype(float)
    weights = lasso_logistic(rule_matrix, labels, penalty)
    residuals = sigmoid(weights[0] + rule_matrix @ weights[1:]) - labels
    gradient = residuals @ rule_matrix / len(labels)
    assert np.sign(weights[1:]).tolist() == [1, -1] + [0] * 18
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, -penalty, penalty], abs=1e-5
    )
    assert np.abs(gradient[2:]).max() <= penalty


def test_sparse_model_filters_out_unseen_low_quality_documents(spark, model):
    assert 0 < len(model.rules) <= 12
    rows = [
        (seed, (prose if seed < 1040 else junk)(seed, 150))
        for seed in range(1000, 1060)
    ]
    filtered_df = filter_by_quality(documents(spark, rows), model)
    assert sorted_rows(filtered_df, "doc_id") == [(seed,) for seed in range(1000, 1040)]


def test_model_json_round_trip_and_string_format(model):
    assert RuleEnsemble.from_json(model.to_json()) == model
    conditions = (Condition("length", False, 20), Condition("digit_share", True, 0.25))
    assert (
        str(RuleEnsemble(2, (Rule(-3.5, conditions),)))
        == "+2.00 always\n-3.50 if length <= 20 and digit_share > 0.25"
    )


def test_threshold_is_inclusive_and_counts_udf_runs_once(spark):
    model = RuleEnsemble(0.0, (Rule(-1.0, (Condition("length", True, 2),)),))
    filtered_df = filter_by_quality(
        documents(spark, [(1, "a b"), (2, "a b c")]), model, threshold=0.5
    )
    assert sorted_rows(filtered_df, "doc_id") == [(1,)]
    plan = get_executed_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "CASE WHEN" in plan


def test_edge_case_rows(spark, model):
    source_df = documents(spark, edge_case_rows(), clashing=True)
    expected = sorted(
        (doc_id, reference_score(model, text))
        for doc_id, text in normalise_null_rows(edge_case_rows())
    )
    assert sorted_rows(score_documents(source_df, model), "doc_id", "score") == [
        pytest.approx(row) for row in expected
    ]
    filtered_df = filter_by_quality(source_df, model)
    assert filtered_df.dtypes == source_df.dtypes
    assert sorted_rows(filtered_df, "doc_id", "score") == [
        (doc_id, "score") for doc_id, score in expected if score >= 0.7
    ]


def test_empty_tables_and_single_class_labels(spark):
    untrained = fit_rule_ensemble(*labelled_corpus(spark, 0))
    assert score_documents(documents(spark, []), untrained).collect() == []
    assert reference_score(untrained, "") == pytest.approx(0.9)
    source_df, labels_df = labelled_corpus(spark, 50)
    assert (
        reference_score(
            fit_rule_ensemble(source_df, labels_df.filter("label = 0")), prose(1, 60)
        )
        < 0.1
    )


def test_job_is_accurate_on_held_out_sample_documents(spark, sample_dir):
    scores = quality_scores(spark, sample_dir).collect()
    labels = dict(read_sample_rows(sample_dir, "labels", "quality"))
    assert sorted(row.doc_id for row in scores) == sorted(
        doc_id for doc_id, _ in read_sample_rows(sample_dir)
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores)
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    source_df, labels_df = labelled_corpus(spark, 80)
    results = []
    for name, held_out_label in [("true", "label"), ("flipped", "1 - label")]:
        quality_expr = f"IF(crc32(CAST(doc_id AS STRING)) % 4 = 2, {held_out_label}, label) AS quality"
        source_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels_df.selectExpr("doc_id", quality_expr).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        results.append(sorted_rows(quality_scores(spark, f"{tmp_path}/{name}")))
    assert results[0] == results[1]
