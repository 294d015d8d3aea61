"""RuleFit text quality classifier (Friedman and Popescu, "Predictive Learning via Rule Ensembles").

Boosted trees are used only to generate candidate rules: the path to each node is a conjunction of threshold
conditions on text statistics. L1-regularised (lasso) logistic regression then selects a sparse subset. The resulting
rules are human-readable, and Spark evaluates them natively as a single column expression.
"""

import json
import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from trackmill.llm.boosting import (
    BoostingConfig,
    Split,
    fit_forest,
    prior_log_odds,
    sigmoid,
)
from trackmill.llm.corpus import repartition_if_small, select_texts, document_struct
from trackmill.llm.text_statistics import (
    FEATURES,
    TRAINING_ROWS,
    counts_column,
    feature_column,
    sample_labelled_documents,
)

SCORE_THRESHOLD = 0.7
# L1 regularisation strength, relative to the mean loss per row.
L1_PENALTY = 0.001
RULE_GENERATION_CONFIG = BoostingConfig(
    n_trees=40, depth=3, learning_rate=0.1, feature_share=0.5
)

NEWTON_STEPS = 30
SWEEPS_PER_STEP = 50
TOLERANCE = 1e-4


class Condition(NamedTuple):
    """The predicate `feature > threshold` if `above` is true, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value):
        """Evaluate the condition on feature values, given as a NumPy array or a Spark column."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    """Adds `weight` to the log odds of a text that satisfies every condition in `limits`."""

    weight: float
    limits: tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds that a text is high quality as `intercept` plus the weights of all matching rules."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self, counts: Column) -> Column:
        """Return the probability that a text is high quality, given its `text_statistics.COUNTS` struct."""

        def build_rule_term(rule: Rule) -> Column:
            predicates = (
                condition.holds(feature_column(counts, condition.feature))
                for condition in rule.limits
            )
            return when(reduce(operator.and_, predicates), rule.weight).otherwise(0.0)

        return 1 / (
            1
            + exp(
                -reduce(
                    operator.add, map(build_rule_term, self.rules), lit(self.intercept)
                )
            )
        )

    def to_json(self) -> str:
        """Serialise the model to a JSON string that `from_json` can load."""
        return json.dumps({"intercept": self.intercept, "rules": self.rules})

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialise a model written by `to_json`."""
        payload = json.loads(text)
        rules = (
            Rule(weight, tuple(Condition(*c) for c in conditions))
            for weight, conditions in payload["rules"]
        )
        return cls(payload["intercept"], tuple(rules))

    def __str__(self) -> str:
        lines = (
            f"{rule.weight:+.2f} if {' and '.join(map(str, rule.limits))}"
            for rule in self.rules
        )
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = TRAINING_ROWS,
    penalty: float = L1_PENALTY,
) -> RuleEnsemble:
    """Fit an ensemble on at most `max_rows` of `labels(doc_id, label)`. With no labels, every text scores 0.9."""
    return fit_rules(*sample_labelled_documents(documents, labels, max_rows), penalty)


def fit_rules(
    features: np.ndarray, labels: np.ndarray, penalty: float = L1_PENALTY
) -> RuleEnsemble:
    """Fit an ensemble on a matrix of `text_statistics.FEATURES`. A higher `penalty` selects fewer rules."""
    features_by_name = dict(zip(FEATURES, features.T, strict=True))
    candidates = {
        _path_to_conditions(path)
        for path in fit_forest(
            features, labels, settings=RULE_GENERATION_CONFIG
        ).paths()
    }
    # Deduplicate rules that match the same rows, passing only the simplest to the lasso.
    rules_by_mask = {}
    for conditions in sorted(
        candidates, key=lambda conditions: (len(conditions), conditions)
    ):
        matches = reduce(
            operator.and_, (c.holds(features_by_name[c.feature]) for c in conditions)
        )
        rules_by_mask.setdefault(matches.tobytes(), conditions)
    if not rules_by_mask:
        return RuleEnsemble(prior_log_odds(labels), ())

    matches = np.column_stack([np.frombuffer(mask, bool) for mask in rules_by_mask])
    intercept, *weights = lasso_logistic(matches, labels, penalty).tolist()
    rules = (
        Rule(w, conditions)
        for w, conditions in zip(weights, rules_by_mask.values(), strict=True)
        if w
    )
    return RuleEnsemble(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def score_documents(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and the original row as `document`. Scoring requires no shuffle.

    The score depends only on the text, so duplicate rows receive the same score. Null text is treated as empty.
    """
    with_counts = repartition_if_small(
        select_texts(documents, document_struct())
    ).withColumn("counts", counts_column(col("text")))
    return with_counts.select(
        "doc_id", model.score(col("counts")).alias("score"), "document"
    )


def filter_by_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their original columns."""
    return (
        score_documents(documents, model)
        .filter(col("score") >= threshold)
        .select("document.*")
    )


def lasso_logistic(
    matches: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise mean log loss plus an L1 penalty on the boolean matrix `matches`. Return `[intercept, *weights]`.

    Each Newton step solves a quadratic approximation by coordinate descent, then backtracks by step halving.
    """
    _, indices, counts = np.unique(
        np.packbits(np.c_[matches, labels > 0], axis=1),
        True,
        return_counts=True,
        axis=0,
    )
    design, labels, row_weights = (
        np.c_[np.ones(len(indices)), matches[indices]],
        labels[indices],
        counts / len(labels),
    )
    penalties = np.r_[0.0, np.full(matches.shape[1], penalty)]

    def objective(weights: np.ndarray) -> float:
        margins = design @ weights
        return row_weights @ (
            np.logaddexp(0, margins) - labels * margins
        ) + penalties @ np.abs(weights)

    weights = np.zeros(len(penalties))
    for _ in range(NEWTON_STEPS):
        predicted = sigmoid(design @ weights)
        gradient = design.T @ (row_weights * (predicted - labels))
        hessian = (
            design.T * (row_weights * np.maximum(predicted * (1 - predicted), 1e-6))
        ) @ design
        new_weights = _coordinate_descent(weights, gradient, hessian, penalties)
        while (
            objective(new_weights) > objective(weights)
            and np.abs(new_weights - weights).max() > TOLERANCE
        ):
            new_weights = (new_weights + weights) / 2
        weights, max_delta = new_weights, np.abs(new_weights - weights).max()
        if max_delta <= TOLERANCE:
            break
    return weights


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(SWEEPS_PER_STEP):
        for index in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            residual_corr = hessian[index, index] * weights[index] - gradient[index]
            weight = (
                np.sign(residual_corr)
                * max(abs(residual_corr) - penalties[index], 0)
                / hessian[index, index]
            )
            gradient += hessian[index] * (weight - weights[index])
            weights[index] = weight
    return weights


def _path_to_conditions(path: tuple[Split, ...]) -> tuple[Condition, ...]:
    """Convert a tree path to conditions, keeping only the deepest (tightest) split per feature and direction."""
    feature_names = list(FEATURES)
    thresholds = {
        (feature_names[split.feature], split.above): split.threshold for split in path
    }
    return tuple(
        sorted(Condition(*key, threshold) for key, threshold in thresholds.items())
    )
