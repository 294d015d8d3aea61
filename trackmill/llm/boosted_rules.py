"""Document quality classification using two fixed thresholds and gradient-boosted trees over text statistics.

Monotonic constraints make the trees behave like rules. Regardless of the labels, more symbols or more repetition
never increase a document's score, so noise in a small sample cannot teach the model to reward them.
"""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trackmill.llm.arrays import split_batches
from trackmill.llm.boosting import BoostingConfig, Forest, fit_forest
from trackmill.llm.corpus import repartition_if_small, select_texts
from trackmill.llm.text_statistics import (
    COUNT_COLUMNS,
    FEATURES,
    TRAINING_ROWS,
    compute_text_counts,
    feature_matrix,
    sample_labelled_documents,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_SCORE = 0.5

# 1 makes the score non-decreasing in the feature; -1 makes it non-increasing.
MONOTONIC_CONSTRAINTS = {
    "length": 1,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "top_word_share": -1,
    "letterless_share": -1,
    "capital_share": -1,
    "digit_share": -1,
    "exclamation_rate": -1,
}


def fit_quality_trees(
    documents: DataFrame,
    labels: DataFrame,
    constraints: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    max_rows: int = TRAINING_ROWS,
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit trees on up to `max_rows` rows of `labels(doc_id, label)`. With no labels, the model accepts every document."""
    if unknown_features := set(constraints) - set(FEATURES):
        raise ValueError(f"there are no features named {sorted(unknown_features)}")
    features, targets = sample_labelled_documents(documents, labels, max_rows)
    return fit_forest(
        features, targets, [constraints.get(name, 0) for name in FEATURES], settings
    )


def classify_documents(
    documents: DataFrame,
    model: Forest,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id`, `text_statistics.COUNT_COLUMNS`, `score`, `base_failed` and `kept` for each row.

    `base_failed` is true if a text has fewer than `min_words` words (including null and empty texts), or if more
    than `max_repeat_percent` of its words are in repeated trigrams. Other texts are kept if they score at least
    `min_score`. Values exactly at a threshold pass. Duplicate rows are scored separately and get the same result.
    Scoring requires no shuffle, though small inputs are repartitioned for parallelism.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            counts = compute_text_counts(chunk["text"])
            scores = model.probabilities(feature_matrix(counts))
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"]} | counts | {"score": scores}
            )

    scored = repartition_if_small(select_texts(documents)).mapInArrow(
        score_batches, f"doc_id BIGINT, {COUNT_COLUMNS}, score DOUBLE"
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return scored.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & (col("score") >= min_score)}
    )
