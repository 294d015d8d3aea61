"""A naive Bayes classifier that predicts a ticket's kind from its text, to automate triage."""

import math
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    pmod,
    transform,
)

from trackmill.functions.text import words
from trackmill.functions.timestamps import ntz_literal
from trackmill.operators.skew import shuffle_partitions
from trackmill.plans.tracker import QUARTER_END
from trackmill.runtime.scratch import scratch_path
from trackmill.sources.tables import read_table

# Words are hashed into this many buckets. The model stores one weight per kind for each selected bucket.
N_HASH_BUCKETS = 1 << 20
# A bucket is selected if its chi-squared score is this many standard deviations above the value expected by chance.
SIGNIFICANCE_THRESHOLD = 3


def train_kind_model(labelled: DataFrame) -> PipelineModel | None:
    """Fit a model on tickets that all have a `kind`, or return None if there are no tickets.

    Only words significantly associated with a kind are used as features. The others add noise that dominates
    small training sets and makes the model overconfident on large ones.
    """
    kinds = sorted(kind for (kind,) in labelled.select("kind").distinct().collect())
    if not kinds:
        return None
    # The vectorizer needs a non-empty vocabulary. The empty string never matches, so only the priors apply.
    vocabulary = _select_significant_buckets(labelled, len(kinds)) or [""]
    stages = [
        CountVectorizerModel.from_vocabulary(vocabulary, "slots", "features"),
        NaiveBayes(),
        IndexToString(inputCol="prediction", outputCol="predicted_kind", labels=kinds),
    ]
    indexed = StringIndexerModel.from_labels(kinds, "kind", "label").transform(labelled)
    # Every task sends one dense vector per kind to a single reducer, so the task count must not grow with the input.
    training_data = indexed.select("label", _word_hash_buckets()).coalesce(
        shuffle_partitions(labelled)
    )
    return Pipeline(stages=stages).fit(training_data)


def predict_kinds(model: PipelineModel | None, tickets: DataFrame) -> DataFrame:
    """Return `(ticket_id, predicted_kind, confidence)` for each ticket; the last two are null if `model` is None."""
    if model is None:
        return tickets.selectExpr(
            "ticket_id", "STRING(NULL) AS predicted_kind", "DOUBLE(NULL) AS confidence"
        )
    return model.transform(tickets.select("ticket_id", _word_hash_buckets())).select(
        "ticket_id",
        "predicted_kind",
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def _word_hash_buckets() -> Column:
    tokens = words(lower(concat_ws(" ", "title", "description")))
    buckets = transform(tokens, lambda word: pmod(F.hash(word), lit(N_HASH_BUCKETS)))
    return array_distinct(buckets).cast("array<string>").alias("slots")


def _select_significant_buckets(labelled: DataFrame, n_kinds: int) -> list[str]:
    """Return the hash buckets whose distribution of kinds differs from the overall one under a chi-squared test."""
    priors = labelled.groupBy("kind").agg(
        (count("*") / labelled.count()).alias("share")
    )
    counts = (
        labelled.select("kind", explode(_word_hash_buckets()).alias("slot"))
        .groupBy("slot", "kind")
        .count()
    )
    observed = col("count").cast("double")
    chi_squared = F.sum(observed * observed / col("share")) / F.sum(observed) - F.sum(
        observed
    )
    degrees_of_freedom = n_kinds - 1
    significant = (
        counts.join(priors, "kind")
        .groupBy("slot")
        .agg(F.round(chi_squared, 6).alias("score"))
        .filter(
            col("score")
            > degrees_of_freedom
            + SIGNIFICANCE_THRESHOLD * math.sqrt(2 * degrees_of_freedom)
        )
    )
    return sorted(row.slot for row in significant.collect())


def classify_new_tickets(
    tickets: DataFrame, model_dir: str, cutoff: datetime = QUARTER_END
) -> DataFrame:
    """Train on the labelled tickets created before `cutoff`, and score all others with the saved model.

    `model_dir` must not exist yet; a saved model is never overwritten.
    """
    is_training = (col("created_at") < ntz_literal(cutoff)) & col("kind").isNotNull()
    model = train_kind_model(tickets.filter(is_training))
    if model is not None:
        model.save(model_dir)
        model = PipelineModel.load(model_dir)
    return predict_kinds(model, tickets.filter(~is_training))


def ticket_kind_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cutoff: datetime = QUARTER_END,
) -> DataFrame:
    """Predict the kind of new or unlabelled tickets from their text."""
    model_dir = f"{work_dir or scratch_path(spark, 'kinds')}/model-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    return classify_new_tickets(
        read_table(spark, data_dir, "tickets"), model_dir, cutoff
    )
