"""Regression model that predicts a ticket's lead time at creation, so that its reporter knows what to expect."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expm1,
    greatest,
    hour,
    least,
    lit,
    log1p,
    weekday,
)

from trackmill.functions.text import clean
from trackmill.functions.timestamps import ntz_literal
from trackmill.plans.tracker import QUARTER_END, estimate_or_zero, finished_tickets
from trackmill.runtime.scratch import materialize
from trackmill.sources.tables import read_tables

# Feature hashing keeps the model size fixed regardless of board or priority cardinality, and handles unseen values.
N_HASH_FEATURES = 1024
RIDGE_PENALTY = 0.02
# A double overflows above roughly this exponent, which only an extreme outlier estimate can cause.
MAX_EXPONENT = 709.0


def train_lead_time_model(
    tickets: DataFrame, lead_times: DataFrame
) -> PipelineModel | None:
    """Fit a model to `lead_times(ticket_id, lead_hours)`, or return None if there are no training examples.

    Kind, priority and size have multiplicative effects on lead time, so the model is linear in
    ln(1 + hours). The normal equation solver fits it in a single pass over the examples.
    """
    features = _feature_columns()
    examples = tickets.join(
        lead_times.select("ticket_id", "lead_hours"), "ticket_id"
    ).select(
        log1p("lead_hours").alias("label"),
        *(value.alias(name) for name, value in features.items())
    )
    examples = materialize(examples, "lead-time-examples")
    if examples.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=N_HASH_FEATURES
    )
    return Pipeline(
        stages=[hasher, LinearRegression(solver="normal", regParam=RIDGE_PENALTY)]
    ).fit(examples)


def predict_lead_times(model: PipelineModel | None, tickets: DataFrame) -> DataFrame:
    """Return `(ticket_id, predicted_hours)` for each ticket. Predictions are null if `model` is None."""
    if model is None:
        return tickets.selectExpr("ticket_id", "DOUBLE(NULL) AS predicted_hours")
    hours = expm1(least(greatest("prediction", lit(0.0)), lit(MAX_EXPONENT)))
    return model.transform(tickets.withColumns(_feature_columns())).select(
        "ticket_id", hours.alias("predicted_hours")
    )


def _feature_columns() -> dict[str, Column]:
    """Return the features available at ticket creation. Strings and booleans are hashed as categorical features."""
    return {
        "board": col("board_id").cast("string"),
        "kind": col("kind"),
        "priority": clean("priority"),
        # Work pauses on weekends, so the weekday and half of the day (AM/PM) of creation affect lead time.
        "half_day": concat_ws(
            "/", weekday(col("created_at").cast("date")), hour("created_at") >= 12
        ),
        "has_estimate": estimate_or_zero() > 0,
        "log_estimate": log1p(estimate_or_zero()),
    }


def backtest_lead_times(
    tickets: DataFrame, changes: DataFrame, cutoff: datetime = QUARTER_END
) -> DataFrame:
    """Train on tickets finished before `cutoff` and return predicted and actual hours for tickets created since."""
    is_test_ticket = col("created_at") >= ntz_literal(cutoff)
    is_test_change = col("changed_at") >= ntz_literal(cutoff)
    train_tickets = tickets.filter(~is_test_ticket)
    test_tickets = tickets.filter(is_test_ticket)
    model = train_lead_time_model(
        train_tickets, finished_tickets(train_tickets, changes.filter(~is_test_change))
    )
    outcomes = finished_tickets(test_tickets, changes.filter(is_test_change))
    actuals = outcomes.select("ticket_id", col("lead_hours").alias("actual_hours"))
    return predict_lead_times(model, test_tickets).join(actuals, "ticket_id", "left")


def lead_time_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = QUARTER_END
) -> DataFrame:
    """Predict lead times for new tickets and return them alongside the actual values."""
    return backtest_lead_times(
        *read_tables(spark, data_dir, "tickets", "ticket_changes"), cutoff
    )
