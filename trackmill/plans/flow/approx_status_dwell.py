"""Ticket dwell time per status, which shows the bottlenecks in a board's workflow.

A dashboard does not need exact percentiles, so this uses quantile sketches: small, mergeable and computed in one pass.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx, when

from trackmill.functions.timestamps import hours_between
from trackmill.operators.timeline import Timeline, previous_non_null, next_non_null
from trackmill.plans.tracker import STATUS_EVENT_ORDER, status_events
from trackmill.sources.tables import read_tables

PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# The sketch's relative rank error is at most 1 / ACCURACY.
ACCURACY = 1000


def status_dwell_times(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `(board_id, status, hours)` for each interval between a known ticket's status changes, ignoring no-ops."""
    # The interval from creation to the first change is excluded, so the creation event only supplies `board_id`.
    events = status_events(tickets, changes).withColumn(
        "status", when(col("is_change"), col("status"))
    )
    return (
        Timeline.of_runs(
            events.drop("received_at"), ["ticket_id"], STATUS_EVENT_ORDER, "status"
        )
        .scan(
            board_id=previous_non_null("board_id"), left_at=next_non_null("changed_at")
        )
        .rows()
        .dropna(subset=["board_id", "left_at"])
        .select(
            "board_id",
            "status",
            hours_between(col("changed_at"), col("left_at")).alias("hours"),
        )
    )


def dwell_percentiles(dwell_times: DataFrame) -> DataFrame:
    """Return the exact interval count and approximate percentiles of dwell hours per board and status."""
    percentiles = percentile_approx("hours", list(PERCENTILES.values()), ACCURACY)
    return dwell_times.groupBy("board_id", "status").agg(
        count("*").alias("n_stays"),
        *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES))
    )


def approx_status_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail dwell times in each status on each board."""
    return dwell_percentiles(
        status_dwell_times(*read_tables(spark, data_dir, "tickets", "ticket_changes"))
    )
