"""Ticket reopen rates. Fast closures with a high reopen rate indicate that a board closes tickets prematurely."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, trunc, when

from trackmill.functions.timestamps import hours_between, ntz_literal
from trackmill.operators.timeline import Timeline, previous_non_null, next_non_null
from trackmill.plans.tracker import (
    CLOSED_STATUSES,
    STATUS_EVENT_ORDER,
    YEAR_END,
    status_events,
)
from trackmill.sources.tables import read_tables

REOPEN_WINDOW_DAYS = 30


def find_closures(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `(ticket_id, board_id, resolution, closed_at, reopened_at)` for each closure of a known ticket.

    `resolution` is the status that closed the ticket. A transition between closed statuses is not a reopen.
    """
    events = status_events(tickets, changes).withColumn(
        "is_closed", col("status").isin(CLOSED_STATUSES)
    )
    return (
        Timeline.of_runs(
            events.drop("received_at"), ["ticket_id"], STATUS_EVENT_ORDER, "is_closed"
        )
        .scan(
            board_id=previous_non_null("board_id"),
            reopened_at=next_non_null("changed_at"),
        )
        .rows()
        .filter(col("is_closed") & col("board_id").isNotNull())
        .selectExpr(
            "ticket_id",
            "board_id",
            "status AS resolution",
            "changed_at AS closed_at",
            "reopened_at",
        )
    )


def reopen_rates(
    closures: DataFrame,
    until: datetime = YEAR_END,
    watch_days: int = REOPEN_WINDOW_DAYS,
) -> DataFrame:
    """Aggregate closures, reopens within `watch_days` and mean time to reopen by board, month and resolution.

    Only closures with a complete observation window are included, so that rates for recent months are not biased low.
    """
    reopen_window = timedelta(days=watch_days)
    closed_at = col("closed_at")
    reopened_at = col("reopened_at")
    is_reopened = reopened_at - closed_at <= reopen_window
    return (
        closures.filter(closed_at <= ntz_literal(until - reopen_window))
        .groupBy(
            "board_id",
            trunc(closed_at.cast("date"), "month").alias("close_month"),
            "resolution",
        )
        .agg(
            count("*").alias("n_closings"),
            count_if(is_reopened).alias("n_reopened"),
            (count_if(is_reopened) / count("*")).alias("reopen_rate"),
            avg(when(is_reopened, hours_between(closed_at, reopened_at))).alias(
                "mean_hours_to_reopen"
            ),
        )
    )


def ticket_reopens(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = YEAR_END,
    watch_days: int = REOPEN_WINDOW_DAYS
) -> DataFrame:
    """Measure, per board and month, how many closed tickets were reopened within `watch_days`."""
    return reopen_rates(
        find_closures(*read_tables(spark, data_dir, "tickets", "ticket_changes")),
        until,
        watch_days,
    )
