"""Logged versus estimated time on finished tickets, so that planners know what margin to add."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from trackmill.operators.percentiles import exact_percentiles
from trackmill.plans.tracker import finished_tickets, valid_time_entries
from trackmill.runtime.scratch import materialize
from trackmill.sources.tables import read_tables

# Small tickets are estimated at up to an hour, medium ones at up to a working day.
SMALL_MINUTES = 60
MEDIUM_MINUTES = 8 * 60
PERCENTILES = {"p10_ratio": 0.1, "p50_ratio": 0.5, "p90_ratio": 0.9}


def overruns_by_size(
    tickets: DataFrame, changes: DataFrame, worklogs: DataFrame
) -> DataFrame:
    """Return estimated and logged minutes, and exact percentiles of logged / estimated, per board and size band.

    Only finished tickets with a positive original estimate and logged time are included. The estimate at
    creation is used because later ones are often adjusted to the time already spent.
    """
    estimate = col("estimate_minutes")
    size_band = (
        when(estimate <= SMALL_MINUTES, "small")
        .when(estimate <= MEDIUM_MINUTES, "medium")
        .otherwise("large")
    )
    logged_time = (
        valid_time_entries(worklogs)
        .groupBy("ticket_id")
        .agg(F.sum("spent_minutes").alias("logged"))
    )
    ticket_ratios = (
        tickets.filter(estimate > 0)
        .join(finished_tickets(tickets, changes), "ticket_id", "left_semi")
        .join(logged_time, "ticket_id")
        .select(
            "board_id",
            size_band.alias("size_band"),
            estimate,
            "logged",
            (col("logged") / estimate).alias("ratio"),
        )
    )
    ticket_ratios = materialize(ticket_ratios, "estimates")

    keys = ["board_id", "size_band"]
    totals = ticket_ratios.groupBy(*keys).agg(
        count("*").alias("n_tickets"),
        F.sum(estimate).alias("estimated_minutes"),
        F.sum("logged").alias("logged_minutes"),
    )
    return totals.join(
        exact_percentiles(ticket_ratios, keys, "ratio", PERCENTILES), keys
    )


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged time with estimates for the small, medium and large tickets of each board."""
    return overruns_by_size(
        *read_tables(spark, data_dir, "tickets", "ticket_changes", "worklogs")
    )
