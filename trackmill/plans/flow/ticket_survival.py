"""Ticket survival analysis: the probability that a ticket is still open after a given number of days.

Lead-time reports cover only finished tickets, so they are biased in favor of teams whose hard tickets never finish.
The Kaplan-Meier estimator also includes unfinished tickets as right-censored observations.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, floor, product

from trackmill.functions.text import clean
from trackmill.functions.timestamps import hours_between, ntz_literal
from trackmill.plans.tracker import CLOSED_STATUSES, YEAR_END, finished_tickets
from trackmill.sources.tables import read_tables


def survival_curves(
    tickets: DataFrame, changes: DataFrame, until: datetime = YEAR_END
) -> DataFrame:
    """Return `(priority, age_days, n_at_risk, n_closed, open_share)` for each age at which a ticket first closed.

    `priority` is the value at ticket creation. `n_at_risk` counts the tickets observed to reach that age without
    closing, and `open_share` is the estimated probability of staying open beyond it.
    """
    closures = finished_tickets(
        tickets, changes.filter(col("changed_at") < ntz_literal(until)), CLOSED_STATUSES
    )
    observed_hours = coalesce(
        "lead_hours", hours_between(col("created_at"), ntz_literal(until))
    )
    window = Window.partitionBy("priority")
    return (
        tickets.filter(col("created_at") < ntz_literal(until))
        .join(closures.select("ticket_id", "lead_hours"), "ticket_id", "left")
        .groupBy(
            clean("priority").alias("priority"),
            floor(observed_hours / 24).cast("int").alias("age_days"),
        )
        .agg(count("*").alias("n_leaving"), count("lead_hours").alias("n_closed"))
        .withColumn(
            "n_at_risk", F.sum("n_leaving").over(window.orderBy(desc("age_days")))
        )
        .withColumn(
            "open_share",
            product(1 - col("n_closed") / col("n_at_risk")).over(
                window.orderBy("age_days")
            ),
        )
        .filter(col("n_closed") > 0)
        .select("priority", "age_days", "n_at_risk", "n_closed", "open_share")
    )


def ticket_survival(
    spark: SparkSession, data_dir: str, *, until: datetime = YEAR_END
) -> DataFrame:
    """Estimate, per priority, the share of tickets that are still open after each number of days."""
    return survival_curves(
        *read_tables(spark, data_dir, "tickets", "ticket_changes"), until
    )
