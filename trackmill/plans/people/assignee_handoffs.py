"""Ticket handoffs between assignees. Frequent back-and-forth reassignment suggests unclear ownership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from trackmill.functions.text import clean
from trackmill.functions.timestamps import hours_between
from trackmill.operators.timeline import Timeline, previous_non_null, next_non_null
from trackmill.plans.tracker import UNASSIGNED
from trackmill.sources.tables import read_table


def handoffs(changes: DataFrame) -> DataFrame:
    """Return `(ticket_id, from_login, to_login, hours_held, returned)` for each direct reassignment.

    It is not a handoff if the ticket was unassigned in between. `returned` is true if the next reassignment
    goes back to `from_login`.
    """
    assignments = changes.filter(col("field_name") == "assignee").select(
        "ticket_id",
        "changed_at",
        "change_id",
        coalesce(clean("new_value"), lit(UNASSIGNED)).alias("to_login"),
    )
    return (
        Timeline.of_runs(
            assignments, ["ticket_id"], ["changed_at", "change_id"], "to_login"
        )
        .scan(
            from_login=previous_non_null("to_login"),
            held_since=previous_non_null("changed_at"),
            next_login=next_non_null("to_login"),
        )
        .rows()
        .filter((col("from_login") != UNASSIGNED) & (col("to_login") != UNASSIGNED))
        .select(
            "ticket_id",
            "from_login",
            "to_login",
            hours_between(col("held_since"), col("changed_at")).alias("hours_held"),
            col("next_login").eqNullSafe(col("from_login")).alias("returned"),
        )
    )


def handoffs_by_pair(changes: DataFrame) -> DataFrame:
    """Compute handoff, distinct ticket and return counts and the mean hours held per ordered pair of logins."""
    pairs = handoffs(changes).groupBy("from_login", "to_login")
    return pairs.agg(
        count("*").alias("n_handoffs"),
        count_distinct("ticket_id").alias("n_tickets"),
        count_if("returned").alias("n_returned"),
        avg("hours_held").alias("mean_hours_held"),
    )


def assignee_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report handoffs between assignees, the mean time to handoff, and how often tickets are handed straight back."""
    return handoffs_by_pair(read_table(spark, data_dir, "ticket_changes"))
