"""Work in progress (WIP) per assignee, to identify members with more started tickets than they can finish."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from trackmill.functions.text import clean
from trackmill.functions.timestamps import hours_between, ntz_literal
from trackmill.operators.timeline import (
    Timeline,
    previous_non_null,
    next_non_null,
    sum_before,
)
from trackmill.plans.tracker import UNASSIGNED, STARTED_STATUSES, YEAR_END, new_value_of
from trackmill.runtime.scratch import materialize_for_reuse
from trackmill.sources.tables import read_table

# An assignee with more started tickets than this is overloaded.
WORK_IN_PROGRESS_LIMIT = 3


def workload_deltas(changes: DataFrame) -> DataFrame:
    """Return `(login, changed_at, step)`, where `step` is the net change in the assignee's started ticket count."""
    edits = changes.filter(col("field_name").isin("status", "assignee")).select(
        "ticket_id",
        "changed_at",
        "change_id",
        new_value_of("status").alias("status"),
        when(
            col("field_name") == "assignee",
            coalesce(clean("new_value"), lit(UNASSIGNED)),
        ).alias("assignee"),
    )
    return (
        Timeline.of(
            edits, ["ticket_id"], ["changed_at", "change_id"], repeatable=lit(True)
        )
        .scan(
            old_status=previous_non_null("status"),
            old_assignee=previous_non_null("assignee"),
        )
        .rows()
        .withColumn("giver", _active_assignee(col("old_status"), col("old_assignee")))
        .withColumn(
            "taker",
            _active_assignee(
                coalesce("status", "old_status"), coalesce("assignee", "old_assignee")
            ),
        )
        .selectExpr("changed_at", "stack(2, giver, -1, taker, 1) AS (login, step)")
        .filter(col("login") != UNASSIGNED)
        .groupBy("login", "changed_at")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )


def workloads(
    changes: DataFrame, until: datetime = YEAR_END, limit: int = WORK_IN_PROGRESS_LIMIT
) -> DataFrame:
    """Return `(login, peak_tickets, first_peak_at, busy_hours, overloaded_hours)` up to `until`.

    An assignee is busy while they have any started ticket. Logins and ticket ids come from `changes` unvalidated.
    """
    deltas = materialize_for_reuse(
        workload_deltas(changes.filter(col("changed_at") < ntz_literal(until))),
        "workload-steps",
    )
    wip_count = col("held_before") + col("step")
    hours = hours_between(col("changed_at"), coalesce("next_at", ntz_literal(until)))
    return (
        Timeline.of(deltas, ["login"], ["changed_at"])
        .scan(held_before=sum_before("step"), next_at=next_non_null("changed_at"))
        .rows()
        .groupBy("login")
        .agg(
            F.max(wip_count).alias("peak_tickets"),
            min_by("changed_at", struct(-wip_count, "changed_at")).alias(
                "first_peak_at"
            ),
            F.sum(when(wip_count > 0, hours)).alias("busy_hours"),
            F.sum(when(wip_count > limit, hours).otherwise(0)).alias(
                "overloaded_hours"
            ),
        )
    )


def _active_assignee(status: Column, assignee: Column) -> Column:
    return when(status.isin(STARTED_STATUSES), assignee)


def member_workload(
    spark: SparkSession,
    data_dir: str,
    *,
    until: datetime = YEAR_END,
    limit: int = WORK_IN_PROGRESS_LIMIT
) -> DataFrame:
    """Find each assignee's peak number of started tickets and the hours spent over the WIP limit."""
    return workloads(read_table(spark, data_dir, "ticket_changes"), until, limit)
