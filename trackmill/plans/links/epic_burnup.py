"""Weekly burn-up for every epic: completed work against a changing scope.

Plotting the two separately shows whether an epic is late because of low throughput or scope creep.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    last,
    lit,
    struct,
    trunc,
    when,
)

from trackmill.functions.text import clean
from trackmill.operators.forest import resolve_forest
from trackmill.plans.tracker import (
    CANCELLED,
    DONE,
    OPEN,
    estimate_or_zero,
    new_value_of,
)
from trackmill.sources.tables import read_tables

MEASURES = ("n_items", "scope_minutes", "n_done", "done_minutes")
ESTIMATE_PATTERN = r"\A[0-9]{1,9}\z"


def epic_items(tickets: DataFrame) -> DataFrame:
    """Return `(ticket_id, epic_id, week_start, filed_minutes)` for each descendant of a root, by creation week."""
    nodes = tickets.selectExpr(
        "ticket_id AS node", "parent_id AS parent", "0 AS weight"
    )
    epics = (
        resolve_forest(nodes)
        .filter("depth > 0")
        .selectExpr("node AS ticket_id", "root AS epic_id")
    )
    estimates = tickets.select(
        "ticket_id",
        _week_start("created_at"),
        estimate_or_zero().alias("filed_minutes"),
    )
    return estimates.join(epics, "ticket_id")


def latest_values_by_week(changes: DataFrame) -> DataFrame:
    """Return `(ticket_id, week_start, status, minutes)` with each field's last valid value set that week, or null."""
    text = coalesce(clean("new_value"), lit("0"))
    is_estimate = (col("field_name") == "estimate_minutes") & text.rlike(
        ESTIMATE_PATTERN
    )
    values = {
        "status": new_value_of("status"),
        "minutes": when(is_estimate, text.try_cast("long")),
    }
    latest = (
        F.max(when(isnotnull(name), struct("changed_at", "change_id", name)))[
            name
        ].alias(name)
        for name in values
    )
    parsed_changes = changes.filter(
        col("field_name").isin("status", "estimate_minutes")
    ).withColumns(values)
    return parsed_changes.groupBy("ticket_id", _week_start("changed_at")).agg(*latest)


def burnup(items: DataFrame, weekly_values: DataFrame) -> DataFrame:
    """Compute each epic's cumulative `MEASURES` for every week in which at least one of them changed.

    Items are reduced to weekly deltas before aggregating by epic, so no window partition has more rows than weeks.
    """
    ticket_window = Window.partitionBy("ticket_id").orderBy("week_start")
    epic_window = Window.partitionBy("epic_id").orderBy("week_start")
    forward_fill_cols = ("epic_id", "filed_minutes", "status", "minutes")
    status = coalesce("status", lit(OPEN))
    minutes = coalesce("minutes", "filed_minutes")
    in_scope = (status != CANCELLED).cast("long")
    is_done = (status == DONE).cast("long")
    return (
        items.join(weekly_values, ["ticket_id", "week_start"], "full")
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(ticket_window)
                for name in forward_fill_cols
            }
        )
        .filter(isnotnull("epic_id"))
        .withColumns(
            dict(
                zip(
                    MEASURES,
                    (in_scope, in_scope * minutes, is_done, is_done * minutes),
                    strict=True,
                )
            )
        )
        .withColumns(
            {
                name: col(name) - lag(name, default=0).over(ticket_window)
                for name in MEASURES
            }
        )
        .groupBy("epic_id", "week_start")
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
        .filter(" OR ".join(f"{name} != 0" for name in MEASURES))
        .withColumns({name: F.sum(name).over(epic_window) for name in MEASURES})
    )


def _week_start(timestamp_col: str) -> Column:
    return trunc(col(timestamp_col).cast("date"), "week").alias("week_start")


def epic_burnup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each epic's scope and completed work by week."""
    tickets, changes = read_tables(spark, data_dir, "tickets", "ticket_changes")
    return burnup(epic_items(tickets), latest_values_by_week(changes))
