"""Logged time by ticket status as of the start of each time entry.

A lot of time on open, blocked or closed tickets means that a board's statuses do not reflect the work being done.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from trackmill.operators.asof import asof_join
from trackmill.operators.skew import lookup_join
from trackmill.plans.tracker import OPEN, valid_time_entries, status_changes
from trackmill.runtime.scratch import materialize_for_reuse
from trackmill.sources.tables import read_tables


def minutes_by_status(
    worklogs: DataFrame, tickets: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate entries, members and minutes per board and status, with each status's share of the board's minutes."""
    entries = materialize_for_reuse(
        valid_time_entries(worklogs).dropna(subset="ticket_id"), "entries"
    )
    statuses = status_changes(changes).select(
        "ticket_id", "changed_at", "change_id", "status"
    )
    entries_with_status = asof_join(
        entries,
        statuses,
        ["ticket_id"],
        at="started_at",
        since="changed_at",
        tie_break="change_id",
    )
    board_minutes = F.sum("total_minutes").over(Window.partitionBy("board_id"))
    return (
        lookup_join(
            entries_with_status,
            tickets.select("ticket_id", "board_id"),
            ["ticket_id"],
            keys_from=entries,
        )
        .fillna({"status": OPEN})
        .groupBy("board_id", "status")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("member_id").alias("n_members"),
            F.sum("spent_minutes").alias("total_minutes"),
        )
        .withColumn("board_share", col("total_minutes") / board_minutes)
    )


def effort_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute logged time to ticket statuses, which exposes work on blocked and closed tickets."""
    return minutes_by_status(
        *read_tables(spark, data_dir, "worklogs", "tickets", "ticket_changes")
    )
