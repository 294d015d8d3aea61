"""Reconciliation of uploaded timesheets with the time logged in the tracker.

The two sources are stored separately, so work reported in both would be paid twice unless they are reconciled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, max_by, trunc

from trackmill.plans.tracker import valid_time_entries
from trackmill.plans.upkeep.timesheet_import import (
    ACCEPTED,
    BOOKING_KEY,
    validate_lines,
)
from trackmill.sources.tables import read_tables

# Days with more time than this across both sources are flagged for review.
LONG_DAY_MINUTES = 12 * 60


def reconcile(
    validated_lines: DataFrame,
    worklogs: DataFrame,
    long_day_minutes: int = LONG_DAY_MINUTES,
) -> DataFrame:
    """Return minutes by source, potentially duplicated minutes and the number of long days per member and month.

    `validated_lines` is the output of `validate_lines`; only the latest accepted line per member, ticket and day
    is used. Where both sources have time for that key, the smaller amount goes into `suspect_minutes`.
    A logged entry is attributed to its start date.
    """
    logged_time = (
        valid_time_entries(worklogs)
        .dropna(subset="member_id")
        .selectExpr(
            "member_id",
            "ticket_id",
            "DATE(started_at) AS work_date",
            "spent_minutes AS logged_minutes",
        )
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("timesheet_minutes", "worklog_minutes", "suspect_minutes")
    ]
    is_long_day = col("timesheet_minutes") + col("worklog_minutes") > long_day_minutes
    return (
        validated_lines.filter(col("verdict") == ACCEPTED)
        .unionByName(logged_time, allowMissingColumns=True)
        .groupBy(*BOOKING_KEY)
        .agg(
            coalesce(max_by("spent_minutes", "line_id"), lit(0)).alias(
                "timesheet_minutes"
            ),
            coalesce(F.sum("logged_minutes"), lit(0)).alias("worklog_minutes"),
        )
        .withColumn("suspect_minutes", least("timesheet_minutes", "worklog_minutes"))
        .groupBy("member_id", "work_date")
        .agg(*sums)
        .groupBy("member_id", trunc("work_date", "month").alias("work_month"))
        .agg(*sums, count_if(is_long_day).alias("n_long_days"))
    )


def timesheet_reconciliation(
    spark: SparkSession, data_dir: str, *, long_day_minutes: int = LONG_DAY_MINUTES
) -> DataFrame:
    """Compare each member's monthly timesheets with their logged time, to catch work that is reported twice."""
    lines, members, tickets, worklogs = read_tables(
        spark, data_dir, "timesheet_lines", "members", "tickets", "worklogs"
    )
    return reconcile(
        validate_lines(lines, members, tickets), worklogs, long_day_minutes
    )
