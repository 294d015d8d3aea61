"""Weekly logged time per member, and how much of it was double-booked.

Overlapping entries bill the same minute more than once. Weeks start on Monday at 00:00.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, least, lit, sequence

from trackmill.functions.numbers import floor_div
from trackmill.functions.timestamps import time_bucket_index, time_bucket_start
from trackmill.plans.tracker import valid_time_entries
from trackmill.sources.tables import read_table

MINUTE = timedelta(minutes=1)
WEEK = timedelta(weeks=1)
WEEK_MINUTES = WEEK // MINUTE


def weekly_time(worklogs: DataFrame) -> DataFrame:
    """Return the entry count, logged minutes, distinct minutes covered and their difference per member and week.

    Entries are pre-aggregated by start minute before the window runs, so the window partition for one member
    and week has at most 10,080 rows, regardless of the number of entries.
    """
    intervals = (
        _split_entries_by_week(valid_time_entries(worklogs).dropna(subset="member_id"))
        .groupBy("member_id", "week", "start")
        .agg(
            count("*").alias("n_entries"),
            F.sum(col("end") - col("start")).alias("logged"),
            F.max("end").alias("end"),
        )
    )
    window = (
        Window.partitionBy("member_id", "week")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = greatest("start", F.max("end").over(window))
    return (
        intervals.withColumn(
            "newly_covered", greatest(col("end") - uncovered_start, lit(0))
        )
        .groupBy("member_id", "week")
        .agg(
            time_bucket_start(col("week"), WEEK).cast("date").alias("week_start"),
            F.sum("n_entries").alias("n_entries"),
            F.sum("logged").alias("logged_minutes"),
            F.sum("newly_covered").alias("covered_minutes"),
        )
        .withColumn("double_minutes", col("logged_minutes") - col("covered_minutes"))
        .drop("week")
    )


def _split_entries_by_week(entries: DataFrame) -> DataFrame:
    """Split entries at week boundaries into `(member_id, week, start, end)`, in minutes with `end` exclusive."""
    start = col("start")
    end = col("end")
    week = col("week")
    weeks = sequence(floor_div(start, WEEK_MINUTES), floor_div(end - 1, WEEK_MINUTES))
    return (
        entries.withColumn("start", time_bucket_index(col("started_at"), MINUTE))
        .withColumn("end", start + col("spent_minutes"))
        .withColumn("week", explode(weeks))
        .select(
            "member_id",
            "week",
            greatest(start, week * WEEK_MINUTES).alias("start"),
            least(end, (week + 1) * WEEK_MINUTES).alias("end"),
        )
    )


def member_weekly_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each member's logged time per week and find the minutes double-booked by overlapping entries."""
    return weekly_time(read_table(spark, data_dir, "worklogs"))
