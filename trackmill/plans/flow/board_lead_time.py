"""Monthly throughput and lead times of each board, to show whether it is getting faster or slower.

Lead time runs from ticket creation to the first 'done'. A reopened ticket still counts as finished.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, avg, col, count, lag, trunc, when

from trackmill.operators.percentiles import exact_percentiles
from trackmill.plans.tracker import finished_tickets
from trackmill.runtime.scratch import materialize_for_reuse
from trackmill.sources.tables import read_tables

PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9}


def monthly_lead_times(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Return throughput, mean and exact percentile lead hours, and prior-month throughput per board and month."""
    keys = ["board_id", "finish_month"]
    lead_times = finished_tickets(tickets, changes).select(
        "board_id",
        trunc(col("finished_at").cast("date"), "month").alias("finish_month"),
        "lead_hours",
    )
    lead_times = materialize_for_reuse(lead_times, "lead-times")

    board_window = Window.partitionBy("board_id").orderBy("finish_month")
    is_consecutive_month = add_months(lag("finish_month").over(board_window), 1) == col(
        "finish_month"
    )
    prev_month_count = when(
        is_consecutive_month, lag("n_finished").over(board_window)
    ).otherwise(0)
    return (
        lead_times.groupBy(*keys)
        .agg(count("*").alias("n_finished"), avg("lead_hours").alias("mean_hours"))
        .join(exact_percentiles(lead_times, keys, "lead_hours", PERCENTILES), keys)
        .withColumn("n_finished_before", prev_month_count)
    )


def board_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each board's monthly throughput and exact lead-time percentiles."""
    return monthly_lead_times(
        *read_tables(spark, data_dir, "tickets", "ticket_changes")
    )
