"""Live hourly activity counts per board. The count of late changes shows when a source is falling behind."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trackmill.functions.timestamps import time_bucket_index, time_bucket_start
from trackmill.operators.skew import lookup_join, prefilter_by_keys
from trackmill.plans.tracker import DONE, new_value_of
from trackmill.runtime.scratch import scratch_path
from trackmill.sources.store import Table
from trackmill.sources.tables import read_table
from trackmill.streaming.job import StreamJob

HOUR = timedelta(hours=1)
LATENESS_THRESHOLD = timedelta(hours=1)
CHANGE_SCHEMA = "change_id BIGINT, ticket_id BIGINT, hour_start TIMESTAMP_NTZ, is_done BOOLEAN, is_late BOOLEAN"
COUNT_SCHEMA = "board_id BIGINT, hour_start TIMESTAMP_NTZ, n_changes BIGINT, n_done BIGINT, n_late BIGINT"


class BoardActivity(StreamJob):
    """Counts deduplicated changes by event-time hour. Changes to unknown tickets have a null `board_id`."""

    inputs = ("ticket_changes",)

    def __init__(self, spark: SparkSession, work_dir: str, tickets: DataFrame):
        super().__init__(spark, work_dir)
        self.ticket_boards = tickets.select("ticket_id", "board_id")
        period = self.store.period(col("hour_start"))
        self.counted = Table(
            self.store, "counted", CHANGE_SCHEMA, ["change_id"], period
        )
        self.hours = Table(
            self.store, "hours", COUNT_SCHEMA, ["hour_start", "board_id"], period
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        return changes.select(
            "change_id",
            "ticket_id",
            "received_at",
            time_bucket_start(time_bucket_index(col("changed_at"), HOUR), HOUR).alias(
                "hour_start"
            ),
            new_value_of("status").eqNullSafe(DONE).alias("is_done"),
            (col("received_at") - col("changed_at") > LATENESS_THRESHOLD).alias(
                "is_late"
            ),
        )

    def merge(self, batch: DataFrame) -> None:
        new_changes, periods = self.counted.append_unseen(batch)
        board_lookup = prefilter_by_keys(self.ticket_boards, new_changes, ["ticket_id"])
        increments = lookup_join(
            new_changes, board_lookup, ["ticket_id"], "left"
        ).select(
            "board_id",
            "hour_start",
            lit(1).alias("n_changes"),
            col("is_done").cast("long").alias("n_done"),
            col("is_late").cast("long").alias("n_late"),
        )
        totals = (
            increments.unionByName(self.hours.read(periods))
            .groupBy("board_id", "hour_start")
            .agg(
                *(F.sum(name).alias(name) for name in ("n_changes", "n_done", "n_late"))
            )
        )
        self.hours.write(totals, replacing=periods)

    def result(self) -> DataFrame:
        """Return `(board_id, hour_start, n_changes, n_done, n_late)` for every board and hour with a change."""
        return self.hours.read()


def stream_board_activity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream ticket changes into hourly per-board counts of all changes, transitions to done and late arrivals."""
    tickets = read_table(spark, data_dir, "tickets")
    return (
        BoardActivity(spark, work_dir or scratch_path(spark, "activity"), tickets)
        .catch_up(data_dir)
        .result()
    )
