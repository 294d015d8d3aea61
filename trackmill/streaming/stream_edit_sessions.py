"""Sessionize edits per account to show how people and bots use the tracker."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from trackmill.functions.timestamps import time_bucket_index
from trackmill.runtime.scratch import scratch_path
from trackmill.sources.deliveries import DEFAULT_NUM_BATCHES
from trackmill.sources.spans import SourceLoad
from trackmill.sources.store import Table
from trackmill.sources.tables import read_table
from trackmill.streaming.job import StreamJob

MAX_GAP = timedelta(minutes=30)
EDIT_SCHEMA = (
    "change_id BIGINT, actor_id BIGINT, changed_at TIMESTAMP_NTZ, is_status BOOLEAN"
)
SESSION_SCHEMA = """actor_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, n_changes BIGINT,
    n_status_changes BIGINT"""
# Sessions up to this length are partitioned by end time. The few longer ones, from bots, share a dedicated partition.
LONG_SESSION_THRESHOLD = timedelta(hours=23)
LONG_SESSION_PARTITION = "long"


def extend_sessions(sessions: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply new, deduplicated `edits` to `sessions`, creating, extending or merging sessions as needed.

    Edits in the same `MAX_GAP` time bucket always share a session, so they are pre-aggregated before the shuffle.
    This limits each account's window partition to two rows per half hour, regardless of edit volume.
    """
    partial_sessions = edits.groupBy(
        "actor_id", time_bucket_index(col("changed_at"), MAX_GAP).alias("slot")
    ).agg(
        F.min("changed_at").alias("session_start"),
        F.max("changed_at").alias("session_end"),
        count("*").alias("n_changes"),
        count_if("is_status").alias("n_status_changes"),
    )
    actor_window = Window.partitionBy("actor_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        actor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("session_start") - max_previous_end > MAX_GAP, lit(True)
    )
    return (
        sessions.unionByName(partial_sessions.drop("slot"))
        .withColumn("opened_at", when(is_new_session, col("session_start")))
        .withColumn("session_start", F.max("opened_at").over(actor_window))
        .groupBy("actor_id", "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("n_changes").alias("n_changes"),
            F.sum("n_status_changes").alias("n_status_changes"),
        )
    )


class EditSessions(StreamJob):
    """Stores both open and closed sessions in a table so that arbitrarily late edits can still update them.

    Spark's `session_window` would need a watermark or rewrite every session in every batch. Here each batch sorts
    only the sessions of its own accounts, in the partitions its edits could affect.
    """

    inputs = ("ticket_changes",)

    def __init__(
        self, spark: SparkSession, work_dir: str, initial_load: SourceLoad | None = None
    ):
        super().__init__(spark, work_dir, initial_load)
        start = col("session_start")
        end = col("session_end")
        partition_expr = when(
            end - start > LONG_SESSION_THRESHOLD, LONG_SESSION_PARTITION
        ).otherwise(self.store.period(end).cast("string"))
        self.edits = Table(
            self.store,
            "edits",
            EDIT_SCHEMA,
            ["change_id"],
            self.store.period(col("changed_at")),
        )
        self.sessions = Table(
            self.store,
            "sessions",
            SESSION_SCHEMA,
            ["actor_id", "session_start"],
            partition_expr,
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        return changes.filter(col("actor_id").isNotNull()).select(
            "change_id",
            "actor_id",
            "changed_at",
            "received_at",
            (col("field_name") == "status").alias("is_status"),
        )

    def merge(self, batch: DataFrame) -> None:
        new_edits = self.edits.append_unseen(batch).rows
        # Lower and upper bounds on the end time of a short session that an edit could affect. They are one day
        # apart, so no whole partition period can fall between them.
        end_bounds = array(
            *(
                col("changed_at") + lit(offset)
                for offset in (-MAX_GAP, MAX_GAP + LONG_SESSION_THRESHOLD)
            )
        )
        bounds_df = new_edits.select(
            explode(end_bounds).alias("session_end")
        ).withColumn("session_start", col("session_end"))
        candidate_partitions = [
            LONG_SESSION_PARTITION,
            *self.sessions.partitions_of(bounds_df),
        ]
        updated_sessions = extend_sessions(
            self.sessions.matching(new_edits, ["actor_id"], candidate_partitions),
            new_edits,
        )
        self.sessions.replace(
            new_edits, updated_sessions, candidate_partitions, by=["actor_id"]
        )

    def result(self) -> DataFrame:
        """Return `(actor_id, session_start, session_end, n_changes, n_status_changes)`, including open sessions."""
        return self.sessions.read()


def stream_edit_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream ticket changes into per-account sessions that end after 30 minutes of inactivity."""
    initial_load = SourceLoad(
        read_table(spark, data_dir, "ticket_changes"), "changed_at"
    )
    job = EditSessions(spark, work_dir or scratch_path(spark, "sessions"), initial_load)
    return job.catch_up(data_dir, deliveries).result()
