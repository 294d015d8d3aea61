"""Alerts for started tickets that go a week without any edit, so that forgotten work is picked up again."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, last, lead, struct, when

from trackmill.functions.timestamps import ntz_literal, time_bucket_index
from trackmill.plans.tracker import STARTED_STATUSES, new_value_of
from trackmill.runtime.scratch import materialize, materialize_for_reuse, scratch_path
from trackmill.runtime.threads import run_concurrently
from trackmill.sources.deliveries import DEFAULT_NUM_BATCHES
from trackmill.sources.spans import SourceLoad
from trackmill.sources.store import Table
from trackmill.sources.tables import read_table
from trackmill.streaming.job import StreamJob

MAX_INACTIVITY = timedelta(hours=168)
TICKET = ["ticket_id"]
WEEK_SCHEMA = """ticket_id BIGINT, week BIGINT, first_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ,
    last_edit STRUCT<changed_at: TIMESTAMP_NTZ, change_id: BIGINT>,
    last_status STRUCT<changed_at: TIMESTAMP_NTZ, change_id: BIGINT, status: STRING>"""
ALERT_SCHEMA = """change_id BIGINT, ticket_id BIGINT, status STRING, silent_since TIMESTAMP_NTZ,
    resumed_at TIMESTAMP_NTZ"""


def aggregate_ticket_weeks(ticket_weeks: DataFrame) -> DataFrame:
    """Aggregate to one `WEEK_SCHEMA` row per ticket and week. Only min and max are used, so duplicates are harmless.

    An inactivity period longer than a week cannot fit within one calendar week, so intermediate edits are not needed.
    """
    return ticket_weeks.groupBy("ticket_id", "week").agg(
        F.min("first_at").alias("first_at"),
        *(
            F.max(name).alias(name)
            for name in ("received_at", "last_edit", "last_status")
        ),
    )


def find_inactivity_periods(ticket_weeks: DataFrame) -> DataFrame:
    """Return the inactivity periods of started tickets that are ongoing or exceeded `MAX_INACTIVITY`.

    `ticket_weeks` must contain each ticket's full weekly history. The output follows `ALERT_SCHEMA`.
    """
    ticket_window = Window.partitionBy("ticket_id").orderBy("week")
    inactivity_periods = ticket_weeks.select(
        "last_edit.change_id",
        "ticket_id",
        last("last_status.status", ignorenulls=True)
        .over(ticket_window)
        .alias("status"),
        col("last_edit.changed_at").alias("silent_since"),
        lead("first_at").over(ticket_window).alias("resumed_at"),
    )
    was_stalled = col("resumed_at") - col("silent_since") > MAX_INACTIVITY
    return inactivity_periods.filter(
        col("status").isin(STARTED_STATUSES) & (isnull("resumed_at") | was_stalled)
    )


class StalledTickets(StreamJob):
    """Creates, updates and retracts alerts, using the maximum `received_at` seen so far as the current time.

    Ongoing inactivity periods within the threshold are stored in `pending`. Each batch recomputes periods only for
    the tickets it changes. Pending periods of other tickets move to `alerts` once they exceed `MAX_INACTIVITY`.
    """

    inputs = ("ticket_changes",)

    def __init__(
        self, spark: SparkSession, work_dir: str, initial_load: SourceLoad | None = None
    ):
        super().__init__(spark, work_dir, initial_load)
        partition_expr = self.store.id_block("ticket_id")
        self.weeks = Table(
            self.store, "weeks", WEEK_SCHEMA, ["ticket_id", "week"], partition_expr
        )
        self.alerts = Table(
            self.store,
            "alerts",
            ALERT_SCHEMA,
            ["ticket_id", "change_id"],
            partition_expr,
        )
        self.pending = Table(
            self.store, "pending", ALERT_SCHEMA, ["ticket_id"], partition_expr
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        status = col("status")
        return changes.withColumn("status", new_value_of("status")).select(
            "ticket_id",
            time_bucket_index(col("changed_at"), MAX_INACTIVITY).alias("week"),
            col("changed_at").alias("first_at"),
            "received_at",
            struct("changed_at", "change_id").alias("last_edit"),
            when(status.isNotNull(), struct("changed_at", "change_id", status)).alias(
                "last_status"
            ),
        )

    def merge(self, batch: DataFrame) -> None:
        batch_weeks = materialize(aggregate_ticket_weeks(batch), "weeks")
        (max_received_at,), changed_partitions = run_concurrently(
            self.spark,
            batch_weeks.agg(F.max("received_at")).first,
            lambda: self.weeks.partitions_of(batch_weeks),
        )
        if max_received_at is None:
            return
        ticket_weeks = aggregate_ticket_weeks(
            batch_weeks.unionByName(
                self.weeks.matching(batch_weeks, TICKET, changed_partitions)
            )
        )
        ticket_weeks = (
            materialize(ticket_weeks, "weeks") if changed_partitions else batch_weeks
        )
        run_concurrently(
            self.spark,
            lambda: self.weeks.replace(
                batch_weeks, ticket_weeks, changed_partitions, by=TICKET
            ),
            lambda: self._refile_silences(
                batch_weeks.select(TICKET),
                ticket_weeks,
                changed_partitions,
                self._advance_clock(max_received_at),
            ),
        )

    def result(self) -> DataFrame:
        """Return the current alerts, each identified by the last change before its inactivity period."""
        return self.alerts.read()

    def _refile_silences(
        self,
        tickets: DataFrame,
        ticket_weeks: DataFrame,
        changed_partitions: list[str],
        now: datetime,
    ) -> None:
        """Recompute inactivity periods for `tickets`, and alert on other tickets that are overdue as of `now`."""
        is_stalled = (
            coalesce("resumed_at", ntz_literal(now)) - col("silent_since")
            > MAX_INACTIVITY
        )
        affected_partitions = {
            *changed_partitions,
            *self.pending.partitions_of(self.pending.read().filter(is_stalled)),
        }
        overdue = (
            self.pending.read(affected_partitions)
            .filter(is_stalled)
            .join(tickets, TICKET, "left_anti")
        )
        inactivity_periods = materialize_for_reuse(
            find_inactivity_periods(ticket_weeks), "silences"
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.replace(
                tickets,
                inactivity_periods.filter(is_stalled).unionByName(overdue),
                changed_partitions,
                by=TICKET,
            ),
            lambda: self.pending.replace(
                tickets.union(overdue.select(TICKET)),
                inactivity_periods.filter(~is_stalled),
                affected_partitions,
            ),
        )

    def _advance_clock(self, max_received_at: datetime) -> datetime:
        properties = self.store.staged()["properties"]
        now = max(
            max_received_at,
            datetime.fromisoformat(
                properties.get("clock", max_received_at.isoformat())
            ),
        )
        properties["clock"] = now.isoformat()
        return now


def stream_stalled_tickets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream ticket changes into alerts for started tickets that were inactive for over a week."""
    initial_load = SourceLoad(
        read_table(spark, data_dir, "ticket_changes"), "changed_at", "ticket_id"
    )
    job = StalledTickets(spark, work_dir or scratch_path(spark, "stalls"), initial_load)
    return job.catch_up(data_dir, deliveries).result()
