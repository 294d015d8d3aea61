"""Maintain an SCD Type 2 history of ticket statuses for point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from trackmill.functions.timestamps import ntz_literal
from trackmill.operators.skew import lookup_join
from trackmill.operators.timeline import (
    Timeline,
    previous_non_null,
    next_non_null,
    sum_before,
)
from trackmill.plans.tracker import (
    STATUS_EVENT_KEY,
    STATUS_EVENT_ORDER,
    STATUS_EVENT_SCHEMA,
    status_events,
)
from trackmill.runtime.scratch import materialize, materialize_for_reuse, scratch_path
from trackmill.runtime.threads import run_concurrently
from trackmill.sources.deliveries import (
    MIN_TIMESTAMP,
    check_resumable,
    split_by_arrival,
)
from trackmill.sources.spans import SourceLoad
from trackmill.sources.store import Store, Table
from trackmill.sources.tables import read_tables

# `start` and `end` are the sort keys (`STATUS_EVENT_ORDER`) of the events that opened and closed a period.
EVENT_POSITION_TYPE = (
    "STRUCT<is_change: BOOLEAN, changed_at: TIMESTAMP_NTZ, change_id: BIGINT>"
)
PERIOD_SCHEMA = f"""ticket_id BIGINT, seq INT, status STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ,
    start {EVENT_POSITION_TYPE}, end {EVENT_POSITION_TYPE}"""


def status_periods(events: DataFrame, seed_periods: DataFrame) -> DataFrame:
    """Build contiguous periods (`PERIOD_SCHEMA`) per ticket, starting at its creation or its row in `seed_periods`.

    `events` holds the status events from that point on. A change that repeats the current status opens no period.
    A change dated before the ticket's creation takes effect at creation.
    """
    creation = when(
        ~col("is_change"),
        struct(lit(1).alias("seq"), col("changed_at").alias("valid_from")),
    )
    starts = events.select(
        "ticket_id",
        struct(*STATUS_EVENT_ORDER).alias("start"),
        "status",
        creation.alias("first"),
    )
    starts = starts.union(
        seed_periods.select("ticket_id", "start", "status", struct("seq", "valid_from"))
    )
    first_period = coalesce("first", "earlier_first")
    return (
        Timeline.of_runs(starts, ["ticket_id"], ["start"], "status")
        .with_columns(one=lit(1))
        .scan(
            n_earlier=sum_before("one"),
            earlier_first=previous_non_null("first"),
            end=next_non_null("start"),
        )
        .rows()
        .filter(first_period.isNotNull())
        .select(
            "ticket_id",
            (first_period["seq"] + col("n_earlier")).alias("seq"),
            "status",
            greatest("start.changed_at", first_period["valid_from"]).alias(
                "valid_from"
            ),
            when(
                col("end").isNotNull(),
                greatest("end.changed_at", first_period["valid_from"]),
            ).alias("valid_to"),
            "start",
            "end",
        )
    )


class StatusHistory:
    """Persisted status periods, corrected as late events arrive.

    Every event is logged, even if it opens no period, because a late-arriving earlier change can turn it into a
    transition. `ended` periods are stored separately from each ticket's `current` period, so in-order changes
    only append to `ended`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, first_load: SourceLoad | None = None
    ):
        self.store = Store(spark, folder, first_load)
        id_partition = self.store.id_block("ticket_id")
        self.events = Table(
            self.store, "events", STATUS_EVENT_SCHEMA, STATUS_EVENT_KEY, id_partition
        )
        self.ended = Table(
            self.store, "ended", PERIOD_SCHEMA, ["ticket_id", "seq"], id_partition
        )
        self.current = Table(
            self.store, "current", PERIOD_SCHEMA, ["ticket_id"], id_partition
        )

    def merge(self, events: DataFrame) -> None:
        """Merge a batch of `status_events`, which may arrive out of order.

        Each ticket is rebuilt from the period containing its earliest new event. Earlier periods are unchanged.
        """
        with self.store.commit():
            is_first_load = not self.events.folders()
            replay_events, partitions = self.events.append_unseen(events)
            stale = seed_periods = self._stored([])
            if not is_first_load:
                replay_events, stale = self._affected_by(replay_events, partitions)
                seed_periods = stale.filter("start < restart")
            rebuilt = materialize(
                status_periods(replay_events, seed_periods), "periods"
            )
            has_ended = col("end").isNotNull()
            run_concurrently(
                self.store.spark,
                lambda: self.ended.replace(
                    stale.filter(has_ended), rebuilt.filter(has_ended)
                ),
                lambda: self.current.replace(
                    stale.filter(~has_ended), rebuilt.filter(~has_ended), partitions
                ),
            )

    def periods(self) -> DataFrame:
        """Return `(ticket_id, seq, status, change_id, valid_from, valid_to)` for every period."""
        change_id = when(col("start.is_change"), col("start.change_id")).alias(
            "change_id"
        )
        return self._stored().select(
            "ticket_id", "seq", "status", change_id, "valid_from", "valid_to"
        )

    def _affected_by(
        self, new_events: DataFrame, partitions: list[str]
    ) -> list[DataFrame]:
        """Return the events to replay and periods to rebuild from each ticket's earliest new event (`restart`) on."""
        position = struct(*STATUS_EVENT_ORDER)
        restarts = materialize(
            new_events.groupBy("ticket_id").agg(F.min(position).alias("restart")),
            "restarts",
        )
        events = lookup_join(
            self.events.read(partitions), restarts, ["ticket_id"]
        ).filter(position >= col("restart"))
        periods = lookup_join(self._stored(partitions), restarts, ["ticket_id"]).filter(
            "end IS NULL OR end > restart"
        )
        return run_concurrently(
            self.store.spark,
            lambda: materialize_for_reuse(events, "replayed"),
            lambda: materialize(periods, "stale-periods"),
        )

    def _stored(self, partitions: list[str] | None = None) -> DataFrame:
        return self.ended.read(partitions).unionByName(self.current.read(partitions))


def ticket_status_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    since: datetime = MIN_TIMESTAMP,
) -> DataFrame:
    """Merge status events into the history in batches by arrival time and return the stored periods."""
    tickets, changes = read_tables(spark, data_dir, "tickets", "ticket_changes")
    load = SourceLoad(changes, "received_at", "ticket_id")
    history = StatusHistory(
        spark, work_dir or scratch_path(spark, "status-history"), load
    )
    check_resumable(history.store, since)
    # Tickets have no arrival timestamp, so `since` cannot be used to select the new ones.
    events = status_events(
        history.current.unseen(tickets),
        changes.filter(col("received_at") >= ntz_literal(since)),
    )
    for batch in split_by_arrival(events, "received_at", 2):
        history.merge(batch)
    return history.periods()
