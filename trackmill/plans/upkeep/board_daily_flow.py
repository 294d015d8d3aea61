"""Daily ticket counts per board and status for cumulative flow charts.

Counts are partitioned by month. Late-arriving changes can alter past days; only the affected months are overwritten.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from trackmill.functions.timestamps import ntz_literal
from trackmill.plans.tracker import OPEN, status_events
from trackmill.runtime.scratch import materialize_for_reuse, scratch_path
from trackmill.sources.deliveries import (
    MIN_TIMESTAMP,
    check_resumable,
    split_by_arrival,
)
from trackmill.sources.store import Store, Table, month_partition
from trackmill.sources.tables import read_tables

REPORTING_YEAR = 2024
DAILY_EVENT_KEY = ["ticket_id", "day", "is_change"]
DAILY_EVENT_SCHEMA = """ticket_id BIGINT, day DATE, is_change BOOLEAN,
    event STRUCT<changed_at: TIMESTAMP_NTZ, change_id: BIGINT, status: STRING, board_id: BIGINT>"""
DELTA_SCHEMA = "board_id BIGINT, status STRING, day DATE, net BIGINT, entered BIGINT"
FLOW_SCHEMA = (
    "board_id BIGINT, flow_date DATE, status STRING, n_tickets BIGINT, n_entered BIGINT"
)


def compact_daily_events(events: DataFrame, year: int) -> DataFrame:
    """Return each ticket's creation event and latest change per day as `DAILY_EVENT_SCHEMA` rows.

    No other event can affect a count. Dates before `year` are clamped to December 31 of the previous year, so
    partial aggregation emits at most 368 rows per ticket from each input partition.
    """
    day = greatest(col("changed_at").cast("date"), lit(date(year - 1, 12, 31)))
    latest = F.max(struct("changed_at", "change_id", "status", "board_id")).alias(
        "event"
    )
    return (
        events.withColumn("day", day)
        .filter(F.year("day") <= year)
        .groupBy(*DAILY_EVENT_KEY)
        .agg(latest)
    )


def filter_new_daily_events(
    daily_events: DataFrame, existing_events: DataFrame
) -> DataFrame:
    """Return the `daily_events` that have no identical or later event for the same key in `existing_events`."""
    key_conditions = [
        col(f"new.{name}") == col(f"known.{name}") for name in DAILY_EVENT_KEY
    ]
    is_stale = col("new.event") <= col("known.event")
    return daily_events.alias("new").join(
        existing_events.alias("known"), [*key_conditions, is_stale], "left_anti"
    )


def status_deltas(existing_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the count deltas, as `DELTA_SCHEMA` rows, from adding `new_events` to `existing_events`.

    A ticket that ends a day in a new status contributes +1 to that status and -1 to its previous one. Each ticket's
    history is replayed twice: with sign -1 to retract the existing version, and with sign +1 to apply the updated one.
    """
    signed_events = existing_events.withColumn(
        "sign", explode(lit([-1, 1]))
    ).unionByName(new_events.withColumn("sign", lit(1)))
    last_change = F.max(when(col("is_change"), col("event")))
    window = Window.partitionBy("ticket_id", "sign").orderBy("day")
    return _sum_deltas(
        signed_events.groupBy("ticket_id", "sign", "day")
        .agg(
            F.max("event.board_id").alias("board_id"),
            last_change["status"].alias("status"),
        )
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(window)
                for name in ("board_id", "status")
            }
        )
        .filter(col("board_id").isNotNull())
        .fillna({"status": OPEN})
        .withColumn("previous", lag("status").over(window))
        .filter(~col("status").eqNullSafe(col("previous")))
        .selectExpr(
            "board_id",
            "day",
            "stack(2, status, sign, sign, previous, -sign, 0) AS (status, net, entered)",
        )
        .filter(col("status").isNotNull())
    )


def daily_counts(deltas: DataFrame, year: int) -> DataFrame:
    """Build `FLOW_SCHEMA` rows from running sums of `deltas`. Only aggregates are exploded by day, never tickets."""
    window = Window.partitionBy("board_id", "status").orderBy("day")
    last_day = coalesce(date_sub(lead("day").over(window), 1), lit(date(year, 12, 31)))
    return (
        _sum_deltas(deltas)
        .withColumns({"n_tickets": F.sum("net").over(window), "last_day": last_day})
        .withColumn("age", explode(sequence(lit(0), datediff("last_day", "day"))))
        .select(
            "board_id",
            date_add("day", "age").alias("flow_date"),
            "status",
            "n_tickets",
            when(col("age") == 0, col("entered")).otherwise(0).alias("n_entered"),
        )
        .filter(F.year("flow_date") == year)
        .filter((col("n_tickets") != 0) | (col("n_entered") != 0))
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("board_id", "status", "day")
        .agg(F.sum("net").alias("net"), F.sum("entered").alias("entered"))
        .filter((col("net") != 0) | (col("entered") != 0))
    )


class DailyFlow:
    """Incrementally maintained daily counts for one year. Each year requires a separate folder."""

    def __init__(self, spark: SparkSession, folder: str, year: int = REPORTING_YEAR):
        self.year = year
        self.store = Store(spark, folder)
        self.day_ends = Table(
            self.store,
            "day_ends",
            DAILY_EVENT_SCHEMA,
            partition=self.store.id_block("ticket_id"),
        )
        self.moves = Table(self.store, "moves", DELTA_SCHEMA)
        self.counts = Table(
            self.store, "counts", FLOW_SCHEMA, partition=month_partition("flow_date")
        )

    def unfiled(self, tickets: DataFrame) -> DataFrame:
        """Return the `tickets` whose creation event has not been merged yet."""
        return tickets.join(
            self.day_ends.read().filter(~col("is_change")), "ticket_id", "left_anti"
        )

    def merge(self, events: DataFrame) -> list[str]:
        """Merge a batch of `status_events`, overwrite the months whose counts change, and return those months.

        Only tickets in the batch are recomputed: their old deltas are retracted and their new ones applied.
        """
        with self.store.commit():
            stored_year = self.store.staged()["properties"].setdefault(
                "year", self.year
            )
            if stored_year != self.year:
                raise ValueError(
                    f"{self.store.path} holds the counts of {stored_year}, not those of {self.year}"
                )
            incoming_events = materialize_for_reuse(
                compact_daily_events(events, self.year), "day-ends"
            )
            existing_events = materialize_for_reuse(
                self.day_ends.matching(incoming_events, ["ticket_id"]),
                "touched-tickets",
            )
            new_events = self.day_ends.write(
                filter_new_daily_events(incoming_events, existing_events)
            ).rows
            deltas = self.moves.write(status_deltas(existing_events, new_events)).rows
            # At most twelve month partition values are collected to the driver.
            affected_months = (
                daily_counts(deltas, self.year)
                .select(month_partition("flow_date"))
                .distinct()
            )
            months = sorted(month for (month,) in affected_months.collect())
            updated_counts = daily_counts(self.moves.read(), self.year).filter(
                month_partition("flow_date").isin(months)
            )
            self.counts.write(updated_counts, replacing=months)
        return months


def board_daily_flow(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    since: datetime = MIN_TIMESTAMP,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Publish daily counts per board and status, update them with late-arriving events, and read them back."""
    tickets, changes = read_tables(spark, data_dir, "tickets", "ticket_changes")
    flow = DailyFlow(spark, work_dir or scratch_path(spark, "daily-flow"), year)
    check_resumable(flow.store, since)
    # Tickets have no arrival timestamp, so `since` cannot be used to identify new ones.
    events = status_events(
        flow.unfiled(tickets), changes.filter(col("received_at") >= ntz_literal(since))
    )
    for batch in split_by_arrival(events, "received_at", 2):
        flow.merge(batch)
    return flow.counts.read()
