"""Post logged time to a journal at each month-end close.

Invoices are based on closed months, so those are immutable. Late entries, corrections and deletions are posted as
adjustments in the month they arrive, against the account for the work's original board and month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    greatest,
    isnotnull,
    lead,
    lit,
    struct,
    trunc,
    when,
)

from trackmill.operators.skew import lookup_join
from trackmill.plans.tracker import MAX_ENTRY_MINUTES
from trackmill.runtime.scratch import scratch_path
from trackmill.sources.store import Store, Table, month_partition
from trackmill.sources.tables import read_tables

ACCOUNT_KEY = ["board_id", "work_month"]
JOURNAL_SCHEMA = "posting_month DATE, entry_id BIGINT, board_id BIGINT, work_month DATE, minutes BIGINT"


def compute_journal_postings(
    worklogs: DataFrame, tickets: DataFrame, posted: DataFrame, first_month: Column
) -> DataFrame:
    """Compute the postings (`JOURNAL_SCHEMA`) from `first_month` on, given the earlier months' postings in `posted`.

    Each close posts an entry's highest revision to date and reverses its previous posting. Revisions are
    pre-aggregated by month before the shuffle, so an entry's window holds at most one row per month.
    """
    posting_month = greatest(_truncate_to_month("recorded_at"), first_month).alias(
        "posting_month"
    )
    is_postable = (
        ~col("is_deleted")
        & isnotnull("started_at")
        & col("spent_minutes").between(1, MAX_ENTRY_MINUTES)
    )
    state = struct(
        "revision",
        "ticket_id",
        _truncate_to_month("started_at").alias("work_month"),
        when(is_postable, col("spent_minutes")).alias("minutes"),
    )
    entry_window = Window.partitionBy("entry_id").orderBy("posting_month")
    states = (
        worklogs.groupBy("entry_id", posting_month)
        .agg(F.max(state).alias("state"))
        .withColumns(
            {
                "state": F.max("state").over(entry_window),
                "next_month": lead("posting_month").over(entry_window),
            }
        )
        .select("entry_id", "posting_month", "next_month", "state.*")
        .filter(isnotnull("minutes"))
    )
    with_board = lookup_join(
        states,
        tickets.select("ticket_id", "board_id"),
        ["ticket_id"],
        "left",
        keys_from=worklogs,
    )
    signed_postings = with_board.selectExpr(
        "entry_id",
        *ACCOUNT_KEY,
        "stack(2, posting_month, minutes, next_month, -minutes) AS (posting_month, minutes)"
    )
    reversals = posted.withColumns(
        {"posting_month": first_month, "minutes": -col("minutes")}
    )
    return (
        signed_postings.filter(isnotnull("posting_month"))
        .unionByName(reversals)
        .groupBy("posting_month", "entry_id", *ACCOUNT_KEY)
        .agg(F.sum("minutes").alias("minutes"))
        .filter("minutes != 0")
    )


class TimeJournal:
    """A persisted journal with one write-once partition per closed month."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)
        self.movements = Table(
            self.store,
            "movements",
            JOURNAL_SCHEMA,
            ["entry_id"],
            month_partition("posting_month"),
        )

    def close(self, worklogs: DataFrame, tickets: DataFrame, through: date) -> None:
        """Close all open months up to and including the one containing `through`, given all `worklogs` to date.

        A late-arriving revision dated in a closed month is posted in the first open month.
        """
        through = through.replace(day=1)
        closed_through = self.store.manifest()["properties"].get("closed_through")
        if closed_through and through <= date.fromisoformat(closed_through):
            return
        first_month = add_months(lit(closed_through).cast("date"), 1)
        worklogs_to_date = worklogs.filter(
            _truncate_to_month("recorded_at") <= lit(through.isoformat()).cast("date")
        )
        with self.store.commit():
            self.movements.write(
                compute_journal_postings(
                    worklogs_to_date, tickets, self.movements.read(), first_month
                )
            )
            self.store.staged()["properties"]["closed_through"] = through.isoformat()

    def statements(self) -> DataFrame:
        """Return added minutes, reversed minutes and the running balance per closed month and account with postings."""
        account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("posting_month")
        return (
            self.movements.read()
            .groupBy("posting_month", *ACCOUNT_KEY)
            .agg(
                F.sum(greatest("minutes", lit(0))).alias("added_minutes"),
                F.sum(greatest(-col("minutes"), lit(0))).alias("reversed_minutes"),
            )
            .withColumn(
                "balance_minutes",
                F.sum(col("added_minutes") - col("reversed_minutes")).over(
                    account_window
                ),
            )
        )


def _truncate_to_month(timestamp_col: str) -> Column:
    return trunc(col(timestamp_col).cast("date"), "month")


def worklog_month_close(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Close the earlier months of logged time, then the latest month, and return the monthly account statements."""
    worklogs, tickets = read_tables(spark, data_dir, "worklogs", "tickets")
    journal = TimeJournal(spark, work_dir or scratch_path(spark, "journal"))
    first_month, last_month = worklogs.agg(
        F.min(_truncate_to_month("recorded_at")),
        F.max(_truncate_to_month("recorded_at")),
    ).first()
    if first_month != last_month:
        journal.close(worklogs, tickets, through=last_month - date.resolution)
    if last_month is not None:
        journal.close(worklogs, tickets, through=last_month)
    return journal.statements()
