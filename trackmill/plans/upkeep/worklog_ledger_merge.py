"""Maintain a validated ledger of active time entries by merging their revisions and deletions.

Billing needs one up-to-date row per entry. Invalid entries stay in the ledger with a verdict so they can be corrected.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from trackmill.operators.skew import lookup_join, prefilter_by_keys
from trackmill.plans.tracker import MAX_ENTRY_MINUTES, latest_revisions
from trackmill.runtime.scratch import materialize_for_reuse, scratch_path
from trackmill.sources.deliveries import (
    MIN_TIMESTAMP,
    check_resumable,
    split_by_arrival,
)
from trackmill.sources.store import Store, Table
from trackmill.sources.tables import SCHEMAS, read_tables

ENTRY_SCHEMA = """entry_id BIGINT, revision INT, ticket_id BIGINT, member_id BIGINT, started_at TIMESTAMP_NTZ,
    spent_minutes INT, n_revisions BIGINT, verdict STRING, is_deleted BOOLEAN"""
UNKNOWN_TICKET = "unknown_ticket"


def validate_entries(entries: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add `verdict`: the first of 'incomplete', 'bad_minutes' and 'unknown_ticket' that applies, or 'ok'."""
    is_incomplete = (
        isnull("ticket_id")
        | isnull("member_id")
        | isnull("started_at")
        | isnull("spent_minutes")
    )
    verdict = (
        when(is_incomplete, "incomplete")
        .when(~col("spent_minutes").between(1, MAX_ENTRY_MINUTES), "bad_minutes")
        .when(isnull("ticket_known"), UNKNOWN_TICKET)
        .otherwise("ok")
    )
    ticket_lookup = prefilter_by_keys(
        tickets.select("ticket_id", lit(True).alias("ticket_known")),
        entries,
        ["ticket_id"],
    )
    return lookup_join(entries, ticket_lookup, ["ticket_id"], "left").select(
        *entries.columns, verdict.alias("verdict")
    )


class WorklogLedger:
    """A persisted ledger that holds the highest revision of each entry.

    Deleted entries are kept as tombstones so that a late-arriving older revision cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)
        id_partition = self.store.id_block("entry_id")
        self.revisions = Table(
            self.store,
            "revisions",
            SCHEMAS["worklogs"],
            ["entry_id", "revision"],
            id_partition,
        )
        self.entries = Table(
            self.store, "entries", ENTRY_SCHEMA, ["entry_id"], id_partition
        )

    def merge(self, worklogs: DataFrame, tickets: DataFrame) -> None:
        """Atomically apply a batch of revisions and validate the affected entries against `tickets`."""
        with self.store.commit():
            new_revisions, partitions = self.revisions.append_unseen(worklogs)
            candidates = self.entries.matching(
                new_revisions, ["entry_id"], partitions
            ).unionByName(
                new_revisions.withColumn("n_revisions", lit(1)),
                allowMissingColumns=True,
            )
            latest = latest_revisions(
                candidates, F.sum("n_revisions").alias("n_revisions")
            )
            self.entries.upsert(
                validate_entries(materialize_for_reuse(latest, "winners"), tickets),
                partitions,
            )

    def recheck(self, tickets: DataFrame) -> None:
        """Revalidate 'unknown_ticket' entries and update those whose ticket has since arrived in `tickets`."""
        if not self.entries.folders():
            return
        is_orphan = col("verdict") == UNKNOWN_TICKET
        with self.store.commit():
            orphans = materialize_for_reuse(
                self.entries.read().filter(is_orphan).drop("verdict"), "waiting-entries"
            )
            self.entries.upsert(validate_entries(orphans, tickets).filter(~is_orphan))

    def live(self) -> DataFrame:
        """Return the non-deleted entries with their revision count and verdict."""
        return self.entries.read().filter(~col("is_deleted")).drop("is_deleted")


def worklog_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    since: datetime = MIN_TIMESTAMP
) -> DataFrame:
    """Merge time entry revisions into the ledger in batches and return the active entries."""
    worklogs, tickets = read_tables(spark, data_dir, "worklogs", "tickets")
    ledger = WorklogLedger(spark, work_dir or scratch_path(spark, "worklog-ledger"))
    check_resumable(ledger.store, since)
    ledger.recheck(tickets)
    for batch in split_by_arrival(worklogs, "recorded_at", since=since):
        ledger.merge(batch, tickets)
    return ledger.live()
