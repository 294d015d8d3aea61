"""Enforce the retention policy by deleting expired tickets and their related records without breaking retained tickets.

A ticket depends on its parent and on any tickets it is marked a duplicate of, so those are retained as long as it is.
The purge operates on stored copies and never modifies the raw tables.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    max_by,
    when,
)

from trackmill.functions.timestamps import ntz_literal
from trackmill.operators.reachability import reachable_from
from trackmill.operators.skew import lookup_join
from trackmill.plans.tracker import CLOSED_STATUSES, latest_statuses, links_of_type
from trackmill.runtime.scratch import materialize, scratch_path
from trackmill.runtime.threads import run_concurrently
from trackmill.sources.store import Store, Table
from trackmill.sources.tables import SCHEMAS, read_table

CLOSED_BEFORE = datetime(2024, 7, 1)
# The id column used to partition and sort each table's copy.
TICKET_ID_COLUMNS = {
    "tickets": "ticket_id",
    "ticket_changes": "ticket_id",
    "ticket_comments": "ticket_id",
    "ticket_links": "from_ticket_id",
    "worklogs": "entry_id",
}
COUNT_COLUMNS = {
    "ticket_changes": "n_changes",
    "ticket_comments": "n_comments",
    "ticket_links": "n_links",
    "worklogs": "n_worklogs",
}
LOG_SCHEMA = ", ".join(
    [
        "ticket_id BIGINT, purged BOOLEAN",
        *(f"{name} BIGINT" for name in COUNT_COLUMNS.values()),
    ]
)


class PurgeError(RuntimeError):
    """The remaining and deleted row counts do not sum to the original count, so nothing was published."""


def expired_tickets(
    tickets: DataFrame, changes: DataFrame, links: DataFrame, closed_before: datetime
) -> DataFrame:
    """Return `(ticket_id, purged)` for tickets whose latest status change closed them before the cutoff.

    `purged` is true unless a retained ticket depends on the ticket, directly or transitively.
    """
    closed = latest_statuses(changes).filter(col("status").isin(CLOSED_STATUSES))
    closed = closed.filter(col("changed_at") < ntz_literal(closed_before)).select(
        "ticket_id", lit(True).alias("expired")
    )
    expiry_flags = materialize(
        tickets.select("ticket_id", "parent_id").join(closed, "ticket_id", "left"),
        "expiry",
    )
    expired = expiry_flags.filter("expired").select("ticket_id")

    dependencies = expiry_flags.selectExpr(
        "ticket_id AS source", "parent_id AS target"
    ).union(links_of_type(links, "duplicates"))
    edges_to_expired = lookup_join(
        dependencies, expired.toDF("target"), ["target"], "left_semi"
    )
    edges_to_expired = lookup_join(
        edges_to_expired,
        expiry_flags.selectExpr("ticket_id AS source", "expired"),
        ["source"],
        keys_from=dependencies,
    )
    edges_to_expired = materialize(edges_to_expired, "needs")
    seeds = edges_to_expired.filter("expired IS NULL").select(
        col("target").alias("node")
    )
    retained = reachable_from(
        seeds, edges_to_expired.filter("expired").select("source", "target")
    )
    retained = retained.select(
        col("node").alias("ticket_id"), lit(False).alias("purged")
    )
    return expired.join(retained, "ticket_id", "left").fillna({"purged": True})


class TrackerRetentionStore:
    """Stored `copies` of the tracker tables, and an audit `log` of the purge decision for each expired ticket.

    A purge commits all tables atomically. Replaced files stay on disk until the store's owner removes them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = store = Store(spark, folder)
        self.copies = {
            name: Table(store, name, SCHEMAS[name], [key], store.id_block(key))
            for name, key in TICKET_ID_COLUMNS.items()
        }
        self.log = Table(
            store, "log", LOG_SCHEMA, ["ticket_id"], store.id_block("ticket_id")
        )

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Run the initial load of the copies. Later calls are no-ops, since reloading would restore purged rows."""
        if self.store.manifest()["version"] == 0:
            with self.store.commit():
                run_concurrently(
                    self.store.spark,
                    *(
                        partial(self.copies[name].write, tables[name])
                        for name in TICKET_ID_COLUMNS
                    ),
                )

    def purge(self, closed_before: datetime = CLOSED_BEFORE) -> None:
        """Delete the tickets that `expired_tickets` flags as `purged`, with their changes, comments, links and time entries.

        All revisions of a time entry are deleted if the ticket it last referenced is purged. Only partitions
        containing deleted rows are rewritten.
        """
        with self.store.commit():
            snapshot = {name: table.read() for name, table in self.copies.items()}
            decisions = expired_tickets(
                snapshot["tickets"],
                snapshot["ticket_changes"],
                snapshot["ticket_links"],
                closed_before,
            )
            decisions = materialize(decisions, "fates")
            purge_targets = _Victims(
                decisions.filter("purged").select("ticket_id"), snapshot["worklogs"]
            )
            delete_counts = (
                self._losses(name, purge_targets.mark(name, df))
                for name, df in snapshot.items()
            )
            delete_counts = materialize(
                reduce(DataFrame.union, delete_counts), "losses"
            )

            deletes_by_table = delete_counts.groupBy("copy").agg(
                collect_set("partition"), F.sum("count")
            )
            run_concurrently(
                self.store.spark,
                *(
                    partial(self._rewrite, purge_targets, *table_deletes)
                    for table_deletes in deletes_by_table.collect()
                ),
                lambda: self.log.upsert(
                    _build_purge_log(decisions, delete_counts).subtract(self.log.read())
                ),
            )

    def _rewrite(
        self,
        purge_targets: "_Victims",
        table_name: str,
        partitions: list[str],
        n_deleted: int,
    ) -> None:
        """Rewrite a table's `partitions` without `purge_targets`, and verify that exactly `n_deleted` rows were removed."""
        existing_rows = self.copies[table_name].read(partitions)
        remaining_rows = (
            self.copies[table_name]
            .write(
                purge_targets.mark(table_name, existing_rows).filter(
                    "size(owners) = 0"
                ),
                partitions,
            )
            .rows
        )
        if (n_remaining := remaining_rows.count()) + n_deleted != (
            n_before := existing_rows.count()
        ):
            raise PurgeError(
                f"{table_name} had {n_before} rows, but {n_remaining} are left and {n_deleted} were deleted"
            )

    def _losses(self, table_name: str, marked_rows: DataFrame) -> DataFrame:
        """Count the rows to delete from a table, grouped by partition and set of owning tickets."""
        group_columns = lit(table_name).alias("copy"), self.copies[
            table_name
        ].partition.alias("partition")
        return (
            marked_rows.filter("size(owners) > 0")
            .groupBy(*group_columns, "owners")
            .count()
        )


class _Victims:
    """The tickets to purge and their associated time entries."""

    def __init__(self, purged: DataFrame, worklogs: DataFrame):
        self._tickets = purged.select("ticket_id", col("ticket_id").alias("owner"))
        revisions_by_entry = worklogs.filter("ticket_id IS NOT NULL").groupBy(
            "entry_id"
        )
        entries = revisions_by_entry.agg(
            max_by("ticket_id", "revision").alias("ticket_id")
        )
        entries = lookup_join(entries, self._tickets, ["ticket_id"], keys_from=worklogs)
        self._entries = materialize(
            entries.select("entry_id", "owner"), "purged-entries"
        )

    def mark(self, table_name: str, df: DataFrame) -> DataFrame:
        """Add an `owners` column with the distinct ids of the purged tickets whose deletion cascades to each row."""
        owner_lookup = self._entries if table_name == "worklogs" else self._tickets
        join_keys = (
            ["from_ticket_id", "to_ticket_id"]
            if table_name == "ticket_links"
            else [TICKET_ID_COLUMNS[table_name]]
        )
        marked_rows = df
        for column in join_keys:
            marked_rows = lookup_join(
                marked_rows,
                owner_lookup.toDF(column, f"{column}_owner"),
                [column],
                "left",
                keys_from=df,
            )
        owners = array(*(f"{column}_owner" for column in join_keys))
        return marked_rows.withColumn("owners", array_distinct(array_compact(owners)))


def _build_purge_log(decisions: DataFrame, delete_counts: DataFrame) -> DataFrame:
    by_ticket = delete_counts.select(
        "copy", "count", explode("owners").alias("ticket_id")
    ).groupBy("ticket_id")
    counts = (
        F.sum(when(col("copy") == name, col("count"))).alias(column)
        for name, column in COUNT_COLUMNS.items()
    )
    return decisions.join(by_ticket.agg(*counts), "ticket_id", "left").fillna(
        0, list(COUNT_COLUMNS.values())
    )


def ticket_retention_purge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    closed_before: datetime = CLOSED_BEFORE,
) -> DataFrame:
    """Delete expired tickets and their related records from stored copies of the tables, and return the purge log."""
    retention_store = TrackerRetentionStore(
        spark, work_dir or scratch_path(spark, "retained")
    )
    retention_store.load(
        {name: read_table(spark, data_dir, name) for name in TICKET_ID_COLUMNS}
    )
    retention_store.purge(closed_before)
    return retention_store.log.read()
