"""Maintain the current state of every ticket by merging field changes into the tickets as created.

The raw tickets are immutable, so without this table every reader would have to replay the changes.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from trackmill.functions.text import clean, strict_date
from trackmill.operators.skew import find_orphans
from trackmill.plans.tracker import OPEN
from trackmill.runtime.scratch import materialize, scratch_path
from trackmill.runtime.threads import run_concurrently
from trackmill.sources.deliveries import (
    DEFAULT_NUM_BATCHES,
    MIN_TIMESTAMP,
    check_resumable,
    split_by_arrival,
)
from trackmill.sources.spans import SourceLoad
from trackmill.sources.store import Store, Table
from trackmill.sources.tables import SCHEMAS, read_tables

FIELD_TYPES = {
    "status": "STRING",
    "priority": "STRING",
    "assignee": "STRING",
    "due_date": "DATE",
}
STATE_SCHEMA = "ticket_id BIGINT, n_changes BIGINT, updated_at TIMESTAMP_NTZ, " + ", ".join(
    f"{field} STRUCT<changed_at: TIMESTAMP_NTZ, change_id: BIGINT, value: {value_type}>"
    for field, value_type in FIELD_TYPES.items()
)


class TicketState:
    """A persisted table of current ticket states.

    Each field is versioned by the change that set it, so a late-arriving older change cannot overwrite it.
    Together with the log of merged changes, this makes merges idempotent and independent of batch order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, first_load: SourceLoad | None = None
    ):
        self.store = Store(spark, folder, first_load)
        id_partition = self.store.id_block("ticket_id")
        time_partition = self.store.period(col("received_at"))
        self.changes = Table(
            self.store,
            "changes",
            SCHEMAS["ticket_changes"],
            ["change_id"],
            time_partition,
        )
        self.quarantine = Table(
            self.store,
            "quarantine",
            SCHEMAS["ticket_changes"],
            ["change_id"],
            id_partition,
        )
        self.state = Table(
            self.store, "state", STATE_SCHEMA, ["ticket_id"], id_partition
        )

    def add_tickets(self, tickets: DataFrame) -> None:
        """Insert new tickets, applying any quarantined changes that arrived before them."""
        with self.store.commit():
            new_states = _initial_states(self.state.unseen(tickets))
            if self.quarantine.folders():
                new_states = _apply_changes(new_states, self.quarantine.read())
            self.state.write(new_states)

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes to the affected tickets and quarantine changes to unknown tickets."""
        with self.store.commit():
            new_changes = self.changes.append_unseen(changes).rows
            partitions = self.state.partitions_of(new_changes)
            old_states = materialize(
                self.state.matching(new_changes, ["ticket_id"], partitions),
                "touched-states",
            )
            run_concurrently(
                self.store.spark,
                lambda: self.state.replace(
                    old_states, _apply_changes(old_states, new_changes), partitions
                ),
                lambda: self.quarantine.write(
                    find_orphans(new_changes, old_states, ["ticket_id"])
                ),
            )

    def current(self) -> DataFrame:
        """Return `(ticket_id, status, priority, assignee, due_date, n_changes, updated_at)` for each ticket."""
        values = (col(field)["value"].alias(field) for field in FIELD_TYPES)
        return self.state.read().select("ticket_id", *values, "n_changes", "updated_at")

    def quarantined(self) -> DataFrame:
        """Return the quarantined changes whose ticket is still unknown."""
        return find_orphans(self.quarantine.read(), self.state.read(), ["ticket_id"])


def _versioned_value(value: Column) -> Column:
    return struct("changed_at", "change_id", value.alias("value"))


def _initial_states(tickets: DataFrame) -> DataFrame:
    """Build each ticket's initial state. Its null version fields sort before those of any change."""
    null_version = {
        "changed_at": lit(None).cast("timestamp_ntz"),
        "change_id": lit(None).cast("long"),
    }
    return tickets.withColumns(null_version).select(
        "ticket_id",
        lit(0).alias("n_changes"),
        col("created_at").alias("updated_at"),
        _versioned_value(lit(OPEN)).alias("status"),
        _versioned_value(clean("priority")).alias("priority"),
        _versioned_value(lit(None).cast("string")).alias("assignee"),
        _versioned_value(col("due_date")).alias("due_date"),
    )


def _changes_to_updates(changes: DataFrame) -> DataFrame:
    """Convert changes to the state schema. A blank value clears any field except status; invalid dates are ignored."""
    field, value = col("field_name"), col("value")
    due_date = strict_date(value)
    is_valid_due_date = value.isNull() | due_date.isNotNull()
    return changes.withColumn("value", clean("new_value")).select(
        "ticket_id",
        lit(1).alias("n_changes"),
        col("changed_at").alias("updated_at"),
        when((field == "status") & value.isNotNull(), _versioned_value(value)).alias(
            "status"
        ),
        when(field == "priority", _versioned_value(value)).alias("priority"),
        when(field == "assignee", _versioned_value(value)).alias("assignee"),
        when(
            (field == "due_date") & is_valid_due_date, _versioned_value(due_date)
        ).alias("due_date"),
    )


def _apply_changes(states: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply already deduplicated `changes` to `states`, ignoring changes to other tickets."""
    return (
        states.withColumn("known", lit(True))
        .unionByName(_changes_to_updates(changes), allowMissingColumns=True)
        .groupBy("ticket_id")
        .agg(
            F.sum("n_changes").alias("n_changes"),
            *(
                F.max(name).alias(name)
                for name in ("known", "updated_at", *FIELD_TYPES)
            ),
        )
        .filter("known")
    )


def ticket_state_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    since: datetime = MIN_TIMESTAMP,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Load the tickets, merge their changes in batches by arrival time, and return the stored state."""
    tickets, changes = read_tables(spark, data_dir, "tickets", "ticket_changes")
    load = SourceLoad(changes, "received_at", "ticket_id")
    state = TicketState(spark, work_dir or scratch_path(spark, "ticket-state"), load)
    check_resumable(state.store, since)
    _, batches = run_concurrently(
        spark,
        lambda: state.add_tickets(tickets),
        lambda: split_by_arrival(changes, "received_at", deliveries, since=since),
    )
    for batch in batches:
        state.merge(batch)
    return state.current()
