"""Shared business rules and transformations for the raw tracker tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, struct, trim, when

from trackmill.functions.text import clean
from trackmill.functions.timestamps import hours_between
from trackmill.operators.skew import lookup_join
from trackmill.runtime.scratch import materialize_for_reuse

OPEN = "open"
DONE = "done"
CANCELLED = "cancelled"
STARTED_STATUSES = ["in_progress", "blocked", "in_review"]
CLOSED_STATUSES = [DONE, CANCELLED]
# Sentinel assignee for unassigned tickets, used where null would be mistaken for "not changed".
UNASSIGNED = ""

# The default cutoff for point-in-time reports, archiving and model training: the end of the third quarter.
QUARTER_END = datetime(2024, 10, 1)
# The default end of the observation window: open intervals are measured up to this timestamp.
YEAR_END = datetime(2025, 1, 1)

# Time entries longer than a day are assumed to come from a timer that was left running.
MAX_ENTRY_MINUTES = 24 * 60

STATUS_EVENT_SCHEMA = """ticket_id BIGINT, is_change BOOLEAN, changed_at TIMESTAMP_NTZ, change_id BIGINT,
    status STRING, board_id BIGINT"""
STATUS_EVENT_KEY = ["ticket_id", "is_change", "change_id"]
STATUS_EVENT_ORDER = ["is_change", "changed_at", "change_id"]


def new_value_of(field: str) -> Column:
    """Return the cleaned `new_value` for changes to `field`, or null for blank values and other fields."""
    return when(col("field_name") == field, clean("new_value"))


def estimate_or_zero() -> Column:
    """Return the ticket's original estimate in minutes, treating null and negative values as zero."""
    return greatest("estimate_minutes", lit(0)).cast("long")


def status_changes(changes: DataFrame) -> DataFrame:
    """Return non-blank status changes with the cleaned value as `status`. Duplicates are kept."""
    status_updates = changes.filter(col("field_name") == "status").withColumn(
        "status", clean("new_value")
    )
    return status_updates.filter(trim("new_value") != "").drop(
        "field_name", "new_value"
    )


def status_events(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Union ticket creations and status changes into `STATUS_EVENT_SCHEMA`, plus the arrival time `received_at`.

    A creation is an 'open' event that sorts first in `STATUS_EVENT_ORDER` and is the only event with a `board_id`.
    Sorting both together lets callers forward-fill ticket attributes onto changes, avoiding a join shuffle.
    """
    creation_events = tickets.select(
        "ticket_id",
        lit(False).alias("is_change"),
        col("created_at").alias("changed_at"),
        lit(0).cast("long").alias("change_id"),
        lit(OPEN).alias("status"),
        "board_id",
        col("created_at").alias("received_at"),
    )
    change_events = status_changes(changes).select(
        "ticket_id",
        lit(True).alias("is_change"),
        "changed_at",
        "change_id",
        "status",
        "received_at",
    )
    return creation_events.unionByName(change_events, allowMissingColumns=True)


def latest_statuses(changes: DataFrame) -> DataFrame:
    """Return `(ticket_id, changed_at, status)` for each ticket's latest status change."""
    latest = F.max(struct("changed_at", "change_id", "status")).alias("latest")
    per_ticket = status_changes(changes).groupBy("ticket_id").agg(latest)
    return per_ticket.select("ticket_id", "latest.changed_at", "latest.status")


def unfinished_tickets(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the tickets that are not currently closed, with their latest `status`."""
    statuses = latest_statuses(changes).select("ticket_id", "status")
    current = tickets.join(statuses, "ticket_id", "left").fillna({"status": OPEN})
    return current.filter(~col("status").isin(CLOSED_STATUSES))


def finished_tickets(
    tickets: DataFrame, changes: DataFrame, statuses: Sequence[str] = (DONE,)
) -> DataFrame:
    """Return `(ticket_id, board_id, finished_at, lead_hours)` for each finished ticket.

    `finished_at` is the time of the first change to one of `statuses` at or after ticket creation.
    """
    finish_events = (
        status_changes(changes)
        .filter(col("status").isin(*statuses))
        .select("ticket_id", "changed_at")
    )
    creation_events = tickets.select("ticket_id", "board_id", "created_at")
    return (
        lookup_join(
            materialize_for_reuse(finish_events, "finishes"),
            creation_events,
            ["ticket_id"],
            repeatable=True,
        )
        .filter(col("changed_at") >= col("created_at"))
        .groupBy("ticket_id", "board_id", "created_at")
        .agg(F.min("changed_at").alias("finished_at"))
        .withColumn("lead_hours", hours_between(col("created_at"), col("finished_at")))
        .drop("created_at")
    )


def latest_revisions(worklogs: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest revision of each time entry, including deleted entries, plus any extra `aggregates`."""
    # Rows with the same revision are identical, so a per-column max_by is safe and still allows hash aggregation.
    fields = ("is_deleted", "ticket_id", "member_id", "started_at", "spent_minutes")
    return worklogs.groupBy("entry_id").agg(
        F.max("revision").alias("revision"),
        *(max_by(field, "revision").alias(field) for field in fields),
        *aggregates,
    )


def valid_time_entries(worklogs: DataFrame) -> DataFrame:
    """Return `(ticket_id, member_id, started_at, spent_minutes)` for non-deleted entries with a valid start and duration."""
    is_valid = col("started_at").isNotNull() & col("spent_minutes").between(
        1, MAX_ENTRY_MINUTES
    )
    valid_entries = latest_revisions(worklogs).filter(~col("is_deleted") & is_valid)
    return valid_entries.select("ticket_id", "member_id", "started_at", "spent_minutes")


def links_of_type(links: DataFrame, link_type: str) -> DataFrame:
    """Return `(source, target)` edges of `link_type`, excluding self-loops. Duplicates are kept."""
    edges = links.filter(col("link_type") == link_type).select(
        col("from_ticket_id").alias("source"), col("to_ticket_id").alias("target")
    )
    return edges.filter(col("source") != col("target"))


def known_links(
    links: DataFrame, tickets: DataFrame, link_type: str, *source_columns: Column
) -> DataFrame:
    """Return `(source, target)` edges of `link_type` with both endpoints in `tickets`, excluding self-loops.

    Duplicates may remain. `source_columns` are extra output columns computed from the source ticket's row.
    """
    edges = links_of_type(links, link_type)
    sources = tickets.select(col("ticket_id").alias("source"), *source_columns)
    targets = tickets.select(col("ticket_id").alias("target"))
    edges_with_source = lookup_join(edges, sources, ["source"], repeatable=True)
    return lookup_join(
        edges_with_source, targets, ["target"], "left_semi", keys_from=edges
    )


def ids_by_name(df: DataFrame, name_column: str, id_column: str) -> DataFrame:
    """Map each login, ticket key or board code to one id. Duplicate names resolve to the smallest id."""
    return df.groupBy(name_column).agg(F.min(id_column).alias(id_column))


def assignments(changes: DataFrame, members: DataFrame) -> DataFrame:
    """Return `(change_id, ticket_id, changed_at, member_id)` for assignments to `members`. Duplicates may remain."""
    assignee_changes = changes.filter(
        (col("field_name") == "assignee") & (trim("new_value") != "")
    ).select("change_id", "ticket_id", "changed_at", clean("new_value").alias("login"))
    return lookup_join(
        assignee_changes,
        ids_by_name(members, "login", "member_id"),
        ["login"],
        repeatable=True,
    ).drop("login")
