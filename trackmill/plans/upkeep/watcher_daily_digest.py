"""Build an outbox with one digest per member and day, summarising others' activity on the tickets they watch."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from trackmill.operators.skew import lookup_join
from trackmill.operators.timeline import Timeline, sum_before
from trackmill.plans.tracker import new_value_of
from trackmill.runtime.scratch import materialize, scratch_path
from trackmill.runtime.tasks import tune_task_size
from trackmill.sources.store import Store, Table
from trackmill.sources.tables import read_tables

COUNT_COLUMNS = ("n_changes", "n_comments")
DIGEST_KEY = ["member_id", "digest_date"]
LINE_KEY = [*DIGEST_KEY, "ticket_id"]
DIGEST_SCHEMA = """member_id BIGINT, digest_date DATE, n_changes BIGINT, n_comments BIGINT, n_tickets BIGINT,
    top_ticket_id BIGINT"""
LINE_SCHEMA = "member_id BIGINT, digest_date DATE, ticket_id BIGINT, n_changes BIGINT, n_comments BIGINT"


def find_watchers(
    tickets: DataFrame, changes: DataFrame, comments: DataFrame, members: DataFrame
) -> DataFrame:
    """Return `(ticket_id, member_id, since)` for the non-bot watchers of each known ticket.

    `since` is when the member first reported, commented on or was assigned to the ticket.
    """
    humans = members.filter(~col("is_bot"))
    assignees = changes.select(
        "ticket_id", "changed_at", new_value_of("assignee").alias("login")
    ).dropna()
    assignees = assignees.groupBy("ticket_id", "login").agg(
        F.min("changed_at").alias("since")
    )
    participants = (
        lookup_join(assignees, humans.select("login", "member_id"), ["login"])
        .select("ticket_id", "member_id", "since")
        .union(tickets.select("ticket_id", "reporter_id", "created_at"))
        .union(comments.select("ticket_id", "author_id", "posted_at"))
    )
    watchers = participants.groupBy("ticket_id", "member_id").agg(
        F.min("since").alias("since")
    )
    human_watchers = lookup_join(
        watchers,
        humans.select("member_id"),
        ["member_id"],
        "left_semi",
        keys_from=participants,
    )
    return lookup_join(
        human_watchers,
        tickets.select("ticket_id"),
        ["ticket_id"],
        "left_semi",
        keys_from=participants,
    )


def build_ticket_events(changes: DataFrame, comments: DataFrame) -> DataFrame:
    """Union and deduplicate changes and comments.

    Each event has `ticket_id`, `member_id`, `at`, `digest_date`, and a 1 in one of `COUNT_COLUMNS`.
    """
    edits = changes.selectExpr(
        "change_id",
        "ticket_id",
        "actor_id AS member_id",
        "changed_at AS at",
        "1 AS n_changes",
    )
    events = edits.union(
        comments.selectExpr("comment_id", "ticket_id", "author_id", "posted_at", "0")
    ).distinct()
    derived_cols = {
        "n_comments": 1 - col("n_changes"),
        "digest_date": col("at").cast("date"),
    }
    return events.drop("change_id").withColumns(derived_cols)


def build_digest_lines(watchers: DataFrame, events: DataFrame) -> DataFrame:
    """Return activity counts (`LINE_SCHEMA`) per watcher, ticket and day.

    To avoid joining every watcher to every event, start from each ticket's daily totals. Then subtract the events
    on the watcher's first day up to when they started watching, and the watcher's own events after that.
    """
    sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    negated = [(-col(name)).alias(name) for name in COUNT_COLUMNS]
    first_day = col("since").cast("date")

    daily_counts = events.groupBy("ticket_id", "digest_date").agg(*sums)
    totals = lookup_join(watchers, daily_counts, ["ticket_id"]).filter(
        col("digest_date") >= first_day
    )
    own_events = lookup_join(events, watchers, ["ticket_id", "member_id"]).filter(
        col("at") > col("since")
    )
    watch_starts = watchers.withColumns({"at": col("since"), "digest_date": first_day})
    # Events have a null `since`, so they sort before a watch start with the same timestamp.
    timeline_rows = events.unionByName(watch_starts, allowMissingColumns=True)
    prior_counts = (
        Timeline.of(timeline_rows, ["ticket_id", "digest_date"], ["at", "since"])
        .scan(**{name: sum_before(name) for name in COUNT_COLUMNS})
        .rows()
        .filter(isnotnull("since"))
    )
    parts = [
        totals.select(*LINE_KEY, *COUNT_COLUMNS),
        own_events.select(*LINE_KEY, *negated),
        prior_counts.select(*LINE_KEY, *negated),
    ]
    return (
        reduce(DataFrame.union, parts)
        .groupBy(*LINE_KEY)
        .agg(*sums)
        .filter("n_changes + n_comments > 0")
    )


class DigestOutbox:
    """Persisted `digests` and their per-ticket `lines`, stored separately because lines per digest are unbounded."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)
        time_partition = self.store.period(col("digest_date"))
        self.digests = Table(
            self.store, "digests", DIGEST_SCHEMA, DIGEST_KEY, time_partition
        )
        self.lines = Table(self.store, "lines", LINE_SCHEMA, LINE_KEY, time_partition)

    def fill(
        self,
        tickets: DataFrame,
        changes: DataFrame,
        comments: DataFrame,
        members: DataFrame,
    ) -> None:
        """Recompute the digests for all days and overwrite the outbox."""
        with tune_task_size(tickets, changes, comments), self.store.commit():
            watchers = materialize(
                find_watchers(tickets, changes, comments, members), "watchers"
            )
            events = materialize(build_ticket_events(changes, comments), "events")
            lines = self.lines.overwrite(build_digest_lines(watchers, events))
            top_ticket = F.min(
                struct(-col("n_changes") - col("n_comments"), "ticket_id")
            )["ticket_id"]
            sums = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
            digests = lines.rows.groupBy(*DIGEST_KEY)
            self.digests.overwrite(
                digests.agg(
                    *sums,
                    count("*").alias("n_tickets"),
                    top_ticket.alias("top_ticket_id")
                )
            )


def watcher_daily_digest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each member's daily digest of others' activity on their tickets to the outbox and return the digests."""
    outbox = DigestOutbox(spark, work_dir or scratch_path(spark, "outbox"))
    outbox.fill(
        *read_tables(
            spark, data_dir, "tickets", "ticket_changes", "ticket_comments", "members"
        )
    )
    return outbox.digests.read()
