"""Track whether new assignees comment on their ticket within 24 hours, indicating they noticed the assignment."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from trackmill.functions.timestamps import time_bucket_index, time_bucket_start
from trackmill.operators.timeline import Timeline, next_non_null, sum_before
from trackmill.plans.tracker import assignments
from trackmill.runtime.scratch import materialize_for_reuse, scratch_path
from trackmill.sources.store import Table
from trackmill.sources.tables import read_table
from trackmill.streaming.job import StreamJob

REPLY_WINDOW = timedelta(hours=24)
BUCKET_KEY = ["day", "ticket_id", "member_id"]
EVENT_SCHEMA = """day BIGINT, ticket_id BIGINT, member_id BIGINT, is_comment BOOLEAN, event_id BIGINT,
    at TIMESTAMP_NTZ"""
REPLY_SCHEMA = """change_id BIGINT, ticket_id BIGINT, member_id BIGINT, assigned_at TIMESTAMP_NTZ,
    n_replies BIGINT, first_reply_at TIMESTAMP_NTZ"""

# Markers with equal timestamps sort in this order, making both bounds of the reply window inclusive.
OPENS, COMMENT, CLOSES = -1, 0, 1


def bucket_events(assignments_df: DataFrame, comments: DataFrame) -> DataFrame:
    """Union assignments and comments into daily buckets of `EVENT_SCHEMA` rows.

    Each comment is emitted for its own day and the previous day, so every `BUCKET_KEY` group contains all
    candidate replies to its assignments and can be recomputed independently.
    """
    day = time_bucket_index(col("at"), REPLY_WINDOW)
    assignment_events = assignments_df.selectExpr(
        "ticket_id",
        "member_id",
        "false AS is_comment",
        "change_id AS event_id",
        "changed_at AS at",
    )
    comment_events = comments.filter(col("author_id").isNotNull()).selectExpr(
        "ticket_id",
        "author_id AS member_id",
        "true AS is_comment",
        "comment_id AS event_id",
        "posted_at AS at",
    )
    bucket_days = when(col("is_comment"), array(day - 1, day)).otherwise(array(day))
    return assignment_events.unionByName(comment_events).withColumn(
        "day", explode(bucket_days)
    )


def count_replies(events: DataFrame) -> DataFrame:
    """Return one `REPLY_SCHEMA` row per assignment. `events` must contain complete, deduplicated buckets.

    The reply count is the difference between the running comment counts at the end and start of the reply
    window, which avoids joining assignments to comments.
    """
    marker = col("mark")
    markers = when(col("is_comment"), lit([COMMENT])).otherwise(lit([OPENS, CLOSES]))
    marked_events = events.withColumn("mark", explode(markers)).withColumn(
        "at", when(marker == CLOSES, col("at") + lit(REPLY_WINDOW)).otherwise(col("at"))
    )
    n_replies = F.max("n_before") - F.min("n_before")
    return (
        Timeline.of(marked_events, BUCKET_KEY, ["at", "mark"])
        .with_columns(
            one=col("is_comment").cast("int"),
            posted_at=when(marker == COMMENT, col("at")),
        )
        .scan(n_before=sum_before("one"), next_post=next_non_null("posted_at"))
        .rows()
        .filter(marker != COMMENT)
        .groupBy(*BUCKET_KEY, col("event_id").alias("change_id"))
        .agg(
            F.min("at").alias("assigned_at"),
            n_replies.alias("n_replies"),
            when(n_replies > 0, F.min("next_post")).alias("first_reply_at"),
        )
        .drop("day")
    )


class AssignmentReplies(StreamJob):
    """Matches assignments to replies across the change and comment streams, regardless of arrival order."""

    inputs = ("ticket_changes", "ticket_comments")

    def __init__(self, spark: SparkSession, work_dir: str, members: DataFrame):
        super().__init__(spark, work_dir)
        self.members = members
        event_period = self.store.period(time_bucket_start(col("day"), REPLY_WINDOW))
        reply_period = self.store.period(col("assigned_at"))
        self.events = Table(
            self.store,
            "events",
            EVENT_SCHEMA,
            ["day", "is_comment", "event_id"],
            event_period,
        )
        self.replies = Table(
            self.store, "replies", REPLY_SCHEMA, ["change_id"], reply_period
        )

    def prepare(self, changes: DataFrame, comments: DataFrame) -> DataFrame:
        assignee_changes = changes.filter(col("field_name") == "assignee").drop(
            "actor_id"
        )
        comment_events = comments.drop("body").withColumn(
            "received_at", col("posted_at")
        )
        return assignee_changes.unionByName(comment_events, allowMissingColumns=True)

    def merge(self, batch: DataFrame) -> None:
        # The batch is a union of both streams. Each side filters on a column that is null in the other's rows.
        batch_events = bucket_events(assignments(batch, self.members), comments=batch)
        new_events, periods = self.events.append_unseen(
            materialize_for_reuse(batch_events, "reply-events")
        )
        self.replies.upsert(
            count_replies(self.events.matching(new_events, BUCKET_KEY, periods)),
            periods,
        )

    def result(self) -> DataFrame:
        """Return every member assignment with the assignee's reply count and first reply time."""
        return self.replies.read()


def stream_assignment_replies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream changes and comments into a table of assignments and the assignee's replies within 24 hours."""
    members = read_table(spark, data_dir, "members")
    return (
        AssignmentReplies(spark, work_dir or scratch_path(spark, "replies"), members)
        .catch_up(data_dir)
        .result()
    )
