"""Per-member reply rates for comment mentions, used to identify where questions go unanswered."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from trackmill.functions.text import handles
from trackmill.operators.skew import lookup_join
from trackmill.operators.timeline import Timeline, next_non_null
from trackmill.runtime.scratch import materialize_for_reuse
from trackmill.sources.tables import read_tables

ANSWER_WINDOW = timedelta(hours=48)


def find_mentions(comments: DataFrame, members: DataFrame) -> DataFrame:
    """Return one `(ticket_id, member_id, posted_at)` row per comment and mentioned member, excluding self-mentions."""
    mentioned_logins = comments.filter(col("body").contains("@")).select(
        "comment_id",
        "ticket_id",
        "author_id",
        "posted_at",
        explode(handles("body")).alias("login"),
    )
    return (
        lookup_join(
            materialize_for_reuse(mentioned_logins.distinct(), "handles"),
            members.select("login", "member_id"),
            ["login"],
        )
        .filter(~col("author_id").eqNullSafe(col("member_id")))
        .select("ticket_id", "member_id", "posted_at")
    )


def answer_rates(
    comments: DataFrame, members: DataFrame, answer_window: timedelta = ANSWER_WINDOW
) -> DataFrame:
    """Return `(member_id, n_mentions, n_tickets, n_answered)` for each mentioned member.

    A mention is answered if the member's next comment on the ticket is posted within `answer_window`. Mentions
    and comments are unioned into one sorted timeline to avoid a self-join on long threads.
    """
    mentions = materialize_for_reuse(
        find_mentions(comments, members), "mentions"
    ).withColumn("is_mention", lit(True))
    posts = comments.filter(col("author_id").isNotNull()).select(
        "ticket_id",
        col("author_id").alias("member_id"),
        "posted_at",
        lit(False).alias("is_mention"),
    )
    events = mentions.unionByName(posts)
    is_post = ~col("is_mention")
    return (
        Timeline.of(
            events,
            ["ticket_id", "member_id"],
            ["posted_at", "is_mention"],
            repeatable=is_post,
        )
        .with_columns(wrote_at=when(is_post, col("posted_at")))
        .scan(answered_at=next_non_null("wrote_at"))
        .rows()
        .filter("is_mention")
        .groupBy("member_id")
        .agg(
            count("*").alias("n_mentions"),
            count_distinct("ticket_id").alias("n_tickets"),
            count_if(col("answered_at") - col("posted_at") <= answer_window).alias(
                "n_answered"
            ),
        )
    )


def mention_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's mentions and how many they answered within two days."""
    return answer_rates(*read_tables(spark, data_dir, "ticket_comments", "members"))
