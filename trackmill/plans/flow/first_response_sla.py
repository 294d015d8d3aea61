"""Business time to each ticket's first human response, compared with its board's SLA target.

Targets are defined in business hours, so nights, weekends and the board's holidays are excluded.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from trackmill.functions.timestamps import ntz_literal
from trackmill.functions.working_time import to_local_micros, working_minutes
from trackmill.operators.skew import lookup_join
from trackmill.plans.tracker import YEAR_END
from trackmill.sources.tables import read_tables


def first_responses(
    tickets: DataFrame, comments: DataFrame, members: DataFrame
) -> DataFrame:
    """Return `(ticket_id, responded_at)` for the first comment since creation by a human other than the reporter."""
    comment_events = comments.select("ticket_id", "author_id", "posted_at")
    human_authors = members.filter(~col("is_bot")).select(
        col("member_id").alias("author_id")
    )
    human_comments = lookup_join(
        comment_events, human_authors, ["author_id"], "left_semi", repeatable=True
    )
    ticket_details = tickets.select("ticket_id", "reporter_id", "created_at")
    return (
        lookup_join(
            human_comments, ticket_details, ["ticket_id"], keys_from=comment_events
        )
        .filter(col("posted_at") >= col("created_at"))
        .filter(~col("author_id").eqNullSafe(col("reporter_id")))
        .groupBy("ticket_id")
        .agg(F.min("posted_at").alias("responded_at"))
    )


def response_times(
    tickets: DataFrame,
    comments: DataFrame,
    members: DataFrame,
    boards: DataFrame,
    until: datetime = YEAR_END,
) -> DataFrame:
    """Return `(ticket_id, responded_at, business_minutes, breached)` for every ticket.

    Minutes are based on the business hours, UTC offset and holidays of the ticket's board. Tickets with no response
    are measured up to `until`. `breached` is null when the board is unknown or has no target.
    """
    ticket_details = tickets.select("ticket_id", "board_id", "created_at")
    with_responses = ticket_details.join(
        first_responses(tickets, comments, members), "ticket_id", "left"
    )
    calendars = boards.select(
        "board_id", "utc_offset_minutes", "holidays", "response_target_minutes"
    )
    utc_offset = col("utc_offset_minutes")
    return (
        lookup_join(
            with_responses, calendars, ["board_id"], "left", keys_from=ticket_details
        )
        .withColumn("started", to_local_micros(col("created_at"), utc_offset))
        .withColumn(
            "stopped",
            to_local_micros(coalesce("responded_at", ntz_literal(until)), utc_offset),
        )
        .withColumn(
            "business_minutes",
            working_minutes(col("started"), col("stopped"), col("holidays")),
        )
        .withColumn(
            "breached", col("business_minutes") > col("response_target_minutes")
        )
        .select("ticket_id", "responded_at", "business_minutes", "breached")
    )


def first_response_sla(
    spark: SparkSession, data_dir: str, *, until: datetime = YEAR_END
) -> DataFrame:
    """Measure the business time to each ticket's first human response and flag SLA breaches."""
    return response_times(
        *read_tables(
            spark, data_dir, "tickets", "ticket_comments", "members", "boards"
        ),
        until
    )
