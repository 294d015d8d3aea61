"""Point-in-time age profile of unfinished tickets.

Figures reported at quarter end must be reproducible later, after more changes have arrived.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from trackmill.functions.timestamps import ntz_literal
from trackmill.plans.tracker import QUARTER_END, unfinished_tickets
from trackmill.sources.tables import read_tables


def age_profile(
    tickets: DataFrame, changes: DataFrame, as_of: datetime = QUARTER_END
) -> DataFrame:
    """Count unfinished tickets in four age buckets and find the oldest ticket, per board and status.

    Only changes that were both made and received before `as_of` are included, so late-arriving changes
    do not affect the report.
    """
    cutoff = ntz_literal(as_of)
    changes_as_of = changes.filter(
        (col("changed_at") < cutoff) & (col("received_at") < cutoff)
    )
    aged_7d, aged_30d, aged_90d = (
        col("created_at") <= ntz_literal(as_of - timedelta(days))
        for days in (7, 30, 90)
    )
    return (
        unfinished_tickets(tickets.filter(col("created_at") < cutoff), changes_as_of)
        .groupBy("board_id", "status")
        .agg(
            count_if(~aged_7d).alias("n_under_7"),
            count_if(aged_7d & ~aged_30d).alias("n_7_to_29"),
            count_if(aged_30d & ~aged_90d).alias("n_30_to_89"),
            count_if(aged_90d).alias("n_90_plus"),
            F.min(struct("created_at", "ticket_id"))["ticket_id"].alias(
                "oldest_ticket_id"
            ),
        )
    )


def backlog_aging(
    spark: SparkSession, data_dir: str, *, as_of: datetime = QUARTER_END
) -> DataFrame:
    """Reproduce the age profile of the backlog as of quarter end."""
    return age_profile(
        *read_tables(spark, data_dir, "tickets", "ticket_changes"), as_of
    )
