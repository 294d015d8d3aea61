"""Key person risk (bus factor) per board. If one or two members log half of the time, an absence stalls the board."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by

from trackmill.operators.skew import lookup_join
from trackmill.operators.timeline import Timeline, sum_before
from trackmill.plans.tracker import valid_time_entries
from trackmill.runtime.scratch import materialize, materialize_for_reuse
from trackmill.sources.tables import read_tables


def contributions(worklogs: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return `(board_id, member_id, minutes)`, summing each member's valid time entries on each board's tickets."""
    per_ticket = (
        valid_time_entries(worklogs)
        .dropna(subset=["ticket_id", "member_id"])
        .groupBy("ticket_id", "member_id")
        .agg(F.sum("spent_minutes").alias("minutes"))
    )
    with_board = lookup_join(
        materialize_for_reuse(per_ticket, "ticket-minutes"),
        tickets.select("ticket_id", "board_id"),
        ["ticket_id"],
    )
    return with_board.groupBy("board_id", "member_id").agg(
        F.sum("minutes").alias("minutes")
    )


def effort_concentration(member_minutes: DataFrame) -> DataFrame:
    """Return `(board_id, n_members, total_minutes, top_member_id, top_share, n_core_members)` from `contributions`.

    The core members are the smallest group that together logged at least half of the board's time. Ties on logged
    time go to the smallest member id.
    """
    member_minutes = materialize(member_minutes, "contributions")
    totals = member_minutes.groupBy("board_id").agg(
        F.sum("minutes").alias("board_minutes")
    )
    ranked = Timeline.of(
        member_minutes.withColumn("busiest", -col("minutes")),
        ["board_id"],
        ["busiest", "member_id"],
    )
    return (
        lookup_join(
            ranked.scan(minutes_ahead=sum_before("minutes")).rows(),
            totals,
            ["board_id"],
            keys_from=member_minutes,
        )
        .groupBy("board_id")
        .agg(
            count("*").alias("n_members"),
            F.sum("minutes").alias("total_minutes"),
            min_by("member_id", "minutes_ahead").alias("top_member_id"),
            (F.max("minutes") / F.sum("minutes")).alias("top_share"),
            count_if(2 * col("minutes_ahead") < col("board_minutes")).alias(
                "n_core_members"
            ),
        )
    )


def key_person_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each board's top contributor and the minimum number of members who account for half of its logged time."""
    return effort_concentration(
        contributions(*read_tables(spark, data_dir, "worklogs", "tickets"))
    )
