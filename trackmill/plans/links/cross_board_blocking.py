"""Blocking dependencies between boards, with the ticket that blocks the most work for each pair of boards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from trackmill.operators.skew import lookup_join
from trackmill.plans.tracker import links_of_type, unfinished_tickets
from trackmill.runtime.scratch import materialize, materialize_for_reuse
from trackmill.sources.tables import read_tables


def active_blocking_links(
    tickets: DataFrame, changes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return distinct blocking links `(source, target, blocking_board_id, waiting_board_id)` of unfinished tickets."""
    unfinished = materialize(
        unfinished_tickets(tickets, changes).select("ticket_id", "board_id"),
        "unfinished",
    )
    blocking_links = materialize_for_reuse(
        links_of_type(links, "blocks").distinct(), "blocks"
    )
    from_unfinished = lookup_join(
        blocking_links, unfinished.toDF("source", "blocking_board_id"), ["source"]
    )
    active = lookup_join(
        from_unfinished,
        unfinished.toDF("target", "waiting_board_id"),
        ["target"],
        keys_from=blocking_links,
    )
    return active.select("source", "target", "blocking_board_id", "waiting_board_id")


def blocks_by_board_pair(blocking_links: DataFrame) -> DataFrame:
    """Aggregate `active_blocking_links` by ordered board pair into link count, blocker count and top blocker.

    Same-board pairs are included. The top blocker is the one that blocks the most tickets; ties go to the smallest id.
    """
    group_keys = ["blocking_board_id", "waiting_board_id"]
    per_blocker = blocking_links.groupBy(*group_keys, "source").agg(
        count("*").alias("n_waiting")
    )
    return per_blocker.groupBy(*group_keys).agg(
        F.sum("n_waiting").alias("n_links"),
        count("*").alias("n_blockers"),
        min_by("source", struct(-col("n_waiting"), "source")).alias("top_blocker_id"),
        F.max("n_waiting").alias("n_waiting_for_top"),
    )


def cross_board_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount of blocked unfinished work and the top blocker for each pair of boards."""
    tickets, changes, links = read_tables(
        spark, data_dir, "tickets", "ticket_changes", "ticket_links"
    )
    return blocks_by_board_pair(active_blocking_links(tickets, changes, links))
