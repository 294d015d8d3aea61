"""Groups of tickets that members have marked as duplicates of each other.

A group can be closed in favour of its original, and one that spans many boards indicates a widespread problem.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct

from trackmill.operators.components import connected_components
from trackmill.operators.skew import lookup_join
from trackmill.plans.tracker import known_links
from trackmill.runtime.scratch import materialize_for_reuse
from trackmill.sources.tables import read_tables


def group_duplicates(tickets: DataFrame, links: DataFrame) -> DataFrame:
    """Return `(ticket_id, original_id, group_size, n_boards)` for each ticket that has a duplicate.

    Groups are the connected components of the undirected graph of duplicate links. The oldest ticket is the original.
    """
    components = connected_components(known_links(links, tickets, "duplicates"))
    ticket_attrs = tickets.select("ticket_id", "board_id", "created_at")
    grouped = materialize_for_reuse(
        components.withColumnRenamed("node", "ticket_id").join(
            ticket_attrs, "ticket_id"
        ),
        "groups",
    )
    group_stats = grouped.groupBy("component").agg(
        F.min(struct("created_at", "ticket_id"))["ticket_id"].alias("original_id"),
        count("*").alias("group_size"),
        count_distinct("board_id").alias("n_boards"),
    )
    return lookup_join(
        grouped.select("ticket_id", "component"), group_stats, ["component"]
    ).drop("component")


def duplicate_ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickets marked as duplicates and identify the original in each group."""
    return group_duplicates(*read_tables(spark, data_dir, "tickets", "ticket_links"))
