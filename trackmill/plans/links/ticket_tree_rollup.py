"""The ticket hierarchy, with estimates rolled up so that every parent shows the total for its subtree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackmill.operators.forest import resolve_forest
from trackmill.plans.tracker import estimate_or_zero
from trackmill.sources.tables import read_table


def roll_up_estimates(tickets: DataFrame) -> DataFrame:
    """Return `(ticket_id, looped, root_id, depth, n_subtree, subtree_minutes)` for every ticket.

    A ticket with a missing parent is a root. Tickets on or below a parent cycle get only the `looped` flag.
    """
    nodes = tickets.select(
        col("ticket_id").alias("node"),
        col("parent_id").alias("parent"),
        estimate_or_zero().alias("weight"),
    )
    return resolve_forest(nodes).select(
        col("node").alias("ticket_id"),
        "looped",
        col("root").alias("root_id"),
        col("depth").cast("int"),
        col("size").alias("n_subtree"),
        col("weight").alias("subtree_minutes"),
    )


def ticket_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticket's root and depth, and roll up the ticket count and estimates of its subtree."""
    return roll_up_estimates(read_table(spark, data_dir, "tickets"))
