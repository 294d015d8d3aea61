"""Detect informal teams by running community detection on the ticket collaboration graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from trackmill.operators.communities import find_communities
from trackmill.operators.skew import lookup_join, with_group_aggregates
from trackmill.runtime.scratch import materialize, materialize_for_reuse
from trackmill.sources.tables import read_tables


def build_collaboration_edges(
    tickets: DataFrame, changes: DataFrame, comments: DataFrame, members: DataFrame
) -> DataFrame:
    """Return symmetric `(source, target, weight)` edges between non-bot members.

    The weight is the number of tickets reported by either member that the other changed or commented on.
    """
    participants = changes.selectExpr("ticket_id", "actor_id AS target").union(
        comments.select("ticket_id", "author_id")
    )
    reporters = tickets.selectExpr("ticket_id", "reporter_id AS source")
    interactions = lookup_join(
        participants.dropna().distinct(),
        reporters,
        ["ticket_id"],
        keys_from=participants,
    ).filter("source != target")
    pair_counts = human_edges = materialize_for_reuse(
        interactions.groupBy("source", "target").count(), "helpers"
    )
    for endpoint in ("source", "target"):
        human_ids = members.filter(~col("is_bot")).select(
            col("member_id").alias(endpoint)
        )
        human_edges = lookup_join(
            human_edges, human_ids, [endpoint], "left_semi", keys_from=pair_counts
        )
    symmetric_edges = human_edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", "count"
    )
    return symmetric_edges.groupBy("source", "target").agg(
        F.sum("count").alias("weight")
    )


def find_working_groups(edges: DataFrame) -> DataFrame:
    """Return `(member_id, group_id, group_size, strength, inner_strength)` for each member in the graph.

    `group_id` is the smallest member id in the group.
    """
    groups = with_group_aggregates(
        find_communities(edges),
        ["community"],
        group_id=F.min("node"),
        group_size=count("*"),
    )
    groups = materialize_for_reuse(
        groups.select("node", "group_id", "group_size"), "groups"
    )
    labeled_edges = lookup_join(
        edges,
        groups.select("node", "group_id").toDF("target", "their_group"),
        ["target"],
    )
    labeled_edges = lookup_join(
        labeled_edges,
        groups.withColumnRenamed("node", "source"),
        ["source"],
        keys_from=edges,
    )
    intra_group_weight = when(
        col("their_group") == col("group_id"), col("weight")
    ).otherwise(0)
    return labeled_edges.groupBy(
        col("source").alias("member_id"), "group_id", "group_size"
    ).agg(
        F.sum("weight").alias("strength"),
        F.sum(intra_group_weight).alias("inner_strength"),
    )


def working_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members into groups that mostly work on each other's tickets."""
    tables = read_tables(
        spark, data_dir, "tickets", "ticket_changes", "ticket_comments", "members"
    )
    return find_working_groups(materialize(build_collaboration_edges(*tables), "bonds"))
