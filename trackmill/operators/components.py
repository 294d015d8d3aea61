"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never increases the
edge count, needs a roughly logarithmic number of passes even on long chains, and handles high-degree nodes with only
`min` aggregations and lookup joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from trackmill.operators.skew import lookup_join, with_group_aggregates
from trackmill.runtime.scratch import materialize, materialize_for_reuse


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each node connected to another node in `edges(source, target)`.

    A component's id is its smallest node. Edge direction, duplicate edges and self-loops are ignored.
    """
    oriented = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    stars = materialize(oriented.distinct(), "components")
    while not _is_star_forest(stars):
        stars = materialize(
            _small_star(materialize_for_reuse(_large_star(stars), "components")),
            "components",
        )
    leaves = stars.select(col("high").alias("node"), col("low").alias("component"))
    centres = stars.select(
        col("low").alias("node"), col("low").alias("component")
    ).distinct()
    return leaves.unionByName(centres)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg((bool_or("is_high") & (count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that one."""
    high = when(col("low") != col("smallest"), col("low")).otherwise(col("high"))
    edges_with_min = with_group_aggregates(edges, ["high"], smallest=F.min("low"))
    return edges_with_min.select(
        high.alias("high"), col("smallest").alias("low")
    ).distinct()
