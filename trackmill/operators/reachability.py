"""Reachability from a set of seed nodes in a directed graph, at any depth."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from trackmill.operators.skew import lookup_join
from trackmill.runtime.scratch import materialize, materialize_for_reuse


def reachable_from(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct nodes reachable from `seeds(node)` via `edges(source, target)`, including the seeds.

    Uses breadth-first search with path compression: each iteration reassigns the outgoing edges of a node with a single
    predecessor to that predecessor, so a chain takes a logarithmic number of iterations. The edge count never grows.
    """
    frontiers = [materialize(seeds.distinct(), "frontier")]
    while not frontiers[-1].isEmpty():
        open_edges = lookup_join(
            edges.filter("source != target"),
            frontiers[-1].toDF("target"),
            ["target"],
            "left_anti",
        )
        edges = materialize(
            _with_shortcuts(materialize_for_reuse(open_edges, "open-edges")),
            "open-edges",
        )
        out_edges = lookup_join(
            edges, frontiers[-1].toDF("source"), ["source"], "left_semi"
        )
        frontiers.append(
            materialize(
                out_edges.select(col("target").alias("node")).distinct(), "frontier"
            )
        )
    return reduce(DataFrame.union, frontiers)


def _with_shortcuts(edges: DataFrame) -> DataFrame:
    sole_predecessor = when(F.min("source") == F.max("source"), F.min("source")).alias(
        "predecessor"
    )
    predecessors = (
        edges.groupBy("target")
        .agg(sole_predecessor)
        .dropna()
        .toDF("source", "predecessor")
    )
    joined = lookup_join(edges, predecessors, ["source"], "left")
    return joined.select(
        coalesce("predecessor", "source").alias("source"), "target"
    ).distinct()
