"""Compute the roots, depths and subtree totals of a parent-child hierarchy by pointer doubling.

Before the pass with stride s, each node stores `ancestor`, its ancestor s levels up (null if there is none);
`top` and `depth`, the highest node fewer than s levels up and the distance to it; and `size` and `weight`, the
totals of the nodes fewer than s levels below it. Each pass doubles s, so depth d takes about log2(d) passes, and
the transitive closure is never built.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from trackmill.operators.skew import lookup_join
from trackmill.runtime.scratch import materialize


def resolve_forest(nodes: DataFrame) -> DataFrame:
    """Resolve `nodes(node, parent, weight)` into `(node, looped, root, depth, size, weight)`.

    A node whose parent is null or unknown is a root. `size` and `weight` cover the node and all its descendants.
    Nodes in or below a cycle have `looped` set and nulls in the remaining columns.
    """
    state = materialize(_initial_state(nodes), "forest")
    resolved = []
    contributions = [state.select("node", "size", "weight")]
    stride, prev_n_unresolved = 1, None
    while True:
        unresolved = state.filter(col("ancestor").isNotNull())
        resolved.append(state.filter(col("ancestor").isNull()))
        all_nodes = reduce(DataFrame.unionByName, resolved, unresolved)
        # Depths are contiguous, so if a pass resolves no nodes, the remaining ones will never reach a root.
        n_unresolved = unresolved.count()
        if n_unresolved in (0, prev_n_unresolved):
            break
        contributions.append(
            unresolved.select(col("ancestor").alias("node"), "size", "weight")
        )
        state = materialize(
            _pointer_jump(unresolved, all_nodes, contributions[-1], stride), "forest"
        )
        stride = 2 * stride
        prev_n_unresolved = n_unresolved

    totals = _totals(reduce(DataFrame.unionByName, contributions))
    reaches_cycle = col("ancestor").isNotNull()
    return (
        all_nodes.select("node", "ancestor", col("top").alias("root"), "depth")
        .join(totals, "node")
        .select(
            "node",
            reaches_cycle.alias("looped"),
            *(
                when(~reaches_cycle, col(name)).alias(name)
                for name in ("root", "depth", "size", "weight")
            ),
        )
    )


def _initial_state(nodes: DataFrame) -> DataFrame:
    parent_lookup = nodes.select(
        col("node").alias("parent"), col("node").alias("ancestor")
    )
    return lookup_join(nodes, parent_lookup, ["parent"], "left").select(
        "node",
        "ancestor",
        col("node").alias("top"),
        lit(0).cast("long").alias("depth"),
        lit(1).cast("long").alias("size"),
        col("weight").cast("long").alias("weight"),
    )


def _totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("node").agg(
        F.sum("size").alias("size"), F.sum("weight").alias("weight")
    )


def _pointer_jump(
    unresolved: DataFrame, all_nodes: DataFrame, contributions: DataFrame, stride: int
) -> DataFrame:
    ancestor_states = all_nodes.select(
        col("node").alias("ancestor"), struct("ancestor", "top", "depth").alias("up")
    )
    descendant_totals = _totals(contributions).select(
        "node", struct("size", "weight").alias("down")
    )
    return (
        lookup_join(unresolved, ancestor_states, ["ancestor"])
        .join(descendant_totals, "node", "left")
        .select(
            "node",
            "up.ancestor",
            "up.top",
            (col("up.depth") + stride).alias("depth"),
            (col("size") + coalesce("down.size", lit(0))).alias("size"),
            (col("weight") + coalesce("down.weight", lit(0))).alias("weight"),
        )
    )
