"""Longest paths in a directed graph that may contain cycles.

The working table holds lower bounds. A row `(node, via, hops, length)` means that the longest paths to `node`
exceed those to `via` by at least `hops` and `length`; with a null `via` the bound is absolute. A node is resolved
once it has only an absolute bound. Each iteration replaces `via` with that node's own bounds if it is resolved or
has few of them (pointer jumping). This halves every chain, so the iteration count is logarithmic in chain length.

Contraction stalls where the graph is both deep and dense. Nodes with high fan-in are then deferred: they are
removed from the table, and bounds that reference them are marked `fixed`. Deferred nodes are resolved at the end,
level by level. Those iterations only read the bounds, and write just the nodes that the frontier has reached.
"""

import logging
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, try_add, when

from trackmill.operators.skew import lookup_join, with_group_aggregates
from trackmill.runtime.scratch import materialize, materialize_for_reuse, scratch_path

log = logging.getLogger(__name__)

# Contracting a node with w bounds multiplies the rows that reference it by w. Each iteration picks the largest w
# that keeps the table within about this multiple of its initial size, or within the minimum row allowance.
GROWTH_ALLOWANCE = 8
MIN_ROW_ALLOWANCE = 500_000
# Contraction has stalled if, after an iteration, high fan-in nodes hold more than this share of the prior row count.
STALL_RATIO = 0.6


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return `(node, cyclic, hops, length)` for every node in `edges(source, target, length)`.

    `hops` is the maximum edge count and `length` the maximum total length, computed independently, over the
    paths that end at the node. Both are null where `cyclic` is true: on a cycle and downstream of one.
    Lengths must not be negative.
    """
    bounds = _tighten_bounds(_initial_bounds(edges))
    is_closed = col("n_open") == 0
    n_rows, n_closed = bounds.agg(F.count("*"), count_if(is_closed)).first()
    row_allowance = max(GROWTH_ALLOWANCE * n_rows, MIN_ROW_ALLOWANCE)
    removed_bounds = []
    stalled = False
    ever_stalled = False
    # If no node is closed, every node depends on another one in the table, which implies a cycle.
    while 0 < n_closed < n_rows:
        is_high_fan_in = col("n_vias") > max(row_allowance // n_rows, 1)
        should_remove = is_closed | (is_high_fan_in & lit(stalled))
        removed_bounds.append(bounds.filter(should_remove))
        bounds = _tighten_bounds(_contract_nodes(bounds, is_high_fan_in, should_remove))
        n_prev_rows = n_rows
        n_rows, n_closed, n_dense = bounds.agg(
            F.count("*"), count_if(is_closed), count_if(is_high_fan_in)
        ).first()
        ever_stalled = ever_stalled or stalled
        stalled = n_dense > STALL_RATIO * n_prev_rows
        log.info("pass %d left %d open bounds", len(removed_bounds), n_rows - n_closed)

    all_bounds = reduce(DataFrame.unionByName, removed_bounds, bounds)
    if ever_stalled:
        resolved = _resolve_in_topological_order(all_bounds)
        unresolved = (
            all_bounds.select("node").distinct().join(resolved, "node", "left_anti")
        )
    else:
        resolved = all_bounds.filter(is_closed)
        unresolved = bounds.filter(~is_closed).select("node").distinct()
    acyclic = resolved.select("node", lit(False).alias("cyclic"), "hops", "length")
    return acyclic.unionByName(
        unresolved.withColumn("cyclic", lit(True)), allowMissingColumns=True
    )


def _initial_bounds(edges: DataFrame) -> DataFrame:
    """Emit two lower bounds per edge: one on the target relative to the source, and zero on the source."""
    return edges.selectExpr(
        "stack(2, target, source, false, 1L, CAST(length AS BIGINT), source, NULL, true, 0L, 0L)"
    ).toDF("node", "via", "fixed", "hops", "length")


def _tighten_bounds(bounds: DataFrame) -> DataFrame:
    """Keep the maximum bound per `(node, via)`, and add each node's counts of vias and of non-fixed bounds."""
    max_bounds = bounds.groupBy("node", "via", "fixed").agg(*_max_bound_aggregates())
    counts = {"n_vias": F.count("via"), "n_open": count_if(~col("fixed"))}
    return materialize(
        with_group_aggregates(
            materialize_for_reuse(max_bounds, "paths"), ["node"], **counts
        ),
        "paths",
    )


def _contract_nodes(
    bounds: DataFrame, is_high_fan_in: Column, should_remove: Column
) -> DataFrame:
    """Return the remaining nodes' bounds, with low fan-in vias substituted and deferred vias marked `fixed`.

    Removed nodes are substituted in the replacements first, so that no open bound references a removed node.
    """
    deferred_nodes = (
        bounds.filter(should_remove & is_high_fan_in).select("node").distinct()
    )
    fixed_bounds = deferred_nodes.selectExpr(
        "node", "node AS via", "true AS fixed", "0L AS hops", "0L AS length"
    )
    removed_bounds = (
        bounds.filter(should_remove & ~is_high_fan_in)
        .select(*fixed_bounds.columns)
        .union(fixed_bounds)
    )
    shortcuts = _substitute_bounds(
        bounds.filter(~should_remove & ~is_high_fan_in), removed_bounds
    ).union(removed_bounds)
    return _substitute_bounds(bounds.filter(~should_remove), shortcuts)


def _substitute_bounds(bounds: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace each via that has bounds in `replacements` with those bounds."""
    lookup = replacements.select(
        col("node").alias("via"), struct("via", "fixed", "hops", "length").alias("next")
    )
    # Sums keep doubling on a cycle. They are never returned for cyclic nodes, so overflowing to null is safe.
    return lookup_join(bounds, lookup, ["via"], "left").select(
        "node",
        when(col("next").isNull(), col("via")).otherwise(col("next.via")).alias("via"),
        coalesce("next.fixed", "fixed").alias("fixed"),
        try_add("hops", coalesce("next.hops", lit(0))).alias("hops"),
        try_add("length", coalesce("next.length", lit(0))).alias("length"),
    )


def _resolve_in_topological_order(bounds: DataFrame) -> DataFrame:
    """Return `(node, hops, length)` for all resolvable nodes. A node is resolved once all of its vias are."""
    spark = bounds.sparkSession
    path = scratch_path(bounds.sparkSession, "frontiers")
    is_resolved = col("n_met") == col("n_vias")
    # A zero bound is redundant for a node that has vias, so the node can be skipped until one of them is resolved.
    absolute_bounds = bounds.filter("via IS NULL AND (hops > 0 OR n_vias = 0)")
    reached = absolute_bounds.selectExpr(
        "node", "n_vias", "0L AS n_met", "hops", "length"
    )
    reader = spark.read.schema(reached.schema)
    for level in count():
        reached.write.parquet(f"{path}/level={level}")
        reached = reader.parquet(f"{path}/level={level}")
        frontier = reached.filter(is_resolved).select(
            col("node").alias("via"), struct("hops", "length").alias("to")
        )
        if frontier.isEmpty():
            return (
                reader.parquet(path)
                .filter(is_resolved)
                .select("node", "hops", "length")
            )
        updates = lookup_join(bounds, frontier, ["via"]).selectExpr(
            "node", "n_vias", "1L", "hops + to.hops", "length + to.length"
        )
        by_node = reached.filter(~is_resolved).union(updates).groupBy("node", "n_vias")
        reached = by_node.agg(F.sum("n_met").alias("n_met"), *_max_bound_aggregates())


def _max_bound_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in ("hops", "length")]
