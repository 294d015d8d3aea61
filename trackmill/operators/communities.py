"""Community detection using a parallel version of the Louvain method (Blondel et al., 2008).

In each pass, active nodes move to the neighbouring community with the highest modularity gain. Once few nodes move,
only they and their neighbours stay active (Ozaki, Tezuka and Inaba, 2016), and only their edges are shuffled. When
the gain falls below a tolerance, each community is contracted to one node and the passes restart on the smaller graph.
"""

from dataclasses import replace
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull

from trackmill.operators.skew import (
    find_hot_keys,
    skew_join,
    lookup_join,
    shuffle_partitions,
    with_group_aggregates,
)
from trackmill.runtime.scratch import materialize
from trackmill.runtime.sizes import get_broadcast_threshold, get_input_bytes
from trackmill.session import scoped_settings

# Minimum modularity gain that justifies another pass or level.
TOLERANCE = 1e-3
# If all nodes moved at once, neighbours would swap communities forever, so one in this many skips each pass.
SKIP_MOVE_MODULUS = 5
# Simultaneous moves can cancel out, so a level stops early only after this many consecutive passes without gain.
PATIENCE = 2
# A stored edge takes about three bytes, and a broadcast node about NODE_BYTES.
EDGE_BYTES_PER_TASK, NODE_BYTES = 1 << 20, 16


def find_communities(edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return `(node, community)` for `edges(source, target, weight)`, which must list each edge in both directions.

    Weights and `tolerance` must be positive. There is no fixed number of passes or levels: both stop when the
    modularity gain falls below `tolerance`. The result is deterministic for a given set of edges.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    assignments = None
    for level_index in count():
        # Passes within a level are similar in size, so set the partition count once instead of replanning with AQE.
        n_partitions = min(
            shuffle_partitions(edges), get_input_bytes(edges) // EDGE_BYTES_PER_TASK + 1
        )
        conf_overrides = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(n_partitions),
        }
        with scoped_settings(edges.sparkSession, conf_overrides):
            level = _GraphLevel(edges, level_index)
            communities, gain = level.settle(tolerance)
            if assignments is None:
                assignments = communities
            elif gain > 0:
                remapped = lookup_join(
                    assignments, communities.toDF("community", "onward"), ["community"]
                )
                assignments = materialize(
                    remapped.select("node", col("onward").alias("community")),
                    "communities",
                )
            if gain < tolerance:
                return assignments
            edges = level.contracted(communities)


class _PassState(NamedTuple):
    """The result of a pass: `nodes` with their current `community`, best `choice` and `next` community.

    `modularity` scores the current assignment. `promised` is the total gain if each move were applied in isolation,
    and `n_stirred` is an upper bound on the number of nodes those moves affect.
    """

    nodes: DataFrame
    modularity: float
    promised: float
    n_stirred: int
    n_nodes: int


class _GraphLevel:
    """The graph at one level and the state its passes share: total weight, each source's `strength`, and hot keys."""

    def __init__(self, edges: DataFrame, number: int):
        totals = Observation()
        edges = with_group_aggregates(edges, ["source"], strength=F.sum("weight"))
        self._edges = materialize(
            edges.observe(totals, F.sum("weight").alias("weight")), "community-edges"
        )
        self._total = totals.get["weight"]
        self._number = number
        self._hubs = find_hot_keys(self._edges, ["source"])

    def settle(self, tolerance: float) -> tuple[DataFrame, float]:
        """Run passes to convergence. Return the best `(node, community)` and its gain over singleton communities."""
        nodes = self._edges.selectExpr(
            "source AS node",
            "strength",
            "source AS community",
            "0 * weight AS inner_pull",
        )
        if not self._total:
            return nodes.select("node", "community"), 0.0
        initial = best = current = self._pass(nodes.distinct(), self._edges, 0)
        n_stalled_passes = 0
        for pass_index in count(1):
            if current.promised < tolerance or n_stalled_passes == PATIENCE:
                return (
                    best.nodes.select("node", "community"),
                    best.modularity - initial.modularity,
                )
            current = self._pass(
                current.nodes.withColumn("community", col("next")),
                self._active_edges(current),
                pass_index,
            )
            n_stalled_passes = (
                0
                if current.modularity >= best.modularity + tolerance
                else n_stalled_passes + 1
            )
            best = max(best, current, key=lambda state: state.modularity)

    def contracted(self, communities: DataFrame) -> DataFrame:
        """Return the aggregated edges between communities. Edges within a community become a self-loop."""
        joined = self._edges
        for endpoint in ("source", "target"):
            joined = self._join(
                joined, communities.toDF(endpoint, f"{endpoint}_group"), endpoint
            )
        return (
            joined.groupBy("source_group", "target_group")
            .agg(F.sum("weight"))
            .toDF("source", "target", "weight")
        )

    def _active_edges(self, state: _PassState) -> DataFrame:
        """Return the edges from move candidates and their neighbours, or all edges if every node may be active."""
        if state.n_stirred >= state.n_nodes:
            return self._edges
        move_candidates = state.nodes.filter("choice != community").select(
            col("node").alias("target")
        )
        can_broadcast = state.n_stirred * NODE_BYTES <= get_broadcast_threshold(
            move_candidates.sparkSession
        )
        neighbours = self._join(
            self._edges, move_candidates, "target", "left_semi", can_broadcast
        ).select("source")
        return self._join(
            self._edges,
            neighbours.union(move_candidates).distinct(),
            "source",
            "left_semi",
            can_broadcast,
        )

    def _pass(self, nodes: DataFrame, edges: DataFrame, number: int) -> _PassState:
        """Find the best community for each source in `edges`, holding others fixed. Inactive nodes keep their state."""
        assignments = with_group_aggregates(
            nodes, ["community"], volume=F.sum("strength")
        )
        target_communities = assignments.selectExpr(
            "node AS target", "community AS choice", "volume"
        )
        links = self._join(
            edges.filter("source != target"), target_communities, "target"
        )
        links = links.selectExpr(
            "source AS node",
            "strength",
            "choice",
            "volume",
            "weight",
            "null AS inner_pull",
        )
        links = links.union(
            assignments.selectExpr(
                "node", "strength", "community", "volume", "null", "inner_pull"
            )
        )
        candidates = links.groupBy("node", "strength", "choice", "volume").agg(
            expr("coalesce(sum(weight), 0) AS pull"),
            expr("count(weight) AS degree"),
            expr("max(inner_pull) AS known_pull"),
        )
        candidates = candidates.withColumn("stays", isnotnull("known_pull")).withColumn(
            "gain",
            expr(
                f"(pull - strength / {self._total}D * (volume - if(stays, strength, 0))) / {self._total}D"
            ),
        )
        best_moves = candidates.groupBy("node", "strength").agg(
            expr("max(struct(gain, stays, choice, volume)) AS best"),
            expr(
                "max(if(stays, struct(gain, choice, volume, pull, known_pull), null)) AS home"
            ),
            expr("sum(degree) AS degree"),
        )
        best_moves = best_moves.withColumn(
            "inner_pull", expr("if(degree > 0, home.pull, home.known_pull)")
        )

        # Collect the metrics while the pass is written. The modularity excludes self-loops, which are constant.
        metrics = Observation()
        best_moves = best_moves.observe(
            metrics,
            expr(
                f"sum(inner_pull - strength / {self._total}D * home.volume) / {self._total}D AS modularity"
            ),
            expr("2 * sum(best.gain - home.gain) AS promised"),
            expr("sum(if(best.stays, 0, degree + 1)) AS n_stirred"),
            expr("count(1) AS n_nodes"),
        )
        move_condition = (
            f"pmod(xxhash64(node, '{self._number}.{number}'), {SKIP_MOVE_MODULUS}) > 0"
        )
        if number == 0:
            # With singleton communities, many pairs of nodes choose each other. Only the one with the greater id moves.
            move_condition = "best.choice < home.choice"
        columns = (
            "home.choice AS community",
            "best.choice",
            f"if({move_condition}, best.choice, home.choice) AS next",
        )
        nodes = materialize(
            best_moves.selectExpr("node", "strength", "inner_pull", *columns),
            "community-nodes",
        )
        return _PassState(nodes, **metrics.get)

    def _join(
        self,
        edges: DataFrame,
        nodes: DataFrame,
        join_key: str,
        how: str = "inner",
        can_broadcast: bool = False,
    ) -> DataFrame:
        if can_broadcast:
            return edges.join(broadcast(nodes), join_key, how)
        return skew_join(
            self._hubs and replace(self._hubs, columns=[join_key]),
            edges,
            nodes.hint("merge"),
            [join_key],
            how,
        )
