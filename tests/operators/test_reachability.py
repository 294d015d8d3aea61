"""Test reachability against an in-memory graph traversal."""

import random

from tests.support import sorted_rows
from trackmill.operators import reachability
from trackmill.operators.reachability import reachable_from


def reach(spark, seeds, edges):
    seeds = spark.createDataFrame([(seed,) for seed in seeds], "node INT")
    return [
        node
        for (node,) in sorted_rows(
            reachable_from(
                seeds, spark.createDataFrame(edges, "source INT, target INT")
            )
        )
    ]


def test_reachability_with_cycles_self_loops_and_hub(spark, either_plan):
    rng = random.Random(3)
    edges = [
        (rng.randrange(60), rng.choice([7, *rng.sample(range(60), 2)]))
        for _ in range(130)
    ]
    expected = {0, 1, 99}
    while (
        frontier := {target for source, target in edges if source in expected}
        - expected
    ):
        expected |= frontier
    assert reach(spark, [0, 1, 1, 99], [*edges, (0, 0)]) == sorted(expected)


def test_long_chain_converges_in_few_passes(spark, monkeypatch):
    original_with_shortcuts = reachability._with_shortcuts
    calls = []
    monkeypatch.setattr(
        reachability,
        "_with_shortcuts",
        lambda edges: calls.append(edges) or original_with_shortcuts(edges),
    )
    assert reach(spark, [10], [(node, node + 1) for node in range(130)]) == list(
        range(10, 131)
    )
    assert len(calls) <= 8
