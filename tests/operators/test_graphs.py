import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyarrow.dataset import dataset
from pyspark.sql import DataFrameWriter

from tests.support import sorted_rows
from trackmill.operators import components, forest, longest_paths
from trackmill.runtime.scratch import materialize

CHAIN = random.Random(0).sample(range(10_000, 20_000), 1000)


@pytest.fixture
def passes(monkeypatch):
    """Record the label of each table that a graph operator materializes."""
    labels = []

    def materialize_spy(df, label):
        labels.append(label)
        return materialize(df, label)

    for module in (components, forest, longest_paths):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return labels


def check_components(spark, edges):
    component_by_node = {}
    for source, target in edges:
        if source != target:
            merged = component_by_node.get(source, {source}) | component_by_node.get(
                target, {target}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    actual_df = components.connected_components(
        spark.createDataFrame(edges, "source BIGINT, target BIGINT")
    )
    assert sorted_rows(actual_df) == sorted_rows(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_components_of_random_graph_with_hubs(spark, at_scale):
    rng = random.Random(0)
    random_edges = [(rng.randrange(-20, 80), rng.randrange(-20, 80)) for _ in range(45)]
    hub_edges = [(999, node) for node in range(100, 140)] + [
        (node, 200) for node in range(201, 240)
    ]
    check_components(spark, [*random_edges, *hub_edges, *hub_edges, (500, 500)])


def test_components_of_long_chain_converge_in_few_passes(spark, passes):
    check_components(spark, list(pairwise(CHAIN)))
    assert len(passes) <= 13


def check_forest(spark, parents):
    root_paths = {}
    for node in parents:
        path = {node: None}
        while (
            parent := parents[next(reversed(path))]
        ) in parents and parent not in path:
            path[parent] = None
        root_paths[node] = [] if parent in path else list(path)
    subtree_sizes = Counter()
    subtree_weights = Counter()
    for node, path in root_paths.items():
        subtree_sizes.update(path)
        subtree_weights.update(dict.fromkeys(path, node % 7))
    expected = [
        (
            (
                node,
                False,
                path[-1],
                len(path) - 1,
                subtree_sizes[node],
                subtree_weights[node],
            )
            if path
            else (node, True, None, None, None, None)
        )
        for node, path in root_paths.items()
    ]
    nodes = [(node, parent, node % 7) for node, parent in parents.items()]
    actual_df = forest.resolve_forest(
        spark.createDataFrame(nodes, "node BIGINT, parent BIGINT, weight INT")
    )
    assert sorted_rows(actual_df) == sorted_rows(expected)


def test_forest_with_hub_cycles_and_missing_parents(spark, at_scale):
    rng = random.Random(0)
    trees = {
        node: rng.choice([0, node - 1, node - 1, rng.randrange(node), -5, None])
        for node in range(1, 150)
    }
    cycles = {
        200: 200,
        201: 200,
        210: 211,
        211: 210,
        220: 221,
        221: 222,
        222: 220,
        223: 222,
    }
    check_forest(spark, {0: None} | trees | cycles)


def test_deep_forest_converges_in_few_passes(spark, passes):
    long_cycle = {node: (node + 1) % 999 for node in range(999)}
    check_forest(spark, dict(pairwise(CHAIN)) | long_cycle)
    assert len(passes) <= 13


def check_longest_paths(spark, pairs):
    edges = [(source, target, (source * target) % 11) for source, target in pairs]
    incoming = defaultdict(list)
    outgoing = defaultdict(set)
    for source, target, length in edges:
        incoming[target].append((source, length))
        outgoing[source].add(target)
    nodes = {*incoming, *outgoing}
    longest = {}
    queue = [node for node in nodes if not incoming[node]]
    for node in queue:
        longest[node] = (
            max((longest[source][0] + 1 for source, _ in incoming[node]), default=0),
            max(
                (longest[source][1] + length for source, length in incoming[node]),
                default=0,
            ),
        )
        queue += [
            target
            for target in outgoing[node]
            if all(source in longest for source, _ in incoming[target])
        ]
    actual_df = longest_paths.longest_paths(
        spark.createDataFrame(edges, "source BIGINT, target BIGINT, length INT")
    )
    assert sorted_rows(actual_df) == sorted_rows(
        (node, node not in longest, *longest.get(node, (None, None))) for node in nodes
    )


@pytest.mark.parametrize("room_to_grow", [True, False])
def test_longest_paths_with_hubs_dense_layers_and_cycles(
    spark, at_scale, monkeypatch, room_to_grow
):
    if not room_to_grow:
        monkeypatch.setattr(longest_paths, "GROWTH_ALLOWANCE", 1)
        monkeypatch.setattr(longest_paths, "MIN_ROW_ALLOWANCE", 0)
    rng = random.Random(0)
    random_edges = [tuple(sorted(rng.sample(range(40), 2))) for _ in range(70)]
    hub_edges = [(0, node) for node in range(100, 160)] + [
        (node, 160) for node in range(100, 160)
    ]
    layers = [
        (200 + 10 * layer + a, 210 + 10 * layer + b)
        for layer in range(3)
        for a in range(6)
        for b in range(6)
    ]
    cycles = [
        (5, 300),
        (300, 301),
        (301, 302),
        (302, 300),
        (302, 303),
        (6, 303),
        (310, 311),
        (311, 310),
        (320, 320),
    ]
    check_longest_paths(
        spark, [*random_edges, *random_edges, *hub_edges, *layers, *cycles]
    )


def test_deep_dense_layers_are_not_rewritten_per_level(spark, monkeypatch):
    monkeypatch.setattr(longest_paths, "MIN_ROW_ALLOWANCE", 0)
    layers = [
        (40 * n + a, 40 * n + 40 + b)
        for n in range(31)
        for a in range(40)
        for b in range(40)
    ]
    tail = list(pairwise(range(1279, 1283)))
    cycle = [(600, 2000), (2000, 2001), (2001, 2000), (2001, 1250)]
    original_parquet = DataFrameWriter.parquet
    written_paths = []

    def parquet_spy(writer, path, **options):
        written_paths.append(path)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    check_longest_paths(spark, layers + tail + cycle)
    # Edges are staged, reduced and contracted once before path halving is found to stall. Later writes hold only nodes.
    row_counts = [dataset(path).count_rows() for path in written_paths]
    assert max(row_counts[:3]) < 1.1 * len(layers) and sum(row_counts[3:]) < 2 * 32 * 40


def test_long_chains_ladders_and_cycles_converge_in_few_passes(spark, passes):
    ladder = [
        (2 * rung + a, 2 * rung + 2 + b)
        for rung in range(300)
        for a in (0, 1)
        for b in (0, 1)
    ]
    layers = [
        (2000 + 6 * n + a, 2006 + 6 * n + b)
        for n in range(100)
        for a in range(6)
        for b in range(6)
    ]
    cycle = [(1000 + node, 1000 + (node + 1) % 333) for node in range(333)]
    check_longest_paths(spark, [*pairwise(CHAIN), *ladder, *layers, *cycle])
    assert len(passes) <= 13
