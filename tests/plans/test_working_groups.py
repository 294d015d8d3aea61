"""Test that edge weights are exact and the detected communities have high modularity."""

import random
from collections import Counter
from itertools import permutations

import pytest

from tests.support import (
    timestamp_at,
    change,
    comment,
    make_member,
    sorted_rows,
    ticket,
    work_done,
    write_tables,
)
from trackmill.operators import communities
from trackmill.plans.people.working_groups import find_working_groups, working_groups
from trackmill.runtime.scratch import materialize


def test_edge_weights_count_each_ticket_once_and_only_link_human_members(
    spark, tmp_path
):
    ticket_actors = [
        (1, 2),
        (1, 2),
        (1, 1),
        (1, 4),
        (1, None),
        (1, 99),
        (3, 3),
        (99, 3),
    ]
    data_dir = write_tables(
        tmp_path,
        members=[
            make_member(1, "ada"),
            make_member(2, "bo"),
            make_member(3, "cy"),
            make_member(4, "bot", True),
        ],
        tickets=[
            ticket(1, reporter_id=1),
            ticket(2, reporter_id=2),
            ticket(3, reporter_id=4),
        ],
        ticket_changes=[
            change(n, ticket_id, timestamp_at(), "open", actor_id=actor_id)
            for n, (ticket_id, actor_id) in enumerate(ticket_actors)
        ],
        ticket_comments=[
            comment(1, 1, timestamp_at(), 2),
            comment(2, 2, timestamp_at(), 1),
        ],
    )
    assert sorted_rows(working_groups(spark, data_dir)) == [
        (1, 1, 2, 2, 2),
        (2, 1, 2, 2, 2),
    ]


def test_loosely_connected_teams_form_separate_groups(spark, either_plan):
    team_edges = [
        pair
        for start_id in range(0, 24, 6)
        for pair in permutations(range(start_id, start_id + 6), 2)
    ]
    bridge_edges = [
        pair
        for start_id in range(0, 18, 6)
        for pair in permutations((start_id, start_id + 7))
    ]
    edges_df = spark.createDataFrame(
        [(*pair, 1) for pair in team_edges + bridge_edges],
        ["source", "target", "weight"],
    )
    actual = sorted_rows(
        find_working_groups(edges_df),
        "member_id",
        "group_id",
        "group_size",
        "inner_strength",
    )
    assert actual == [(n, n - n % 6, 6, 5) for n in range(24)]


def test_level_runs_until_convergence_and_prunes_edges_in_later_passes(
    spark, monkeypatch
):
    rng = random.Random(0)
    node_pairs = [
        (n, n // 40 * 40 + rng.randrange(40)) for n in range(400) for _ in range(6)
    ]
    node_pairs += [(n, rng.randrange(400)) for n in range(0, 400, 2)]
    weights = Counter(
        pair
        for source, target in node_pairs
        if source != target
        for pair in permutations((source, target))
    )
    run_pass = communities._GraphLevel._pass
    passes = []

    def record_pass(level, nodes, edges, number):
        passes.append((run_pass(level, nodes, edges, number), edges))
        return passes[-1][0]

    monkeypatch.setattr(communities._GraphLevel, "_pass", record_pass)
    edges_df = spark.createDataFrame(
        [(*pair, n) for pair, n in weights.items()], ["source", "target", "weight"]
    )
    final_assignments = dict(
        communities.find_communities(materialize(edges_df, "edges")).collect()
    )
    assert (
        len({(node // 40, community) for node, community in final_assignments.items()})
        == len(set(final_assignments.values()))
        == 10
    )

    first_level_passes = [
        (result, edges) for result, edges in passes if result.n_nodes == 400
    ]
    last_result, active_edges_df = first_level_passes[-1]
    assert len(first_level_passes) > 8 and active_edges_df.count() < len(weights) / 2
    community_by_node = dict(sorted_rows(last_result.nodes, "node", "community"))
    volumes = Counter()
    for (source, _), weight in weights.items():
        volumes[community_by_node[source]] += weight / weights.total()
    internal_weight_fraction = (
        sum(
            weight
            for (source, target), weight in weights.items()
            if community_by_node[source] == community_by_node[target]
        )
        / weights.total()
    )
    assert last_result.modularity == pytest.approx(
        internal_weight_fraction - sum(volume**2 for volume in volumes.values())
    )


def test_modularity_on_sample_tables(spark, sample_dir):
    with work_done(spark) as metrics:
        members = working_groups(spark, sample_dir).collect()
        volumes = Counter()
    assert metrics["jobs"] < 90
    for member in members:
        volumes[member.group_id] += member.strength
    internal_weight_fraction = (
        sum(member.inner_strength for member in members) / volumes.total()
    )
    assert (
        internal_weight_fraction
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        > 0.55
    )


def test_empty_tables(spark, tmp_path):
    assert working_groups(spark, write_tables(tmp_path)).collect() == []
