"""Test that sprint plans contain the expected candidates, fit board capacity, and match the exact knapsack optimum."""

import random
from collections import defaultdict

import numpy as np

from tests.support import assert_same_table, run_sql, write_tables
from trackmill.catalog import load_job_sql
from trackmill.plans.flow.board_sprint_plan import board_sprint_plan, plan_sprints


def assert_plan_is_optimal(plan_df):
    rows_by_board = defaultdict(list)
    for row in plan_df.collect():
        rows_by_board[row.board_id, row.capacity_minutes].append(row)
    assert rows_by_board
    for (_, capacity), rows in rows_by_board.items():
        min_minutes = np.append(0, np.full(8 * len(rows), np.inf))
        for row in rows:
            minutes_with_ticket = min_minutes[: -row.points] + row.estimate_minutes
            np.minimum(
                min_minutes[row.points :],
                minutes_with_ticket,
                out=min_minutes[row.points :],
            )
        assert sum(row.estimate_minutes for row in rows if row.planned) <= capacity
        assert (
            sum(row.points for row in rows if row.planned)
            == np.flatnonzero(min_minutes <= capacity)[-1]
        )


def assert_valid_sprint_plans(spark, data_dir):
    plan_df = board_sprint_plan(spark, data_dir)
    assert_same_table(
        plan_df.drop("planned"),
        run_sql(data_dir, load_job_sql(board_sprint_plan, "sprint_candidates")),
    )
    assert_plan_is_optimal(plan_df)


def test_plans_are_valid_on_sample_data(spark, sample_dir):
    assert_valid_sprint_plans(spark, sample_dir)


def test_plans_are_valid_on_messy_data_at_scale(spark, messy_dir, at_scale):
    assert_valid_sprint_plans(spark, messy_dir)


def test_plans_are_optimal_on_small_and_large_boards_where_greedy_fails(
    spark, either_plan
):
    rng, rows = random.Random(0), []
    for board_id, n_tickets in enumerate([1500, *range(1, 60)]):
        capacity = rng.choice([0, 10**12, *rng.sample(range(300 * n_tickets), 8)])
        for points in rng.choices([1, 2, 4, 8], k=n_tickets):
            rows.append(
                (
                    len(rows),
                    board_id,
                    100 * points + rng.randint(-9, 9),
                    points,
                    capacity,
                )
            )
    schema = "ticket_id BIGINT, board_id BIGINT, estimate_minutes INT, points INT, capacity_minutes BIGINT"
    assert_plan_is_optimal(plan_sprints(spark.createDataFrame(rows, schema)))


def test_empty_tables(spark, tmp_path):
    assert board_sprint_plan(spark, write_tables(tmp_path)).collect() == []
