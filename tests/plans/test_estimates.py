"""Test that sketch-based jobs stay within tolerance of the exact results."""

import math

import pytest

from tests.support import timestamp_at, change, make_df, sorted_rows, run_sql, ticket
from trackmill.catalog import load_job_sql
from trackmill.plans.flow.approx_status_dwell import (
    PERCENTILES,
    approx_status_dwell,
    status_dwell_times,
)
from trackmill.plans.people.approx_active_members import (
    approx_active_members,
    rolling_activity_counts,
)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    if request.param == "messy_dir":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


def test_active_counts_are_within_five_percent(spark, data_dir):
    exact = sorted_rows(
        run_sql(data_dir, load_job_sql(approx_active_members, "exact_active_counts"))
    )
    estimated = sorted_rows(approx_active_members(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2:] for row in estimated] == [
        pytest.approx(row[2:], rel=0.05) for row in exact
    ]


def test_active_counts_stay_accurate_at_high_cardinality(spark):
    ids = spark.range(200_000)
    tickets = ids.selectExpr("id AS ticket_id", "1L AS board_id")
    changes = ids.selectExpr(
        "id AS ticket_id",
        "id DIV 2 AS actor_id",
        "TIMESTAMP_NTZ '2024-03-04' + id % 2 * INTERVAL 1 DAY AS changed_at",
    )
    counts = sorted_rows(rolling_activity_counts(changes, tickets))
    assert [row[2:] for row in counts] == [
        pytest.approx((100_000, n), rel=0.03) for n in (100_000, 200_000)
    ]


def test_activity_window_spans_exactly_28_days(spark):
    events = [(0, 1, 7), (27, 2, None), (28, 2, None), (28, 99, 8)]
    changes = [
        change(n, ticket_id, timestamp_at(day), "x", actor_id=actor)
        for n, (day, ticket_id, actor) in enumerate(events)
    ]
    counts = rolling_activity_counts(
        make_df(spark, "ticket_changes", changes),
        make_df(spark, "tickets", map(ticket, (1, 2))),
    )
    assert sorted_rows(counts) == [
        (1, timestamp_at(0).date(), 1, 1),
        (1, timestamp_at(27).date(), 1, 2),
        (1, timestamp_at(28).date(), 0, 1),
    ]


def test_dwell_percentile_rank_error_is_within_one_percent(spark, data_dir):
    sorted_dwell_times = run_sql(
        data_dir, load_job_sql(approx_status_dwell, "sorted_status_stays")
    )
    exact = {
        (board_id, status): durations
        for board_id, status, durations in sorted_rows(sorted_dwell_times)
    }
    estimated = {
        (row.board_id, row.status): row
        for row in approx_status_dwell(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, durations in exact.items():
        assert estimated[key].n_stays == len(durations)
        for column, quantile in PERCENTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * len(durations)), 1)
            max_rank = min(
                math.ceil((quantile + 0.01) * len(durations)), len(durations)
            )
            assert (
                durations[min_rank - 1] - 1e-9
                <= estimated[key][column]
                <= durations[max_rank - 1] + 1e-9
            )


def test_dwell_times_ignore_repeated_and_blank_statuses(spark):
    statuses = [
        (1, "open"),
        (2, " OPEN"),
        (4, "blocked"),
        (4, "done"),
        (5, " "),
        (9, "done"),
    ]
    changes = [
        change(n, 1, timestamp_at(hours=hour), status)
        for n, (hour, status) in enumerate(statuses)
    ]
    dwell_df = status_dwell_times(
        make_df(spark, "tickets", [ticket(1)]),
        make_df(spark, "ticket_changes", changes),
    )
    assert sorted_rows(dwell_df) == [(1, "blocked", 0.0), (1, "open", 3.0)]
