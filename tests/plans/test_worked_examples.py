"""End-to-end job tests on small inputs with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from tests.support import (
    timestamp_at,
    change,
    sorted_rows,
    ticket,
    make_worklog,
    write_tables,
)
from trackmill.catalog import JOBS


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: sorted_rows(
        JOBS[job_name](spark, write_tables(tmp_path, **tables))
    )


def make_links(link_type, *pairs):
    return [
        {"from_ticket_id": from_id, "to_ticket_id": to_id, "link_type": link_type}
        for from_id, to_id in pairs
    ]


def test_lead_time_handles_month_without_completions(run):
    may = datetime(2024, 5, 1)
    june = datetime(2024, 6, 1)
    tickets = [
        ticket(1),
        ticket(2),
        ticket(3),
        ticket(4, created_at=may),
        ticket(5, created_at=may),
        ticket(6),
    ]
    completions = [
        (1, timestamp_at(hours=1)),
        (1, timestamp_at(9)),
        (2, timestamp_at(hours=2)),
        (3, timestamp_at(-1)),
        (3, timestamp_at(hours=12)),
        (4, may),
        (5, june),
    ]
    changes = [
        change(n, *completion, " DONE")
        for n, completion in enumerate([*completions, (99, timestamp_at())])
    ]
    assert run("board_lead_time", tickets=tickets, ticket_changes=changes) == [
        (1, date(2024, 3, 1), 3, 5.0, 2.0, pytest.approx(10.0), 0),
        (1, date(2024, 5, 1), 1, 0.0, 0.0, 0.0, 0),
        (1, date(2024, 6, 1), 1, 744.0, 744.0, 744.0, 1),
    ]


def test_worklog_at_status_change_timestamp_uses_new_status(run):
    changes = [
        change(1, 1, timestamp_at(1), "in_review"),
        change(2, 1, timestamp_at(1), "Blocked"),
        change(3, 1, timestamp_at(2), " "),
    ]
    entries = [
        make_worklog(1, timestamp_at(-5), 10),
        make_worklog(2, timestamp_at(1, micros=-1), 15, member_id=2),
        make_worklog(3, timestamp_at(1), 70),
        make_worklog(4, timestamp_at(3), 5, member_id=None),
        make_worklog(5, timestamp_at(3), 1441),
        make_worklog(6, timestamp_at(3), 30, ticket_id=99),
    ]
    assert run(
        "effort_by_status",
        tickets=[ticket(1)],
        ticket_changes=changes,
        worklogs=entries,
    ) == [
        (1, "blocked", 2, 1, 75, 0.75),
        (1, "open", 2, 2, 25, 0.25),
    ]


def test_status_containing_separator_shares_variant_but_is_not_rework(run):
    tickets = [*(ticket(n, kind="bug") for n in range(1, 5)), ticket(5)]
    transitions = [
        (1, "done"),
        (1, "open"),
        (2, "done>open"),
        (3, "OPEN "),
        (3, ""),
        (4, "done"),
        (4, "done"),
    ]
    changes = [
        change(n, ticket_id, timestamp_at(1), status)
        for n, (ticket_id, status) in enumerate(transitions)
    ]
    assert run("workflow_variants", tickets=tickets, ticket_changes=changes) == [
        (None, "open", 1, 0, 1.0, 1),
        ("bug", "open", 1, 0, 0.25, 2),
        ("bug", "open>done", 1, 0, 0.25, 2),
        ("bug", "open>done>open", 2, 1, 0.5, 1),
    ]


def test_estimate_accuracy_at_size_band_boundaries(run):
    estimates = [0, 60, 61, 480, 481, None]
    actual = run(
        "estimate_accuracy",
        tickets=[
            ticket(n, estimate_minutes=minutes)
            for n, minutes in enumerate([*estimates, 30])
        ],
        ticket_changes=[change(n, n, timestamp_at(1), "done") for n in range(6)],
        worklogs=[
            make_worklog(n, timestamp_at(), minutes, ticket_id=n)
            for n, minutes in enumerate([9, 30, 61, 960, 481, 9, 9])
        ],
    )
    assert actual == [
        (1, "large", 1, 481, 481, 1.0, 1.0, 1.0),
        (1, "medium", 2, 541, 1021, pytest.approx(1.1), 1.5, pytest.approx(1.9)),
        (1, "small", 1, 60, 30, 0.5, 0.5, 0.5),
    ]


def test_rollup_distinguishes_null_department_from_grand_total(run):
    actual = run(
        "effort_cost_rollup",
        boards=[{"board_id": 1}, {"board_id": 2, "department": "ops"}],
        tickets=[ticket(n, board_id=n) for n in (1, 2, 3)],
        member_rates=[
            {
                "rate_id": 1,
                "member_id": 1,
                "valid_from": timestamp_at().date(),
                "hourly_cents": 90,
            }
        ],
        worklogs=[
            make_worklog(1, timestamp_at(), 1),
            make_worklog(2, timestamp_at(-1), 20),
            *(make_worklog(-n, timestamp_at(), 60, ticket_id=n) for n in (2, 3)),
        ],
    )
    assert actual == [
        ("board", None, 1, 2, 21, 20, 2),
        ("board", "ops", 2, 1, 60, 0, 90),
        ("department", None, None, 2, 21, 20, 2),
        ("department", "ops", None, 1, 60, 0, 90),
        ("total", None, None, 3, 81, 20, 92),
    ]


def test_ticket_completed_on_postponed_date_meets_only_final_due_date(run):
    tickets = [
        ticket(1, due_date=date(2024, 3, 5)),
        ticket(2, due_date=date(2024, 3, 9)),
        ticket(3),
    ]
    changes = [
        change(1, 1, timestamp_at(1), "2024-03-11", "due_date"),
        change(2, 1, timestamp_at(7, hours=23), "done"),
        change(3, 2, timestamp_at(1), "2024-03-07", "due_date"),
        change(4, 3, timestamp_at(1), "done"),
    ]
    assert run("due_date_slippage", tickets=tickets, ticket_changes=changes) == [
        (1, 2, 1, 1, 2.0, 1, 0, 1)
    ]


def test_critical_path_ignores_unknown_blockers_and_negative_estimates(run):
    tickets = [
        ticket(n, estimate_minutes=minutes)
        for n, minutes in enumerate([-5, 10, 100, 1, 1, 1, 1], 1)
    ]
    blocker_links = make_links(
        "blocks",
        (1, 2),
        (2, 4),
        (3, 4),
        (3, 4),
        (4, 99),
        (99, 1),
        (3, 3),
        (5, 6),
        (6, 5),
        (6, 7),
    )
    assert run(
        "blocker_critical_path",
        tickets=tickets,
        ticket_links=blocker_links + make_links("Blocks", (4, 1)),
    ) == [
        (1, False, 0, 0, 0),
        (2, False, 1, 0, 10),
        (3, False, 0, 0, 100),
        (4, False, 2, 100, 101),
        *((n, True, None, None, None) for n in (5, 6, 7)),
    ]


def test_duplicate_groups_use_oldest_as_original_and_ignore_unknown_tickets(run):
    tickets = [
        ticket(1, created_at=timestamp_at(1)),
        ticket(2, board_id=2),
        ticket(3),
        ticket(4),
        ticket(5),
    ]
    duplicate_links = make_links("duplicates", (1, 3), (2, 3), (3, 99), (99, 4), (5, 5))
    assert run(
        "duplicate_ticket_groups", tickets=tickets, ticket_links=duplicate_links
    ) == [(n, 2, 3, 2) for n in (1, 2, 3)]


def test_tree_rollup_treats_orphans_as_roots_and_negative_estimates_as_zero(run):
    parents_and_estimates = [(99, 5), (1, -30), (2, 7), (1, None), (5, 1), (5, 1)]
    tickets = [
        ticket(n, parent_id=parent, estimate_minutes=minutes)
        for n, (parent, minutes) in enumerate(parents_and_estimates, 1)
    ]
    assert run("ticket_tree_rollup", tickets=tickets) == [
        (1, False, 1, 0, 4, 12),
        (2, False, 1, 1, 2, 7),
        (3, False, 1, 2, 1, 7),
        (4, False, 1, 1, 1, 0),
        *((n, True, None, None, None, None) for n in (5, 6)),
    ]


def test_epic_burnup_emits_rows_only_for_weeks_with_net_changes(run):
    tickets = [
        ticket(1, estimate_minutes=999),
        ticket(2, parent_id=1, estimate_minutes=60),
    ]
    tickets += [ticket(3, parent_id=2, estimate_minutes=-1, created_at=timestamp_at(7))]
    edits = [
        (3, timestamp_at(0), " 30", "estimate_minutes"),
        (2, timestamp_at(14, micros=-1), "done"),
        (2, timestamp_at(14), "1.5", "estimate_minutes"),
        (3, timestamp_at(21), "cancelled"),
        (3, timestamp_at(22), "open"),
        (2, timestamp_at(28), "", "estimate_minutes"),
        (3, timestamp_at(28), "Cancelled"),
    ]
    assert run(
        "epic_burnup",
        tickets=tickets,
        ticket_changes=[change(n, *edit) for n, edit in enumerate(edits)],
    ) == [
        (1, timestamp_at(0).date(), 1, 60, 0, 0),
        (1, timestamp_at(7).date(), 2, 90, 1, 60),
        (1, timestamp_at(28).date(), 1, 0, 1, 0),
    ]
