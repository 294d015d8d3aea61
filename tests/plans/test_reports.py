"""Test report edge cases and check the reports' physical query plans."""

import re
from datetime import date, timedelta

import pytest

from tests.support import (
    timestamp_at,
    change,
    comment,
    make_df,
    make_member,
    sorted_rows,
    ticket,
    make_worklog,
)
from trackmill.catalog import JOBS
from trackmill.plans.effort.effort_cost_rollup import price_entries
from trackmill.plans.effort.member_weekly_time import weekly_time
from trackmill.plans.effort.timesheet_reconciliation import reconcile
from trackmill.plans.flow.backlog_aging import age_profile
from trackmill.plans.flow.due_date_slippage import summarize_due_date_changes
from trackmill.plans.flow.filing_surges import score_filing_days
from trackmill.plans.flow.first_response_sla import response_times
from trackmill.plans.flow.ticket_reopens import find_closures, reopen_rates
from trackmill.plans.flow.ticket_survival import survival_curves
from trackmill.plans.links.cross_board_blocking import (
    blocks_by_board_pair,
    active_blocking_links,
)
from trackmill.plans.people.assignee_handoffs import handoffs
from trackmill.plans.people.key_person_risk import effort_concentration
from trackmill.plans.people.member_workload import workloads
from trackmill.plans.people.mention_replies import answer_rates
from trackmill.plans.ticket_search import search_tickets
from trackmill.plans.upkeep.timesheet_import import validate_lines

REPORT_PACKAGES = (
    "trackmill.plans.flow",
    "trackmill.plans.effort",
    "trackmill.plans.people",
)


@pytest.mark.parametrize(
    "name",
    [name for name, job in JOBS.items() if job.__module__.startswith(REPORT_PACKAGES)],
)
def test_query_plans_avoid_unscalable_operators_and_prune_description_column(
    spark, messy_dir, capsys, name
):
    JOBS[name](spark, messy_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema" in plan
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython|ReadSchema:.*description",
        plan,
    )


def test_backlog_uses_only_data_available_before_as_of_time(spark):
    as_of = timestamp_at(100)
    ages = [
        timedelta(7, microseconds=-1),
        timedelta(7),
        timedelta(90),
        timedelta(90),
        timedelta(0),
    ]
    tickets = [ticket(n, created_at=as_of - age) for n, age in enumerate(ages)]
    changes = [change(1, 2, timestamp_at(50), "done", received_at=as_of)]
    profile_df = age_profile(
        make_df(spark, "tickets", tickets),
        make_df(spark, "ticket_changes", changes),
        as_of,
    )
    assert sorted_rows(profile_df) == [(1, "open", 1, 1, 0, 2, 2)]


def test_response_time_excludes_weekends_holidays_bots_and_reporter(spark):
    board = {
        "board_id": 1,
        "utc_offset_minutes": 60,
        "response_target_minutes": 90,
        "holidays": [timestamp_at(7).date()],
    }
    friday_16_local = timestamp_at(4, hours=15)
    tuesday_0930_local = timestamp_at(8, hours=8, minutes=30)
    replies = [
        comment(1, 1, timestamp_at(5), 1),
        comment(2, 1, timestamp_at(5), 2),
        comment(3, 1, tuesday_0930_local, 3),
    ]
    response_times_df = response_times(
        make_df(
            spark, "tickets", [ticket(1, created_at=friday_16_local, reporter_id=1)]
        ),
        make_df(spark, "ticket_comments", replies),
        make_df(
            spark,
            "members",
            [make_member(1, "ada"), make_member(2, "bot", True), make_member(3, "cy")],
        ),
        make_df(spark, "boards", [board]),
    )
    assert sorted_rows(response_times_df) == [(1, tuesday_0930_local, 90, False)]


def test_open_tickets_stay_at_risk_until_censored(spark):
    tickets = [ticket(1), ticket(2), ticket(3), ticket(4, created_at=timestamp_at(8))]
    changes = [
        change(1, 1, timestamp_at(1), "done"),
        change(2, 2, timestamp_at(5), "cancelled"),
        change(3, 3, timestamp_at(10), "done"),
    ]
    curve_df = survival_curves(
        make_df(spark, "tickets", tickets),
        make_df(spark, "ticket_changes", changes),
        until=timestamp_at(10),
    )
    assert sorted_rows(curve_df) == [(None, 1, 4, 1, 0.75), (None, 5, 2, 1, 0.375)]


def test_counts_postponements_after_due_date_is_cleared(spark):
    dates = ["", "2024-04-09", "2024-04-09", "later", "2024-04-05", "2024-04-06"]
    changes = make_df(
        spark,
        "ticket_changes",
        [
            change(n, 1, timestamp_at(n), text, "due_date")
            for n, text in enumerate(dates)
        ],
    )
    summary_df = summarize_due_date_changes(
        make_df(spark, "tickets", [ticket(1, due_date=date(2024, 4, 1)), ticket(2)]),
        changes,
    )
    assert sorted_rows(summary_df) == [(1, date(2024, 4, 1), date(2024, 4, 6), 2)]


def test_entries_are_priced_at_rate_effective_on_entry_date(spark):
    rates = [
        {
            "rate_id": n,
            "member_id": 1,
            "valid_from": timestamp_at(day).date(),
            "hourly_cents": cents,
        }
        for n, (day, cents) in enumerate([(1, 6000), (1, 90), (2, None)])
    ]
    entries = [
        make_worklog(day, timestamp_at(day), 1, ticket_id=day) for day in range(3)
    ]
    priced_df = price_entries(
        make_df(spark, "worklogs", entries), make_df(spark, "member_rates", rates)
    )
    assert sorted_rows(priced_df) == [(0, 1, None), (1, 1, 2), (2, 1, None)]


def test_time_is_split_at_week_boundary_and_adjacent_entries_do_not_overlap(spark):
    intervals = [(-30, 60), (30, 30), (40, 10), (40, 10)]
    entries = [
        make_worklog(n, timestamp_at(minutes=start, micros=5), duration)
        for n, (start, duration) in enumerate(intervals)
    ]
    assert sorted_rows(weekly_time(make_df(spark, "worklogs", entries))) == [
        (1, timestamp_at(-7).date(), 1, 30, 30, 0),
        (1, timestamp_at(0).date(), 4, 80, 60, 20),
    ]


def test_assignment_after_unassignment_is_not_a_handoff(spark):
    logins = ["ada", "ADA", "bo", "ada", None, "cy"]
    changes = [
        change(n, 1, timestamp_at(hours=n), login, "assignee")
        for n, login in enumerate(logins)
    ]
    handoffs_df = handoffs(make_df(spark, "ticket_changes", changes))
    assert sorted_rows(handoffs_df) == [
        (1, "ada", "bo", 2.0, True),
        (1, "bo", "ada", 1.0, False),
    ]


def test_workload_tracks_status_and_assignee_changes(spark):
    changes = [
        *(change(n, n, timestamp_at(0), "ada", "assignee") for n in (1, 2)),
        change(3, 1, timestamp_at(hours=1), "in_progress"),
        change(4, 2, timestamp_at(hours=2), "blocked"),
        change(5, 2, timestamp_at(hours=5), "bo", "assignee"),
        change(6, 1, timestamp_at(hours=6), "done"),
    ]
    workloads_df = workloads(
        make_df(spark, "ticket_changes", changes), until=timestamp_at(hours=9), limit=1
    )
    assert sorted_rows(workloads_df) == [
        ("ada", 2, timestamp_at(hours=2), 5.0, 3.0),
        ("bo", 1, timestamp_at(hours=5), 4.0, 0.0),
    ]


def test_counts_only_replies_within_two_days_after_mention(spark):
    # The comments are synthetic test data.
    mentions = [comment(n, n, timestamp_at(0), None, "@ada @Ada") for n in range(3)]
    replies = [
        comment(10 + n, n, replied_at, 1, "@ada")
        for n, replied_at in enumerate(
            [timestamp_at(0), timestamp_at(2), timestamp_at(2, micros=1)]
        )
    ]
    comments = make_df(spark, "ticket_comments", mentions + replies)
    members = make_df(spark, "members", [make_member(1, "ada")])
    assert sorted_rows(answer_rates(comments, members)) == [(1, 3, 3, 1)]


def test_search_requires_all_terms_and_does_not_truncate_text(spark):
    tickets = [
        ticket(1, title="Disk full", description="filler " * 20_000 + "again"),
        ticket(2, title="disk again"),
    ]
    comments = [comment(1, 2, timestamp_at(), body="FULL, full!")] * 2
    hits_df = search_tickets(
        make_df(spark, "tickets", tickets),
        make_df(spark, "ticket_comments", comments),
        ["disk full again", "disk gone"],
    )
    assert sorted_rows(hits_df) == [
        ("disk full again", 1, 1, 2, 8),
        ("disk full again", 1, 2, 1, 7),
    ]


def test_reopen_rate_counts_only_fully_observed_closures_and_reopens_within_window(
    spark,
):
    status_by_day = {
        1: "done",
        2: "cancelled",
        6: "open",
        7: "done",
        13: "blocked",
        16: "done",
        17: "open",
    }
    changes = make_df(
        spark,
        "ticket_changes",
        [
            change(day, 1, timestamp_at(day), status)
            for day, status in status_by_day.items()
        ],
    )
    rates_df = reopen_rates(
        find_closures(make_df(spark, "tickets", [ticket(1)]), changes),
        until=timestamp_at(20),
        watch_days=5,
    )
    assert sorted_rows(rates_df) == [(1, date(2024, 3, 1), "done", 2, 1, 0.5, 120.0)]


def test_surge_detection_uses_day_of_week_baseline(spark):
    days = [0, 7, 14, 21, 28, 34]
    tickets = [
        ticket(n, created_at=timestamp_at(day)) for n, day in enumerate(days * 9)
    ]
    scored_df = score_filing_days(make_df(spark, "tickets", tickets))
    actual = [
        row[1:]
        for row in sorted_rows(scored_df, "filing_date", "expected_tickets", "is_surge")
    ]
    assert actual == [*[(None, False)] * 4, (9.0, False), (0.0, True)]


def test_blocking_links_exclude_closed_tickets(spark):
    tickets = make_df(
        spark, "tickets", [ticket(n, board_id=1 if n < 3 else 2) for n in range(6)]
    )
    changes = make_df(
        spark,
        "ticket_changes",
        [
            change(1, 0, timestamp_at(1), "done"),
            change(2, 5, timestamp_at(1), "cancelled"),
        ],
    )
    pairs = [(0, 3), (1, 3), (1, 3), (1, 5), (2, 3), (2, 4), (2, 2), (2, 99)]
    links = [
        {"from_ticket_id": source, "to_ticket_id": target, "link_type": "blocks"}
        for source, target in pairs
    ]
    blocking_links_df = active_blocking_links(
        tickets, changes, make_df(spark, "ticket_links", links)
    )
    assert sorted_rows(blocks_by_board_pair(blocking_links_df)) == [(1, 2, 3, 2, 2, 2)]


def test_core_members_are_smallest_group_covering_half_of_effort(spark):
    rows = [(1, 7, 50), (1, 8, 25), (1, 9, 25), (2, 9, 40), (2, 8, 40), (2, 7, 20)]
    effort_df = spark.createDataFrame(
        rows, "board_id BIGINT, member_id BIGINT, minutes BIGINT"
    )
    assert sorted_rows(effort_concentration(effort_df)) == [
        (1, 3, 100, 7, 0.5, 1),
        (2, 3, 100, 8, 0.4, 2),
    ]


def test_flags_duplicate_time_only_when_sources_share_ticket_and_day(spark):
    # The timesheet lines are synthetic. The second line corrects the first.
    raw_lines = [
        "ada,T-1,2024-03-04,9,",
        "ada,T-1,2024-03-04,2,",
        "ada,T-1,2024-03-05,1,",
    ]
    lines = make_df(
        spark,
        "timesheet_lines",
        [{"line_id": n, "raw_line": text} for n, text in enumerate(raw_lines)],
    )
    validated_df = validate_lines(
        lines,
        make_df(spark, "members", [make_member(1, "ada")]),
        make_df(spark, "tickets", [ticket(1)]),
    )
    worklogs = make_df(
        spark,
        "worklogs",
        [
            make_worklog(1, timestamp_at(), 90),
            make_worklog(2, timestamp_at(), 600, ticket_id=2),
        ],
    )
    assert sorted_rows(reconcile(validated_df, worklogs)) == [
        (1, date(2024, 3, 1), 180, 690, 90, 1)
    ]
