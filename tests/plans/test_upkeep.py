"""Test that maintained tables stay correct with late data, duplicate input and interrupted runs."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, length

from tests.support import (
    timestamp_at,
    change,
    comment,
    make_df,
    make_member,
    sorted_rows,
    stopping_once,
    ticket,
    work_done,
    make_worklog,
    write_tables,
)
from trackmill.catalog import JOBS
from trackmill.plans.tracker import status_events
from trackmill.plans.upkeep import activity_warehouse_load, ticket_archive_export
from trackmill.plans.upkeep.activity_warehouse_load import (
    SOURCES,
    ActivityWarehouse,
    ReconciliationError,
)
from trackmill.plans.upkeep.board_daily_flow import DailyFlow
from trackmill.plans.upkeep.ticket_archive_export import (
    ArchiveError,
    TicketArchive,
    closed_tickets,
)
from trackmill.plans.upkeep.ticket_state_merge import TicketState
from trackmill.plans.upkeep.ticket_status_history import StatusHistory
from trackmill.plans.upkeep.timesheet_import import Timesheets
from trackmill.plans.upkeep.tracker_integrity_audit import tracker_integrity_audit
from trackmill.plans.upkeep.watcher_daily_digest import (
    DigestOutbox,
    watcher_daily_digest,
)
from trackmill.plans.upkeep.worklog_ledger_merge import (
    WorklogLedger,
    worklog_ledger_merge,
)
from trackmill.plans.upkeep.worklog_month_close import TimeJournal
from trackmill.session import scoped_settings
from trackmill.sources.tables import SchemaError


@pytest.fixture
def events(spark):
    def make_events(tickets=(), changes=()):
        return status_events(
            make_df(spark, "tickets", tickets),
            make_df(spark, "ticket_changes", changes),
        )

    return make_events


def test_ticket_state_handles_late_duplicate_and_interrupted_batches(spark, tmp_path):
    state = TicketState(spark, str(tmp_path))
    state.add_tickets(
        make_df(
            spark, "tickets", [ticket(1, priority=" High", due_date=date(2024, 5, 1))]
        )
    )
    newer_df = make_df(
        spark,
        "ticket_changes",
        [
            change(3, 1, timestamp_at(3), "Done"),
            change(4, 1, timestamp_at(4), "soon", "due_date"),
        ],
    )
    older_df = make_df(
        spark,
        "ticket_changes",
        [
            change(1, 1, timestamp_at(1), "blocked"),
            change(2, 1, timestamp_at(2), " ", "due_date"),
        ],
    )

    with stopping_once("before"):
        state.merge(newer_df)
    assert sorted_rows(state.current()) == [
        (1, "open", "high", None, date(2024, 5, 1), 0, timestamp_at(0))
    ]
    for batch_df in (newer_df, older_df, newer_df):
        state.merge(batch_df)
    assert sorted_rows(state.current()) == [
        (1, "done", "high", None, None, 4, timestamp_at(4))
    ]


def test_single_change_does_not_shuffle_state_or_history_of_other_tickets(
    spark, tmp_path, events
):
    tickets = [ticket(n) for n in range(2000)]
    single_change = [change(1, 4, timestamp_at(1), "done")]
    state = TicketState(spark, str(tmp_path / "state"))
    history = StatusHistory(spark, str(tmp_path / "history"))
    state.add_tickets(make_df(spark, "tickets", tickets))
    history.merge(events(tickets))
    with work_done(spark) as metrics:
        state.merge(make_df(spark, "ticket_changes", single_change))
        history.merge(events(changes=single_change))
    assert metrics["rows"] < 50
    assert sorted_rows(state.current().groupBy("status").count()) == [
        ("done", 1),
        ("open", 1999),
    ]
    assert history.periods().count() == 2001


def test_quarantined_changes_apply_when_their_ticket_arrives(spark, tmp_path):
    state = TicketState(spark, str(tmp_path))
    state.merge(
        make_df(
            spark,
            "ticket_changes",
            [
                change(1, 1, timestamp_at(1), "blocked"),
                change(2, 2, timestamp_at(1), "done"),
            ],
        )
    )
    assert sorted_rows(state.quarantined(), "change_id") == [(1,), (2,)]
    for _ in range(2):
        state.add_tickets(make_df(spark, "tickets", [ticket(1)]))
    assert sorted_rows(state.current(), "ticket_id", "status", "n_changes") == [
        (1, "blocked", 1)
    ]
    assert sorted_rows(state.quarantined(), "change_id") == [(2,)]


def test_late_changes_split_and_merge_status_periods(spark, tmp_path, events):
    history = StatusHistory(spark, str(tmp_path))

    def collect_periods():
        return [
            row[1:]
            for row in sorted_rows(
                history.periods(), "seq", "status", "change_id", "valid_to"
            )
        ]

    history.merge(
        events(
            changes=[
                change(1, 1, timestamp_at(2), "blocked"),
                change(2, 1, timestamp_at(6), "blocked"),
            ]
        )
    )
    assert collect_periods() == []
    history.merge(events([ticket(1)]))
    assert collect_periods() == [("open", None, timestamp_at(2)), ("blocked", 1, None)]
    history.merge(
        events(
            changes=[
                change(3, 1, timestamp_at(4), "done"),
                change(4, 1, timestamp_at(-1), "blocked"),
            ]
        )
    )
    assert collect_periods() == [
        ("open", None, timestamp_at(0)),
        ("blocked", 4, timestamp_at(4)),
        ("done", 3, timestamp_at(6)),
        ("blocked", 2, None),
    ]


def test_appending_change_to_long_history_writes_only_two_periods(
    spark, tmp_path, events
):
    history = StatusHistory(spark, str(tmp_path))
    status_changes = [
        change(n, 1, timestamp_at(minutes=n), ["open", "blocked"][n % 2])
        for n in range(1, 10_000)
    ]
    history.merge(events([ticket(1)], status_changes))
    existing_folders = {*history.ended.folders(), *history.current.folders()}
    history.merge(events(changes=[change(10_000, 1, timestamp_at(30), "done")]))
    written_df = spark.read.parquet(
        *{*history.ended.folders(), *history.current.folders()} - existing_folders
    )
    assert sorted_rows(written_df, "seq", "status", "valid_to") == [
        (10_000, "blocked", timestamp_at(30)),
        (10_001, "done", None),
    ]
    assert history.periods().count() == 10_001


@pytest.mark.parametrize(
    "name",
    [
        "ticket_status_history",
        "board_daily_flow",
        "ticket_state_merge",
        "timesheet_import",
    ],
)
def test_incremental_run_matches_full_refresh_for_late_arriving_ticket(
    spark, tmp_path, name
):
    # The timesheet line is synthetic.
    line = {"line_id": 1, "file_name": "hours.csv", "raw_line": "ada,T-2,2024-03-04,1,"}
    static_tables = {"members": [make_member(7, "ada")], "timesheet_lines": [line]}
    changes = [
        change(1, 2, timestamp_at(1), "blocked"),
        change(2, 2, timestamp_at(60), "done"),
    ]
    first_dir = write_tables(
        tmp_path / "first",
        tickets=[ticket(1)],
        ticket_changes=changes[:1],
        **static_tables,
    )
    second_dir = write_tables(
        tmp_path / "second",
        tickets=[ticket(1), ticket(2)],
        ticket_changes=changes,
        **static_tables,
    )
    job, work_dir = JOBS[name], str(tmp_path / "work")
    initial_rows = sorted_rows(job(spark, first_dir, work_dir))
    options = {} if name == "timesheet_import" else {"since": timestamp_at(50)}
    assert (
        initial_rows
        != sorted_rows(job(spark, second_dir, work_dir, **options))
        == sorted_rows(job(spark, second_dir))
    )


def test_closed_months_are_immutable_and_posting_is_idempotent(spark, tmp_path):
    march, april, may = (date(2024, month, 1) for month in (3, 4, 5))
    journal = TimeJournal(spark, str(tmp_path))
    tickets_df = make_df(spark, "tickets", [ticket(1)])
    worklogs = [
        make_worklog(1, timestamp_at(), 60),
        make_worklog(2, timestamp_at(), 30),
    ]
    journal.close(make_df(spark, "worklogs", worklogs), tickets_df, march)
    march_folders = journal.movements.folders()

    worklogs += [
        make_worklog(
            1, timestamp_at(), 45, revision=2, recorded_at=datetime(2024, 4, 1)
        ),
        make_worklog(
            2, None, None, revision=3, is_deleted=True, recorded_at=timestamp_at(40)
        ),
        make_worklog(2, timestamp_at(), 99, revision=2, recorded_at=timestamp_at(70)),
        make_worklog(3, timestamp_at(), 10),
    ]
    with stopping_once("after"):
        journal.close(make_df(spark, "worklogs", worklogs), tickets_df, may)
    journal.close(make_df(spark, "worklogs", worklogs), tickets_df, may)
    assert sorted_rows(journal.statements()) == [
        (march, 1, march, 90, 0, 90),
        (april, 1, march, 10, 45, 55),
    ]
    assert journal.movements.folders(["2024-03"]) == march_folders


def test_digests_report_activity_by_others_after_watch_start(spark, tmp_path):
    noon = timestamp_at(hours=12)
    done_change = change(2, 2, timestamp_at(1), "done", actor_id=2)
    data_dir = write_tables(
        tmp_path / "raw",
        members=[
            make_member(1, "ada"),
            make_member(2, "bo"),
            make_member(3, "bo"),
            make_member(4, "bot", True),
        ],
        tickets=[ticket(1, reporter_id=1), ticket(2, reporter_id=1)],
        ticket_changes=[
            change(1, 2, noon, " Bo", "assignee", actor_id=4),
            done_change,
            done_change,
        ],
        ticket_comments=[
            comment(1, 1, noon),
            comment(2, 2, noon, 1),
            comment(3, 99, noon, 1),
            comment(4, 99, timestamp_at(1)),
        ],
    )
    first_day = timestamp_at().date()
    second_day = timestamp_at(1).date()
    for _ in range(2):
        assert sorted_rows(
            watcher_daily_digest(spark, data_dir, str(tmp_path / "outbox"))
        ) == [
            (1, first_day, 1, 1, 2, 1),
            (1, second_day, 1, 0, 1, 2),
            (3, second_day, 1, 0, 1, 2),
        ]
    lines_df = DigestOutbox(spark, str(tmp_path / "outbox")).lines.read()
    assert sorted_rows(lines_df)[:2] == [
        (1, first_day, 1, 0, 1),
        (1, first_day, 2, 1, 0),
    ]


def test_digest_scales_task_count_to_bound_rows_per_task(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        members=[make_member(n, f"m{n}") for n in range(100)],
        tickets=[ticket(n, reporter_id=n) for n in range(100)],
        ticket_changes=[
            change(n, n % 100, timestamp_at(1 + n // 100 * 7), "open")
            for n in range(4000)
        ],
    )
    partition_settings = {
        "spark.trackmill.rowsPerTask": "500",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with scoped_settings(spark, partition_settings), work_done(spark) as metrics:
        digests_df = watcher_daily_digest(spark, data_dir)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert metrics["task_rows"] < 1000
    assert sorted_rows(digests_df) == [
        (n, timestamp_at(1 + week * 7).date(), 1, 0, 1, n)
        for n in range(100)
        for week in range(40)
    ]


class TestWarehouse:
    PUBLISHED = [(timestamp_at().date(), 99, None, None, None, None, 1, 1, 0)]

    @pytest.fixture
    def tables(self, spark):
        rows_by_table = {
            "ticket_changes": [change(1, 99, timestamp_at(), "done")] * 2,
            "ticket_comments": [comment(1, 99, timestamp_at())],
        }
        return {
            name: make_df(spark, name, rows_by_table.get(name, [])) for name in SOURCES
        }

    @pytest.fixture
    def warehouse(self, spark, tmp_path, tables):
        warehouse = ActivityWarehouse(spark, str(tmp_path))
        warehouse.load(tables)
        return warehouse

    def test_load_with_duplicate_dimension_row_is_not_published(
        self, spark, warehouse, tables
    ):
        with pytest.raises(ReconciliationError, match="'ticket_ref': 1"):
            warehouse.load(
                tables | {"tickets": make_df(spark, "tickets", [ticket(99)] * 2)}
            )
        assert sorted_rows(warehouse.report()) == self.PUBLISHED

    def test_load_with_missing_facts_is_not_published(
        self, warehouse, tables, monkeypatch
    ):
        monkeypatch.setattr(
            activity_warehouse_load,
            "activity_facts",
            lambda *_: warehouse.facts.read([]),
        )
        with pytest.raises(ReconciliationError, match="'n_changes': -1"):
            warehouse.load(tables)
        assert sorted_rows(warehouse.report()) == self.PUBLISHED


def test_daily_flow_overwrites_only_changed_month_partitions(spark, tmp_path, events):
    flow = DailyFlow(spark, str(tmp_path))
    initial_events_df = events(
        [ticket(1, created_at=datetime(2023, 6, 1))],
        [change(1, 1, datetime(2024, 6, 1), "done")],
    )
    assert len(flow.merge(initial_events_df)) == 12
    initial_folders = set(flow.counts.folders())

    late_events_df = events(changes=[change(2, 1, datetime(2024, 4, 30, 23), "done")])
    assert flow.merge(late_events_df) == ["2024-04", "2024-05", "2024-06"]
    assert flow.merge(late_events_df) == []
    assert len(initial_folders & set(flow.counts.folders())) == 9
    assert flow.counts.read().count() == 366
    assert sorted_rows(flow.counts.read().filter("n_entered > 0")) == [
        (1, date(2024, 4, 30), "done", 1, 1)
    ]
    with pytest.raises(ValueError, match="counts of 2024"):
        DailyFlow(spark, str(tmp_path), 2025).merge(late_events_df)


def test_ledger_keeps_highest_revision_and_hides_uncommitted_batches(spark, tmp_path):
    ledger = WorklogLedger(spark, str(tmp_path))
    tickets_df = make_df(spark, "tickets", [ticket(1)])

    def merge_and_collect(*revisions):
        ledger.merge(make_df(spark, "worklogs", revisions), tickets_df)
        return sorted_rows(
            ledger.live(), "revision", "spent_minutes", "n_revisions", "verdict"
        )

    assert (
        merge_and_collect(make_worklog(1, None, None, revision=2, is_deleted=True))
        == []
    )
    assert merge_and_collect(make_worklog(1, timestamp_at(), 30)) == []
    with stopping_once("before"):
        merge_and_collect(make_worklog(1, timestamp_at(), None, revision=3))
    assert sorted_rows(ledger.live()) == []
    assert merge_and_collect(
        make_worklog(1, timestamp_at(), None, revision=3),
        make_worklog(1, timestamp_at(), 30),
    ) == [(3, None, 3, "incomplete")]


def test_ledger_revalidates_entries_when_their_ticket_arrives(spark, tmp_path):
    entries = [
        make_worklog(1, timestamp_at(), 30, ticket_id=1),
        make_worklog(2, timestamp_at(), 30, ticket_id=2),
        make_worklog(3, timestamp_at(), 0, ticket_id=1),
    ]

    def merge_and_collect_verdicts(run_name, tickets):
        data_dir = write_tables(tmp_path / run_name, worklogs=entries, tickets=tickets)
        return sorted_rows(
            worklog_ledger_merge(spark, data_dir, str(tmp_path / "ledger")),
            "entry_id",
            "verdict",
        )

    assert merge_and_collect_verdicts("first", []) == [
        (1, "unknown_ticket"),
        (2, "unknown_ticket"),
        (3, "bad_minutes"),
    ]
    assert merge_and_collect_verdicts("second", [ticket(1)]) == [
        (1, "ok"),
        (2, "unknown_ticket"),
        (3, "bad_minutes"),
    ]


def test_timesheet_corrections_apply_across_uploads_and_reruns_are_idempotent(
    spark, tmp_path
):
    timesheets = Timesheets(spark, str(tmp_path))
    members_df = make_df(spark, "members", [make_member(7, "ada")])
    tickets_df = make_df(spark, "tickets", [ticket(1)])
    # These lines are synthetic; the last one is intentionally malformed.
    lines = [
        "ada,T-1,2024-03-04,1,",
        "ada,T-1,2024-03-04,2,",
        'ADA,t-1,2024-03-04,0.33,"a, b"',
        'ada,T-1,"',
    ]

    for line_ids in ([1, 3], [0, 2], [0, 1, 2, 3]):
        upload = [
            {"line_id": n, "file_name": "hours.csv", "raw_line": lines[n]}
            for n in line_ids
        ]
        timesheets.load(
            make_df(spark, "timesheet_lines", upload), members_df, tickets_df
        )
    assert sorted_rows(
        timesheets.bookings.read(), "line_id", "member_id", "spent_minutes", "note"
    ) == [(2, 7, 20, "a, b")]
    assert sorted_rows(timesheets.quarantine.read()) == [
        (0, "hours.csv", lines[0], "superseded"),
        (1, "hours.csv", lines[1], "superseded"),
        (3, "hours.csv", lines[3], "malformed"),
    ]


class TestArchive:
    TICKET = ticket(
        1,
        description="a\r\nb\u2028🙂",
        title="",
        tags=[None, "x"],
        origin={"channel": ""},
    )
    THREAD = [
        comment(n, 1, timestamp_at(1, micros=-(n // 2)), body=["🙂" * 30, None][n % 2])
        for n in range(30)
    ]
    IN_ORDER = [
        row["comment_id"]
        for row in sorted(THREAD, key=lambda row: (row["posted_at"], row["comment_id"]))
    ]

    @pytest.fixture
    def archive(self, spark, tmp_path):
        return TicketArchive(spark, str(tmp_path))

    def export(self, spark, archive, **options):
        changes_df = make_df(
            spark, "ticket_changes", [change(1, 1, timestamp_at(2, micros=7), "done")]
        )
        closed_df = closed_tickets(
            make_df(spark, "tickets", [self.TICKET, ticket(2)]), changes_df
        )
        archive.export(
            closed_df,
            make_df(
                spark,
                "ticket_comments",
                [*self.THREAD * 2, comment(99, 2, timestamp_at())],
            ),
            **options,
        )

    def files(self, archive):
        return [
            path
            for path in Path(*archive.documents.folders()).glob("*.json")
            if path.stat().st_size
        ]

    def documents(self, archive):
        lines = [
            line
            for path in self.files(archive)
            for line in path.read_bytes().splitlines()
        ]
        return sorted(map(json.loads, lines), key=lambda document: document["page"])

    def test_rerun_produces_one_complete_document_per_ticket(self, spark, archive):
        self.export(spark, archive)
        self.export(spark, archive)
        (document,) = self.documents(archive)
        assert [row["comment_id"] for row in document["comments"]] == self.IN_ORDER
        assert document["ticket"]["closed_at"] == "2024-03-06T00:00:00.000007"
        for field in ("description", "title", "tags", "kind"):
            assert document["ticket"][field] == self.TICKET.get(field)

    def test_string_exceeding_default_json_reader_limit_round_trips(
        self, spark, archive
    ):
        changes_df = make_df(
            spark, "ticket_changes", [change(1, 1, timestamp_at(2), "done")]
        )
        tickets_df = make_df(spark, "tickets", [ticket(1)])
        long_description_df = tickets_df.withColumn(
            "description", expr("repeat('x', INT(ticket_id) * 21000000)")
        )
        archive.export(
            closed_tickets(long_description_df, changes_df),
            make_df(spark, "ticket_comments"),
        )
        assert sorted_rows(archive.summary().select(length("description"))) == [
            (21_000_000,)
        ]

    def test_six_megabyte_thread_fits_in_one_document(
        self, spark, archive, either_plan, monkeypatch
    ):
        monkeypatch.setattr(
            self,
            "THREAD",
            [
                comment(n, 1, timestamp_at(1, micros=-n), body="x" * 60_000)
                for n in range(100)
            ],
        )
        self.export(spark, archive)
        (document,) = self.documents(archive)
        assert document["ticket"]["ticket_key"] == "T-1"
        assert [row["comment_id"] for row in document["comments"]] == list(
            range(99, -1, -1)
        )

    def test_thread_exceeding_spark_size_limit_raises_with_ticket_id(
        self, spark, archive, monkeypatch
    ):
        monkeypatch.setattr(ticket_archive_export, "PART_BYTES", 1000)
        monkeypatch.setattr(ticket_archive_export, "MAX_DOCUMENT_BYTES", 2000)
        with pytest.raises(Exception, match="the thread of ticket 1 does not fit"):
            self.export(spark, archive)

    def test_oversized_thread_is_paginated(self, spark, archive, at_scale):
        self.export(spark, archive, page_bytes=1000)
        pages = [
            [row["comment_id"] for row in document["comments"]]
            for document in self.documents(archive)
        ]
        assert sum(pages, []) == self.IN_ORDER
        assert max(map(len, pages)) <= 10
        assert sorted_rows(
            archive.summary(), "n_comments", "last_comment_id", "comment_chars"
        ) == [(30, 1, 450)]

    @pytest.mark.parametrize(
        ("damage", "complaint"),
        [
            (lambda line: line.replace(b"T-1", b"T-2"), "altered documents"),
            (lambda line: b"" if b'"page":4' in line else line, "missing pages"),
        ],
    )
    def test_verify_detects_corruption(self, spark, archive, damage, complaint):
        self.export(spark, archive, page_bytes=1000)
        for path in self.files(archive):
            path.write_bytes(b"\n".join(map(damage, path.read_bytes().splitlines())))
            path.with_name(f".{path.name}.crc").write_bytes(b"")
        with pytest.raises(ArchiveError, match=complaint):
            archive.verify()


def test_audit_writes_each_failing_row_with_its_rule(spark, tmp_path):
    late_change = change(5, 1, timestamp_at(-2), "open", received_at=timestamp_at(0))
    data_dir = write_tables(
        tmp_path / "raw",
        tickets=[ticket(1)],
        boards=[{"board_id": 1}],
        ticket_changes=[late_change] * 3,
    )
    counts_df = tracker_integrity_audit(spark, data_dir, str(tmp_path / "audit"))
    assert sorted_rows(counts_df.filter("n_failed > 0")) == [
        ("change_before_created", 3, 3),
        ("change_late", 3, 3),
        ("change_repeated", 3, 2),
    ]
    findings = sorted_rows(
        spark.read.parquet(f"{tmp_path}/audit/findings/*"), "rule_name", "record"
    )
    assert {(rule, json.loads(record)["change_id"]) for rule, record in findings} == {
        (rule, 5)
        for rule in ("change_before_created", "change_late", "change_repeated")
    }


def test_audit_raises_on_schema_mismatch(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        pa.table({"from_ticket_id": ["1"]}),
        tmp_path / "ticket_links.parquet" / "part-0.parquet",
    )
    with pytest.raises(
        SchemaError,
        match=r"from_ticket_id is string, expected bigint; \S+to_ticket_id is missing",
    ):
        tracker_integrity_audit(spark, data_dir)
