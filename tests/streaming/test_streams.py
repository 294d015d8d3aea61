"""Tests for the streaming jobs, run batch by batch with a restart in between. All messages are synthetic."""

import json
import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    timestamp_at,
    change,
    comment,
    folders_read,
    make_df,
    make_member,
    sorted_rows,
    stopping_once,
    ticket,
    work_done,
)
from trackmill.functions.strict_json import ALLOW_DUPLICATE_KEYS_SETTINGS
from trackmill.session import scoped_settings
from trackmill.sources.tables import BATCH_BYTES_SETTING, stream_table, table_path
from trackmill.streaming.intake_request_upsert import (
    IntakeRequests,
    intake_request_upsert,
)
from trackmill.streaming.intake_stream_ingest import IntakeLog
from trackmill.streaming.stream_assignment_replies import AssignmentReplies
from trackmill.streaming.stream_board_activity import BoardActivity
from trackmill.streaming.stream_edit_sessions import EditSessions
from trackmill.streaming.stream_stalled_tickets import StalledTickets


class StreamHarness:
    """Writes files to the raw table directories and processes each batch with a new job instance."""

    def __init__(self, spark, base_dir, job_type, *static_tables):
        self.spark = spark
        self.data_dir = str(base_dir / "raw")
        self.file_numbers = count()
        self.new_job = lambda: job_type(spark, str(base_dir / "job"), *static_tables)
        self.job = self.new_job()

    def land(self, **tables):
        for name in self.job.inputs:
            table_dir = Path(table_path(self.data_dir, name))
            table_dir.mkdir(parents=True, exist_ok=True)
            path = table_dir / f"{next(self.file_numbers)}.parquet"
            pq.write_table(make_arrow_table(name, tables.get(name, [])), path)
        return path

    def streams(self):
        return [
            stream_table(self.spark, self.data_dir, name) for name in self.job.inputs
        ]

    def resume(self):
        self.job = self.new_job()
        self.job.start(*self.streams()).awaitTermination()
        return sorted_rows(self.job.result())

    def deliver(self, **tables):
        self.land(**tables)
        return self.resume()


def make_message(message_id, day, **payload):
    return {
        "message_id": message_id,
        "received_at": timestamp_at(day),
        "payload": json.dumps(payload),
    }


@pytest.fixture
def boards(spark):
    return make_df(spark, "boards", [{"board_id": 1, "board_code": "AA"}])


@pytest.fixture
def activity(spark, tmp_path):
    return StreamHarness(
        spark, tmp_path, BoardActivity, make_df(spark, "tickets", [ticket(1)])
    )


@pytest.mark.parametrize("moment", ["before", "after"])
def test_failure_around_commit_does_not_double_count_changes(activity, moment):
    first_batch = [
        change(1, 1, timestamp_at(), "Done"),
        change(2, 99, timestamp_at(), "open"),
    ]
    activity.deliver(ticket_changes=first_batch)
    with stopping_once(moment):
        activity.deliver(
            ticket_changes=[
                *first_batch,
                change(
                    3,
                    99,
                    timestamp_at(minutes=59),
                    "done",
                    received_at=timestamp_at(90),
                ),
            ]
        )
    assert activity.resume() == [
        (None, timestamp_at(), 2, 1, 1),
        (1, timestamp_at(), 1, 1, 0),
    ]


def test_catch_up_limits_batch_size_and_processes_only_new_files(spark, activity):
    def catch_up_and_count_batches():
        with scoped_settings(spark, {BATCH_BYTES_SETTING: "1"}):
            activity.job.catch_up(activity.data_dir)
        return len(
            list(Path(activity.job.store.path).glob("_checkpoint/commits/[0-9]"))
        )

    for change_id in range(3):
        activity.land(ticket_changes=[change(change_id, 1, timestamp_at(), "open")])
    assert catch_up_and_count_batches() == 3

    restored_from_backup = activity.land(
        ticket_changes=[change(3, 1, timestamp_at(), "open")]
    )
    os.utime(restored_from_backup, (1e9, 1e9))
    assert catch_up_and_count_batches() == 4
    assert sorted_rows(activity.job.result(), "n_changes") == [(4,)]


def test_single_file_is_processed_exactly_once_across_batches(tmp_path, activity):
    changes = [change(day, 1, timestamp_at(day), "open") for day in range(3)]
    pq.write_table(
        make_arrow_table("ticket_changes", changes),
        table_path(str(tmp_path), "ticket_changes"),
    )
    with stopping_once("after"):
        activity.job.catch_up(str(tmp_path))
    assert sorted_rows(activity.job.result(), "hour_start") == [(timestamp_at(0),)]

    version = activity.new_job().catch_up(str(tmp_path)).store.manifest()["version"]
    assert sorted_rows(activity.job.result(), "hour_start", "n_changes") == [
        (timestamp_at(day), 1) for day in range(3)
    ]
    assert (
        activity.new_job().catch_up(str(tmp_path)).store.manifest()["version"]
        == version
    )


@pytest.mark.parametrize(
    "job_type", [BoardActivity, EditSessions, StalledTickets, AssignmentReplies]
)
def test_late_row_does_not_scan_intermediate_partitions(spark, tmp_path, job_type):
    def make_edit(change_id, period):
        return change(
            change_id,
            period << 20,
            timestamp_at(100 * period, minutes=change_id),
            "ada",
            "assignee",
            actor_id=7,
        )

    static_tables = {
        BoardActivity: [make_df(spark, "tickets")],
        AssignmentReplies: [make_df(spark, "members", [make_member(7, "ada")])],
    }
    harness = StreamHarness(spark, tmp_path, job_type, *static_tables.get(job_type, []))
    harness.deliver(ticket_changes=[make_edit(1, 1), make_edit(2, 2)])
    intermediate_paths = {str(path) for path in (tmp_path / "job").glob("*/*/part=*")}
    harness.deliver(ticket_changes=[make_edit(3, 0), make_edit(4, 3)])
    harness.land(ticket_changes=[make_edit(5, 0), make_edit(6, 3)])
    with folders_read() as scanned_paths:
        harness.job.start(*harness.streams()).awaitTermination()
    assert (
        intermediate_paths and scanned_paths and not scanned_paths & intermediate_paths
    )


def merge(job, table_name, records):
    with scoped_settings(job.spark, ALLOW_DUPLICATE_KEYS_SETTINGS), job.store.commit():
        job.merge(job.prepare(make_df(job.spark, table_name, records)))


@pytest.mark.parametrize("job_type", [EditSessions, StalledTickets])
def test_single_change_does_not_shuffle_unaffected_keys(spark, tmp_path, job_type):
    job = job_type(spark, str(tmp_path))
    merge(
        job,
        "ticket_changes",
        [
            change(n, n, timestamp_at(n % 2 * 9), "blocked", actor_id=n)
            for n in range(2000)
        ],
    )
    rows_before = set(sorted_rows(job.result()))
    with work_done(spark) as metrics:
        merge(
            job,
            "ticket_changes",
            [change(-1, 4, timestamp_at(minutes=1), "blocked", actor_id=4)],
        )
    assert (
        metrics["rows"] < 50 and len(rows_before ^ set(sorted_rows(job.result()))) == 2
    )


def test_request_batch_scans_only_affected_buckets(spark, tmp_path, boards):
    job = IntakeRequests(spark, str(tmp_path), boards)
    upserts = [
        make_message(n, 0, ref=f"r{n}", version=1, action="upsert", board="AA")
        for n in range(800)
    ]
    merge(job, "intake_messages", upserts)
    bucket_paths = set(job.requests.folders())
    with folders_read() as scanned_paths, work_done(spark) as metrics:
        merge(
            job,
            "intake_messages",
            [make_message(-1, 1, ref="r5", version=2, action="delete")],
        )
    assert (
        len(bucket_paths) == 8
        and len(bucket_paths & scanned_paths) == 1
        and metrics["rows"] < 20
    )
    assert job.result().count() == 799


def test_catch_up_handles_any_number_of_new_files(activity):
    for change_ids in ([0], [1, 2]):
        for change_id in change_ids:
            activity.land(ticket_changes=[change(change_id, 1, timestamp_at(), "open")])
        assert sorted_rows(
            activity.job.catch_up(activity.data_dir).result(), "n_changes"
        ) == [(change_ids[-1] + 1,)]


def test_query_stays_active_with_processing_time_trigger(activity):
    activity.land(ticket_changes=[change(1, 1, timestamp_at(), "open")])
    query = activity.job.start(*activity.streams(), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert sorted_rows(activity.job.result(), "n_changes") == [(1,)]
    finally:
        query.stop()


def test_late_edits_extend_and_merge_stored_sessions(spark, tmp_path):
    def make_edits(*minutes):
        return [
            change(minute, 1, timestamp_at(minutes=minute), "open", actor_id=7)
            for minute in minutes
        ]

    def make_session(start, end, n_changes):
        return (
            7,
            timestamp_at(minutes=start),
            timestamp_at(minutes=end),
            n_changes,
            n_changes,
        )

    harness = StreamHarness(spark, tmp_path, EditSessions)
    assert harness.deliver(ticket_changes=make_edits(30, 90)) == [
        make_session(30, 30, 1),
        make_session(90, 90, 1),
    ]
    assert harness.deliver(ticket_changes=make_edits(60, 90, 121)) == [
        make_session(30, 90, 3),
        make_session(121, 121, 1),
    ]
    assert harness.deliver(ticket_changes=make_edits(151)) == [
        make_session(30, 90, 3),
        make_session(121, 151, 2),
    ]
    assert harness.deliver(ticket_changes=make_edits(0, 100)) == [
        make_session(0, 151, 7)
    ]


def test_multi_day_session_can_be_extended_at_both_ends(spark, tmp_path):
    def make_edits(half_hours):
        return [
            change(offset, 1, timestamp_at(minutes=30 * offset), "x", "tag", actor_id=7)
            for offset in half_hours
        ]

    harness = StreamHarness(spark, tmp_path, EditSessions)
    harness.deliver(ticket_changes=make_edits(range(1, 4000)))
    harness.deliver(ticket_changes=make_edits([0]))
    assert harness.deliver(ticket_changes=make_edits([4000])) == [
        (7, timestamp_at(), timestamp_at(hours=2000), 4001, 0)
    ]


def test_stall_alerts_are_raised_updated_and_retracted(spark, tmp_path):
    def make_tag_change(change_id, ticket_id, changed_at):
        return change(change_id, ticket_id, changed_at, "x", "tag")

    harness = StreamHarness(spark, tmp_path, StalledTickets)
    assert (
        harness.deliver(
            ticket_changes=[
                change(1, 1, timestamp_at(0), "blocked"),
                make_tag_change(2, 2 << 20, timestamp_at(7)),
            ]
        )
        == []
    )
    with stopping_once("after"):
        harness.deliver(
            ticket_changes=[make_tag_change(3, 2 << 20, timestamp_at(7, micros=1))]
        )
    assert harness.resume() == [(1, 1, "blocked", timestamp_at(0), None)]
    assert spark.read.parquet(*harness.job.alerts.folders()).count() == 1
    assert harness.deliver(
        ticket_changes=[make_tag_change(4, 1, timestamp_at(10))]
    ) == [(1, 1, "blocked", timestamp_at(0), timestamp_at(10))]
    assert (
        harness.deliver(ticket_changes=[make_tag_change(5, 1, timestamp_at(3))]) == []
    )


def test_replies_match_assignments_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        AssignmentReplies,
        make_df(spark, "members", [make_member(7, "ada")]),
    )
    assignment = change(1, 1, timestamp_at(hours=20), " Ada", "assignee")
    reply_at_deadline = comment(1, 1, timestamp_at(hours=44), 7)
    assert (
        harness.deliver(
            ticket_comments=[
                reply_at_deadline,
                comment(2, 1, timestamp_at(hours=44, micros=1), 7),
            ]
        )
        == []
    )
    assert harness.deliver(ticket_changes=[assignment]) == [
        (1, 1, 7, timestamp_at(hours=20), 1, timestamp_at(hours=44))
    ]
    with stopping_once("after"):
        harness.deliver(
            ticket_changes=[assignment],
            ticket_comments=[
                reply_at_deadline,
                comment(3, 1, timestamp_at(hours=20), 7),
            ],
        )
    assert harness.resume() == [
        (1, 1, 7, timestamp_at(hours=20), 2, timestamp_at(hours=20))
    ]


def test_each_intake_message_is_logged_or_quarantined_once(spark, tmp_path, boards):
    harness = StreamHarness(spark, tmp_path, IntakeLog, boards)
    valid_message = make_message(1, 0, ref="r", version=1, action="upsert", board="AA")
    invalid_message = make_message(2, 0, ref="r", version="2", action="delete")
    harness.deliver(intake_messages=[valid_message, invalid_message, valid_message])
    with stopping_once("before"):
        harness.deliver(
            intake_messages=[
                invalid_message,
                make_message(3, 300, ref="r", version=2, action="delete", board="AA"),
                valid_message,
            ]
        )
    assert harness.resume() == [
        (1, timestamp_at(0).date(), "accepted", "r", 1, "upsert", 1),
        (2, timestamp_at(0).date(), "bad_version", None, None, None, None),
        (3, timestamp_at(300).date(), "accepted", "r", 2, "delete", None),
    ]
    assert sorted_rows(harness.job.quarantine.read(), "payload") == [
        (invalid_message["payload"],)
    ]


def test_only_newer_upsert_restores_deleted_request(spark, tmp_path, boards):
    def make_upsert(message_id, day, version):
        return make_message(
            message_id,
            day,
            ref="r",
            version=version,
            action="upsert",
            board="AA",
            title=f"v{version}",
        )

    harness = StreamHarness(spark, tmp_path, IntakeRequests, boards)
    assert harness.deliver(intake_messages=[make_upsert(1, 5, 2)]) == [
        ("r", 2, 1, 1, "v2", None, timestamp_at(5))
    ]
    assert (
        harness.deliver(
            intake_messages=[make_message(3, 6, ref="r", version=3, action="delete")]
        )
        == []
    )
    assert (
        harness.deliver(intake_messages=[make_upsert(2, 1, 3), make_upsert(9, 7, 1)])
        == []
    )
    with stopping_once("before"):
        harness.deliver(intake_messages=[make_upsert(4, 8, 3)])
    assert harness.resume() == [("r", 3, 4, 1, "v3", None, timestamp_at(1))]


@pytest.mark.parametrize("n_files", [1, 2, 3])
def test_request_stays_deleted_after_source_messages_are_removed(
    spark, tmp_path, n_files
):
    def run_job(run_name, *versioned_actions):
        table_dir = tmp_path / run_name / "intake_messages.parquet"
        table_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table("boards", [{"board_id": 1, "board_code": "AA"}]),
            table_dir.with_name("boards.parquet"),
        )
        messages = [
            make_message(n, n, ref="r", version=n, action=action, board="AA")
            for n, action in versioned_actions
        ]
        for index in range(n_files):
            pq.write_table(
                make_arrow_table("intake_messages", messages[index::n_files]),
                table_dir / f"{index}.parquet",
            )
        return sorted_rows(
            intake_request_upsert(
                spark, str(tmp_path / run_name), str(tmp_path / "job")
            )
        )

    assert run_job("first", (2, "upsert"), (3, "delete")) == []
    assert run_job("second", (1, "upsert")) == []


def test_extra_fields_exceeding_spark_parser_limits_are_ignored(
    spark, tmp_path, boards
):
    extra_fields = [
        f'"x": {"[" * 1001}{"]" * 1001}',
        f'"x": {"7" * 1100}',
        f'"x": "{"y" * 21_000_000}"',
        f'"{"x" * 60_000}": 1',
    ]
    payloads = [
        f'{{{extra_field}, "ref": "r", "version": 2, "action": "delete"}}'
        for extra_field in extra_fields
    ]
    messages = [
        {"message_id": n, "received_at": timestamp_at(), "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    logged_rows = StreamHarness(spark, tmp_path, IntakeLog, boards).deliver(
        intake_messages=messages
    )
    assert logged_rows == [
        (n, timestamp_at().date(), "accepted", "r", 2, "delete", None) for n in range(4)
    ]
