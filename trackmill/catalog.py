"""Registry of jobs by name. A job takes a SparkSession and the raw table directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from trackmill.plans.effort.effort_by_status import effort_by_status
from trackmill.plans.effort.effort_cost_rollup import effort_cost_rollup
from trackmill.plans.effort.estimate_accuracy import estimate_accuracy
from trackmill.plans.effort.member_weekly_time import member_weekly_time
from trackmill.plans.effort.timesheet_reconciliation import timesheet_reconciliation
from trackmill.plans.flow.approx_status_dwell import approx_status_dwell
from trackmill.plans.flow.backlog_aging import backlog_aging
from trackmill.plans.flow.board_lead_time import board_lead_time
from trackmill.plans.flow.board_sprint_plan import board_sprint_plan
from trackmill.plans.flow.due_date_slippage import due_date_slippage
from trackmill.plans.flow.filing_surges import filing_surges
from trackmill.plans.flow.first_response_sla import first_response_sla
from trackmill.plans.flow.ticket_reopens import ticket_reopens
from trackmill.plans.flow.ticket_survival import ticket_survival
from trackmill.plans.flow.workflow_variants import workflow_variants
from trackmill.plans.learning.assignee_suggestions import assignee_suggestions
from trackmill.plans.learning.backlog_forecast import backlog_forecast
from trackmill.plans.learning.lead_time_model import lead_time_model
from trackmill.plans.learning.similar_earlier_tickets import similar_earlier_tickets
from trackmill.plans.learning.ticket_kind_classifier import ticket_kind_classifier
from trackmill.plans.learning.ticket_topics import ticket_topics
from trackmill.plans.links.blocker_critical_path import blocker_critical_path
from trackmill.plans.links.cross_board_blocking import cross_board_blocking
from trackmill.plans.links.duplicate_ticket_groups import duplicate_ticket_groups
from trackmill.plans.links.epic_burnup import epic_burnup
from trackmill.plans.links.ticket_tree_rollup import ticket_tree_rollup
from trackmill.plans.people.approx_active_members import approx_active_members
from trackmill.plans.people.assignee_handoffs import assignee_handoffs
from trackmill.plans.people.key_person_risk import key_person_risk
from trackmill.plans.people.member_workload import member_workload
from trackmill.plans.people.mention_replies import mention_replies
from trackmill.plans.people.working_groups import working_groups
from trackmill.plans.region_order_totals import region_order_totals
from trackmill.plans.ticket_search import ticket_search
from trackmill.plans.upkeep.activity_warehouse_load import activity_warehouse_load
from trackmill.plans.upkeep.board_daily_flow import board_daily_flow
from trackmill.plans.upkeep.ticket_archive_export import ticket_archive_export
from trackmill.plans.upkeep.ticket_retention_purge import ticket_retention_purge
from trackmill.plans.upkeep.ticket_state_merge import ticket_state_merge
from trackmill.plans.upkeep.ticket_status_history import ticket_status_history
from trackmill.plans.upkeep.timesheet_import import timesheet_import
from trackmill.plans.upkeep.tracker_integrity_audit import tracker_integrity_audit
from trackmill.plans.upkeep.tracker_pseudonymised_release import (
    tracker_pseudonymised_release,
)
from trackmill.plans.upkeep.watcher_daily_digest import watcher_daily_digest
from trackmill.plans.upkeep.worklog_ledger_merge import worklog_ledger_merge
from trackmill.plans.upkeep.worklog_month_close import worklog_month_close
from trackmill.streaming.intake_request_upsert import intake_request_upsert
from trackmill.streaming.intake_stream_ingest import intake_stream_ingest
from trackmill.streaming.stream_assignment_replies import stream_assignment_replies
from trackmill.streaming.stream_board_activity import stream_board_activity
from trackmill.streaming.stream_edit_sessions import stream_edit_sessions
from trackmill.streaming.stream_stalled_tickets import stream_stalled_tickets

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        activity_warehouse_load,
        approx_active_members,
        approx_status_dwell,
        assignee_handoffs,
        assignee_suggestions,
        backlog_aging,
        backlog_forecast,
        blocker_critical_path,
        board_daily_flow,
        board_lead_time,
        board_sprint_plan,
        cross_board_blocking,
        due_date_slippage,
        duplicate_ticket_groups,
        effort_by_status,
        effort_cost_rollup,
        epic_burnup,
        estimate_accuracy,
        filing_surges,
        first_response_sla,
        intake_request_upsert,
        intake_stream_ingest,
        key_person_risk,
        lead_time_model,
        member_weekly_time,
        member_workload,
        mention_replies,
        region_order_totals,
        similar_earlier_tickets,
        stream_assignment_replies,
        stream_board_activity,
        stream_edit_sessions,
        stream_stalled_tickets,
        ticket_archive_export,
        ticket_kind_classifier,
        ticket_reopens,
        ticket_retention_purge,
        ticket_search,
        ticket_state_merge,
        ticket_status_history,
        ticket_survival,
        ticket_topics,
        ticket_tree_rollup,
        timesheet_import,
        timesheet_reconciliation,
        tracker_integrity_audit,
        tracker_pseudonymised_release,
        watcher_daily_digest,
        workflow_variants,
        working_groups,
        worklog_ledger_merge,
        worklog_month_close,
    )
}


def load_job_sql(job: Job, query_name: str | None = None) -> str | None:
    """Load the DuckDB query `query_name` from the job's source directory, or return None if it does not exist.

    Defaults to the job's reference query. Approximate and model-based jobs do not have one.
    """
    path = Path(inspect.getfile(job)).with_name(f"{query_name or job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
