"""Plan each board's next two-week sprint: the highest-value unblocked tickets within its last sprint's throughput.

This is a 0/1 knapsack problem per board, solved exactly. The greedy solution (take tickets in order of minutes per
point until one does not fit) is close to optimal: some optimal plan differs from it by fewer tickets than twice the
maximum point value (Eisenbrand and Weismantel, 2019). The search therefore covers only the few tickets of each point
value nearest the greedy cutoff, regardless of board size.
"""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from trackmill.functions.text import clean
from trackmill.functions.timestamps import ntz_literal
from trackmill.operators.ranking import top_per_group
from trackmill.operators.skew import lookup_join
from trackmill.operators.timeline import Timeline, sum_before
from trackmill.plans.tracker import (
    CLOSED_STATUSES,
    DONE,
    OPEN,
    YEAR_END,
    estimate_or_zero,
    links_of_type,
    new_value_of,
)
from trackmill.runtime.scratch import materialize
from trackmill.runtime.shipping import distribute_package
from trackmill.sources.tables import read_tables

SPRINT = timedelta(days=14)
# Any other priority is worth one point.
POINTS = {"urgent": 8, "high": 4, "normal": 2}
MAX_EXCHANGES = 2 * max(POINTS.values())


def sprint_candidates(
    tickets: DataFrame, changes: DataFrame, links: DataFrame, as_of: datetime
) -> DataFrame:
    """Return `(ticket_id, board_id, estimate_minutes, points, capacity_minutes)` for sprint-eligible tickets.

    Eligible tickets are unfinished, have a positive estimate and are not blocked by another unfinished ticket. A
    board's capacity is the total estimate of the tickets it completed in the sprint before `as_of`.
    """
    states = materialize(_ticket_states_as_of(tickets, changes, as_of), "states")
    is_recently_done = (col("status") == DONE) & (
        col("changed_at") >= ntz_literal(as_of - SPRINT)
    )
    capacities = (
        states.filter(is_recently_done)
        .groupBy("board_id")
        .agg(F.sum(estimate_or_zero()).alias("capacity_minutes"))
    )
    unfinished = states.filter(~col("status").isin(CLOSED_STATUSES))
    blockers = unfinished.select(col("ticket_id").alias("source"))
    blocked = (
        lookup_join(links_of_type(links, "blocks"), blockers, ["source"], "left_semi")
        .select("target")
        .distinct()
    )
    eligible = unfinished.filter("estimate_minutes > 0").join(
        blocked.toDF("ticket_id"), "ticket_id", "left_anti"
    )
    eligible = lookup_join(
        eligible, capacities, ["board_id"], "left", keys_from=states
    ).fillna({"capacity_minutes": 0})
    return eligible.select(
        "ticket_id", "board_id", "estimate_minutes", "points", "capacity_minutes"
    )


def plan_sprints(candidates: DataFrame) -> DataFrame:
    """Add a `planned` flag marking the `candidates` that maximize each board's points within its capacity."""
    distribute_package(candidates.sparkSession)
    with_unit_cost = candidates.withColumn(
        "price", col("estimate_minutes") / col("points")
    )
    greedy_plan = Timeline.of(
        with_unit_cost, ["board_id"], ["price", "ticket_id"]
    ).scan(before=sum_before("estimate_minutes"))
    slack = col("capacity_minutes") - col("before") - col("estimate_minutes")
    greedy_plan = materialize(
        greedy_plan.rows().withColumns({"spare": slack, "fits": slack >= 0}), "queued"
    )

    near_cut = top_per_group(
        greedy_plan,
        ["board_id", "points", "fits"],
        [F.abs("spare")],
        MAX_EXCHANGES,
        "nearness",
    )
    exchanged = near_cut.groupBy("board_id").applyInArrow(
        _find_best_exchange, "ticket_id BIGINT"
    )
    flagged = greedy_plan.join(
        exchanged.withColumn("exchanged", lit(True)), "ticket_id", "left"
    )
    return flagged.select(
        *candidates.columns, (col("fits") == isnull("exchanged")).alias("planned")
    )


def board_sprint_plan(
    spark: SparkSession, data_dir: str, *, as_of: datetime = YEAR_END
) -> DataFrame:
    """Select the highest-value unblocked tickets that fit into each board's next two-week sprint."""
    tables = read_tables(spark, data_dir, "tickets", "ticket_changes", "ticket_links")
    return plan_sprints(sprint_candidates(*tables, as_of))


def _ticket_states_as_of(
    tickets: DataFrame, changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each ticket's `points`, `status` and last status change time (`changed_at`) at `as_of`."""
    is_priority = col("field_name") == "priority"
    status = new_value_of("status")
    change_struct = struct("changed_at", "change_id", clean("new_value").alias("value"))
    history = changes.filter(
        col("field_name").isin("status", "priority")
        & (col("changed_at") < ntz_literal(as_of))
    )
    latest = history.groupBy("ticket_id").agg(
        F.max(when(status.isNotNull(), change_struct)).alias("last_status"),
        F.max(when(is_priority, change_struct)).alias("last_priority"),
    )
    priority = when(isnull("last_priority"), clean("priority")).otherwise(
        col("last_priority.value")
    )
    points = coalesce(
        *(when(priority == name, value) for name, value in POINTS.items()), lit(1)
    )
    existing_tickets = tickets.filter(col("created_at") < ntz_literal(as_of))
    return existing_tickets.join(latest, "ticket_id", "left").select(
        "ticket_id",
        "board_id",
        "estimate_minutes",
        points.alias("points"),
        coalesce("last_status.value", lit(OPEN)).alias("status"),
        "last_status.changed_at",
    )


def _find_best_exchange(near_cut: pa.Table) -> pa.Table:
    """Return the tickets to add to or remove from the greedy plan to make it optimal.

    Uses dynamic programming to find the minimum additional minutes for each gain in points.
    """
    tickets = near_cut.sort_by([("spare", "descending")]).to_pylist()
    slack = min(
        (ticket["spare"] for ticket in tickets if ticket["fits"]),
        default=tickets[0]["capacity_minutes"],
    )
    best_by_gain = {0: (0, ())}
    for ticket in tickets:
        sign = -1 if ticket["fits"] else 1
        for gain, (minutes, ticket_ids) in list(best_by_gain.items()):
            gain, minutes = (
                gain + sign * ticket["points"],
                minutes + sign * ticket["estimate_minutes"],
            )
            if gain not in best_by_gain or minutes < best_by_gain[gain][0]:
                best_by_gain[gain] = minutes, (*ticket_ids, ticket["ticket_id"])
    max_gain = max(
        gain for gain, (minutes, _) in best_by_gain.items() if minutes <= slack
    )
    return pa.table({"ticket_id": pa.array(best_by_gain[max_gain][1], pa.int64())})
