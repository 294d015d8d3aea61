"""Workflow variants: the sequences of statuses that tickets pass through.

Comparing them with the intended workflow reveals skipped reviews and rework loops.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    size,
    sort_array,
    struct,
)

from trackmill.operators.ranking import with_rank_and_share
from trackmill.operators.timeline import SLICE, Timeline
from trackmill.plans.tracker import STATUS_EVENT_ORDER, status_events
from trackmill.runtime.scratch import materialize
from trackmill.sources.tables import read_tables

SEPARATOR = ">"


def ticket_variants(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `(ticket_id, kind, route, reworked)`. A ticket is reworked if it enters any status more than once.

    To handle skew, the route of a ticket with many changes is built per slice in parallel; only the partial
    route strings are merged in a single task.
    """
    events = status_events(tickets, changes).select(
        "ticket_id", *STATUS_EVENT_ORDER, "status"
    )
    status_runs = Timeline.of_runs(events, ["ticket_id"], STATUS_EVENT_ORDER, "status")
    partial_routes = status_runs.per_slice(
        _concat_ordered("status", STATUS_EVENT_ORDER).alias("piece"),
        count("*").alias("n_steps"),
        collect_set("status").alias("statuses"),
    )
    n_statuses = size(array_distinct(flatten(collect_list("statuses"))))
    routes = partial_routes.groupBy("ticket_id").agg(
        _concat_ordered("piece", [SLICE]).alias("route"),
        (F.sum("n_steps") > n_statuses).alias("reworked"),
    )
    return tickets.select("ticket_id", "kind").join(routes, "ticket_id")


def variant_frequencies(routes: DataFrame) -> DataFrame:
    """Count total and reworked tickets per kind and route, and add each route's share and rank within its kind."""
    variants = routes.groupBy("kind", "route").agg(
        count("*").alias("n_tickets"), count_if("reworked").alias("n_reworked")
    )
    return with_rank_and_share(
        materialize(variants, "variants"),
        ["kind"],
        "n_tickets",
        "kind_rank",
        "kind_share",
    )


def _concat_ordered(column: str, order_by: list[str]) -> Column:
    return array_join(
        sort_array(collect_list(struct(*order_by, column)))[column], SEPARATOR
    )


def workflow_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workflow variants for each ticket kind, with their frequencies and rework counts."""
    return variant_frequencies(
        ticket_variants(*read_tables(spark, data_dir, "tickets", "ticket_changes"))
    )
