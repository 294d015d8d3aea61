"""Assignee suggestions based on historical assignments for the same reporter or board.

A member's score in a context (a reporter, a board or the whole tracker) is their share of that context's first
assignments. Their score for a ticket is the maximum across the ticket's contexts. The top members for a ticket
are therefore all on the top-k shortlists of its contexts, which avoids a cross join of tickets and members.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)

from trackmill.functions.timestamps import ntz_literal
from trackmill.operators.ranking import top_per_group
from trackmill.operators.skew import lookup_join
from trackmill.plans.tracker import QUARTER_END, assignments
from trackmill.runtime.scratch import materialize
from trackmill.sources.tables import read_tables

N_SUGGESTIONS = 3
CONTEXT_COLUMNS = ("reporter_id", "board_id")
# Smoothing pseudo-count added to each context's ticket total, to down-weight contexts with few tickets.
PRIOR_TICKETS = 5


def first_assignees(
    tickets: DataFrame, changes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the context columns and first human assignee (`member_id`) of each ticket ever assigned to a human."""
    first_assignee = F.min(struct("changed_at", "change_id", "member_id"))[
        "member_id"
    ].alias("member_id")
    per_ticket = (
        assignments(changes, members.filter(~col("is_bot")))
        .groupBy("ticket_id")
        .agg(first_assignee)
    )
    return per_ticket.join(tickets, "ticket_id").select(*CONTEXT_COLUMNS, "member_id")


def suggest_assignees(
    examples: DataFrame, tickets: DataFrame, limit: int = N_SUGGESTIONS
) -> DataFrame:
    """Return `(ticket_id, suggestion_rank, member_id)` for `tickets`, using `examples` from `first_assignees`."""
    examples = materialize(examples, "first-assignees")
    ticket_contexts = enriched = tickets.select("ticket_id", *CONTEXT_COLUMNS)
    for context in CONTEXT_COLUMNS:
        enriched = lookup_join(
            enriched,
            _shortlists_by_context(examples, context, limit),
            [context],
            "left",
            keys_from=ticket_contexts,
        )
    shortlists = [
        coalesce(f"best_for_{context}", array()) for context in CONTEXT_COLUMNS
    ]
    ranked_members = sort_array(
        concat(*shortlists, _overall_shortlist(examples, limit))
    )["member_id"]
    top_members = F.slice(array_distinct(ranked_members), 1, limit)
    suggestions = enriched.select(
        "ticket_id", posexplode(top_members).alias("suggestion_rank", "member_id")
    )
    return suggestions.withColumn("suggestion_rank", col("suggestion_rank") + 1)


def _candidate_struct(
    member_id: Column, n_assigned: Column, n_tickets: Column
) -> Column:
    """Build a shortlist entry that sorts by descending score, with ties broken by ascending member ID."""
    cost = -n_assigned / (n_tickets + PRIOR_TICKETS)
    return struct(cost.alias("cost"), member_id.cast("long").alias("member_id"))


def _shortlists_by_context(examples: DataFrame, context: str, limit: int) -> DataFrame:
    valid_examples = examples.filter(col(context).isNotNull())
    assignment_counts = valid_examples.groupBy(context, "member_id").agg(
        F.count("*").alias("n_received")
    )
    totals = valid_examples.groupBy(context).agg(F.count("*").alias("n_tickets"))
    candidate = _candidate_struct(col("member_id"), col("n_received"), col("n_tickets"))
    return (
        top_per_group(
            assignment_counts,
            [context],
            [desc("n_received"), asc("member_id")],
            limit,
            "place",
        )
        .join(totals, context)
        .groupBy(context)
        .agg(collect_list(candidate).alias(f"best_for_{context}"))
    )


def _overall_shortlist(examples: DataFrame, limit: int) -> Column:
    """Return the most frequent assignees overall as an array literal. They are the fallback for unseen contexts."""
    n_tickets = lit(examples.count())
    top_assignees = (
        examples.groupBy("member_id")
        .count()
        .orderBy(desc("count"), "member_id")
        .take(limit)
    )
    return array(
        *(
            _candidate_struct(lit(member_id), lit(count), n_tickets)
            for member_id, count in top_assignees
        )
    )


def suggest_for_new_tickets(
    tickets: DataFrame,
    changes: DataFrame,
    members: DataFrame,
    cutoff: datetime = QUARTER_END,
) -> DataFrame:
    """Train on assignments before `cutoff` and suggest assignees for tickets created at or after it."""
    is_new = col("created_at") >= ntz_literal(cutoff)
    train_changes = changes.filter(col("changed_at") < ntz_literal(cutoff))
    examples = first_assignees(tickets.filter(~is_new), train_changes, members)
    return suggest_assignees(examples, tickets.filter(is_new))


def assignee_suggestions(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = QUARTER_END
) -> DataFrame:
    """Suggest three assignees for each new ticket."""
    return suggest_for_new_tickets(
        *read_tables(spark, data_dir, "tickets", "ticket_changes", "members"), cutoff
    )
