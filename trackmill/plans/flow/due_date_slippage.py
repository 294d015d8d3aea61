"""Due date slippage: how often dates are postponed, and whether boards meet the original date or only the latest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    max_by,
    min_by,
    struct,
    trim,
)

from trackmill.functions.text import strict_date
from trackmill.operators.timeline import Timeline, previous_non_null
from trackmill.plans.tracker import finished_tickets
from trackmill.sources.tables import read_tables

# These columns are null for the due date set at ticket creation, so it sorts before every change.
DUE_DATE_CHANGE_ORDER = ["changed_at", "change_id"]


def summarize_due_date_changes(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `(ticket_id, first_due, last_due, n_postponements)` for each ticket that ever had a due date.

    Blank and unparseable dates are skipped, so clearing a date does not hide a postponement.
    """
    due_date_changes = changes.filter(col("field_name") == "due_date").select(
        "ticket_id",
        *DUE_DATE_CHANGE_ORDER,
        strict_date(trim("new_value")).alias("due_date")
    )
    due_dates = due_date_changes.unionByName(
        tickets.select("ticket_id", "due_date"), allowMissingColumns=True
    )
    sort_key = struct(*DUE_DATE_CHANGE_ORDER)
    return (
        Timeline.of_runs(
            due_dates.dropna(subset="due_date"),
            ["ticket_id"],
            DUE_DATE_CHANGE_ORDER,
            "due_date",
        )
        .scan(previous_due=previous_non_null("due_date"))
        .rows()
        .groupBy("ticket_id")
        .agg(
            min_by("due_date", sort_key).alias("first_due"),
            max_by("due_date", sort_key).alias("last_due"),
            count_if(col("due_date") > col("previous_due")).alias("n_postponements"),
        )
    )


def slippage_by_board(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate tickets with a due date by board: counts, slippage and completions by the first and last due date."""
    completions = finished_tickets(tickets, changes).select("ticket_id", "finished_at")
    finished_on = col("finished_at").cast("date")
    return (
        tickets.select("ticket_id", "board_id")
        .join(summarize_due_date_changes(tickets, changes), "ticket_id")
        .join(completions, "ticket_id", "left")
        .groupBy("board_id")
        .agg(
            count("*").alias("n_tickets"),
            count_if(col("n_postponements") > 0).alias("n_postponed"),
            F.sum("n_postponements").alias("n_postponements"),
            avg(datediff("last_due", "first_due")).alias("mean_days_slipped"),
            count("finished_at").alias("n_finished"),
            count_if(finished_on <= col("first_due")).alias("n_met_first_date"),
            count_if(finished_on <= col("last_due")).alias("n_met_last_date"),
        )
    )


def due_date_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each board postpones due dates and how often it meets the first and last due date."""
    return slippage_by_board(*read_tables(spark, data_dir, "tickets", "ticket_changes"))
