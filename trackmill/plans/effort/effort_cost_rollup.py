"""The cost of logged time by board, by department and overall.

Each entry is priced in whole cents at the rate effective on its start date, so rate changes never alter
historical costs and all totals reconcile.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping_id, lit, map_from_arrays, when

from trackmill.functions.numbers import round_div
from trackmill.operators.asof import asof_join
from trackmill.plans.tracker import valid_time_entries
from trackmill.runtime.scratch import materialize_for_reuse
from trackmill.sources.tables import read_tables

MEASURES = ("n_entries", "total_minutes", "unpriced_minutes", "cost_cents")
# Maps each grouping ID of a rollup over (department, board_id) to its grain.
GRAINS = {0: "board", 1: "department", 3: "total"}


def price_entries(worklogs: DataFrame, rates: DataFrame) -> DataFrame:
    """Return `(ticket_id, spent_minutes, cents)` per valid entry, priced at the member's rate as of its start date.

    `cents` is null if the member had no rate yet or the effective rate has a null amount.
    """
    entries = (
        valid_time_entries(worklogs)
        .withColumn("day", col("started_at").cast("date"))
        .drop("started_at")
    )
    entries_with_rate = asof_join(
        materialize_for_reuse(entries, "entries"),
        rates.select("member_id", "valid_from", "rate_id", "hourly_cents"),
        ["member_id"],
        at="day",
        since="valid_from",
        tie_break="rate_id",
    )
    cents = round_div(col("spent_minutes") * col("hourly_cents"), 60)
    return entries_with_rate.select("ticket_id", "spent_minutes", cents.alias("cents"))


def roll_up_costs(
    entries: DataFrame, tickets: DataFrame, boards: DataFrame
) -> DataFrame:
    """Aggregate priced entries at the 'board', 'department' and 'total' grains. The total row is always present.

    Entries with unknown tickets or boards are excluded. Entries are pre-aggregated by join key before each join.
    """
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in MEASURES]
    measures = entries.select(
        "ticket_id",
        lit(1).alias("n_entries"),
        col("spent_minutes").alias("total_minutes"),
        when(col("cents").isNull(), col("spent_minutes")).alias("unpriced_minutes"),
        col("cents").alias("cost_cents"),
    )
    per_ticket = measures.groupBy("ticket_id").agg(*sums).join(tickets, "ticket_id")
    per_board = per_ticket.groupBy("board_id").agg(*sums).join(boards, "board_id")

    # A rollup of empty input has no total row, so add a placeholder row and filter out its finer grains afterwards.
    placeholder = entries.sparkSession.sql("SELECT 0L AS n_entries")
    grain = map_from_arrays(lit(list(GRAINS)), lit(list(GRAINS.values())))[
        grouping_id().cast("int")
    ]
    return (
        per_board.unionByName(placeholder, allowMissingColumns=True)
        .rollup("department", "board_id")
        .agg(grain.alias("grain"), *sums)
        .filter((col("n_entries") > 0) | (col("grain") == "total"))
        .select("grain", "department", "board_id", *MEASURES)
    )


def effort_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price logged time at effective-dated rates and total it by board, by department and overall."""
    worklogs, rates, tickets, boards = read_tables(
        spark, data_dir, "worklogs", "member_rates", "tickets", "boards"
    )
    return roll_up_costs(price_entries(worklogs, rates), tickets, boards)
