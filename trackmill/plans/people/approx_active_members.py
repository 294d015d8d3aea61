"""Approximate rolling counts of active accounts and tickets on each board, for tracking usage.

Daily distinct counts cannot be summed over a window, but their HyperLogLog sketches can be merged.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from trackmill.operators.skew import lookup_join
from trackmill.sources.tables import read_tables

WINDOW_DAYS = 28
COUNTED_IDS = {"n_members": "actor_id", "n_tickets": "ticket_id"}
# HyperLogLog sketches with 2**14 registers have a standard error of 0.8% and take at most 16 KB.
SKETCH_BITS = 14


def rolling_activity_counts(
    changes: DataFrame, tickets: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return `(board_id, activity_date, n_members, n_tickets)` over the window ending on each active day.

    Changes are pre-aggregated into sketches by board and day, so the sliding window merges only one small row per day.
    """
    edits = changes.select(
        "ticket_id", "actor_id", col("changed_at").cast("date").alias("activity_date")
    )
    window = (
        Window.partitionBy("board_id")
        .orderBy(unix_date("activity_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        lookup_join(
            edits,
            tickets.select("ticket_id", "board_id"),
            ["ticket_id"],
            repeatable=True,
        )
        .groupBy("board_id", "activity_date")
        .agg(
            *(
                hll_sketch_agg(id_col, SKETCH_BITS).alias(name)
                for name, id_col in COUNTED_IDS.items()
            )
        )
        .withColumns(
            {
                name: hll_sketch_estimate(hll_union_agg(name).over(window))
                for name in COUNTED_IDS
            }
        )
    )


def approx_active_members(
    spark: SparkSession, data_dir: str, *, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate, per board and day, how many accounts and tickets were active in the last 28 days."""
    return rolling_activity_counts(
        *read_tables(spark, data_dir, "ticket_changes", "tickets"), window_days
    )
