"""Detect spikes in a board's daily ticket volume, which can indicate an outage or a bad release.

Ticket volume has weekly seasonality, so each day is compared with the same weekday in previous weeks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    sqrt,
    unix_date,
    weekday,
    when,
)

from trackmill.functions.numbers import floor_div
from trackmill.sources.tables import read_table

BASELINE_WEEKS = 8
# Minimum weeks of history required before a board is scored.
MIN_WEEKS = 4
SURGE_THRESHOLD = 3


def score_filing_days(
    tickets: DataFrame, baseline_weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Return `(board_id, filing_date, n_tickets, expected_tickets, surge_score, is_surge)` per board and day.

    Days without tickets produce no row but count as zero in the baseline, unless they precede the board's first
    ticket. The score is in standard deviations of a Poisson count. Tickets are aggregated first, so each window
    holds one row per day.
    """
    epoch_day = unix_date("filing_date")
    board_window = Window.partitionBy("board_id")
    baseline_window = (
        Window.partitionBy("board_id", "weekday")
        .orderBy(epoch_day)
        .rangeBetween(-7 * baseline_weeks, -7)
    )
    age_weeks = floor_div(epoch_day - F.min(epoch_day).over(board_window), 7)
    baseline = coalesce(F.sum("n_tickets").over(baseline_window), lit(0)) / least(
        age_weeks, lit(baseline_weeks)
    )
    return (
        tickets.groupBy("board_id", col("created_at").cast("date").alias("filing_date"))
        .agg(F.count("*").alias("n_tickets"))
        .withColumn("weekday", weekday("filing_date"))
        .withColumn("expected_tickets", when(age_weeks >= MIN_WEEKS, baseline))
        .withColumn(
            "surge_score",
            _anscombe_transform(col("n_tickets"))
            - _anscombe_transform(col("expected_tickets")),
        )
        .withColumn(
            "is_surge", coalesce(col("surge_score") >= SURGE_THRESHOLD, lit(False))
        )
        .drop("weekday")
    )


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which stabilizes Poisson variance near one and handles a zero baseline."""
    return 2 * sqrt(count + 3 / 8)


def filing_surges(
    spark: SparkSession, data_dir: str, *, baseline_weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Score each board's daily count of new tickets against its baseline and flag surges."""
    return score_filing_days(read_table(spark, data_dir, "tickets"), baseline_weeks)
