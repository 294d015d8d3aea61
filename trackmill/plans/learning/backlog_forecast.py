"""Monte Carlo forecast of the days each board needs to clear its backlog, assuming recent throughput continues.

Each future day's throughput is sampled with replacement from recent days. Percentiles are more informative than
backlog divided by mean throughput, because steady and bursty throughput can have the same mean.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
)

from trackmill.functions.timestamps import ntz_literal
from trackmill.operators.skew import shuffle_partitions
from trackmill.plans.tracker import CLOSED_STATUSES, YEAR_END, latest_statuses
from trackmill.runtime.shipping import distribute_package
from trackmill.sources.tables import read_tables

RECENT_DAYS = 91
CONFIDENCE_LEVELS = {"p50_days": 0.5, "p85_days": 0.85, "p95_days": 0.95}
# With this many trials, fewer than one in a million probability estimates is off by two percentage points.
TRIALS = 16_000


def throughput_by_board(
    tickets: DataFrame, changes: DataFrame, as_of: datetime, recent_days: int
) -> DataFrame:
    """Return `(board_id, n_backlog, n_closed_recently, daily)` for boards with a backlog.

    `daily` holds the non-zero daily closure counts.
    """
    closures = latest_statuses(changes.filter(col("changed_at") < ntz_literal(as_of)))
    closures = closures.filter(col("status").isin(CLOSED_STATUSES))
    days_since_close = datediff(
        ntz_literal(as_of - timedelta.resolution).cast("date"),
        col("changed_at").cast("date"),
    )
    n_closed = when(isnotnull("age"), col("count"))
    return (
        tickets.filter(col("created_at") < ntz_literal(as_of))
        .join(closures, "ticket_id", "left")
        .select("board_id", days_since_close.alias("age"))
        .filter(isnull("age") | (col("age") < recent_days))
        .groupBy("board_id", "age")
        .count()
        .groupBy("board_id")
        .agg(
            F.sum(when(isnull("age"), col("count"))).alias("n_backlog"),
            coalesce(F.sum(n_closed), lit(0)).alias("n_closed_recently"),
            collect_list(n_closed).alias("daily"),
        )
        .filter(isnotnull("n_backlog"))
    )


def simulate_days_to_completion(
    backlog: int, daily_counts: Sequence[int], confidence_levels: Iterable[float]
) -> list[int | None]:
    """Estimate the minimum days to clear `backlog` at each confidence level by resampling `daily_counts`.

    Every estimate is None if all counts are zero. Each trial draws the frequency of each count from a multinomial
    distribution instead of sampling individual days, so its cost does not grow with the forecast horizon.
    """
    if not any(daily_counts):
        return [None for _ in confidence_levels]
    unique_counts, frequencies = np.unique(daily_counts, return_counts=True)

    @cache
    def completion_probability(days: int) -> float:
        samples = np.random.default_rng(days).multinomial(
            days, frequencies / len(daily_counts), TRIALS
        )
        return np.mean(samples @ unique_counts >= backlog)

    # By Cantelli's inequality, five standard deviations on each side cover every confidence level from 4% to 96%.
    mean = np.mean(daily_counts)
    margin = 5 * np.std(daily_counts)
    roots = (
        np.sqrt(margin**2 + 4 * mean * backlog) + np.array([-margin, margin])
    ) / (2 * mean)
    candidates = range(int(roots[0] ** 2), int(roots[1] ** 2) + 2)
    return [
        candidates.start + bisect_left(candidates, level, key=completion_probability)
        for level in confidence_levels
    ]


def forecast_backlog(
    throughput: DataFrame, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Replace `daily` with the forecast days for each of `CONFIDENCE_LEVELS`. The result is deterministic."""

    def simulate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            padded_counts = (
                counts + [0] * (recent_days - len(counts))
                for counts in batch["daily"].to_pylist()
            )
            boards = zip(batch["n_backlog"].to_pylist(), padded_counts, strict=True)
            forecasts = [
                simulate_days_to_completion(backlog, counts, CONFIDENCE_LEVELS.values())
                for backlog, counts in boards
            ]
            result = batch.drop_columns("daily")
            for index, name in enumerate(CONFIDENCE_LEVELS):
                result = result.append_column(
                    name,
                    pa.array([forecast[index] for forecast in forecasts], pa.int64()),
                )
            yield result

    distribute_package(throughput.sparkSession)
    schema = ", ".join(
        f"{name} BIGINT"
        for name in (*throughput.drop("daily").columns, *CONFIDENCE_LEVELS)
    )
    return throughput.repartition(
        shuffle_partitions(throughput), "board_id"
    ).mapInArrow(simulate_batches, schema)


def backlog_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = YEAR_END,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Forecast the days each board needs to clear its backlog, at three confidence levels."""
    tickets, changes = read_tables(spark, data_dir, "tickets", "ticket_changes")
    return forecast_backlog(
        throughput_by_board(tickets, changes, as_of, recent_days), recent_days
    )
