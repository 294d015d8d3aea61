"""Exact percentiles for groups of any size. Spark's built-in `percentile` buffers a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    log1p,
    signum,
    when,
)

from trackmill.operators.skew import lookup_join
from trackmill.operators.timeline import Timeline, sum_before
from trackmill.runtime.scratch import materialize_for_reuse

# Bins are about 1.6% wide, so fewer than 100,000 of them cover all finite doubles.
BINS_PER_LOG_UNIT = 64


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with a column per named percentile, interpolated at position `p * (n - 1)`.

    Keys must not be null and values must be finite; null values are ignored. `df` is read twice: a
    histogram identifies the bins that contain the target ranks, and only the values in those bins are sorted.
    """
    value = col("_value")
    binned = (
        df.select(*keys, col(column).cast("double").alias("_value"))
        .filter(value.isNotNull())
        .withColumn(
            "_bin", floor(signum(value) * log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
        )
    )
    positions = {
        name: (col("_total") - 1) * fraction for name, fraction in percentiles.items()
    }
    ranks = array(
        *(
            round_fn(position)
            for position in positions.values()
            for round_fn in (floor, ceil)
        )
    )

    group_window = Window.partitionBy(*keys)
    target_bins = (
        binned.groupBy(*keys, "_bin")
        .agg(count("*").alias("_size"))
        .withColumn(
            "_first_rank",
            F.sum("_size").over(group_window.orderBy("_bin")) - col("_size"),
        )
        .withColumn("_total", F.sum("_size").over(group_window))
        .filter(exists(ranks, _contains_rank))
        .drop("_size")
    )
    candidates = (
        lookup_join(
            binned,
            materialize_for_reuse(target_bins, "percentile-bins"),
            [*keys, "_bin"],
        )
        .groupBy(*target_bins.columns, "_value")
        .agg(count("*").alias("_size"))
    )
    ranked = (
        Timeline.of(
            materialize_for_reuse(candidates, "percentile-values"),
            [*keys, "_bin"],
            ["_value"],
        )
        .scan(_smaller=sum_before("_size"))
        .rows()
        .withColumn("_first_rank", col("_first_rank") + col("_smaller"))
    )
    return ranked.groupBy(*keys).agg(
        *(_interpolate_at(position).alias(name) for name, position in positions.items())
    )


def _contains_rank(rank: Column) -> Column:
    """Return whether `rank` falls within the `_size` ranks starting at `_first_rank`."""
    return rank.between(col("_first_rank"), col("_first_rank") + col("_size") - 1)


def _interpolate_at(position: Column) -> Column:
    lower = F.max(when(_contains_rank(floor(position)), col("_value")))
    upper = F.max(when(_contains_rank(ceil(position)), col("_value")))
    return lower + (upper - lower) * F.max(position - floor(position))
