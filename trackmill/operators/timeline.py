"""Skew-safe window functions over each key's ordered rows, for keys that may be too large for one task.

Regular keys use a plain window. Hot keys are range-partitioned into consecutive slices; the window runs within
each slice, and one summary row per slice propagates state across slice boundaries. Both code paths give the
same result.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from trackmill.operators.skew import find_hot_keys
from trackmill.runtime.scratch import materialize

SLICE = "_slice"


class Scan(NamedTuple):
    """A window function that can be resumed at a slice boundary.

    `summarize(value, position)` aggregates a slice to one value. `over` is applied to the rows of a slice and again
    to the slice summaries, and `resume` combines the two results.
    """

    column: str
    over: Callable[[str, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    resume: Callable[[Column, Column], Column]


def previous_non_null(column: str) -> Scan:
    """Build a scan for the nearest non-null value of `column` before the current row."""
    return Scan(
        column,
        over=lambda name, window: expr(f"lag(`{name}`) IGNORE NULLS").over(window),
        summarize=lambda value, position: max_by(
            value, when(value.isNotNull(), position)
        ),
        resume=coalesce,
    )


def next_non_null(column: str) -> Scan:
    """Build a scan for the nearest non-null value of `column` after the current row."""
    return Scan(
        column,
        over=lambda name, window: expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        summarize=lambda value, position: min_by(
            value, when(value.isNotNull(), position)
        ),
        resume=coalesce,
    )


def sum_before(column: str) -> Scan:
    """Build a scan for the running sum of `column` over all preceding rows, zero for the first row."""

    def running_sum(name: str, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    return Scan(
        column,
        running_sum,
        summarize=lambda value, _: F.sum(value),
        resume=operator.add,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and sorted by `order`. Build one with `of` or `of_runs`."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        repeatable: Column | None = None,
    ) -> Self:
        """Build a timeline from `df`. Rows that tie on `order_by` must match in every column that is scanned later.

        `repeatable` marks the rows whose exact duplicates do not affect the caller's result. For hot keys,
        those rows are deduplicated before the shuffle.
        """
        hot_keys = find_hot_keys(df, keys)
        if hot_keys is None:
            return cls(keys, order_by, df)
        is_hot = hot_keys.is_hot()
        hot_rows = df.filter(is_hot)
        if repeatable is not None:
            hot_rows = (
                hot_rows.filter(repeatable)
                .distinct()
                .unionByName(hot_rows.filter(~repeatable))
            )
        # The input partition ID breaks ties, so that rows with the same sort key are also spread across slices.
        ranged = (
            hot_rows.withColumn(SLICE, spark_partition_id())
            .repartitionByRange(sum(hot_keys.pieces.values()), *keys, *order_by, SLICE)
            .withColumn(SLICE, spark_partition_id())
        )
        # Every job resamples the range boundaries, so materialize the slices to keep them stable.
        return cls(keys, order_by, df.filter(~is_hot), materialize(ranged, "slices"))

    @classmethod
    def of_runs(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
    ) -> Self:
        """Build a timeline from `df`, keeping the first row of each run of consecutive equal values in `column`.

        Rows where `column` is null belong to no run and are all kept. They must be distinct.
        """
        lagged = cls.of(df, keys, order_by, repeatable=lit(True)).scan(
            _before=previous_non_null(column)
        )
        is_duplicate = coalesce(col("_before") == col(column), lit(False))
        return lagged._apply(lambda part: part.filter(~is_duplicate).drop("_before"))

    def with_columns(self, **columns: Column) -> Self:
        """Add columns that depend only on the current row."""
        return self._apply(lambda df: df.withColumns(columns))

    def scan(self, **scans: Scan) -> Self:
        """Add one column per scan."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        unsliced = self.whole.withColumns(
            {name: scan.over(scan.column, window) for name, scan in scans.items()}
        )
        return replace(
            self,
            whole=unsliced,
            sliced=None if self.sliced is None else self._scan_slices(scans),
        )

    def rows(self) -> DataFrame:
        """Return all rows, in no particular order."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(SLICE))
        )

    def per_slice(self, *aggregates: Column) -> DataFrame:
        """Aggregate by key and slice. The `SLICE` column orders the slices within a key."""
        unsliced_aggs = (
            self.whole.groupBy(*self.keys).agg(*aggregates).withColumn(SLICE, lit(0))
        )
        if self.sliced is None:
            return unsliced_aggs
        return unsliced_aggs.unionByName(
            self.sliced.groupBy(*self.keys, SLICE).agg(*aggregates)
        )

    def _apply(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        sliced = None if self.sliced is None else transform(self.sliced)
        return replace(self, whole=transform(self.whole), sliced=sliced)

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        join_key = struct(*self.keys, SLICE).alias("_place")
        position = struct(*self.order)

        summaries = self.sliced.groupBy(*self.keys, SLICE).agg(
            *(
                scan.summarize(col(scan.column), position).alias(name)
                for name, scan in scans.items()
            )
        )
        carried_values = struct(
            *(
                scan.over(name, summary_window).alias(name)
                for name, scan in scans.items()
            )
        )
        local_values = struct(
            *(
                scan.over(scan.column, slice_window).alias(name)
                for name, scan in scans.items()
            )
        )
        combined_columns = {
            name: scan.resume(col("_local")[name], col("_carried")[name])
            for name, scan in scans.items()
        }
        # The broadcast has at most one row per slice plus one per hot key: fewer than nine per shuffle partition.
        return (
            self.sliced.select("*", join_key, local_values.alias("_local"))
            .join(
                broadcast(summaries.select(join_key, carried_values.alias("_carried"))),
                "_place",
            )
            .withColumns(combined_columns)
            .drop("_place", "_local", "_carried")
        )
