"""Ranking within groups that may be too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from trackmill.operators.skew import lookup_join
from trackmill.runtime.scratch import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark keeps only that many rows
    per group in each input partition before it shuffles, so no task receives a whole group.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= limit)


def with_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], column: str
) -> DataFrame:
    """Add a zero-based row number per group. Null keys form a group, and without `keys` all rows form one group.

    Rows are range-partitioned and sorted by `keys` and `order_by`, so a large group spans several partitions. Each
    partition is numbered independently and then offset by the group's row count in earlier partitions, so the only
    window runs over one row per partition.
    """
    ranged = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    key_cols = {"_group": struct(lit(0), *keys), "_range": spark_partition_id()}
    ranged = materialize(
        ranged.withColumns(key_cols | {"_serial": monotonically_increasing_id()}),
        "sorted-ranges",
    )
    range_stats = ranged.groupBy(*key_cols).agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy("_group").orderBy("_range")
    ) - col("size")
    offsets = materialize(
        range_stats.select(*key_cols, (n_preceding - col("first")).alias("_shift")),
        "range-shifts",
    )
    position = (col("_serial") + col("_shift")).alias(column)
    return lookup_join(ranged, offsets, list(key_cols)).select(*df.columns, position)


def with_rank_and_share(
    df: DataFrame,
    keys: Sequence[str],
    count_column: str,
    rank_column: str,
    share_column: str,
) -> DataFrame:
    """Rank each group's rows by descending `count_column` and add their share of its total. Ties share a rank.

    The window runs over a group's distinct counts, not its rows: positive counts that sum to n have fewer
    than sqrt(2n) distinct values. Null keys form a group of their own. `df` is read twice.
    """
    grouped = df.withColumn("_group", struct(*keys))
    group_window = Window.partitionBy("_group")
    n_ties = col("_ties")
    rank_lookup = (
        grouped.groupBy("_group", count_column)
        .agg(count("*").alias("_ties"))
        .select(
            "_group",
            count_column,
            (
                col(count_column) / F.sum(col(count_column) * n_ties).over(group_window)
            ).alias(share_column),
            (F.sum(n_ties).over(group_window.orderBy(desc(count_column))) - n_ties + 1)
            .cast("int")
            .alias(rank_column),
        )
    )
    return lookup_join(grouped, rank_lookup, ["_group", count_column]).select(
        *df.columns, share_column, rank_column
    )
