"""Query plan metadata available without running a job. Used to choose plans; results differ by rounding at most."""

from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_SETTING = "spark.trackmill.smallInputBytes"
SMALL_INPUT_BYTES = 8 * 1024 * 1024


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of all tables that `df` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input of `df` is too small to justify the cost of sampling or materializing it."""
    return get_input_bytes(df) < int(
        df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast join threshold."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= get_broadcast_threshold(df.sparkSession)


def is_parquet_scan(df: DataFrame) -> bool:
    """Return whether `df` is a Parquet file scan with only projections and filters applied."""
    plan = df._jdf.queryExecution().analyzed()
    metadata_cols = plan.metadataOutput()
    has_row_index = (
        metadata_cols.size() == 1
        and "row_index" in metadata_cols.head().dataType().sql()
    )
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return has_row_index and plan.nodeName() == "LogicalRelation"
