"""Scale the number of tasks with input size to keep task size bounded."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from trackmill.session import scoped_settings

ROWS_PER_TASK_SETTING = "spark.trackmill.rowsPerTask"
ROWS_PER_TASK = 500_000
# Approximate file or shuffle size of a row with a few ids and counts. Sorting or hashing takes ten times as much.
PACKED_ROW_BYTES = 16

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def tune_task_size(*dfs: DataFrame) -> AbstractContextManager[None]:
    """Give the tasks that run in a `with` block about `spark.trackmill.rowsPerTask` narrow rows of `tables` each.

    Shuffles get enough partitions for that, and neither they nor files are merged into larger tasks. A session that
    asks for smaller tasks keeps them.
    """
    spark = dfs[0].sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    num_tasks = math.ceil(sum(df.count() for df in dfs) / rows_per_task)
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_limits = {
        name: str(min(to_bytes(spark.conf.get(name)), rows_per_task * PACKED_ROW_BYTES))
        for name in PARTITION_SIZE_SETTINGS
    }
    return scoped_settings(
        spark,
        size_limits
        | {
            SHUFFLE_PARTITIONS_SETTING: str(
                max(int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)), num_tasks)
            )
        },
    )
