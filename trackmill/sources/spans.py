"""Partition sizing for stored tables, taken from session settings or estimated from the size of the initial load."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_percentile, expr, unix_date

from trackmill.runtime.sizes import get_input_bytes

IDS_PER_PARTITION_SETTING = "spark.trackmill.idsPerPartition"
DAYS_PER_PARTITION_SETTING = "spark.trackmill.daysPerPartition"
HASH_BUCKETS_SETTING = "spark.trackmill.hashBuckets"
DEFAULT_PARTITION_SIZING = {
    IDS_PER_PARTITION_SETTING: 1 << 18,
    DAYS_PER_PARTITION_SETTING: 28,
    HASH_BUCKETS_SETTING: 8,
}
# Estimated sizing targets this many bytes of the raw table per partition, with date ranges capped at one year.
BYTES_SETTING = "spark.trackmill.bytesPerPartition"
PARTITION_BYTES = 128 << 20
MAX_DAYS_PER_PARTITION = 366
# Partition numbers wrap around at this limit, which bounds the partition count for sparse ids or dates.
MAX_PARTITIONS = 4096


class SourceLoad(NamedTuple):
    """A raw table to be loaded into a store, with its time column and optional id column."""

    rows: DataFrame
    time_column: str
    id_column: str | None = None

    def spans(self) -> dict[str, int]:
        """Estimate partition sizing from data density in the interquartile range, ignoring outlier ids and dates."""
        partition_bytes = int(
            self.rows.sparkSession.conf.get(BYTES_SETTING, str(PARTITION_BYTES))
        )
        num_partitions = get_input_bytes(self.rows) / partition_bytes
        range_cols = unix_date(F.col(self.time_column).cast("date")), expr(
            self.id_column or "0"
        )
        day_quartiles, id_quartiles = self.rows.agg(
            *(approx_percentile(col, [0.25, 0.75], 100) for col in range_cols)
        ).first()
        if day_quartiles is None:
            return {}
        return {
            DAYS_PER_PARTITION_SETTING: _clamped(
                2 * (day_quartiles[1] - day_quartiles[0] + 1) / num_partitions,
                1,
                MAX_DAYS_PER_PARTITION,
            ),
            IDS_PER_PARTITION_SETTING: _clamped(
                2 * (id_quartiles[1] - id_quartiles[0] + 1) / num_partitions,
                1,
                (1 << 62) // MAX_PARTITIONS,
            ),
            HASH_BUCKETS_SETTING: _clamped(
                num_partitions,
                DEFAULT_PARTITION_SIZING[HASH_BUCKETS_SETTING],
                MAX_PARTITIONS,
            ),
        }


def choose_partition_sizing(
    spark: SparkSession, first_load: SourceLoad | None
) -> dict[str, int]:
    """Return the partition sizing for a new store. Session settings override estimates and defaults."""
    suggested_sizing = DEFAULT_PARTITION_SIZING | (
        first_load.spans() if first_load else {}
    )
    return {
        name: int(spark.conf.get(name, str(value)))
        for name, value in suggested_sizing.items()
    }


def _clamped(value: float, lower: int, upper: int) -> int:
    return min(max(round(value), lower), upper)
