"""Split a backlog into consecutive batches, so that each is committed before the next one starts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trackmill.functions.timestamps import ntz_literal
from trackmill.runtime.scratch import materialize_for_reuse
from trackmill.sources.store import Store

DEFAULT_NUM_BATCHES = 3
MIN_TIMESTAMP = datetime.min


def split_by_arrival(
    df: DataFrame,
    arrival_col: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
    *,
    since: datetime = MIN_TIMESTAMP
) -> list[DataFrame]:
    """Split `df` into batches covering equal time intervals of the non-null column `arrival_col`.

    Every row that arrived at or after `since` is in exactly one batch, and batches may be empty.
    Large inputs are materialized with one partition per batch, so rereading a batch scans only its own rows.
    """
    df = df.filter(col(arrival_col) >= ntz_literal(since))
    if num_batches == 1:
        return [materialize_for_reuse(df, "deliveries")]
    min_ts, max_ts = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_ts is None:
        return [df.limit(0)] * num_batches
    boundaries = [
        min_ts + (max_ts - min_ts) * index // num_batches
        for index in range(1, num_batches)
    ]
    batch_index = sum(
        (col(arrival_col) >= ntz_literal(boundary)).cast("int")
        for boundary in boundaries
    )
    batched_df = materialize_for_reuse(
        df.withColumn("delivery", batch_index), "deliveries", partition_by=["delivery"]
    )
    return [
        batched_df.filter(col("delivery") == index).drop("delivery")
        for index in range(num_batches)
    ]


def check_resumable(store: Store, since: datetime) -> None:
    """Raise `ValueError` if `since` is set on a store with no commits, as earlier rows would never be loaded."""
    if since != MIN_TIMESTAMP and store.manifest()["version"] == 0:
        raise ValueError(
            "`since` passes over earlier rows, so it needs the work folder of a run that has merged them"
        )
