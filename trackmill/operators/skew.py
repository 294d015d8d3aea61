"""Hot key detection and skew-safe joins."""

import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from trackmill.runtime.scratch import materialize_for_reuse
from trackmill.runtime.sizes import fits_broadcast, is_small_input

log = logging.getLogger(__name__)

HOT_KEY_ROWS_CONF = "spark.trackmill.hotKeyRows"
HOT_KEY_ROWS = 100_000
# The sample fraction is chosen to yield about this many rows for a key at the threshold.
SAMPLED_ROWS_PER_HOT_KEY = 100
# A hot key gets at least this many splits for each shuffle partition that its rows would fill, because
# some splits hash to the same task.
SPLITS_PER_PARTITION = 4
# A stream cannot be sampled in advance, so all of its keys are spread over this many salts.
STREAM_SALTS = 32
SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of `columns`. `pieces` maps each key's hash to its number of splits."""

    columns: Sequence[str]
    pieces: Mapping[int, int]

    def is_hot(self) -> Column:
        """Return whether a row has a hot key."""
        return xxhash64(*self.columns).isin(list(self.pieces))

    def pieces_per_key(self) -> Column:
        """Return the number of splits for a row's key, or 1 if the key is not hot."""
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.pieces.items():
            hashes_by_count[count].append(key_hash)
        cases = (
            when(xxhash64(*self.columns).isin(hashes), count)
            for count, hashes in hashes_by_count.items()
        )
        return coalesce(*cases, lit(1))


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions for `rows`."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the hot keys of `rows`, or None if no key is hot.

    A key is hot if it has at least `spark.trackmill.hotKeyRows` rows and more rows than the average shuffle
    partition, so there are fewer hot keys than partitions. Keys are detected by sampling and identified
    by hash. A misclassified key only affects performance, not the result.

    A key's split count is proportional to its row count, rounded up to a power of two to limit the number of
    distinct counts. In total, hot keys have fewer than `2 * SPLITS_PER_PARTITION` splits per partition.
    """
    if is_small_input(rows):
        return None
    n_partitions = shuffle_partitions(rows)
    threshold = int(rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(HOT_KEY_ROWS)))
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts = (
        rows.sample(fraction, seed=0)
        .select(xxhash64(*keys).alias("key"))
        .rollup("key")
        .count()
    )
    frequent_keys = counts.filter(col("count") >= threshold * fraction).orderBy(
        desc("count")
    )
    key_sizes = dict(frequent_keys.take(n_partitions + 1))
    avg_partition_size = key_sizes.pop(None, 0) / n_partitions
    split_counts = {
        key_hash: 2
        ** math.ceil(math.log2(SPLITS_PER_PARTITION * size / avg_partition_size))
        for key_hash, size in key_sizes.items()
        if size > avg_partition_size
    }
    log.info("found %d hot values of %s", len(split_counts), ", ".join(keys))
    return HotKeys(keys, split_counts) if split_counts else None


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
    repeatable: bool = False,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a lookup `table` with few rows per key.

    `how` is inner, left, left_semi or left_anti. A table within the broadcast threshold is broadcast.
    Otherwise, rows with a hot key are salted with their input partition ID, which is stable across task
    retries, and the table's rows for that key are replicated per salt.

    `keys_from` is sampled for hot keys instead of `rows`. Pass it when `rows` is expensive to compute and an
    upstream DataFrame has a similar key distribution. Set `repeatable` if exact duplicates do not affect
    the caller's result, so that rows with a hot key can be deduplicated before the shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    keys = list(keys)
    if [rows.schema[key].dataType for key in keys] != [
        table.schema[key].dataType for key in keys
    ]:
        raise TypeError(
            f"the lookup keys {keys} must have the same types on both sides"
        )
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    if rows.isStreaming:
        return _salted_join(rows, table, keys, how, lit(STREAM_SALTS))
    hot_keys = find_hot_keys(rows if keys_from is None else keys_from, keys)
    if hot_keys and repeatable:
        is_hot = hot_keys.is_hot()
        rows = rows.filter(~is_hot).unionByName(rows.filter(is_hot).distinct())
    return skew_join(hot_keys, rows, table, keys, how)


def skew_join(
    hot_keys: HotKeys | None,
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
) -> DataFrame:
    """Run the shuffle join of `lookup_join` with precomputed hot keys, so they can be reused across joins."""
    if hot_keys is None:
        return rows.join(table, keys, how)
    return _salted_join(rows, table, keys, how, hot_keys.pieces_per_key())


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `table` to the keys in `batch` where worthwhile. The result may still contain other keys.

    Spark cannot broadcast the left side of an outer or anti join, so even a tiny batch would cause a full shuffle of
    a large table. If the batch's keys are within the broadcast threshold, they filter the table at scan time.
    """
    batch_keys = batch.select(*keys)
    if fits_broadcast(table) or not fits_broadcast(batch_keys):
        return table
    return table.join(broadcast(batch_keys.distinct()), list(keys), "left_semi")


def find_orphans(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose keys are missing from `table`. Keys must not be null. `rows` is read repeatedly.

    If `table` is too large to broadcast, the missing keys are found first, from the key columns alone. They are
    normally few enough to broadcast instead, which avoids shuffling full rows.
    """
    keys, table_keys = list(keys), table.select(*keys)
    if fits_broadcast(table_keys):
        return rows.join(broadcast(table_keys), keys, "left_anti")
    missing_keys = rows.select(*keys).distinct().join(table_keys, keys, "left_anti")
    return lookup_join(
        rows, materialize_for_reuse(missing_keys, "missing-keys"), keys, "left_semi"
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add each group's `aggregates` to its rows. Keys must not be null. `rows` is read repeatedly.

    Uses a plain window unless a key is hot, in which case the groups are aggregated and joined back with salting.
    """
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.withColumns(
            {
                name: expr.over(Window.partitionBy(*keys))
                for name, expr in aggregates.items()
            }
        )
    aggregated = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    joined = _salted_join(rows, aggregated, keys, "inner", hot_keys.pieces_per_key())
    return joined.select(*rows.columns, *aggregates)


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, n_salts: Column
) -> DataFrame:
    salted = rows.withColumn(SALT, spark_partition_id() % n_salts)
    replicated = table.withColumn(SALT, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, SALT], how).drop(SALT)
