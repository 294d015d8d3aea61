"""Job-maintained tables, stored as plain partitioned Parquet or JSON directories and committed atomically.

A batch reads only the affected partitions, and either appends to them or rewrites them. Every write goes to a new
directory that becomes visible only once a versioned commit file references it, so an interrupted job exposes no
partial results. Files are never overwritten, and are deleted only if retention is configured on the session. A store
supports one writer at a time and any number of readers.
"""

import json
import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    date_format,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from trackmill.functions.numbers import floor_div
from trackmill.operators.skew import lookup_join, prefilter_by_keys
from trackmill.runtime.files import Folder, OwnFolder
from trackmill.runtime.scratch import materialize_for_reuse, short_lived_scratch
from trackmill.runtime.sizes import fits_broadcast, get_input_bytes
from trackmill.sources.spans import (
    HASH_BUCKETS_SETTING,
    DAYS_PER_PARTITION_SETTING,
    IDS_PER_PARTITION_SETTING,
    MAX_PARTITIONS,
    SourceLoad,
    choose_partition_sizing,
)

log = logging.getLogger(__name__)

# If set, a store instance deletes directories it wrote once they are unreferenced for this many consecutive commits.
RETAINED_COMMITS_SETTING = "spark.trackmill.keptCommits"
# A partition with this many directories is compacted into one on the next append.
MAX_FOLDERS = 16
SMALL_FILE_BYTES = 16 << 20

PARTITION_COLUMN = "part"


class Store:
    """A directory of tables and JSON `properties` that are updated together atomically.

    A new store sizes its partitions from `first_load`, if given. The sizing is fixed from then on.
    """

    def __init__(
        self, spark: SparkSession, path: str, first_load: SourceLoad | None = None
    ):
        self.spark = spark
        self.path = path
        self._first_load = first_load
        self._kept_commits = int(spark.conf.get(RETAINED_COMMITS_SETTING, "0"))
        # For each directory written by this instance, the last version that referenced each of its partitions.
        self._last_listed: dict[OwnFolder, dict[str, int]] = {}
        self._commits = Folder(spark, f"{path}/_commits")
        # Pending manifest of a thread and its `run_concurrently` steps. Other threads see the last committed one.
        self._open: ContextVar[dict | None] = ContextVar("open_commit", default=None)
        self._known_version = 0

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Commit all writes made in a `with` block if it exits without an exception.

        Reads inside the block see its uncommitted writes, and different tables may be written in parallel with
        `run_concurrently`. Scratch tables created inside the block are deleted on exit.
        """
        if self._open.get() is not None:
            raise RuntimeError("commits cannot be nested")
        manifest = self.manifest()
        manifest["version"] += 1
        token = self._open.set(manifest)
        try:
            with short_lived_scratch(self.spark):
                yield
            self._commits.publish_text(
                _commit_file_name(manifest["version"]), json.dumps(manifest)
            )
            log.info("published version %d of %s", manifest["version"], self.path)
            self._expire(manifest)
        finally:
            self._open.reset(token)

    def manifest(self) -> dict:
        """Return the `version`, `spans`, `properties` and table directories of the open commit, or else the latest."""
        if (manifest := self._open.get()) is not None:
            return manifest
        if version := self._last_version():
            return json.loads(self._commits.read_text(_commit_file_name(version)))
        return {
            "version": 0,
            "spans": self._first_spans,
            "properties": {},
            "tables": {},
        }

    def staged(self) -> dict:
        """Return the open commit's manifest for in-place modification."""
        if (manifest := self._open.get()) is None:
            raise RuntimeError(
                "a store can only be changed inside `with store.commit()`"
            )
        return manifest

    def id_block(self, column: str) -> Column:
        """Return an expression that partitions by id range."""
        return self._ranged(col(column), IDS_PER_PARTITION_SETTING)

    def period(self, timestamp: Column) -> Column:
        """Return an expression that partitions by date range."""
        return self._ranged(
            unix_date(timestamp.cast("date")), DAYS_PER_PARTITION_SETTING
        )

    def hash_bucket(self, column: str) -> Column:
        """Return an expression that partitions by hash bucket, for keys with no useful ordering."""
        if HASH_BUCKETS_SETTING not in (sizing := self.manifest()["spans"]):
            raise ValueError(
                f"{self.path} was written without hash buckets, and must be rebuilt in a new folder"
            )
        return pmod(xxhash64(column), lit(sizing[HASH_BUCKETS_SETTING]))

    def save(self, table_name: str, writer: DataFrameWriter) -> dict[str, str]:
        """Write to a new directory partitioned by `PARTITION_COLUMN`; return each written partition's relative path."""
        version = self.staged()["version"]
        folder = Folder(self.spark, f"{self.path}/{table_name}").new_subfolder(
            f"{version:012}"
        )
        writer.save(folder.path, partitionBy=PARTITION_COLUMN)
        partition_dirs = folder.names(f"{PARTITION_COLUMN}=*")
        if self._kept_commits > 0:
            self._last_listed[folder] = dict.fromkeys(partition_dirs, version - 1)
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): self._listed_name(folder, name)
            for name in partition_dirs
        }

    @cached_property
    def _first_spans(self) -> dict[str, int]:
        return choose_partition_sizing(self.spark, self._first_load)

    def _expire(self, manifest: dict) -> None:
        """Delete this instance's directories that no retained commit references. Those from earlier runs are kept."""
        referenced_paths = {
            path
            for table in manifest["tables"].values()
            for paths in table.values()
            for path in paths
        }
        for folder, versions in list(self._last_listed.items()):
            for name, version in list(versions.items()):
                if self._listed_name(folder, name) in referenced_paths:
                    versions[name] = manifest["version"]
                elif manifest["version"] - version >= self._kept_commits:
                    folder.remove(name)
                    del versions[name]
            if not versions:
                folder.remove()
                del self._last_listed[folder]

    def _listed_name(self, folder: Folder, name: str) -> str:
        return f"{folder.path}/{name}".removeprefix(f"{self.path}/")

    def _ranged(self, number: Column, setting: str) -> Column:
        range_size = self.manifest()["spans"][setting]
        return floor_div(pmod(number, lit(range_size * MAX_PARTITIONS)), range_size)

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""
        version, step = self._known_version, 1
        while step:
            if self._commits.has_file(_commit_file_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._known_version = version
        return version


class WriteResult(NamedTuple):
    """The written rows, which are cheap to reread from storage, and the partitions they were written to."""

    rows: DataFrame
    partitions: list[str]


class Table:
    """A table in a store. `partition` is a non-null partition expression, and `key` uniquely identifies a row.

    Callers that already know the affected partitions can pass `partitions` to skip the Spark job in `partitions_of`.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        partition: Column | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.store = store
        self.name = name
        self.key = list(key)
        self.partition = lit("all") if partition is None else partition.cast("string")
        self._is_partitioned = partition is not None
        self._schema = StructType.fromDDL(schema)
        self._format = file_format
        self._options = dict(options or {})

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the table's current data directories. Older ones may be deleted once they have no readers."""
        partition_dirs = self._stored()
        selected = (
            partition_dirs.keys()
            if partitions is None
            else partition_dirs.keys() & set(partitions)
        )
        return [
            f"{self.store.path}/{folder}"
            for partition in sorted(selected)
            for folder in partition_dirs[partition]
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to `partitions`."""
        return self._scan(self.folders(partitions))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions that `rows` map to."""
        if not (partition_dirs := self._stored()):
            return []
        return [
            partition
            for (partition,) in rows.select(self.partition).distinct().collect()
            if partition in partition_dirs
        ]

    def write(self, rows: DataFrame, replacing: Collection[str] = ()) -> WriteResult:
        """Clear the partitions in `replacing` and append `rows`, which may be derived from those partitions."""
        new_dirs = self._save(rows)
        self._enter(new_dirs, replacing)
        return WriteResult(
            self._scan([f"{self.store.path}/{folder}" for folder in new_dirs.values()]),
            list(new_dirs),
        )

    def overwrite(self, rows: DataFrame) -> WriteResult:
        """Replace the entire contents of the table with `rows`."""
        return self.write(rows, replacing=list(self._stored()))

    def unseen(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the `rows` whose key is not in the table. Keys must be non-null."""
        partitions = self._worth_reading(rows) if partitions is None else partitions
        return rows.join(
            prefilter_by_keys(self.read(partitions).select(*self.key), rows, self.key),
            self.key,
            "left_anti",
        )

    def append_unseen(self, rows: DataFrame) -> WriteResult:
        """Deduplicate `rows` by key and append those whose key is not already in the table."""
        deduplicated_df = rows.select(*self._schema.names).dropDuplicates(self.key)
        return self.write(self.unseen(deduplicated_df, self._worth_reading(rows)))

    def matching(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the stored rows that match `rows` on `columns`, which must determine the partition."""
        partitions = self._worth_reading(rows) if partitions is None else partitions
        return self._agreeing(rows, columns, partitions, "left_semi")

    def replace(
        self,
        delete_df: DataFrame,
        insert_df: DataFrame,
        partitions: Collection[str] | None = None,
        by: Sequence[str] = (),
    ) -> None:
        """Delete the rows that match `delete_df` on `by` (the table key by default), and insert `insert_df`.

        Only the partitions of `delete_df` are rewritten. If its keys can be broadcast, the remaining rows are copied
        without a shuffle, unless the partitions have accumulated enough small files to need compaction.
        """
        partitions = self.partitions_of(delete_df) if partitions is None else partitions
        by = by or self.key
        retained_df = self._agreeing(delete_df, by, partitions, "left_anti")
        if (
            partitions
            and fits_broadcast(delete_df.select(*by))
            and not self._is_fragmented(partitions)
        ):
            self._enter(self._save(insert_df, copied=retained_df), partitions)
        else:
            self._enter(
                self._save(self._typed(insert_df).unionByName(retained_df)), partitions
            )

    def upsert(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Insert or update `rows`. Keys must be unique and non-null."""
        rows = (
            materialize_for_reuse(rows, "upserts") if self.folders(partitions) else rows
        )
        self.replace(rows, rows, partitions)

    def _enter(self, new_dirs: Mapping[str, str], replacing: Collection[str]) -> None:
        partition_dirs = self.store.staged()["tables"].setdefault(self.name, {})
        for partition in replacing:
            partition_dirs.pop(partition, None)
        if to_compact := [
            partition
            for partition in new_dirs
            if len(partition_dirs.get(partition, ())) >= MAX_FOLDERS
        ]:
            partition_dirs |= {
                partition: [folder]
                for partition, folder in self._save(self.read(to_compact)).items()
            }
        for partition, folder in new_dirs.items():
            partition_dirs.setdefault(partition, []).append(folder)

    def _worth_reading(self, rows: DataFrame) -> list[str]:
        """Return a superset of `partitions_of(rows)`. Pruning saves nothing with one partition, so it is skipped."""
        return (
            list(partition_dirs)
            if len(partition_dirs := self._stored()) == 1
            else self.partitions_of(rows)
        )

    def _agreeing(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        partitions: Collection[str],
        how: str,
    ) -> DataFrame:
        existing_df = self.read(partitions)
        keys_df = rows.select(*columns)
        if fits_broadcast(keys_df):
            return existing_df.join(broadcast(keys_df), list(columns), how)
        # The full key is unique in the table, so joining on it cannot cause skew.
        if set(columns) == set(self.key) or not partitions:
            return existing_df.join(keys_df.distinct(), list(columns), how)
        return lookup_join(existing_df, keys_df.distinct(), columns, how)

    def _stored(self) -> dict[str, list[str]]:
        return self.store.manifest()["tables"].get(self.name, {})

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return self.store.spark.range(0).select(*null_cols).limit(0)
        return self.store.spark.read.load(
            paths, self._format, self._schema, **self._options
        )

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )

    def _is_fragmented(self, partitions: Collection[str]) -> bool:
        existing_df = self.read(partitions)
        return (
            len(existing_df.inputFiles())
            >= MAX_FOLDERS * len(partitions)
            + get_input_bytes(existing_df) // SMALL_FILE_BYTES
        )

    def _save(self, rows: DataFrame, copied: DataFrame | None = None) -> dict[str, str]:
        """Write `rows`, sorted by key, and return the new directory of each written partition."""
        output_df = self._typed(rows).withColumn(PARTITION_COLUMN, self.partition)
        if self._is_partitioned:
            # Rebalancing produces few files per partition while letting Spark split large partitions across tasks.
            output_df = output_df.hint("rebalance", PARTITION_COLUMN)
        if copied is not None:
            output_df = output_df.union(
                self._typed(copied).withColumn(PARTITION_COLUMN, self.partition)
            )
        if self._is_partitioned:
            output_df = output_df.sortWithinPartitions(PARTITION_COLUMN, *self.key)
        return self.store.save(
            self.name, output_df.write.format(self._format).options(**self._options)
        )


def month_partition(date_col: str) -> Column:
    """Return an expression that partitions by calendar month, formatted as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def _commit_file_name(version: int) -> str:
    return f"{version:012}.json"
