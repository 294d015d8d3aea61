"""Helpers for reading a corpus and staging intermediate tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from trackmill.runtime.scratch import materialize
from trackmill.runtime.shipping import distribute_package
from trackmill.runtime.sizes import get_input_bytes
from trackmill.session import scoped_settings
from trackmill.sources.tables import table_path

# Text processing is expensive per byte, so use every core even if each gets less data than this.
BYTES_PER_CORE = 4 << 20

# Tasks process 1 MiB at a time, and both Spark and Python hold copies of each batch, so larger batches waste memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

STAGING_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Row groups are written and read whole. By default, Parquet checks their size only every 100 rows or more.
BLOCK_SETTINGS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source`, `n_chars` and any extra columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `(doc_id, label)` from the `labels` table, where 1 means high quality and 0 means low quality."""
    return spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", col("quality").alias("label")
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `benchmark` table: `item_id` and `text`."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `embeddings` table: `vec_id`, `embedding` and any extra columns."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to the executors and limit the Arrow batch size unless it is already configured."""
    distribute_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Prepare the executors and select `doc_id`, `text` and `extra_cols`. Null IDs are dropped; null text becomes empty."""
    prepare_workers(documents.sparkSession)
    return documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *extra_cols,
    )


def document_struct() -> Column:
    """Pack all columns into a `document` struct to avoid name collisions with operator columns."""
    return struct("*").alias("document")


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core if the input is too small for its file splits to use every core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if get_input_bytes(rows) < cores * BYTES_PER_CORE
        else rows
    )


def coalesce_to_cores(rows: DataFrame) -> DataFrame:
    """Coalesce to at most one partition per core, for steps with high overhead or little work per task."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def stage_to_parquet(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to shared storage so they survive executor loss, and clean up the upstream shuffle files."""
    with scoped_settings(rows.sparkSession, STAGING_SETTINGS):
        return materialize(rows, label, partition_by)


def stage_blocks(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Run `stage_to_parquet` with Parquet settings tuned for multi-megabyte rows."""
    with scoped_settings(rows.sparkSession, BLOCK_SETTINGS):
        return stage_to_parquet(rows, label, partition_by)
