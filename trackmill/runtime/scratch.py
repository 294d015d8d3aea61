"""Intermediate tables stored in the shared `spark.checkpoint.dir` directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trackmill.runtime.files import Folder
from trackmill.runtime.sizes import is_small_input

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_scratch_root: ContextVar[str | None] = ContextVar(
    "short_lived_root", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory. Its contents are deleted on application exit."""
    root = _scoped_scratch_root.get() or _get_app_scratch_root(
        spark, _get_checkpoint_dir(spark)
    )
    return f"{root}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in a `with` block on exit, so they do not accumulate in long-running jobs."""
    with Folder(
        spark, _get_app_scratch_root(spark, _get_checkpoint_dir(spark))
    ).temporary_subfolder() as root:
        token = _scoped_scratch_root.set(root)
        try:
            yield
        finally:
            _scoped_scratch_root.reset(token)


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to scratch storage and read it back.

    This truncates lineage like `checkpoint()`, and also gives downstream plans accurate sizes and column pruning.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_for_reuse(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize `df` for repeated reads, unless its input is small enough that recomputing is cheaper."""
    return df if is_small_input(df) else materialize(df, prefix, partition_by)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
    )


@cache
def _get_app_scratch_root(spark: SparkSession, shared_folder: str) -> str:
    return Folder(spark, shared_folder).subfolder_until_exit("trackmill")
