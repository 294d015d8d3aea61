"""Helpers that build small raw tables and compare results."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from trackmill.operators.skew import HOT_KEY_ROWS_CONF
from trackmill.runtime.files import Folder
from trackmill.runtime.sizes import SMALL_INPUT_SETTING
from trackmill.session import scoped_settings
from trackmill.sources.spans import IDS_PER_PARTITION_SETTING
from trackmill.sources.store import Table
from trackmill.sources.tables import SCHEMAS, table_path

LARGE_SCALE_SETTINGS = {
    SMALL_INPUT_SETTING: "0",
    HOT_KEY_ROWS_CONF: "3",
    IDS_PER_PARTITION_SETTING: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

MONDAY = datetime(2024, 3, 4)


def timestamp_at(days=0, hours=0, minutes=0, micros=0):
    """Return the timestamp at the given offset from midnight on `MONDAY`."""
    return MONDAY + timedelta(
        days=days, hours=hours, minutes=minutes, microseconds=micros
    )


def ticket(ticket_id, **fields):
    return {
        "ticket_id": ticket_id,
        "ticket_key": f"T-{ticket_id}",
        "board_id": 1,
        "created_at": MONDAY,
    } | fields


def change(change_id, ticket_id, changed_at, new_value, field_name="status", **fields):
    return {
        "change_id": change_id,
        "ticket_id": ticket_id,
        "changed_at": changed_at,
        "received_at": changed_at,
        "field_name": field_name,
        "new_value": new_value,
    } | fields


def comment(comment_id, ticket_id, posted_at, author_id=None, body=None):
    return {
        "comment_id": comment_id,
        "ticket_id": ticket_id,
        "posted_at": posted_at,
        "author_id": author_id,
        "body": body,
    }


def make_member(member_id, login, is_bot=False):
    return {"member_id": member_id, "login": login, "is_bot": is_bot}


def make_worklog(entry_id, started_at, spent_minutes, **fields):
    return {
        "entry_id": entry_id,
        "revision": 1,
        "is_deleted": False,
        "recorded_at": MONDAY,
        "ticket_id": 1,
        "member_id": 1,
        "started_at": started_at,
        "spent_minutes": spent_minutes,
    } | fields


def make_arrow_table(table_name, records):
    """Build an Arrow table from dicts using the schema of `table_name`. Missing columns are null."""
    columns_ddl = (
        SCHEMAS[table_name]
        .replace("ARRAY<DATE>", "DATE[]")
        .replace("ARRAY<STRING>", "STRING[]")
    )
    columns_ddl = columns_ddl.replace("TIMESTAMP_NTZ", "TIMESTAMP").translate(
        str.maketrans("<>:", "() ")
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE blank ({columns_ddl})")
        schema = pa.table(connection.sql("FROM blank")).schema
    return pa.Table.from_pylist(list(records), schema)


def make_df(spark, table_name, records=()):
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write every raw table to `data_dir`, in up to three files each. Omitted tables are written empty."""
    for name in SCHEMAS:
        records = tables.get(name, [])
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True)
        n_files = 3 if len(records) > 20 else 1
        for index in range(n_files):
            pq.write_table(
                make_arrow_table(name, records[index::n_files]),
                path / f"part-{index}.parquet",
            )
    return str(data_dir)


def run_sql(data_dir, sql) -> pa.Table:
    """Run a DuckDB query with the raw tables of `data_dir` as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def sorted_rows(result, *columns):
    """Return the rows of a DataFrame, Arrow table or iterable as sorted tuples, nulls first."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or "*").collect()
    elif isinstance(result, pa.Table):
        result = (record.values() for record in result.to_pylist())
    return sorted(
        map(tuple, result),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_table(actual: DataFrame, expected: pa.Table):
    """Assert that column names, types and rows match, with a tolerance for floating-point values."""
    actual_table = actual.toArrow()
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = sorted_rows(actual_table)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_row = [
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Collect `df` and return the physical plan that was executed."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def evaluate_column_function(spark, function, values, value_type="STRING"):
    """Apply a column function to each of `values` and return the results in order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [result for (result,) in df.select(function(col("value"))).collect()]


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE disabled to prevent coalescing."""
    with scoped_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = (
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        sizes = [size for _, size in partition_counts.collect()]
    return max(sizes) / sum(sizes)


@contextmanager
def work_done(spark):
    """Yield a dict that is populated on exit with the block's Spark metrics: `jobs`, shuffle write `rows` and `bytes`.

    `task_rows` is the average number of shuffle records read per task, for the stage where that is highest.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc.statusTracker().getJobIdsForGroup(job_group)
    stages = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first, and those have no shuffle to count.
    stages = map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(sc.statusTracker().getStageInfo, stages),
    )
    stages = list(stages)
    shuffle_writes = [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes()) for stage in stages
    ]
    metrics.update(
        jobs=len(job_ids),
        rows=sum(n_rows for n_rows, _ in shuffle_writes),
        bytes=sum(n_bytes for _, n_bytes in shuffle_writes),
    )
    metrics["task_rows"] = max(
        (stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages),
        default=0,
    )


@contextmanager
def folders_read():
    """Yield a set that records the stored table directories scanned inside the block."""
    original_scan, scanned_paths = Table._scan, set()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Table,
            "_scan",
            lambda table, paths: scanned_paths.update(paths)
            or original_scan(table, paths),
        )
        yield scanned_paths


@contextmanager
def stopping_once(moment):
    """Inject a failure just "before" or just "after" a commit is published, and expect the block to raise it."""
    original_publish = Folder.publish_text

    def publish_with_failure(*args):
        if moment == "after":
            original_publish(*args)
        raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Folder, "publish_text", publish_with_failure)
        yield
