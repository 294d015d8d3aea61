from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.support import folders_read, sorted_rows, work_done
from trackmill.runtime.scratch import materialize
from trackmill.runtime.sizes import get_input_bytes
from trackmill.runtime.threads import run_concurrently
from trackmill.session import scoped_settings
from trackmill.sources import store as store_module
from trackmill.sources.spans import (
    HASH_BUCKETS_SETTING,
    BYTES_SETTING,
    DAYS_PER_PARTITION_SETTING,
    IDS_PER_PARTITION_SETTING,
    MAX_PARTITIONS,
    SourceLoad,
)
from trackmill.sources.store import (
    RETAINED_COMMITS_SETTING,
    Store,
    Table,
    month_partition,
)

SCHEMA = "id INT, name STRING"


@pytest.fixture
def store(spark, tmp_path):
    with scoped_settings(spark, {IDS_PER_PARTITION_SETTING: "3"}):
        yield Store(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(records, SCHEMA).coalesce(1)


def test_writes_are_visible_to_other_readers_only_after_commit(spark, store, rows):
    table = Table(store, "names", SCHEMA)
    reader_table = Table(Store(spark, store.path), "names", SCHEMA)
    with store.commit():
        table.overwrite(rows((1, "a")))
        assert sorted_rows(table.read()) == [(1, "a")]
        assert sorted_rows(reader_table.read()) == []
        with ThreadPoolExecutor() as pool:
            assert pool.submit(table.folders).result() == []
    assert sorted_rows(reader_table.read()) == [(1, "a")]


def test_failed_commit_rolls_back_tables_and_properties(store, rows):
    log = Table(store, "log", SCHEMA, ["id"])
    snapshot = Table(store, "snapshot", SCHEMA)
    with store.commit():
        snapshot.overwrite(rows((1, "kept")))
    with pytest.raises(ZeroDivisionError), store.commit():
        log.write(rows((2, "lost")))
        snapshot.overwrite(rows((2, "lost")))
        store.staged()["properties"]["clock"] = 5
        raise ZeroDivisionError
    assert (sorted_rows(log.read()), sorted_rows(snapshot.read())) == (
        [],
        [(1, "kept")],
    )
    assert store.manifest()["properties"] == {}


def test_concurrent_table_writes_commit_atomically(spark, store, rows):
    first_table = Table(store, "one", SCHEMA)
    second_table = Table(store, "other", SCHEMA)
    with store.commit():
        run_concurrently(
            spark,
            lambda: first_table.write(rows((1, "a"))),
            lambda: second_table.write(rows((2, "b"))),
        )
        assert sorted_rows(first_table.read().union(second_table.read())) == [
            (1, "a"),
            (2, "b"),
        ]
        assert Store(spark, store.path).manifest()["tables"] == {}
    with pytest.raises(ZeroDivisionError), store.commit():
        run_concurrently(
            spark, lambda: 1 / 0, lambda: second_table.overwrite(rows((3, "lost")))
        )
    assert sorted_rows(first_table.read().union(second_table.read())) == [
        (1, "a"),
        (2, "b"),
    ]


def test_conflicting_commit_raises(spark, store):
    with pytest.raises(FileExistsError), store.commit(), Store(
        spark, store.path
    ).commit():
        pass


def test_write_outside_commit_raises(store, rows):
    with pytest.raises(RuntimeError, match="inside"):
        Table(store, "log", SCHEMA, ["id"]).write(rows((1, "a")))


def test_new_reader_loads_latest_manifest_version(spark, store):
    for version in range(1, 12):
        with store.commit():
            pass
        assert Store(spark, store.path).manifest()["version"] == version


def test_append_unseen_deduplicates_by_key(store, rows, either_plan):
    log = Table(store, "log", SCHEMA, ["id"], store.id_block("id"))
    with store.commit():
        assert sorted_rows(
            log.append_unseen(rows((1, "a"), (1, "a"), (5, None))).rows
        ) == [(1, "a"), (5, None)]
        assert sorted_rows(log.append_unseen(rows((5, None), (3, "c"))).rows) == [
            (3, "c")
        ]
        assert sorted_rows(log.append_unseen(rows()).rows) == []
    assert sorted_rows(log.matching(rows((1, "x"), (1, "y"), (5, "z")), ["id"])) == [
        (1, "a"),
        (5, None),
    ]


def test_append_compacts_partition_at_folder_limit(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    log = Table(store, "log", SCHEMA)
    for row_id in range(5):
        with store.commit():
            assert sorted_rows(log.write(rows((row_id, "a"))).rows) == [(row_id, "a")]
        assert len(log.folders()) <= 2
    assert sorted_rows(log.read()) == [(row_id, "a") for row_id in range(5)]


def test_replacing_rows_neither_reads_nor_writes_other_partitions(store, rows):
    table = Table(store, "names", SCHEMA, ["id"], store.id_block("id"))
    with store.commit():
        table.upsert(
            rows(
                (0, None),
                (1, "old"),
                (2, "gone"),
                (3, "emptied"),
                (6, "joined"),
                (9, "apart"),
            )
        )
    unchanged_folders = table.folders(["2", "3"])
    with folders_read() as scanned_folders, store.commit():
        table.replace(rows((2, None), (3, None)), rows((7, "added")))
        table.upsert(rows((1, "new")))
    assert sorted_rows(table.read()) == [
        (0, None),
        (1, "new"),
        (6, "joined"),
        (7, "added"),
        (9, "apart"),
    ]
    assert (
        len(unchanged_folders) == 2
        and set(unchanged_folders) <= set(table.folders()) - scanned_folders
    )


def test_store_keeps_initial_partitioning_and_caps_partition_count(spark, store):
    with store.commit():
        pass
    with scoped_settings(spark, {IDS_PER_PARTITION_SETTING: "1000"}):
        partition_expr = Store(spark, store.path).id_block("id")
    ids_df = spark.createDataFrame(
        [(2,), (3,), (3 * MAX_PARTITIONS,), (-1,), (-(2**63),)], "id BIGINT"
    )
    assert [
        partition_id for (partition_id,) in ids_df.select(partition_expr).collect()
    ] == [0, 1, 0, MAX_PARTITIONS - 1, 1365]


def test_write_overwrites_or_clears_only_specified_month_partitions(spark, store):
    schema = "day DATE, n INT"
    table = Table(store, "counts", schema, partition=month_partition("day"))
    days = [date(2024, month, 1) for month in (1, 2, 3)]
    with store.commit():
        table.write(spark.createDataFrame([(day, 1) for day in days], schema))
        table.write(
            spark.createDataFrame([(days[1], 2)], schema),
            replacing=["2024-02", "2024-03"],
        )
    assert sorted_rows(table.read()) == [(days[0], 1), (days[1], 2)]


def test_partition_spans_derive_from_initial_load_size_unless_configured(
    spark, tmp_path, at_scale
):
    source_df = spark.range(40_000).selectExpr(
        "if(id = 0, 1L << 60, id) AS id", "date '2024-01-01' + int(id / 100) AS day"
    )
    load = SourceLoad(materialize(source_df, "load"), "day", "id")
    with scoped_settings(spark, {BYTES_SETTING: str(get_input_bytes(load.rows) // 20)}):
        assert load.spans() == pytest.approx(
            {
                IDS_PER_PARTITION_SETTING: 2000,
                DAYS_PER_PARTITION_SETTING: 20,
                HASH_BUCKETS_SETTING: 20,
            },
            rel=0.1,
        )
        assert Store(spark, str(tmp_path), load).manifest()["spans"] == load.spans() | {
            IDS_PER_PARTITION_SETTING: 40
        }


def test_upsert_copies_unchanged_rows_without_shuffle(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table = Table(store, "names", SCHEMA, ["id"], store.id_block("id"))
    with store.commit():
        table.write(spark.range(5000).selectExpr("id", "'old' AS name"))
    with work_done(spark) as metrics, store.commit():
        table.upsert(spark.sql("SELECT 7 AS id, 'new' AS name"))
    assert metrics["rows"] < 10 and sorted_rows(
        table.read().groupBy("name").count()
    ) == [("new", 1), ("old", 4999)]


def test_retention_bounds_file_count_and_preserves_files_from_previous_runs(
    spark, tmp_path
):
    def upsert(table, batch_id):
        with table.store.commit():
            table.upsert(
                spark.sql(f"SELECT {batch_id % 20} AS id, '{batch_id}' AS name"), ["0"]
            )

    def open_table():
        store = Store(spark, str(tmp_path))
        return Table(store, "names", SCHEMA, ["id"], store.id_block("id"))

    upsert(open_table(), 0)
    previous_run_files = set(tmp_path.rglob("*.parquet"))
    with scoped_settings(spark, {RETAINED_COMMITS_SETTING: "2"}):
        table = open_table()
    for batch_id in range(50):
        previous_snapshot_df = table.read()
        upsert(table, batch_id)
        assert len(list(tmp_path.glob("names/*"))) <= 3
    assert sorted_rows(table.read()) == sorted(
        (batch_id % 20, str(batch_id)) for batch_id in range(30, 50)
    )
    assert previous_snapshot_df.count() == 20
    assert (
        previous_run_files < set(files := list(tmp_path.rglob("*.parquet")))
        and len(files) < 40
    )
