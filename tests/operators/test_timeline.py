import random
from itertools import groupby

import pytest
from pyspark.sql.functions import count, lit

from tests.support import sorted_rows
from trackmill.operators.asof import asof_join
from trackmill.operators.timeline import (
    Timeline,
    previous_non_null,
    next_non_null,
    sum_before,
)
from trackmill.session import scoped_settings

SCHEMA = "key STRING, step INT, value INT"


@pytest.fixture
def records():
    """Build records with two hot keys (one null) and runs of constant and null values longer than a slice."""
    rng = random.Random(0)

    def generate_value(step):
        return (
            None
            if 100 < step < 350
            else 7 if 380 < step < 560 else rng.choice([1, 1, 2, None])
        )

    return [
        (
            rng.choice(["hot", "hot", None, f"cold{step % 40}"]),
            step,
            generate_value(step),
        )
        for step in range(600)
    ]


def group_by_key(records):
    return [
        list(rows) for _, rows in groupby(sorted_rows(records), key=lambda row: row[0])
    ]


def test_scans_match_sequential_reference_per_key(spark, records, either_plan):
    expected = []
    for rows in group_by_key(records):
        for index, row in enumerate(rows):
            preceding, following = (
                [v for *_, v in part if v is not None]
                for part in (rows[:index], rows[index + 1 :])
            )
            expected.append(
                (
                    *row,
                    preceding[-1] if preceding else None,
                    following[0] if following else None,
                    sum(preceding),
                )
            )

    timeline = Timeline.of(spark.createDataFrame(records, SCHEMA), ["key"], ["step"])
    scanned = timeline.scan(
        before=previous_non_null("value"),
        after=next_non_null("value"),
        total=sum_before("value"),
    )
    assert sorted_rows(scanned.rows()) == sorted_rows(expected)


def test_runs_collapse_across_slices_and_can_be_scanned_again(
    spark, records, either_plan
):
    records = [row for row in records if row[2] is not None] * 2
    expected = [
        (*next(run), run_index)
        for rows in group_by_key(records)
        for run_index, (_, run) in enumerate(groupby(rows, key=lambda row: row[2]))
    ]
    runs = Timeline.of_runs(
        spark.createDataFrame(records, SCHEMA), ["key"], ["step"], "value"
    )
    numbered = runs.with_columns(one=lit(1)).scan(number=sum_before("one"))
    assert sorted_rows(numbered.rows().drop("one")) == sorted_rows(expected)


@pytest.mark.parametrize("step", ["id", "0"], ids=["distinct rows", "identical rows"])
def test_hot_key_slice_sizes_are_bounded(spark, at_scale, step):
    df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "'hot' AS key", f"{step} AS step"
    )
    slices_df = Timeline.of(df, ["key"], ["step"]).per_slice(count("*").alias("size"))
    sizes = [size for (size,) in sorted_rows(slices_df, "size")]
    assert sum(sizes) == 8000
    assert max(sizes) <= 2000


def test_mildly_skewed_key_gets_few_slices_despite_many_shuffle_partitions(
    spark, at_scale
):
    df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "IF(id < 60, -1, id) AS key", "id AS step"
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert len(Timeline.of(df, ["key"], ["step"]).sliced.inputFiles()) == 8


def test_identical_rows_are_deduplicated_before_slicing(spark, at_scale):
    duplicates_df = spark.range(0, 8000, numPartitions=1).selectExpr(
        "'hot' AS key", "0 AS step", "1 AS value"
    )
    runs = Timeline.of_runs(duplicates_df, ["key"], ["step"], "value")
    assert spark.read.parquet(*runs.sliced.inputFiles()).count() == 1


def test_asof_join_matches_brute_force_search(spark, either_plan):
    rng = random.Random(0)
    keys = [1, 1, 1, 2, 3, None]
    rows = [(rng.choice([*keys, 4]), rng.randrange(30)) for _ in range(300)]
    versions = [
        (rng.choice(keys), rng.randrange(5, 30), serial, rng.choice([serial, None]))
        for serial in range(60)
    ]

    def get_price_as_of(key, timestamp):
        candidates = [
            version
            for version in versions
            if key is not None and version[0] == key and version[1] <= timestamp
        ]
        return max(candidates)[3] if candidates else None

    joined_df = asof_join(
        spark.createDataFrame(rows, "key INT, moment INT"),
        spark.createDataFrame(versions, "key INT, since INT, serial INT, price INT"),
        ["key"],
        at="moment",
        since="since",
        tie_break="serial",
    )
    assert sorted_rows(joined_df) == sorted_rows(
        (*row, get_price_as_of(*row)) for row in rows
    )
