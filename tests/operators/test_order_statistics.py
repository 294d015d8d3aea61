import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.support import get_executed_plan, sorted_rows
from trackmill.operators.percentiles import exact_percentiles
from trackmill.operators.ranking import (
    top_per_group,
    with_positions,
    with_rank_and_share,
)
from trackmill.session import scoped_settings


def test_exact_percentiles_match_numpy(spark, either_plan):
    rng = random.Random(0)
    groups = {
        "lone": [3.5],
        "far apart": [-1e300, 0.0, 1e300],
        "constant": [2.0] * 50,
        "one bin": [1000 + rng.random() for _ in range(400)],
        "wide": [rng.choice([-1, 1, 1]) * rng.lognormvariate(0, 5) for _ in range(501)],
    }
    quantiles = {
        "least": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "p90": 0.9,
        "greatest": 1.0,
    }
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    actual_df = exact_percentiles(
        spark.createDataFrame(records, "name STRING, x DOUBLE"),
        ["name"],
        "x",
        quantiles,
    )
    assert {name: percentiles for name, *percentiles in actual_df.collect()} == {
        name: pytest.approx(
            list(np.quantile(values, list(quantiles.values()))), rel=1e-12
        )
        for name, values in groups.items()
    }


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn("group", col("id") > 0)
    top_df = top_per_group(df, ["group"], [desc("id")], 2, "place")
    assert sorted_rows(top_df, "id", "place") == [(0, 1), (98, 2), (99, 1)]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_ties_share_rank_and_null_keys_form_a_group(spark, either_plan):
    df = spark.createDataFrame(
        [("a", 4), ("a", 4), ("a", 1), ("a", 1), (None, 3), (None, 1)],
        "key STRING, n INT",
    )
    assert sorted_rows(with_rank_and_share(df, ["key"], "n", "rank", "share")) == [
        (None, 1, 0.25, 2),
        (None, 3, 0.75, 1),
        *[("a", 1, 0.1, 3)] * 2,
        *[("a", 4, 0.4, 1)] * 2,
    ]


def test_positions_are_contiguous_across_range_partitions(spark, either_plan):
    rows = [
        (None if value % 7 == 0 else min(value % 5, 2), value) for value in range(600)
    ]
    df = spark.createDataFrame(rows, "team INT, value INT")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        by_team = sorted_rows(with_positions(df, ["team"], [desc("value")], "position"))
        overall = sorted_rows(with_positions(df, [], ["value"], "position"))
    assert by_team == sorted_rows(
        (team, value, sum(t == team and v > value for t, v in rows))
        for team, value in rows
    )
    assert overall == sorted_rows((team, value, value) for team, value in rows)
