from collections import Counter

import pytest
from pyspark.sql.functions import col, count, when

from tests.support import get_executed_plan, largest_partition_share, sorted_rows
from trackmill.operators.skew import (
    find_hot_keys,
    lookup_join,
    prefilter_by_keys,
    find_orphans,
    with_group_aggregates,
)
from trackmill.session import scoped_settings


@pytest.fixture
def facts(spark):
    """Build a skewed fact table: half the rows are duplicates with key 1, and a fifth of the rest have a null key."""
    key = when(col("id") % 2 == 0, 1).when(col("id") % 10 != 1, col("id") % 301)
    return spark.range(0, 4000, numPartitions=8).select(key.cast("long").alias("key"))


@pytest.fixture
def table(spark):
    return spark.range(200).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )


def test_only_overrepresented_keys_are_hot(facts, table, at_scale):
    assert sorted_rows(
        facts.filter(find_hot_keys(facts, ["key"]).is_hot()).distinct()
    ) == [(1,)]
    assert find_hot_keys(table, ["key"]) is None


def test_small_inputs_are_not_sampled(facts):
    assert find_hot_keys(facts, ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(facts, table, at_scale, how):
    assert sorted_rows(lookup_join(facts, table, ["key"], how)) == sorted_rows(
        facts.join(table, "key", how)
    )


def test_salted_lookup_distributes_duplicate_rows_across_partitions(
    facts, table, at_scale
):
    assert largest_partition_share(facts.join(table, "key", "left")) > 0.5
    assert largest_partition_share(lookup_join(facts, table, ["key"], "left")) < 0.35


def test_salt_buckets_scale_with_key_frequency_and_preserve_matches(
    spark, table, at_scale
):
    key = when(col("id") % 10 < 6, 1).when(col("id") % 10 < 8, 2).otherwise(col("id"))
    df = spark.range(0, 4000, numPartitions=40).select(key.alias("key"))
    hot_keys = find_hot_keys(df, ["key"])
    hot_df = df.filter(hot_keys.is_hot())
    assert sorted_rows(hot_df.select("key", hot_keys.pieces_per_key()).distinct()) == [
        (1, 32),
        (2, 8),
    ]
    assert sorted_rows(lookup_join(df, table, ["key"], "left")) == sorted_rows(
        df.join(table, "key", "left")
    )


def test_prefilter_applies_only_when_batch_is_within_broadcast_threshold(
    spark, facts, table
):
    batch_df = spark.range(198, 202).toDF("key")
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert sorted_rows(prefilter_by_keys(table, batch_df, ["key"])) == [
            (198, 396),
            (199, 398),
        ]
        assert "Exchange hashpartitioning" not in get_executed_plan(
            prefilter_by_keys(table, batch_df, ["key"])
        )
        assert prefilter_by_keys(table, facts, ["key"]) is table


def test_find_orphans_matches_anti_join_when_hot_key_is_missing(
    facts, table, either_plan
):
    df = facts.dropna()
    lookup_df = table.filter("key > 1")
    assert sorted_rows(find_orphans(df, lookup_df, ["key"])) == sorted_rows(
        df.join(lookup_df, "key", "left_anti")
    )


def test_repeatable_lookup_deduplicates_hot_rows_and_keeps_all_distinct_rows(
    facts, table, at_scale
):
    joined = sorted_rows(lookup_join(facts, table, ["key"], "left", repeatable=True))
    assert joined.count((1, 2)) == 1
    assert set(joined) == set(sorted_rows(facts.join(table, "key", "left")))


def test_group_aggregates_are_added_to_every_row(facts, either_plan):
    sizes = Counter(key for (key,) in sorted_rows(facts.dropna()))
    actual_df = with_group_aggregates(facts.dropna(), ["key"], size=count("*"))
    assert sorted_rows(actual_df) == [(key, sizes[key]) for key in sizes.elements()]


def test_group_aggregates_avoid_partition_skew_on_hot_key(facts, at_scale):
    assert (
        largest_partition_share(
            with_group_aggregates(facts.dropna(), ["key"], size=count("*"))
        )
        < 0.35
    )


def test_lookup_table_is_broadcast_only_within_threshold(spark, facts, table, request):
    assert "BroadcastHashJoin" in get_executed_plan(lookup_join(facts, table, ["key"]))
    request.getfixturevalue("at_scale")
    assert "Broadcast" not in get_executed_plan(lookup_join(facts, table, ["key"]))


def test_lookup_rejects_full_join_and_mismatched_key_types(facts, table):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, table, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        lookup_join(facts, table.withColumn("key", col("key").cast("int")), ["key"])
