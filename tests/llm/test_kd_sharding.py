"""Tests for k-d tree sharding: agreement with a sort-based reference, shard balance and data locality."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    prose,
    read_sample_rows,
    normalise_null_rows,
)
from tests.support import sorted_rows, work_done
from trackmill.llm import jobs
from trackmill.llm.corpus import stage_to_parquet
from trackmill.llm.kd_sharding import assign_shards, plan_shards, write_shards


def reference_shard_assignments(points, start_shard, end_shard):
    """Map each id to its shard, given `(doc_id, size, coordinates)` points. Assumes no coordinate ties."""
    if end_shard - start_shard == 1:
        return {doc_id: start_shard for doc_id, _, _ in points}
    widths = [
        max(axis) - min(axis)
        for axis in zip(*(coordinates for _, _, coordinates in points))
    ]
    points = sorted(points, key=lambda point: point[2][widths.index(max(widths))])
    mid_shard = (start_shard + end_shard) // 2
    prefix_sums = [0, *accumulate(size for _, size, _ in points)]
    target_size = (
        prefix_sums[-1] * (mid_shard - start_shard) // (end_shard - start_shard)
    )
    split_index = min(
        range(len(prefix_sums)),
        key=lambda index: (abs(prefix_sums[index] - target_size), -index),
    )
    return reference_shard_assignments(
        points[:split_index], start_shard, mid_shard
    ) | reference_shard_assignments(points[split_index:], mid_shard, end_shard)


def shard_sizes(placements_df):
    """Return each shard's size in bytes, asserting that its slots are contiguous and ordered by `doc_id`."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for shard, _, slot, size in sorted_rows(
        placements_df, "shard", "doc_id", "slot", "size"
    ):
        sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return sizes


def test_splits_at_weighted_median_of_widest_dimension(spark, either_plan):
    points = [(n, n * n % 41 + 1, (n, n * n * n % 401)) for n in range(401)]
    source_df = documents(
        spark,
        [(doc_id, f"{doc_id:03}" + "x" * (size - 1)) for doc_id, size, _ in points],
    )
    dimensions = {"one": col("doc_id"), "other": expr("doc_id * doc_id * doc_id % 401")}
    shard_plan = plan_shards(source_df, n_shards=7, dimensions=dimensions)
    expected = reference_shard_assignments(
        [(doc_id, size + 3, coordinates) for doc_id, size, coordinates in points], 0, 7
    )
    assert dict(sorted_rows(shard_plan.placements, "doc_id", "shard")) == expected
    assert len(shard_plan.cuts) == 6 and {
        split.dimension for split in shard_plan.cuts
    } == {0, 1}


def test_shards_meet_target_size_with_skewed_source_and_text(spark, at_scale):
    rows = [
        (doc_id, prose(doc_id // 6 if doc_id % 3 else 0, 12)) for doc_id in range(3000)
    ]
    total_bytes = sum(len(text.encode()) + 1 for _, text in rows)
    placements_df = plan_shards(
        documents(spark, rows), target_bytes=total_bytes // 4 - 1
    ).placements
    sizes = shard_sizes(placements_df)
    assert sorted(sizes) == list(range(5)) and list(sizes.values()) == pytest.approx(
        [total_bytes / 5] * 5, rel=0.02
    )
    shards_per_text = Counter(
        text_hash
        for text_hash, _ in set(sorted_rows(placements_df, "text_hash", "shard"))
    )
    assert sum(n_shards > 1 for n_shards in shards_per_text.values()) == 1


def test_colocates_categories_regardless_of_input_partitioning(spark):
    source_df = documents(spark, [(doc_id, f"{doc_id:04}") for doc_id in range(400)])
    source_df = source_df.withColumns(
        {"lang": expr("string(doc_id % 2)"), "source": expr("string(doc_id DIV 200)")}
    )
    single_partition_rows, multi_partition_rows = (
        sorted_rows(plan_shards(source_df.repartition(n), n_shards=4).placements)
        for n in (1, 13)
    )
    assert single_partition_rows == multi_partition_rows
    assert (
        len(
            {
                (doc_id % 2, doc_id // 200, shard)
                for doc_id, *_, shard, _ in single_partition_rows
            }
        )
        == 4
    )


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    source_df = documents(spark, edge_case_rows(), clashing=True)
    extreme_values = expr(
        "element_at(array(double('nan'), double('-inf'), 1.7e308, -1.7e308, null), int(doc_id & 3) + 1)"
    )
    shard_plan = plan_shards(
        source_df,
        n_shards=4,
        dimensions={"extremes": extreme_values, "lang": col("lang")},
    )
    encoded_rows = [
        (doc_id, text.encode())
        for doc_id, text in normalise_null_rows(edge_case_rows())
    ]
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    )
    assert (
        sorted_rows(shard_plan.placements, "doc_id", "size", "text_crc32") == expected
    )
    assert set(shard_sizes(shard_plan.placements)) <= set(range(4))

    write_shards(source_df, shard_plan, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted_rows(written_df, "document.*") == sorted_rows(
        source_df.filter("doc_id IS NOT NULL")
    )
    assert sorted_rows(written_df, "document.doc_id", "shard") == sorted_rows(
        shard_plan.placements, "doc_id", "shard"
    )


def test_write_shards_shuffles_each_text_once_and_colocates_duplicates(
    spark, at_scale, tmp_path
):
    text_expr = "array_join(transform(sequence(1, 100), n -> sha2(concat(id % 380, ' ', n), 256)), '')"
    spark.range(0, 400, 1, 2).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    ).write.parquet(str(tmp_path / "source"))
    source_df = spark.read.parquet(str(tmp_path / "source"))
    shard_plan = plan_shards(source_df, n_shards=2, dimensions={"id": col("doc_id")})
    with work_done(spark) as metrics:
        write_shards(source_df, shard_plan, str(tmp_path / "shards"))
    assert metrics["bytes"] < 1.2 * 400 * 6400

    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    actual = [
        (row["doc_id"], file.parent.name)
        for file in files
        for row in pq.read_table(file)[0].to_pylist()
    ]
    planned_rows = sorted_rows(shard_plan.placements, "shard", "slot", "doc_id")
    assert actual == [(doc_id, f"shard={shard}") for shard, _, doc_id in planned_rows]
    assert {(0, "shard=0"), (379, "shard=1"), (380, "shard=0")} < set(actual)


def test_assigns_new_documents_to_existing_shards_without_shuffle(spark):
    source_df = documents(
        spark, [(doc_id, f"{doc_id:04}") for doc_id in range(100, 500)]
    )
    shard_plan = plan_shards(source_df, n_shards=4, dimensions={"id": col("doc_id")})
    planned_rows = sorted_rows(shard_plan.placements, "doc_id", "shard")
    assert (
        sorted_rows(assign_shards(source_df, shard_plan.tree), "doc_id", "shard")
        == planned_rows
    )

    new_docs_df = documents(
        spark,
        [(-7, None), (250, ""), (350, "x"), (350, "x"), (1 << 60, "y" * 10**6)],
        clashing=True,
    )
    new_docs_df = stage_to_parquet(new_docs_df, "later")
    with work_done(spark) as metrics:
        assignments = sorted_rows(
            assign_shards(new_docs_df, shard_plan.tree), "document.doc_id", "shard"
        )
    assert (
        assignments == [(-7, 0), (250, 1), (350, 2), (350, 2), (1 << 60, 3)]
        and metrics["rows"] == 0
    )


def test_empty_and_single_row_input(spark):
    empty_plan = plan_shards(documents(spark, []), target_bytes=100)
    assert (
        empty_plan.placements.collect()
        == assign_shards(documents(spark, []), empty_plan.tree).collect()
        == []
    )
    assert sorted_rows(
        plan_shards(documents(spark, [(3, None)]), n_shards=4).placements,
        "size",
        "slot",
    ) == [(1, 0)]


@pytest.mark.parametrize(
    "sizes", [{}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 5}]
)
def test_plan_shards_requires_exactly_one_positive_size_argument(spark, sizes):
    with pytest.raises(ValueError, match="either target_bytes or n_shards"):
        plan_shards(documents(spark, []), **sizes)


def test_job_on_sample_data(spark, sample_dir):
    placements_df = jobs.shard_placements(spark, sample_dir)
    expected = sorted(
        (doc_id, len(text.encode()) + 1, "bytes", None)
        for doc_id, text in read_sample_rows(sample_dir)
    )
    assert (
        sorted_rows(placements_df, "doc_id", "size", "law", "grown_shard") == expected
    )
    sizes = shard_sizes(placements_df)
    max_doc_size = max(row[1] for row in expected)
    assert [sizes[shard] for shard in range(8)] == pytest.approx(
        [sizes.total() / 8] * 8, abs=max_doc_size
    )
