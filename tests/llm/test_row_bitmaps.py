"""Tests that row bitmaps select exactly the marked rows, without a shuffle, under any memory budget."""

import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents, edge_case_rows, normalise_null_rows
from tests.support import get_executed_plan, sorted_rows
from trackmill.llm.corpus import document_struct
from trackmill.llm.row_bitmaps import (
    BUDGET_BYTES,
    BUDGET_SETTING,
    PAGE_BYTES,
    RowBitmaps,
    select_texts_with_address,
)
from trackmill.session import scoped_settings


@pytest.mark.parametrize(
    ("budget", "n_groups"), [(BUDGET_BYTES, 1), (4 * PAGE_BYTES, 2), (0, 4)]
)
def test_file_groups_are_scanned_once_without_shuffle(
    spark, tmp_path, at_scale, budget, n_groups
):
    path = str(tmp_path / "a folder, 100% odd")
    spark.range(0, 160_000, numPartitions=4).selectExpr(
        "id AS doc_id", "string(id) AS text"
    ).write.parquet(path)
    texts_df = select_texts_with_address(
        spark.read.parquet(path).filter("doc_id % 10 = 0")
    )
    with scoped_settings(spark, {BUDGET_SETTING: str(budget)}):
        bitmaps = RowBitmaps.of_documents(
            texts_df, spark.range(0, 200_000, 7).toDF("doc_id")
        )
    assert len(bitmaps.groups) == n_groups
    assert sorted_rows(bitmaps.marked(texts_df, "doc_id")) == [
        (n,) for n in range(0, 160_000, 70)
    ]
    unmarked_df = bitmaps.unmarked(texts_df, "doc_id")
    assert sorted_rows(unmarked_df) == [(n,) for n in range(0, 160_000, 10) if n % 7]
    assert not re.search(r"\bExchange", get_executed_plan(unmarked_df))
    with scoped_settings(spark, {"spark.sql.files.openCostInBytes": "1g"}):
        assert (
            texts_df.filter(
                col("file").between(*bitmaps.groups[0])
            ).rdd.getNumPartitions()
            == 4 // n_groups
        )


def test_assigns_addresses_to_computed_and_edge_case_rows(spark):
    source_df = documents(spark, edge_case_rows(), clashing=True).repartition(3)
    texts_df = select_texts_with_address(source_df, document_struct())
    bitmaps = RowBitmaps.of(texts_df.filter("doc_id = 50").limit(1))
    assert (
        sorted_rows(bitmaps.marked(texts_df, "document.*"))
        == sorted_rows(source_df.filter("doc_id = 50"))[:1]
    )
    assert (
        bitmaps.unmarked(texts_df, "doc_id").count()
        == len(normalise_null_rows(edge_case_rows())) - 1
    )
    assert RowBitmaps.of(texts_df.limit(0)).marked(texts_df, "doc_id").collect() == []
