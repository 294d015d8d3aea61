"""Tests for exact deduplication against Python and SQL reference implementations."""

import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lower, trim

from tests.llm.corpora import (
    run_corpus_sql,
    documents,
    edge_case_rows,
    prose,
    normalise_null_rows,
)
from tests.support import assert_same_table, sorted_rows, work_done
from trackmill.llm import corpus, exact_dedup, golomb, jobs
from trackmill.llm.corpus import stage_to_parquet
from trackmill.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from trackmill.llm.row_bitmaps import (
    ADDRESS_COLUMNS,
    BUDGET_SETTING,
    select_texts_with_address,
)
from trackmill.session import scoped_settings

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in normalise_null_rows(rows):
        groups[re.sub(r"[\x20\x09-\x0d]", "", text)].append((-len(text), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), rank == 0)
        for group in groups.values()
        for rank, (_, doc_id) in enumerate(sorted(group))
    )


@settings(database=None)
@given(st.lists(st.one_of(st.integers(0, 20), st.integers(0, 2**62))))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_encoded_size_is_close_to_entropy():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 1024, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 1.7


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (2, "a b"),
        (3, "a\tb"),
        (4, "a b"),
        (5, "AB"),
        (6, None),
        (7, "\n"),
        (8, ""),
    ]
    assert sorted_rows(
        mark_exact_duplicates(documents(spark, rows)), *RESULT_COLUMNS
    ) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (8, 7, 3, False),
    ]


@pytest.mark.parametrize("fingerprints_per_row", [1, 1024])
def test_handles_skewed_group_and_fingerprint_collisions(
    spark, at_scale, fingerprints_per_row
):
    rows = [
        (doc_id, prose(doc_id % 250 if doc_id % 3 else 0, 9) + " " * (doc_id % 7))
        for doc_id in range(400)
    ]
    marked_df = mark_exact_duplicates(
        documents(spark, rows), fingerprints_per_row=fingerprints_per_row
    )
    assert sorted_rows(marked_df, *RESULT_COLUMNS) == brute_force(rows)


def test_duplicate_candidates_have_few_false_positives(spark):
    texts_df = select_texts_with_address(
        documents(
            spark, [(doc_id, f"text {min(doc_id, 2990)}") for doc_id in range(3000)]
        )
    )
    candidate_ids = {
        row.doc_id
        for row in texts_df.join(
            exact_dedup._find_duplicate_candidates(texts_df, trim, 1024),
            ADDRESS_COLUMNS,
        ).collect()
    }
    assert candidate_ids >= set(range(2990, 3000))
    assert len(candidate_ids) < 25


def test_shuffles_only_candidate_texts_with_minimal_bitmap_budget(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(corpus, "BYTES_PER_CORE", 0)
    bytes_per_text, n_candidates = 20_000, 20
    rows = [
        (doc_id, np.random.default_rng(doc_id % 590).bytes(bytes_per_text // 2).hex())
        for doc_id in range(600)
    ]
    source_df = stage_to_parquet(documents(spark, rows).repartition(3), "source")
    with scoped_settings(spark, {BUDGET_SETTING: "1"}), work_done(spark) as metrics:
        deduplicated = drop_exact_duplicates(source_df).toArrow()
    assert sorted(deduplicated["doc_id"].to_pylist()) == list(range(590))
    assert (
        n_candidates * bytes_per_text
        < metrics["bytes"]
        < 5 * n_candidates * bytes_per_text
    )


def test_custom_normalisation(spark):
    deduplicated_df = drop_exact_duplicates(
        documents(spark, [(1, "a b"), (2, "A B"), (3, "ab")]), normalise=lower
    )
    assert sorted_rows(deduplicated_df, "doc_id") == [(1,), (3,)]


def test_edge_case_rows(spark):
    source_df = documents(spark, edge_case_rows(), clashing=True)
    expected = brute_force(edge_case_rows())
    assert sorted_rows(mark_exact_duplicates(source_df), *RESULT_COLUMNS) == expected
    deduplicated_df = drop_exact_duplicates(source_df)
    assert deduplicated_df.dtypes == source_df.dtypes
    assert sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id, _, _, is_kept in expected if is_kept
    ]
    assert set(sorted_rows(deduplicated_df)) <= set(sorted_rows(source_df))


def test_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_job_on_sample_data(spark, sample_dir):
    assert_same_table(
        jobs.exact_duplicates(spark, sample_dir),
        run_corpus_sql(sample_dir, jobs, "exact_duplicates"),
    )
