"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tests.llm.corpora import (
    run_corpus_sql,
    documents,
    replace_random_words,
    edge_case_rows,
    prose,
    normalise_null_rows,
)
from tests.support import assert_same_table, largest_partition_share, sorted_rows
from trackmill.llm import jobs, near_dedup
from trackmill.llm.corpus import select_texts
from trackmill.llm.minmax_hashing import MinMaxHashing
from trackmill.llm.near_dedup import drop_near_duplicates, group_near_duplicates


def shingles(text):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def similar_pairs(rows):
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in normalise_null_rows(rows)
    ]
    return {
        (max(left_id, right_id), min(left_id, right_id))
        for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2)
        if left_set
        and 175 * len(left_set & right_set) >= 75 * (len(left_set) + len(right_set))
    }


def brute_force(rows):
    components = {doc_id: doc_id for doc_id, _ in normalise_null_rows(rows)}
    for pair in similar_pairs(rows):
        low, high = sorted(components[doc_id] for doc_id in pair)
        components = {
            doc_id: low if label == high else label
            for doc_id, label in components.items()
        }
    return sorted(
        (doc_id, len(shingles(text)), components[doc_id], components[doc_id] == doc_id)
        for doc_id, text in normalise_null_rows(rows)
    )


def numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def make_near_duplicate_rows():
    """Build variants on both sides of the similarity threshold, a transitive chain, and boilerplate-heavy pages."""
    original = prose(0, 200)
    boilerplate = prose(1, 150)
    variants = [replace_random_words(original, seed % 9, seed) for seed in range(1, 70)]
    chain = [numbered_words(start, start + 100) for start in range(0, 200, 10)]
    pages = [f"{boilerplate} {prose(100 + seed, 15 + seed)}" for seed in range(50)]
    texts = (
        variants
        + chain
        + pages
        + [replace_random_words(page, 2, 7) for page in pages[30::5]]
    )
    return list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))


def templated_rows(count, n_words=400):
    """Build texts where every tenth word has two variants, so most pairs fall just below the similarity threshold."""
    choices = np.random.default_rng(0).integers(0, 2, (count, n_words)) * (
        np.arange(n_words) % 10 == 5
    )
    return [
        (doc_id, " ".join(f"w{n}x{variant}" for n, variant in enumerate(row)))
        for doc_id, row in enumerate(choices)
    ]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    shingle_sets = MinMaxHashing().shingle_sets(
        pa.array([numbered_words(0, 7), numbered_words(1, 8)])
    )
    signatures = [
        MinMaxHashing(n_bands=2, seed=seed).signatures(shingle_sets)
        for seed in range(3000)
    ]
    estimates = [(left == right).mean() for left, right in signatures]
    assert np.mean(estimates) == pytest.approx(2 / 4, abs=0.01)
    minhash_variance = 0.5 * 0.5 / 10
    assert np.var(estimates) < 0.8 * minhash_variance


def test_threshold_is_inclusive_and_short_texts_have_one_shingle(spark):
    rows = [
        (1, numbered_words(0, 7)),
        (2, numbered_words(0, 8)),
        (3, numbered_words(100, 178)),
        (4, numbered_words(100, 204)),
    ]
    rows += [
        (5, "Two  Words"),
        (6, "two\nwords"),
        (7, "two words more"),
        (8, "É"),
        (9, "é"),
        (10, ""),
        (11, " "),
    ]
    assert sorted_rows(
        group_near_duplicates(documents(spark, rows)),
        "doc_id",
        "n_shingles",
        "component_id",
    ) == [
        *((1, 3, 1), (2, 4, 1), (3, 74, 3), (4, 100, 4)),
        *(
            (5, 1, 5),
            (6, 1, 5),
            (7, 1, 7),
            (8, 1, 8),
            (9, 1, 9),
            (10, 0, 10),
            (11, 0, 11),
        ),
    ]


def test_groups_match_brute_force_for_variants_chains_and_boilerplate(
    spark, either_plan
):
    assert sorted_rows(
        group_near_duplicates(documents(spark, make_near_duplicate_rows()))
    ) == brute_force(make_near_duplicate_rows())


def prefix_pairs(spark, rows, component_col):
    shingles_df = near_dedup._build_shingle_sets(
        select_texts(documents(spark, rows)), MinMaxHashing()
    )
    salted_df = near_dedup._salt_prefix_entries(
        near_dedup._build_prefix_index(shingles_df, 75).withColumn(
            "component", component_col
        ),
        len(rows),
    )
    return set(
        sorted_rows(near_dedup._generate_candidate_pairs(salted_df, shingles_df, 75))
    )


def test_prefix_filter_has_no_false_negatives(spark):
    assert prefix_pairs(
        spark, make_near_duplicate_rows(), col("doc_id")
    ) >= similar_pairs(make_near_duplicate_rows())


def test_prefix_filter_skips_boilerplate_and_same_component_pairs(spark):
    variants = [
        (-seed, replace_random_words(prose(0, 200), 1, seed)) for seed in range(60)
    ]
    pages = [
        (seed, f"{prose(1, 150)} {prose(100 + seed, 40)}") for seed in range(1, 60)
    ]
    assert prefix_pairs(spark, variants + pages, greatest("doc_id", lit(0))) == set()


@pytest.fixture
def compared(monkeypatch):
    """Record how many distinct pairs each step verifies against their full shingle sets."""
    original_confirmed = near_dedup._confirmed
    counts = []

    def spy_confirmed(pairs_df, *args):
        counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", spy_confirmed)
    return counts


def test_templated_texts_need_few_full_comparisons(spark, compared):
    rows = templated_rows(400)
    assert sorted_rows(group_near_duplicates(documents(spark, rows))) == brute_force(
        rows
    )
    leader_comparisons, *comparisons_per_pass = compared
    assert (
        leader_comparisons < 2 * len(rows)
        and 0 < sum(comparisons_per_pass) < 0.02 * len(rows) ** 2 / 2
    )


def test_bitmap_filter_prunes_pairs_of_long_templated_texts(spark, compared):
    rows = templated_rows(24, n_words=4000)
    rows += [
        (100 + doc_id, f"{text} {numbered_words(0, 300)}") for doc_id, text in rows[:3]
    ]
    assert sorted_rows(group_near_duplicates(documents(spark, rows))) == brute_force(
        rows
    )
    assert 3 <= sum(compared) <= 6


def test_mixed_bitmap_widths_keep_pairs_at_threshold(spark):
    sizes = [384, 450, 512, 600, 601, 1800, 2400, 2401, 3200]
    rows = [(size, numbered_words(0, size + 4)) for size in sizes]
    shingles_df = near_dedup._build_shingle_sets(
        select_texts(documents(spark, rows)), MinMaxHashing()
    )
    assert {width for (width,) in sorted_rows(shingles_df, F.size("bitmap"))} == {
        16,
        32,
        64,
        128,
    }
    pairs_df = spark.createDataFrame(
        list(combinations(sizes[::-1], 2)), "source BIGINT, target BIGINT"
    )
    assert (
        set(sorted_rows(near_dedup._filter_similar_pairs(pairs_df, shingles_df, 75)))
        == similar_pairs(rows)
        >= {(600, 450), (2400, 1800)}
    )


def test_skewed_bucket_is_split_across_partitions(spark, at_scale):
    entries_df = spark.range(0, 9000, 1, 16).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id DIV 3) AS bucket"
    )
    assert (
        largest_partition_share(near_dedup._drop_singleton_buckets(entries_df)) < 0.25
    )


def test_edge_case_rows(spark):
    source_df = documents(spark, edge_case_rows(), clashing=True)
    assert sorted_rows(group_near_duplicates(source_df)) == brute_force(
        edge_case_rows()
    )
    deduplicated_df = drop_near_duplicates(source_df)
    assert deduplicated_df.dtypes == source_df.dtypes
    assert sorted_rows(deduplicated_df) == sorted_rows(
        source_df.filter("doc_id != 52").distinct()
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_sql_on_sample_documents(spark, sample_dir):
    assert_same_table(
        jobs.near_duplicates(spark, sample_dir),
        run_corpus_sql(sample_dir, jobs, "near_duplicates"),
    )
