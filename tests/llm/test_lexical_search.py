"""Tests for ranked search against a brute-force reference, and for pruning with term-pair posting lists."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    edge_case_rows,
    prose,
    normalise_null_rows,
)
from tests.support import assert_same_table, sorted_rows
from trackmill.llm import corpus, jobs
from trackmill.llm.corpus import read_benchmark, read_documents
from trackmill.llm.lexical_search import (
    build_index,
    load_index,
    save_index,
    search,
    search_partitions,
)
from trackmill.runtime.scratch import short_lived_scratch


def make_queries_df(spark, rows):
    return spark.createDataFrame(list(rows), "query_id BIGINT, text STRING").withColumn(
        "doc_id", lit("clash")
    )


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(rows, queries, limit):
    doc_term_freqs = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in normalise_null_rows(rows)
        if terms(text)
    ]
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    n_terms = sum(tf.total() for _, tf in doc_term_freqs)
    terms_by_query, results = defaultdict(set), []
    for query_id, text in normalise_null_rows(queries):
        terms_by_query[query_id].update(terms(text))

    def score(tf, query):
        length_norm = 10 + 90 * tf.total() * len(doc_term_freqs) // n_terms
        idf = {
            term: math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query
        }
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term in query
        )

    for query_id, query in terms_by_query.items():
        top_k = sorted((-score(tf, query), doc_id) for doc_id, tf in doc_term_freqs)[
            :limit
        ]
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(results)


def skewed_texts(seed, count, max_words):
    """Generate texts from a small Zipf-distributed vocabulary so that many scores tie."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, 81)]
    samples = (
        rng.choices(range(80), weights, k=rng.randint(1, max_words))
        for _ in range(count)
    )
    return [" ".join(f"w{word}" for word in words) for words in samples]


@pytest.mark.parametrize("segment_bytes", [500, 1 << 20])
def test_logged_and_new_queries_return_exact_top_k_with_ties(
    spark, either_plan, segment_bytes
):
    texts = skewed_texts(0, 700, 12) + ["w1 w7 w30"] * 350
    rows = list(zip(random.Random(0).sample(range(-500, 900), len(texts)), texts))
    queries = list(enumerate(skewed_texts(1, 120, 14)))
    index = build_index(
        documents(spark, rows),
        make_queries_df(spark, queries[:90]),
        segment_bytes=segment_bytes,
    )
    for limit in (1, 10):
        results_df = search(
            index, make_queries_df(spark, queries), limit, terms_per_block=400
        )
        assert sorted_rows(results_df) == brute_force_search(rows, queries, limit)


@pytest.mark.parametrize("n_documents", [300, 0])
def test_saved_index_round_trips_and_cannot_be_overwritten(
    spark, tmp_path, n_documents
):
    rows = list(enumerate(skewed_texts(2, n_documents, 12)))
    queries = list(enumerate(skewed_texts(3, 20, 8)))
    with pytest.raises(FileNotFoundError, match="no complete search index"):
        load_index(spark, str(tmp_path))
    with short_lived_scratch(spark):
        index = build_index(
            documents(spark, rows), make_queries_df(spark, queries[:10])
        )
        save_index(index, str(tmp_path))
    loaded = load_index(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_index(loaded, str(tmp_path))
    assert [values.tolist() for values in loaded.pairs] == [
        values.tolist() for values in index.pairs
    ]
    assert sorted_rows(
        search(loaded, make_queries_df(spark, queries), 10)
    ) == brute_force_search(rows, queries, 10)


def count_visited_postings(index, queries_df, limit):
    return (
        search_partitions(index, queries_df, limit).agg(F.sum("n_visited")).first()[0]
    )


def test_pair_bounds_prune_more_postings_than_single_term_bounds(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(corpus, "BYTES_PER_CORE", 0)
    queries_df = read_benchmark(spark, sample_dir).withColumnRenamed(
        "item_id", "query_id"
    )
    base_index, pair_index = (
        build_index(read_documents(spark, sample_dir), query_log)
        for query_log in (queries_df.limit(0), queries_df)
    )
    assert (
        count_visited_postings(pair_index, queries_df, 1)
        < count_visited_postings(base_index, queries_df, 1)
        < 0.25 * count_visited_postings(base_index, queries_df, 1000)
    )


def test_skips_posting_lists_of_rarely_cooccurring_terms(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BYTES_PER_CORE", 0)
    rows = list(
        enumerate(
            ["rare x"] * 3
            + ["left right"]
            + ["left x", "right x"] * 100
            + ["other x"] * 9000
        )
    )
    source_df = documents(spark, rows).coalesce(1)
    queries_df = make_queries_df(spark, [(1, "rare left right")])
    base_index, pair_index = (
        build_index(source_df, query_log)
        for query_log in (queries_df.limit(0), queries_df)
    )
    assert (
        count_visited_postings(pair_index, queries_df, 2)
        < 20
        < 100
        < count_visited_postings(base_index, queries_df, 2)
    )
    assert sorted_rows(search(pair_index, queries_df, 2), "rank", "doc_id") == [
        (1, 3),
        (2, 0),
    ]


def test_edge_case_rows(spark):
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(50, 9)),
        (20, prose(50, 9)),
        (20, "ONE one"),
        (21, "unknown"),
    ]
    queries += [(None, "one"), (22, "οδος É"), (23, prose(-1, 3000))]
    index = build_index(
        documents(spark, edge_case_rows(), clashing=True),
        make_queries_df(spark, queries),
    )
    assert sorted_rows(
        search(index, make_queries_df(spark, queries), 10)
    ) == brute_force_search(edge_case_rows(), queries, 10)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "?!")]], ids=["empty", "without_terms"]
)
def test_corpus_without_terms_returns_no_results(spark, rows):
    index = build_index(
        documents(spark, rows), make_queries_df(spark, [(1, "some words")])
    )
    assert (
        search(index, make_queries_df(spark, [(1, "some words")]), 10).collect() == []
    )


def test_term_present_in_every_document_scores_zero(spark):
    index = build_index(
        documents(spark, [(doc_id, "same") for doc_id in range(600)]),
        make_queries_df(spark, []),
    )
    assert search(index, make_queries_df(spark, [(1, "same")]), 10).collect() == []


def test_job_matches_sql_on_sample_documents(spark, sample_dir):
    assert_same_table(
        jobs.benchmark_matches(spark, sample_dir),
        run_corpus_sql(sample_dir, jobs, "benchmark_matches"),
    )
