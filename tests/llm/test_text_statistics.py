"""Tests for per-document text statistics against a pure-Python reference."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, junk, labelled_corpus, prose
from trackmill.llm.text_statistics import (
    CHARACTER_CLASSES,
    FEATURES,
    compute_text_counts,
    counts_column,
    feature_column,
    feature_matrix,
    sample_labelled_documents,
)


def brute_force(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0d]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    words_with_letters = [word for word in words if any(map(str.isalpha, word))]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_short_words": sum(len(word) <= 3 for word in words_with_letters),
        "n_letterless_words": len(words) - len(words_with_letters),
    } | {name: sum(map(text.count, chars)) for name, chars in CHARACTER_CLASSES.items()}


fragments = st.sampled_from(["a ", "b ", "a\n", *"Aé語#|7!.\n\r\v\xa0\x1c"])


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(fragments, max_size=40).map("".join), max_size=5))
def test_batched_counts_match_per_text_brute_force(texts):
    assert pa.table(compute_text_counts(pa.array(texts, pa.string()))).to_pylist() == [
        brute_force(text) for text in texts
    ]


def test_spark_and_numpy_features_match(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 99), *(junk(seed, 70) for seed in range(4))]
    counts_df = documents(spark, enumerate(texts)).select(
        "doc_id", counts_column(col("text")).alias("counts")
    )
    features_df = counts_df.orderBy("doc_id").select(
        *(feature_column(col("counts"), name) for name in FEATURES)
    )
    assert np.array_equal(
        features_df.collect(),
        feature_matrix(compute_text_counts(pa.array(texts).fill_null(""))),
    )


def test_sample_is_bounded_and_independent_of_row_order(spark):
    source_df, labels_df = labelled_corpus(spark, 60)
    features, targets = sample_labelled_documents(source_df, labels_df, 25)
    assert features.shape == (25, len(FEATURES)) and set(targets) == {0, 1}
    assert np.array_equal(
        features,
        sample_labelled_documents(
            source_df.repartition(5), labels_df.repartition(3), 25
        )[0],
    )


def test_invalid_and_conflicting_labels(spark):
    labels = [(1, 1), (1, 0), (2, None), (3, 7), (None, 1), (99, 1)]
    source_df = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    assert sample_labelled_documents(
        source_df, spark.createDataFrame(labels, "doc_id BIGINT, label INT"), 10
    )[1].tolist() == [0]
