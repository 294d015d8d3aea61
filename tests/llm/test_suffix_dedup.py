"""Tests for repeated-span detection against a brute-force count of every sliding window."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_rows,
    prose,
    read_sample_rows,
    normalise_null_rows,
)
from tests.support import sorted_rows
from trackmill.llm import suffix_dedup, suffix_sort
from trackmill.llm.arrays import RaggedArray
from trackmill.llm.jobs import repeated_passages
from trackmill.llm.suffix_dedup import find_repeated_spans, strip_repeated_spans
from trackmill.llm.suffix_sort import split_into_segments, find_tied_suffixes


def brute_force(rows, window):
    """Return the expected `(doc_id, n_bytes, spans, kept)` for each row by counting every window."""
    texts = [(doc_id, text.encode()) for doc_id, text in normalise_null_rows(rows)]
    counts = Counter(
        text[start : start + window]
        for _, text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for doc_id, text in texts:
        is_repeated = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                is_repeated[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~is_repeated].tobytes()
        results.append(
            (
                doc_id,
                len(text),
                list(zip(boundaries[::2], boundaries[1::2])),
                kept_bytes,
            )
        )
    return sorted(results)


def collect_repeated_spans(spark, rows, window, **options):
    result = (
        find_repeated_spans(documents(spark, rows, clashing=True), window, **options)
        .drop("document")
        .collect()
    )
    return sorted(
        (doc_id, n_bytes, [tuple(span) for span in spans], bytes(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in result
    )


@settings(deadline=None, database=None)
@given(st.text("ab\0", max_size=120), st.integers(1, 20))
def test_radix_sort_returns_exactly_the_tied_suffixes_in_order(text, depth):
    data = (text + text[:40]).encode()
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    tied_offsets = find_tied_suffixes(
        np.frombuffer(data, np.uint8),
        np.arange(len(windows)),
        np.zeros(len(windows)),
        depth,
    )
    assert [windows[start] for start in tied_offsets] == sorted(
        window for window in windows if windows.count(window) > 1
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=60), max_size=5),
    st.integers(1, 12),
    st.integers(0, 11),
)
def test_segments_cover_each_window_once_and_equal_windows_share_a_bucket(
    texts, anchor_width, extra_width
):
    window = anchor_width + extra_width
    buckets = {}
    positions = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "TILE", 16)
        segments = split_into_segments(
            RaggedArray.from_binary(pa.array(texts, pa.string())), window, anchor_width
        )
    for row, start, end, bucket in zip(*segments):
        windows = [texts[row][offset : offset + window] for offset in range(start, end)]
        assert len(set(windows)) == len(windows)
        assert all(buckets.setdefault(content, bucket) == bucket for content in windows)
        positions += [(row, offset) for offset in range(start, end)]
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]


def test_finds_repeated_spans_within_and_across_documents(spark):
    rows = [
        (1, "xxabcdyy"),
        (2, "abcd-abce"),
        (3, "aaaaa"),
        (4, "efgh"),
        (5, "ef"),
        (6, "gh"),
        (7, "1234abcd1234"),
    ]
    assert collect_repeated_spans(spark, rows, 4) == [
        (1, 8, [(2, 6)], b"xxyy"),
        (2, 9, [(0, 4)], b"-abce"),
        (3, 5, [(0, 5)], b""),
        (4, 4, [], b"efgh"),
        (5, 2, [], b"ef"),
        (6, 2, [], b"gh"),
        (7, 12, [(0, 12)], b""),
    ]


@pytest.mark.parametrize("window", [1, 13])
def test_spans_match_brute_force_on_repetitive_random_texts(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("aé", k=rng.randint(0, 90))))
        for doc_id in range(40)
    ]
    assert collect_repeated_spans(
        spark, rows, window, bucket_segments=4
    ) == brute_force(rows, window)


def test_bucket_size_is_bounded_when_most_documents_share_a_passage(
    spark, at_scale, monkeypatch
):
    passage, original = prose(0, 70), prose(1, 400)
    rows = [
        (doc_id, f"{prose(doc_id, 40)} {passage} {prose(-doc_id - 500, 40)}")
        for doc_id in range(2, 120)
    ]
    rows += [
        (200 + seed, replace_random_words(original, 3, seed)) for seed in range(20)
    ] + [(300, "ha " * 900), (301, "z" * 3000)]
    captured_dfs = []
    original_bounded_buckets = suffix_dedup._bounded_buckets

    def spy_bounded_buckets(*args):
        captured_dfs.append(original_bounded_buckets(*args))
        return captured_dfs[0]

    monkeypatch.setattr(suffix_dedup, "_bounded_buckets", spy_bounded_buckets)
    assert collect_repeated_spans(spark, rows, 200, bucket_segments=8) == brute_force(
        rows, 200
    )
    assert (
        max(
            len(list(group))
            for _, group in groupby(sorted_rows(captured_dfs[0], "bucket"))
        )
        <= 8
    )


def test_edge_case_rows(spark):
    assert collect_repeated_spans(spark, edge_case_rows(), 200) == brute_force(
        edge_case_rows(), 200
    )


def test_empty_table(spark):
    assert collect_repeated_spans(spark, [], 200) == []


def test_stripping_preserves_valid_utf8_and_unaffected_rows(spark):
    # In UTF-8, "é" shares its first byte with "è" and its last with "©", so the span starts and ends mid-character.
    rows = [
        (1, "one é12345678é two"),
        (2, "six ©12345678è ten"),
        (3, None),
        (4, " "),
        (5, "12345678\n"),
        (7, "other"),
    ]
    source_df = documents(spark, rows, clashing=True)
    stripped_df = strip_repeated_spans(source_df, window=8)
    assert stripped_df.dtypes == source_df.dtypes
    assert sorted_rows(stripped_df, "doc_id", "text", "n_chars", "kept") == [
        (1, "one  two", 8, "kept"),
        (2, "six  ten", 8, "kept"),
        (3, None, None, "kept"),
        (4, " ", 1, "kept"),
        (7, "other", 5, "kept"),
    ]


def test_job_matches_brute_force_on_sample_documents(spark, sample_dir):
    assert sorted_rows(repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force(
            read_sample_rows(sample_dir), 200
        )
    ]
