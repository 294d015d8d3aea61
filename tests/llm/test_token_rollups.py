"""Test that incremental totals match a full recompute, even when batches are replayed or interrupted."""

import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import documents, reference_token_ids, edge_case_rows, prose
from tests.support import sorted_rows, stopping_once
from trackmill.llm.jobs import token_totals
from trackmill.llm.token_rollups import TokenRollup
from trackmill.sources.tables import table_path


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path))


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "doc_id BIGINT, text STRING, source STRING, lang STRING"
    )


def expected_rollups(encoder, rows):
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, text, source, lang in rows:
        totals[source, lang, encoder.version] += [
            1,
            len(reference_token_ids(encoder, text or "")),
            len((text or "").encode()),
        ]
    return sorted_rows((*group, *sums.tolist()) for group, sums in totals.items())


def random_row(rng, doc_id):
    text = prose(rng.random(), rng.randint(0, 20))
    return (
        doc_id,
        text,
        rng.choice(["web", "web", "books", None]),
        rng.choice(["en", None]),
    )


def test_applies_inserts_updates_and_deletes(spark, rollup, byte_encoder):
    rng, current_rows = random.Random(0), {}
    for batch in range(3):
        upserts = {
            doc_id: random_row(rng, doc_id) for doc_id in rng.sample(range(30), 15)
        }
        deletes = [(doc_id, None, None, None) for doc_id in rng.choices(range(30), k=8)]
        assert rollup.apply(
            f"batch {batch}",
            byte_encoder,
            table(spark, upserts.values()),
            table(spark, deletes),
        )
        current_rows = {
            doc_id: row
            for doc_id, row in (current_rows | upserts).items()
            if (doc_id, None, None, None) not in deletes
        }
        assert sorted_rows(rollup.totals()) == expected_rollups(
            byte_encoder, current_rows.values()
        )


def test_synchronise_matches_each_snapshot_including_empty(spark, rollup, byte_encoder):
    first = [
        (1, "one", "web", None),
        (2, "two words", "web", "en"),
        (3, "three", "books", "en"),
        (5, "same", "a", "b"),
    ]
    second = [
        (1, "one", None, "web"),
        (2, "two more words", "web", "en"),
        (4, None, "web", "en"),
        first[-1],
    ]
    for day, rows in enumerate([first, second, first, []]):
        rollup.synchronise(f"day {day}", byte_encoder, table(spark, rows))
        assert sorted_rows(rollup.totals()) == expected_rollups(byte_encoder, rows)


def test_totals_are_isolated_by_tokenizer_version(
    spark, rollup, byte_encoder, word_encoder
):
    rows = [(1, prose(1, 30), "web", "en"), (2, prose(2, 30), "web", "en")]
    rollup.apply("load", byte_encoder, table(spark, rows))
    rollup.apply("load", word_encoder, table(spark, rows))
    rollup.synchronise("trim", word_encoder, table(spark, rows[:1]))
    assert sorted_rows(rollup.totals()) == expected_rollups(
        byte_encoder, rows
    ) + expected_rollups(word_encoder, rows[:1])


def test_replayed_batch_is_a_no_op(spark, rollup, byte_encoder):
    old_rows = [(1, "old", "web", "en")]
    new_rows = [(1, "a newer text", "web", "en")]
    batches = [("z", old_rows), ("a", new_rows), ("z", old_rows)]
    assert [
        rollup.apply(batch_id, byte_encoder, table(spark, rows))
        for batch_id, rows in batches
    ] == [True, True, False]
    assert sorted_rows(rollup.totals()) == expected_rollups(byte_encoder, new_rows)


@pytest.mark.parametrize("moment", ["before", "after"])
def test_interrupted_batch_is_applied_exactly_once_after_retry(
    spark, tmp_path, rollup, byte_encoder, moment
):
    rows = [(1, "some words", "web", "en")]
    with stopping_once(moment):
        rollup.apply("load", byte_encoder, table(spark, rows))
    assert rollup.totals().count() == (moment == "after")
    assert TokenRollup(spark, str(tmp_path)).apply(
        "load", byte_encoder, table(spark, rows)
    ) == (moment == "before")
    assert sorted_rows(rollup.totals()) == expected_rollups(byte_encoder, rows)


def test_handles_edge_case_rows(spark, rollup, byte_encoder):
    source_df = documents(spark, edge_case_rows(), clashing=True)
    rows = set(
        sorted_rows(
            source_df.filter("doc_id IS NOT NULL"), "doc_id", "text", "source", "lang"
        )
    )
    rollup.apply("load", byte_encoder, source_df)
    initial_totals = sorted_rows(rollup.totals())
    assert initial_totals in [
        expected_rollups(byte_encoder, rows - {duplicate})
        for duplicate in rows
        if duplicate[0] == 53
    ]
    rollup.synchronise("again", byte_encoder, source_df)
    assert sorted_rows(rollup.totals()) == initial_totals


def test_empty_table_has_no_totals(spark, rollup, byte_encoder):
    assert rollup.totals().collect() == []
    assert rollup.synchronise("nothing", byte_encoder, documents(spark, []))
    assert rollup.totals().collect() == []


def test_token_totals_job_tracks_inserts_updates_and_deletes_in_sample_documents(
    spark, sample_dir, tmp_path, byte_encoder
):
    rows = sorted_rows(
        pq.read_table(
            table_path(sample_dir, "documents"),
            columns=["doc_id", "text", "source", "lang"],
        )
    )
    work_dir = str(tmp_path / "totals")
    assert sorted_rows(token_totals(spark, sample_dir, work_dir)) == expected_rollups(
        byte_encoder, rows
    )

    updated_rows = [
        (doc_id, text[:20], source, "revised")
        for doc_id, text, source, _ in rows[100:200]
    ]
    next_snapshot = [(-1, "a new text", "web", "en"), *updated_rows, *rows[200:]]
    table(spark, next_snapshot).write.parquet(table_path(str(tmp_path), "documents"))
    assert sorted_rows(
        token_totals(spark, str(tmp_path), work_dir)
    ) == expected_rollups(byte_encoder, next_snapshot)
