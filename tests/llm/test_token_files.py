"""Round-trip tests for Simple-8b encoding and token files."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    reference_token_ids,
    edge_case_rows,
    prose,
    read_sample_rows,
    normalise_null_rows,
)
from tests.support import sorted_rows
from trackmill.llm import simple8b
from trackmill.llm.jobs import token_stream_index
from trackmill.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from trackmill.session import scoped_settings

any_width_integers = st.integers(0, 63).flatmap(
    lambda bits: st.integers(max(2**bits - 2, 0), 2**bits - 1)
)
integer_runs = st.lists(
    st.tuples(
        st.one_of(any_width_integers, st.integers(-(2**63), 2**63 - 1)),
        st.sampled_from([1, 1, 2, 7, 300]),
    )
)
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@settings(deadline=None, database=None)
@given(integer_runs, st.data())
def test_simple8b_round_trips_arbitrary_ranges(runs, data):
    values = [value for value, length in runs for _ in range(length)]
    encoded = simple8b.encode(np.array(values, np.int64))
    assert simple8b.decode(encoded, 0, len(values)).tolist() == values
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert simple8b.decode(encoded, start, stop).tolist() == values[start:stop]


@pytest.mark.parametrize("selector", range(15))
def test_each_selector_packs_max_values_into_one_word(selector):
    words = simple8b.encode(
        np.full(simple8b.COUNTS[selector], 2 ** simple8b.WIDTHS[selector] - 1)
    ).words
    assert (words >> 60).tolist() == [selector]


def test_encoded_word_and_escape_layout():
    encoded = simple8b.encode(np.array([1, 2, 3, 30_000, -100, 50_000, 5, 6]))
    assert encoded.words.tolist() == [
        12 << 60 | 30_000 << 45 | 3 << 30 | 2 << 15 | 1,
        2**64 - 1,
        13 << 60 | 6 << 40 | 5 << 20 | 50_000,
    ]
    assert (encoded.block_offsets.tolist(), encoded.escapes.tolist()) == (
        [0, 3],
        [-100],
    )


def test_decode_raises_on_missing_words():
    encoded = simple8b.encode(np.arange(2000))
    with pytest.raises(ValueError, match="do not agree"):
        simple8b.decode(encoded._replace(words=encoded.words[1:]), 0, 2000)


def test_range_reads_follow_doc_id_order_across_shards(spark, tmp_path, byte_encoder):
    rows = [(seed * 37 % 101, prose(seed, 3 * seed)) for seed in range(101)]
    path = str(tmp_path / "tokens")
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        write_token_files(documents(spark, rows), path, byte_encoder, end_id=-100)
    assert spark.read.parquet(f"{path}/shards").count() == 8
    stream = [
        token
        for _, text in sorted(rows)
        for token in (*reference_token_ids(byte_encoder, text), -100)
    ]
    for start, stop in [(0, len(stream) + 5), (1234, 20_001), (7, 7)]:
        chunks = sorted_rows(read_token_range(spark, path, start, stop))
        assert [token for _, ids in chunks for token in ids] == stream[start:stop]
    with pytest.raises(Exception, match="do not fit the type"):
        read_token_files(spark, path).collect()


def test_edge_case_rows_round_trip(spark, tmp_path, byte_encoder):
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        write_token_files(
            documents(spark, edge_case_rows(), clashing=True),
            str(tmp_path),
            byte_encoder,
            0,
        )
    actual = sorted(
        read_token_files(spark, str(tmp_path), "<u2").collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in actual] == sorted(
        doc_id for doc_id, _ in normalise_null_rows(edge_case_rows())
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert sorted(
        (row.doc_id, np.frombuffer(row.ids, "<u2").tolist()) for row in actual
    ) == sorted(
        (doc_id, [*reference_token_ids(byte_encoder, text), 0])
        for doc_id, text in normalise_null_rows(edge_case_rows())
    )


def test_empty_table_round_trips_and_overwrite_is_rejected(
    spark, tmp_path, byte_encoder
):
    write_token_files(documents(spark, []), str(tmp_path), byte_encoder, 0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(documents(spark, [(1, "a")]), str(tmp_path), byte_encoder, 0)


def test_read_raises_on_corrupt_frame(spark, tmp_path, byte_encoder):
    write_token_files(
        documents(spark, [(1, prose(1, 50))]), str(tmp_path / "whole"), byte_encoder, 0
    )
    # Simulate corruption by writing a copy with the encoded words zeroed out.
    frames = pq.read_table(tmp_path / "whole/frames")
    frames = frames.drop_columns("words").append_column(
        "words", pa.array([bytes(len(frames["words"][0].as_py()))])
    )
    pq.write_to_dataset(frames, tmp_path / "damaged/frames")
    pq.write_to_dataset(
        pq.read_table(tmp_path / "whole/shards"), tmp_path / "damaged/shards"
    )
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()


def test_token_stream_index_job_on_sample_documents(spark, sample_dir, byte_encoder):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_rows(sample_dir)):
        ids = np.array([*reference_token_ids(byte_encoder, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted_rows(token_stream_index(spark, sample_dir)) == expected
