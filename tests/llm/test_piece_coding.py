"""Tests that the transducer's output matches the SentencePiece library."""

import tracemalloc
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    read_sample_rows,
    unbroken_text,
    normalise_null_rows,
)
from tests.support import get_executed_plan, sorted_rows
from trackmill.llm import corpus, piece_transducer
from trackmill.llm.arrays import RaggedArray
from trackmill.llm.jobs import PIECE_MODEL_FILE, piece_encodings
from trackmill.llm.piece_coding import _PieceCodec, decode_pieces, encode_pieces
from trackmill.llm.tokenizing import tokenizer_path

# Serialised protobuf fields that each override one setting when appended to a model file.
DEFAULT_SPEC = b""
NO_PREFIX = bytes([0x1A, 2, 0x18, 0])
COLLAPSED_SPACES = bytes([0x1A, 2, 0x20, 1])
UNIGRAM = bytes([0x12, 2, 0x18, 1])
WHOLE_WORDS = bytes([0x12, 2, 0x18, 3])
NFKC_SPEC = SentencePieceNormalizer(
    rule_name="nmt_nfkc",
    add_dummy_prefix=True,
    escape_whitespaces=True,
    remove_extra_whitespaces=True,
).serialized_model_proto()

FRAGMENTS = [
    *"  \n\t\r;.-=aeinst1é語😀𝔘\x00\x01\xa0\u0301\u200bﬁ①¨",
    "    ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "====",
]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=4
)
parametrize_model_variants = pytest.mark.parametrize(
    "change",
    [DEFAULT_SPEC, NO_PREFIX, COLLAPSED_SPACES, NFKC_SPEC],
    ids=["plain", "bare", "collapsed", "nfkc"],
)

# Synthetic user-defined symbols covering nesting, overlap, spaces, and a ligature that NFKC would decompose.
USER_DEFINED_SYMBOLS = ["<turn>", "<turn>>", "rn><t", "q▁q", "▁<x", "\n\n", "<ﬁ>"]
FIRST_USER_DEFINED_ID = 32_000


def user_defined_piece(spelling):
    fields = bytes([0x0A, len(spelling.encode()), *spelling.encode(), 0x18, 4])
    return bytes([0x0A, len(fields)]) + fields


WITH_USER_DEFINED_SYMBOLS = b"".join(map(user_defined_piece, USER_DEFINED_SYMBOLS))


@cache
def coders(change=DEFAULT_SPEC):
    model_proto = Path(tokenizer_path(PIECE_MODEL_FILE)).read_bytes() + change
    return _PieceCodec(model_proto), SentencePieceProcessor(model_proto=model_proto)


def encode_texts(codec, batch):
    return [ids.tolist() for ids in codec.encode(pa.array(batch, pa.string())).rows()]


@parametrize_model_variants
@settings(deadline=None, max_examples=300, database=None)
@given(some=texts)
def test_shortest_path_encoding_matches_bpe_merges(change, some):
    codec, reference = coders(change)
    assert encode_texts(codec, some) == [reference.encode(text) for text in some]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.integers(259, 31_999), max_size=8))
def test_encoding_concatenated_pieces_matches_reference(piece_ids):
    codec, reference = coders()
    text = "".join(reference.id_to_piece(piece_id) for piece_id in piece_ids)
    assert encode_texts(codec, [text]) == [reference.encode(text)]


@settings(deadline=None, database=None)
@given(st.text("aeinstrhé😀", max_size=25))
def test_unigram_path_score_matches_reference(text):
    codec, reference = coders(UNIGRAM + NO_PREFIX)
    (ids,) = encode_texts(codec, [text])
    assert reference.decode(ids) == text
    assert sum(map(reference.get_score, ids)) == sum(
        map(reference.get_score, reference.encode(text))
    )


@parametrize_model_variants
@settings(deadline=None, max_examples=300, database=None)
@given(
    ids=st.lists(
        st.sampled_from([0, 1, 2, 35, 68, 198, 172, 233, 259, 272, 28705, 28706]),
        max_size=8,
    )
)
def test_decodes_control_pieces_spaces_and_invalid_utf8(change, ids):
    codec, reference = coders(change)
    assert codec.decode(RaggedArray(np.array(ids, int), np.array([0, len(ids)]))) == [
        reference.decode(ids) if ids else ""
    ]


@pytest.mark.parametrize("change", [DEFAULT_SPEC, NFKC_SPEC], ids=["plain", "nfkc"])
@settings(deadline=None, max_examples=500, database=None)
@given(
    text=st.lists(
        st.sampled_from([*USER_DEFINED_SYMBOLS, *"<>qx \nﬁé😀", "<tu", "urn>", "the"]),
        max_size=20,
    ).map("".join)
)
def test_user_defined_symbols_are_not_normalised_or_merged(change, text):
    codec, reference = coders(change + WITH_USER_DEFINED_SYMBOLS)
    text = text.replace("▁", " ")
    ids = codec.encode(pa.array([text]))
    assert ids.values.tolist() == reference.encode(text)
    assert codec.decode(ids) == [reference.decode(reference.encode(text)) or ""]


def test_unigram_model_prefers_user_defined_symbols():
    codec, reference = coders(UNIGRAM + WITH_USER_DEFINED_SYMBOLS)
    (ids,) = encode_texts(codec, ["a<turn>a"])
    assert ids == reference.encode("a<turn>a")
    assert FIRST_USER_DEFINED_ID in ids


@pytest.mark.parametrize(
    "change",
    [WITH_USER_DEFINED_SYMBOLS, UNIGRAM + WITH_USER_DEFINED_SYMBOLS],
    ids=["merges", "unigram"],
)
@settings(deadline=None, max_examples=150, database=None)
@given(
    some=st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS + USER_DEFINED_SYMBOLS), min_size=1, max_size=20
        ).map("".join),
        min_size=1,
    )
)
def test_encoding_is_independent_of_window_size(change, some):
    transducer = coders(change)[0]._transducer
    expected = transducer.encode(pa.array(some))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(piece_transducer, "WINDOW", 5)
        patch.setattr(piece_transducer, "SHARED_STEPS", 2)
        assert transducer.encode(pa.array(some)).as_lists() == expected.as_lists()


@pytest.mark.parametrize(
    "make_text", [lambda size: "-" * size, unbroken_text], ids=["ruler", "letters"]
)
def test_encodes_large_text_without_whitespace(make_text):
    codec, reference = coders()
    assert encode_texts(codec, [make_text(2_000_003)]) == [
        reference.encode(make_text(2_000_003))
    ]


def test_lattice_memory_is_bounded_for_long_text():
    transducer = coders()[0]._transducer
    symbols = RaggedArray.from_binary(pa.array(["-" * 2_000_000]))
    tracemalloc.start()
    n_arcs = sum(len(arcs.start) for _, arcs in transducer._lattices(symbols))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_arcs > 10_000_000 and peak_bytes < 200 << 20


def test_rejects_unsupported_model_type(spark, tmp_path):
    path = tmp_path / "mapped.model"
    path.write_bytes(Path(tokenizer_path(PIECE_MODEL_FILE)).read_bytes() + WHOLE_WORDS)
    with pytest.raises(ValueError, match="other than unigram or BPE"):
        encode_pieces(documents(spark, []), str(path))


def test_edge_case_rows_round_trip(spark):
    _, reference = coders()
    encoded_df = encode_pieces(
        documents(spark, edge_case_rows(), clashing=True),
        tokenizer_path(PIECE_MODEL_FILE),
    )
    expected = sorted(
        (doc_id, reference.encode(text))
        for doc_id, text in normalise_null_rows(edge_case_rows())
    )
    assert sorted_rows(encoded_df) == expected
    decoded_df = decode_pieces(encoded_df, tokenizer_path(PIECE_MODEL_FILE))
    assert sorted_rows(decoded_df) == sorted(
        (doc_id, text.replace("▁", " "))
        for doc_id, text in normalise_null_rows(edge_case_rows())
    )


def test_decodes_null_and_out_of_range_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None, 272]), (3, [-1, 32_000])],
        "doc_id BIGINT, ids ARRAY<INT>",
    )
    assert sorted_rows(decode_pieces(encoded_df, tokenizer_path(PIECE_MODEL_FILE))) == [
        (1, ""),
        (2, "the"),
        (3, " ⁇  ⁇ "),
    ]


def test_empty_table(spark):
    encoded_df = encode_pieces(documents(spark, []), tokenizer_path(PIECE_MODEL_FILE))
    assert decode_pieces(encoded_df, tokenizer_path(PIECE_MODEL_FILE)).collect() == []


def test_job_matches_reference_on_sample_documents_without_shuffle(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(corpus, "BYTES_PER_CORE", 0)
    expected = [
        (doc_id, coders()[1].encode(text))
        for doc_id, text in sorted(read_sample_rows(sample_dir))
    ]
    result_df = piece_encodings(spark, sample_dir)
    assert sorted_rows(result_df) == [
        (doc_id, len(ids), True, ids) for doc_id, ids in expected
    ]
    assert "Exchange" not in get_executed_plan(result_df)
