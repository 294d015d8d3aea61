"""Tests that packed sequences contain every token exactly once and respect the Harmonic size classes."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    reference_token_ids,
    edge_case_rows,
    prose,
    read_sample_rows,
    normalise_null_rows,
)
from trackmill.llm.harmonic_packing import (
    HarmonicPackingConfig,
    assemble_sequences,
    pack_documents,
)
from trackmill.llm.jobs import packed_pieces


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def group_and_validate_sequences(pieces, config):
    """Group pieces by sequence, asserting that each is contiguous, within capacity and of a single size class."""
    sequences = list(group_pieces(pieces, "sequence_id", "offset").values())
    for sequence in sequences:
        end_offsets = np.cumsum([piece.length for piece in sequence]).tolist()
        assert [piece.offset for piece in sequence] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] <= config.capacity
        assert {config.size_class(piece.length) for piece in sequence} == {
            sequence[0].size_class
        }
    return sequences


@pytest.mark.parametrize(
    "plan",
    [
        HarmonicPackingConfig(),
        HarmonicPackingConfig(100, 5, 0.0),
        HarmonicPackingConfig(7, 12, 0.0),
        HarmonicPackingConfig(64, 1),
    ],
)
def test_splitting_preserves_tokens_and_keeps_padding_within_slack(plan):
    for n_tokens in range(1, 2 * plan.capacity + 2):
        lengths = plan.piece_lengths(n_tokens)
        assert sum(lengths) == n_tokens and min(lengths) > 0
        large_piece_lengths = [
            length for length in lengths if plan.size_class(length) < plan.n_classes
        ]
        assert (
            sum(
                plan.capacity // plan.size_class(length) - length
                for length in large_piece_lengths
            )
            <= plan.slack * n_tokens
        )


def test_full_slack_splits_only_documents_over_capacity():
    assert [
        HarmonicPackingConfig(slack=1).piece_lengths(n_tokens)
        for n_tokens in (700, 1025, 5000)
    ] == [[700], [1025], [2048, 2048, 904]]


def test_piece_counts_match_size_class_and_documents_round_trip(spark, word_encoder):
    rows = [(seed, prose(seed, seed % 70)) for seed in range(300)]
    config = HarmonicPackingConfig(capacity=128, n_classes=6)
    pieces = pack_documents(documents(spark, rows), word_encoder, 1, config).collect()
    sequences = group_and_validate_sequences(pieces, config)
    partial_sequence_counts = Counter(
        first.size_class
        for first, *rest in sequences
        if 1 + len(rest) != first.size_class
    )
    assert all(
        partial_sequence_counts[size_class] <= 1
        for size_class in range(1, config.n_classes)
    )
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in rows:
        token_bytes = b"".join(piece.ids for piece in pieces_by_doc[doc_id])
        assert np.frombuffer(token_bytes, "<u4").tolist() == [
            *reference_token_ids(word_encoder, text),
            1,
        ]


def test_assembled_sequences_are_padded_unless_length_is_power_of_two(
    spark, word_encoder
):
    (token_id,) = reference_token_ids(word_encoder, "a")
    source_df = documents(spark, [(1, "a " * 10), (2, "a a a"), (3, "a a a")])
    sequences = assemble_sequences(
        pack_documents(source_df, word_encoder, 1, HarmonicPackingConfig(16, 8, 1)),
        9,
        16,
    ).collect()
    assert sorted(
        (sorted(row.doc_ids), row.offsets, np.frombuffer(row.ids, "<u4").tolist())
        for row in sequences
    ) == [
        ([1], [0], [token_id] * 10 + [1] + [9] * 5),
        ([2, 3], [0, 4], [token_id, token_id, token_id, 1] * 2),
    ]


def expected_pieces(encoder, rows):
    expected = []
    for doc_id, text in normalise_null_rows(rows):
        token_ids = np.array([*reference_token_ids(encoder, text), 1], "<u4")
        start = 0
        for length in HarmonicPackingConfig().piece_lengths(len(token_ids)):
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    zlib.crc32(token_ids[start : start + length]),
                    len(token_ids),
                )
            )
            start += length
    return sorted(expected)


def test_edge_case_rows(spark, word_encoder):
    pieces = pack_documents(
        documents(spark, edge_case_rows(), clashing=True), word_encoder, 1
    ).collect()
    group_and_validate_sequences(pieces, HarmonicPackingConfig())
    actual = [
        (
            piece.doc_id,
            piece.start,
            piece.length,
            zlib.crc32(piece.ids),
            piece.doc_tokens,
        )
        for piece in pieces
    ]
    assert sorted(actual) == expected_pieces(word_encoder, edge_case_rows())


def test_empty_input(spark, word_encoder):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), word_encoder, 1), 0
        ).collect()
        == []
    )


def test_job_on_sample_data_has_low_padding_overhead(spark, sample_dir, word_encoder):
    pieces = packed_pieces(spark, sample_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == expected_pieces(
        word_encoder, read_sample_rows(sample_dir)
    )
    assert sum(piece.length for piece in pieces) > 0.97 * 2048 * len(
        group_and_validate_sequences(pieces, HarmonicPackingConfig())
    )
