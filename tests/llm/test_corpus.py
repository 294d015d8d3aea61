"""Tests for the helpers shared by all corpus operators."""

import pyarrow as pa

from trackmill.llm.arrays import RaggedArray, TokenizedTexts, split_batches, rebatch


def test_split_batches_limits_chunk_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["abc", "", "de", "a long one", "f", "g"]})
    actual = [
        chunk["text"].to_pylist()
        for chunk in split_batches([batch, batch.slice(0, 0)], size=5)
    ]
    assert actual == [["abc", "", "de"], ["a long one"], ["f", "g"]]


def test_array_views_respect_slice_bounds():
    texts = pa.array(["skip this", " a\tb  a\n", "", "\v", "é b", "and this"]).slice(
        1, 4
    )
    assert [
        row.tobytes().decode() for row in RaggedArray.from_binary(texts).rows()
    ] == texts.to_pylist()
    tokenized = TokenizedTexts.of(texts)
    assert [
        tokenized.vocabulary.take(row).to_pylist() for row in tokenized.codes.rows()
    ] == [["a", "b", "a"], [], [], ["é b"]]


def test_rebatch_applies_row_and_byte_limits():
    batches = [
        pa.record_batch({"text": texts})
        for texts in (["a"], ["b", "c", "d", "e" * 100], ["f"])
    ]
    actual = [
        batch["text"].to_pylist() for batch in rebatch(batches, size=50, max_rows=3)
    ]
    assert actual == [["a", "b", "c"], ["d", "e" * 100], ["f"]]
