"""Test that per-word encoding matches the token IDs the reference tokenizer produces for whole texts."""

import json
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, reference_token_ids, prose
from trackmill.llm import tokenizing
from trackmill.llm.arrays import RaggedArray
from trackmill.llm.tokenizing import WordCache, split_into_words

FRAGMENTS = [
    *" \n\t\r\v\f\x1c\x85\xa0 ᠎  　",
    *"aZ1.,=\u0338'éΣ́語😀",
    "'s",
    "<|endoftext|>",
    "  ",
]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
)


def assert_matches_reference_tokenizer(encoder, input_texts):
    actual = [
        ids.tolist()
        for ids in encoder.encode(pa.array(input_texts, pa.string())).rows()
    ]
    assert actual == [reference_token_ids(encoder, text) for text in input_texts]


@settings(deadline=None, max_examples=300, database=None)
@given(some=texts)
def test_byte_level_ids_match_reference_for_any_whitespace(byte_encoder, some):
    assert_matches_reference_tokenizer(byte_encoder, some)


@settings(deadline=None, max_examples=300, database=None)
@given(some=texts)
def test_word_level_ids_match_reference_for_any_whitespace(word_encoder, some):
    assert_matches_reference_tokenizer(word_encoder, some)


def test_special_tokens_can_be_encoded_as_plain_text(byte_encoder):
    plain_encoder = replace(byte_encoder, plain_specials=True)
    assert_matches_reference_tokenizer(plain_encoder, EDGE_CASE_TEXTS[1:])
    assert len(plain_encoder.encode(pa.array(["<|endoftext|>"])).values) > 1
    assert plain_encoder.version != byte_encoder.version


def test_context_dependent_tokenizer_falls_back_to_whole_texts(byte_encoder):
    definition = json.loads(byte_encoder.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(
        replace(byte_encoder, definition=json.dumps(definition)),
        [*EDGE_CASE_TEXTS[1:], prose(1, 200)],
    )


def test_end_id_is_appended_to_every_text(byte_encoder):
    actual = [
        ids.tolist()
        for ids in byte_encoder.encode(pa.array(["", "a b", ""]), end_id=7).rows()
    ]
    assert actual == [[7], [*reference_token_ids(byte_encoder, "a b"), 7], [7]]


@pytest.mark.parametrize("limit, expected_calls", [(100_000, 20), (4, 40)])
def test_cache_is_bounded_and_eviction_preserves_results(
    monkeypatch, limit, expected_calls
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", limit)
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or RaggedArray.from_binary(words)
    )
    text = " ".join(f"w{index}" for index in range(20))
    for _ in range(2):
        assert (
            bytes(cache.encode(*split_into_words(pa.array([text]))).values.tolist())
            == text.encode()
        )
    assert len(cache_misses) == expected_calls


def test_cache_handles_hash_collisions():
    cache = WordCache(RaggedArray.from_binary)
    for digit in "1213":
        word = f"{'a' * 10}{digit}{'z' * 50}"
        assert (
            bytes(cache.encode(*split_into_words(pa.array([word]))).values.tolist())
            == word.encode()
        )
