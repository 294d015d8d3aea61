"""Fixtures for the corpus operators."""

import pytest

from trackmill.llm.jobs import PACKING_VOCABULARY, STREAM_VOCABULARY
from trackmill.llm.tokenizing import TextEncoder, tokenizer_path


@pytest.fixture(scope="session")
def byte_encoder():
    return TextEncoder.from_file(tokenizer_path(STREAM_VOCABULARY))


@pytest.fixture(scope="session")
def word_encoder():
    return TextEncoder.from_file(tokenizer_path(PACKING_VOCABULARY))
