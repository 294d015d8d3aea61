"""Batch tokenization. Each worker caches token ids by word to avoid re-encoding repeated words."""

import os
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer

from trackmill.llm.arrays import RaggedArray, to_bytes_list, splitmix64

# Token ids in binary columns are stored as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

# A worker clears its cache when it exceeds either the word or the byte limit. This caps memory at about 150 MB.
REMEMBERED_WORDS = 1 << 21
WORD_CACHE_BYTES = 1 << 25
SLOTS_PER_WORD = 4
# `tokenizers` returns large Encoding objects and is fastest when only a few are in memory at a time.
WORDS_PER_CALL = 64

# Word-by-word encoding is used only if it produces the same ids as whole-text encoding on this sample.
PROBE_TEXT = "It's one of the  2024 tests.\n\n  Of (a) \tnaïve\r\nkind:\n\n\n'll do, in the   END! \n"
PROBE_TEXT += "x".join(string.punctuation)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file `name` in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_into_words(
    texts: pa.Array, spaces: bytes = b" \n", marks: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, preserving leading whitespace. Return the words and each text's word offset.

    Splits before any of `marks` that follows an ASCII letter, and before any of `spaces` that follows a complete
    character known not to be whitespace. All non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    """
    data, offsets = RaggedArray.from_binary(texts)
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(spaces)], byte_classes[list(marks)] = 1, 2
    byte_classes = np.frombuffer(
        data.tobytes().translate(byte_classes.tobytes()), np.uint8
    )
    prev_bytes = data[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (byte_classes[1:] == 1) & (prev_bytes > 0x20) & (prev_bytes < 0xC0)
    )
    is_boundary[2:] &= prev_bytes != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[1:-1] |= (byte_classes[1:] == 2) & ((prev_bytes | 0x20) - ord("a") < 26)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(data, boundaries).as_binary(), np.searchsorted(
        boundaries, offsets
    )


class WordCache:
    """Direct-mapped cache for `encode_words`, which returns one row of token ids per input word.

    Each word hashes to one slot, which points to the word most recently stored there. Lookups compare the full word,
    so a hash collision only causes a cache miss.
    """

    def __init__(self, encode_words: Callable[[pa.Array], RaggedArray]):
        self._encode_words = encode_words
        self._forget()

    def encode(self, words: pa.Array, text_offsets: np.ndarray) -> RaggedArray:
        """Encode `words` and return the token ids grouped by text. Every word must be non-empty."""
        if (
            self._words.n_rows > REMEMBERED_WORDS
            or self._words.n_bytes > WORD_CACHE_BYTES
        ):
            self._forget()
        dict_encoded = words.dictionary_encode()
        slots = _sampled_byte_hashes(
            RaggedArray.from_binary(dict_encoded.dictionary)
        ) % len(self._slots)
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(entries), dict_encoded.dictionary)
        miss_indices = pc.indices_nonzero(is_miss).to_numpy()
        new_words = dict_encoded.dictionary.filter(is_miss)
        if len(miss_indices):
            new_ids = self._encode_words(new_words)
            entries[miss_indices] = self._slots[slots[miss_indices]] = (
                self._words.n_rows + np.arange(len(miss_indices))
            )
            self._ids.extend(
                RaggedArray(
                    new_ids.values.astype(ID_TYPE).view(np.uint8),
                    new_ids.offsets * ID_BYTES,
                )
            )
            self._words.extend(RaggedArray.from_binary(new_words))
        ids_by_word = RaggedArray.from_binary(
            self._ids.take(entries).take(dict_encoded.indices), ID_TYPE
        )
        return RaggedArray(ids_by_word.values, ids_by_word.offsets[text_offsets])

    def _forget(self) -> None:
        self._slots = np.zeros(SLOTS_PER_WORD * REMEMBERED_WORDS, np.int32)
        self._words, self._ids = _ByteStringBuffer(), _ByteStringBuffer()


@dataclass(frozen=True)
class TextEncoder:
    """A `tokenizers` tokenizer definition. It is serialized with each task, so executors do not need its file.

    With `plain_specials`, special token strings in the input are encoded as ordinary text.
    """

    name: str
    definition: str = field(repr=False)
    plain_specials: bool = False

    @classmethod
    def from_file(cls, path: str, plain_specials: bool = False) -> Self:
        """Load a tokenizer's JSON file."""
        return cls(
            Path(path).stem, Path(path).read_text(encoding="utf-8"), plain_specials
        )

    @property
    def version(self) -> str:
        """The tokenizer name plus a digest of the configuration that affects token ids."""
        return f"{self.name}@{xxhash.xxh32_hexdigest(self.definition.encode(), seed=int(self.plain_specials))}"

    def encode(
        self, texts: pa.Array, end_id: int | None = None, id_type: str = ID_TYPE
    ) -> RaggedArray:
        """Return the token ids of each text without adding special tokens. Append `end_id` to each if provided."""
        cache, delimiters = _get_worker_state(self)
        ids, offsets = cache.encode(*split_into_words(texts, *delimiters))
        ids = ids.astype(id_type, copy=False)
        if end_id is None:
            return RaggedArray(ids, offsets)
        return RaggedArray(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )


class _ByteStringBuffer:
    """Byte strings stored in growable data and offset buffers to avoid per-string objects. Row 0 is the empty string."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(16)

    @property
    def n_rows(self) -> int:
        return len(self._offsets) // 8 - 1

    @property
    def n_bytes(self) -> int:
        return len(self._data)

    def extend(self, rows: RaggedArray) -> None:
        self._offsets += (rows.offsets[1:].astype(np.int64) + self.n_bytes).tobytes()
        self._data += rows.values.tobytes()

    def take(self, rows: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers).take(rows)


def _sampled_byte_hashes(words: RaggedArray) -> np.ndarray:
    """Hash each word using its length and 8-byte samples from its start, middle and end."""
    padded = np.append(words.values, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(words.values), "<u8", padded, strides=(1,))
    starts = words.offsets[:-1]
    lengths = words.lengths
    tail_offsets = np.maximum(lengths - 8, 0)
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    hashes = lengths.astype(np.uint64)
    for sample_offsets in (starts, starts + tail_offsets // 2, starts + tail_offsets):
        hashes = splitmix64(hashes + (uint64_view[sample_offsets] << unused_bits))
    return hashes.view(np.int64)


@lru_cache(maxsize=1)
def _get_worker_state(encoder: TextEncoder) -> tuple[WordCache, tuple[bytes, bytes]]:
    """Return this process's word cache and the whitespace and punctuation delimiters that are safe to split on."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(encoder.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = encoder.plain_specials

    def encode_words(words: pa.Array) -> RaggedArray:
        decoded = [word.decode(errors="replace") for word in to_bytes_list(words)]
        batches = (
            decoded[start : start + WORDS_PER_CALL]
            for start in range(0, len(decoded), WORDS_PER_CALL)
        )
        ids, offsets = [], [0]
        for batch in batches:
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        return RaggedArray(np.array(ids, ID_TYPE), np.array(offsets))

    cache = WordCache(encode_words)
    probe = pa.array([PROBE_TEXT])
    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    spaces, punctuation = (
        "".join(set(chars) - set(added_token_chars)).encode()
        for chars in (" \n", string.punctuation)
    )
    for delimiters in ((spaces, punctuation), (spaces, b"")):
        if np.array_equal(
            cache.encode(*split_into_words(probe, *delimiters)).values,
            encode_words(probe).values,
        ):
            return cache, delimiters
    return cache, (b"", b"")
