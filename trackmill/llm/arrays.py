"""Flat numpy views of Arrow batches for vectorised text processing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_SIZE = 1 << 20


class RaggedArray(NamedTuple):
    """Variable-length rows stored in a flat array. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: str = "u1") -> Self:
        """Build from a string or binary column without nulls, reinterpreting its bytes as `dtype`."""
        column = column.cast(pa.large_binary())
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> Self:
        """Build from a numeric list column without nulls."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().to_numpy()),
        )

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray]) -> Self:
        """Build by concatenating one or more row arrays."""
        return cls(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        return self._reduced(np.add)

    def maxima(self) -> np.ndarray:
        """Return the maximum of each row, or 0 for empty rows."""
        return self._reduced(np.maximum)

    def as_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64) * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def as_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def _reduced(self, ufunc: np.ufunc) -> np.ndarray:
        non_empty = self.lengths > 0
        results = np.zeros(len(non_empty), np.result_type(self.values, np.int64))
        results[non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=results.dtype
        )
        return results


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. `codes` has one row per text and indexes the distinct words in `vocabulary`."""

    codes: RaggedArray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split `texts` on runs of ASCII whitespace (space and U+0009 to U+000D)."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.dictionary_encode()
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(
            RaggedArray(encoded.indices.to_numpy()[is_word], offsets),
            encoded.dictionary,
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, deterministic across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes_list(self.vocabulary)), np.uint64
        )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most `size` bytes or elements of `column`. Oversized rows get their own chunk."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def rebatch(
    batches: Iterable[pa.RecordBatch], size: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge and split batches so that each has about `size` bytes of `text` and at most `max_rows` rows."""
    buffer, n_bytes, n_rows = [], 0, 0
    for chunk in split_batches(batches, size=min(size, CHUNK_SIZE)):
        while chunk.num_rows:
            buffer.append(chunk.slice(0, max_rows - n_rows))
            chunk = chunk.slice(buffer[-1].num_rows)
            n_bytes = n_bytes + buffer[-1]["text"].nbytes
            n_rows = n_rows + buffer[-1].num_rows
            if n_bytes >= size or n_rows == max_rows:
                yield pa.concat_batches(buffer)
                buffer, n_bytes, n_rows = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode `values` as zero-based integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a string or binary column to a list of Python bytes."""
    return column.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
