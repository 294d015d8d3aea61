"""Pack documents into training sequences using Harmonic bin packing (Lee and Lee, 1985).

A piece that fits into a sequence `k` times, but not `k + 1` times, belongs to size class `k`, and a sequence of that
class holds exactly `k` pieces. The last class takes all shorter pieces and packs them with next-fit. No sorting or
searching is needed, so each task packs its own partition while tokenizing it. Only the sequences that a task leaves
unfinished, at most one per class, are shuffled and repacked.

Plain Harmonic packing can leave half of a sequence empty. Documents are therefore split so that each piece nearly
fills a slot of its size class (`capacity // k` tokens).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trackmill.llm.arrays import to_bytes_list, split_batches
from trackmill.llm.corpus import repartition_if_small, stage_to_parquet, select_texts
from trackmill.llm.tokenizing import ID_BYTES, ID_TYPE, TextEncoder

# Number of tasks whose unfinished sequences are repacked together. This bounds the size of a pool.
TASKS_PER_POOL = 256
# Sequence ID layout: the partition ID, one flag bit for repacked pools, then a counter of this many bits.
COUNTER_BITS = 32

PLACED_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "size_class": pa.int32(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "finished": pa.bool_(),
    }
)


@dataclass(frozen=True)
class HarmonicPackingConfig:
    """Settings for packing sequences of `capacity` tokens using `n_classes` size classes.

    The remainder of a document after its full sequences may waste up to `slack` times its length. It is split
    further if it would waste more, so a `slack` of 1 never splits it. The default favours full sequences and
    splits most documents, including those that would fit into a single sequence.
    """

    capacity: int = 2048
    n_classes: int = 12
    slack: float = 0.02

    def __post_init__(self):
        if self.capacity < 1 or self.n_classes < 1 or self.slack < 0:
            raise ValueError(
                "capacity and n_classes must be positive, and slack must not be negative"
            )

    def size_class(self, length: int) -> int:
        """Return the size class for a piece of `length` tokens."""
        return min(self.capacity // length, self.n_classes)

    def piece_lengths(self, n_tokens: int) -> list[int]:
        """Return the lengths of the pieces that a document of `n_tokens` tokens is split into."""
        n_full, remainder = divmod(n_tokens, self.capacity)
        return [self.capacity] * n_full + list(
            _split_remainder(self, remainder, int(self.slack * remainder))
        )


class Piece(NamedTuple):
    """A contiguous span of tokens from one document."""

    doc_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    plan: HarmonicPackingConfig = HarmonicPackingConfig(),
) -> DataFrame:
    """Tokenize `documents` and pack them into sequences, returning one row per piece.

    Output columns: `doc_id`, `start`, `length`, `doc_tokens`, `ids`, `size_class`, `sequence_id`, `offset`.

    `end_id` is appended to each document, so an empty or null text is one token long. A long document spans as
    many sequences as it needs. Each token belongs to exactly one piece. `ids` holds little-endian 32-bit integers.
    The pieces of a sequence are contiguous, starting at `offset` 0. Duplicate rows are each packed separately.
    Sequence IDs are unique but not consecutive, and which pieces share a sequence depends on the input partitioning.
    """
    schema = from_arrow_schema(PLACED_PIECES_SCHEMA)
    packed = repartition_if_small(select_texts(documents)).mapInArrow(
        partial(_pack_partition, encoder, end_id, plan), schema
    )
    packed = stage_to_parquet(packed, "packed-pieces")

    def repack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        first_partition_id = pool["sequence_id"][0].as_py() >> (COUNTER_BITS + 1)
        packer = _SequencePacker(plan, (2 * first_partition_id + 1) << COUNTER_BITS)
        pieces = (Piece(**fields) for fields in pool.select(Piece._fields).to_pylist())
        return pa.Table.from_batches([packer.add(pieces), packer.drain()])

    pool_id = expr(f"shiftright(sequence_id, {COUNTER_BITS + 1}) DIV {TASKS_PER_POOL}")
    pools = packed.where("NOT finished").withColumn("pool", pool_id).groupBy("pool")
    return (
        packed.where("finished")
        .unionByName(pools.applyInArrow(repack_pool, schema))
        .drop("finished")
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = HarmonicPackingConfig.capacity
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one row per sequence.

    Output columns: `sequence_id`, `doc_ids`, `offsets`, `n_tokens`, `ids`.

    `ids` is padded to `capacity` unless `n_tokens` is a power of two, since those sequences can be batched by length.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        rpad(token_ids, (padded_length * ID_BYTES).cast("int"), padding).alias("ids"),
    )


@cache
def _split_remainder(
    plan: HarmonicPackingConfig, length: int, spare: int
) -> tuple[int, ...]:
    """Split `length` tokens into a few balanced pieces that leave at most `spare` tokens of their slots unused."""

    def is_within_slack(piece_length: int) -> bool:
        size_class = plan.size_class(piece_length)
        return (
            size_class == plan.n_classes
            or plan.capacity // size_class - piece_length <= spare
        )

    if length == 0:
        return ()
    if is_within_slack(length):
        return (length,)
    slot_sizes = [
        size
        for k in range(2, plan.n_classes + 1)
        if 0 < (size := plan.capacity // k) < length
    ]
    if two_way_splits := [
        (size, length - size) for size in slot_sizes if is_within_slack(length - size)
    ]:
        return max(two_way_splits, key=min)
    return (slot_sizes[0], *_split_remainder(plan, length - slot_sizes[0], spare))


class _SequencePacker:
    """Online packer with one open sequence per size class. IDs are assigned on close, starting at `first_id`."""

    def __init__(self, plan: HarmonicPackingConfig, first_id: int):
        self._plan = plan
        self._next_id = first_id
        self._open: dict[int, list[tuple[Piece, int]]] = defaultdict(list)
        self._used: dict[int, int] = defaultdict(int)

    def add(self, pieces: Iterable[Piece]) -> pa.RecordBatch:
        """Pack `pieces` and return the pieces of any sequences completed as a result."""
        finished_rows = []
        for piece in pieces:
            size_class = self._plan.size_class(piece.length)
            if self._used[size_class] + piece.length > self._plan.capacity:
                finished_rows += self._close(size_class, finished=True)
            self._open[size_class].append((piece, self._used[size_class]))
            self._used[size_class] += piece.length
            if (
                size_class < self._plan.n_classes
                and len(self._open[size_class]) == size_class
            ):
                finished_rows += self._close(size_class, finished=True)
        return _to_record_batch(finished_rows)

    def drain(self) -> pa.RecordBatch:
        """Close all open sequences and return their pieces."""
        return _to_record_batch(
            [
                row
                for size_class in sorted(self._open)
                for row in self._close(size_class, finished=False)
            ]
        )

    def _close(self, size_class: int, finished: bool) -> list[tuple]:
        sequence_id, self._next_id = self._next_id, self._next_id + 1
        del self._used[size_class]
        return [
            (*piece, size_class, sequence_id, offset, finished)
            for piece, offset in self._open.pop(size_class)
        ]


def _pack_partition(
    encoder: TextEncoder,
    end_id: int,
    plan: HarmonicPackingConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_pieces(batch: pa.RecordBatch) -> Iterator[Piece]:
        encoded = to_bytes_list(encoder.encode(batch["text"], end_id).as_binary())
        for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            start, n_tokens = 0, len(token_ids) // ID_BYTES
            for length in plan.piece_lengths(n_tokens):
                yield Piece(
                    doc_id,
                    start,
                    length,
                    n_tokens,
                    token_ids[start * ID_BYTES : (start + length) * ID_BYTES],
                )
                start += length

    packer = _SequencePacker(
        plan, TaskContext.get().partitionId() << (COUNTER_BITS + 1)
    )
    for batch in split_batches(batches):
        yield packer.add(iter_pieces(batch))
    yield packer.drain()


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[index] for row in rows] for index in range(len(PLACED_PIECES_SCHEMA))],
        schema=PLACED_PIECES_SCHEMA,
    )
