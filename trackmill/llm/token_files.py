"""Read and write a corpus as a single Simple-8b encoded stream of token ids in ascending `doc_id` order.

    PATH/frames/   one file per shard (a range of documents), with one row per frame of complete documents
    PATH/shards/   each shard's offset in the stream; written last, so it also serves as the completion marker

A frame holds `words` (little-endian), their `crc32`, `block_offsets` and `escapes`, and the `doc_ids` and
`lengths` of its documents. Uncompressed Parquet is only the container format: it lets Spark commit each file
exactly once on any file system and split large files for reading.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trackmill.llm import simple8b
from trackmill.llm.arrays import RaggedArray, split_batches, lengths_to_offsets
from trackmill.llm.corpus import STAGING_SETTINGS, prepare_workers, select_texts
from trackmill.llm.tokenizing import ID_TYPE, TextEncoder
from trackmill.session import scoped_settings

FRAME_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "block_offsets": pa.list_(pa.int32()),
        "escapes": pa.list_(pa.int64()),
        "crc32": pa.int64(),
        "words": pa.binary(),
    }
)
SHARD_SCHEMA = "shard INT, shard_start BIGINT, shard_tokens BIGINT"

# Frames are large rows. These options limit row groups, which are written and read as a unit, to 8 MB.
PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def write_token_files(
    documents: DataFrame, path: str, encoder: TextEncoder, end_id: int
) -> None:
    """Tokenize `documents` and write them to the new directory `path`, appending `end_id` (any 64-bit integer) to each.

    An empty or null text produces only `end_id`, and a very long text gets its own frame. Rows with a duplicate
    `doc_id` are all written, ordered by text hash.
    """
    spark = documents.sparkSession
    # The input partition id is the last range key only to mitigate skew: heavily duplicated rows can span several shards.
    keyed = select_texts(documents).withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    ordered = keyed.repartitionByRange(
        "doc_id", "text_hash", "origin"
    ).sortWithinPartitions("doc_id", "text_hash")
    frames = ordered.mapInArrow(
        partial(_encode_shard, encoder, end_id), from_arrow_schema(FRAME_SCHEMA)
    )
    with scoped_settings(spark, STAGING_SETTINGS):
        frames.write.options(**PARQUET_WRITE_OPTIONS).parquet(f"{path}/frames")

    # The unpartitioned window is safe: there is one row per shard, so at most one per shuffle partition.
    shard_sizes = (
        _read_frames(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_sizes.select(
        "shard", shard_start.alias("shard_start"), "shard_tokens"
    ).write.parquet(f"{path}/shards")


def read_token_files(
    spark: SparkSession, path: str, id_type: str = ID_TYPE
) -> DataFrame:
    """Read one row per document: `doc_id`, stream offset `start`, `n_tokens`, and `ids` packed as NumPy dtype `id_type`.

    Reading fails if a frame is corrupt or a token id does not fit in `id_type`.
    """

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame, encoded in _iter_validated_frames(batches):
            lengths = frame["lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            decoded_ids = simple8b.decode(encoded, 0, int(offsets[-1]))
            ids = decoded_ids.astype(id_type)
            if (ids != decoded_ids).any():
                raise ValueError(
                    f"the files hold ids that do not fit the type {id_type}"
                )
            starts = frame["start"].as_py() + offsets[:-1]
            columns = [
                frame["doc_ids"].values,
                starts,
                lengths,
                RaggedArray(ids, offsets).as_binary(),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    frames = _with_stream_offsets(_read_frames(spark, path), _read_shards(spark, path))
    return frames.mapInArrow(
        decode_documents, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the stream range [`start`, `stop`) as rows with a `start` offset and an `ids` array.

    Shards outside the range are pruned using Parquet statistics, and only blocks in the range are decoded.
    """

    def decode_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame, encoded in _iter_validated_frames(batches):
            frame_start = frame["start"].as_py()
            local_start = max(start - frame_start, 0)
            local_end = min(stop - frame_start, frame["n_tokens"].as_py())
            yield pa.record_batch(
                {
                    "start": [frame_start + local_start],
                    "ids": [simple8b.decode(encoded, local_start, local_end)],
                }
            )

    def overlaps_range(start_col: str, length_col: str):
        return greatest(start_col, lit(start)) < least(
            col(start_col) + col(length_col), lit(stop)
        )

    shards = _read_shards(spark, path).where(
        overlaps_range("shard_start", "shard_tokens")
    )
    min_shard, max_shard = shards.agg(F.min("shard"), F.max("shard")).first()
    frames = _with_stream_offsets(
        _read_frames(spark, path).where(col("shard").between(min_shard, max_shard)),
        shards,
    )
    return frames.where(overlaps_range("start", "n_tokens")).mapInArrow(
        decode_range, "start BIGINT, ids ARRAY<BIGINT>"
    )


def _encode_shard(
    encoder: TextEncoder, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for chunk in split_batches(batches):
        ids = encoder.encode(chunk["text"], end_id, "i8")
        encoded = simple8b.encode(ids.values)
        words = encoded.words.astype("<u8").tobytes()
        frame = {
            "shard": TaskContext.get().partitionId(),
            "start_in_shard": token_offset,
            "n_tokens": len(ids.values),
            "doc_ids": chunk["doc_id"].to_numpy(),
            "lengths": ids.lengths,
            "block_offsets": encoded.block_offsets.astype(np.int32),
            "escapes": encoded.escapes,
            "crc32": zlib.crc32(words),
            "words": words,
        }
        yield pa.RecordBatch.from_pylist([frame], FRAME_SCHEMA)
        token_offset += len(ids.values)


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    prepare_workers(spark)
    return spark.read.schema(from_arrow_schema(FRAME_SCHEMA)).parquet(f"{path}/frames")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")


def _with_stream_offsets(frames: DataFrame, shards: DataFrame) -> DataFrame:
    """Add each frame's stream offset as `start`. `shards` is safe to broadcast: at most one row per shuffle partition."""
    return frames.join(broadcast(shards), "shard").withColumn(
        "start", col("shard_start") + col("start_in_shard")
    )


def _iter_validated_frames(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, simple8b.EncodedBlocks]]:
    for batch in batches:
        for frame in batch.to_struct_array():
            words = frame["words"].as_buffer()
            if zlib.crc32(words) != frame["crc32"].as_py():
                raise ValueError(f"the frame at token {frame['start']} is damaged")
            block_arrays = (
                frame[name].values.to_numpy() for name in ("block_offsets", "escapes")
            )
            yield frame, simple8b.EncodedBlocks(
                np.frombuffer(words, "<u8"), *block_arrays
            )
