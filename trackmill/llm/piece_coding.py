"""SentencePiece encoding and decoding of a corpus using the transducer in `piece_transducer`.

All paths through a text converge at word boundaries, so its shortest path is the concatenation of the per-word
shortest paths. Each worker caches the path for a word and assembles the encoded texts with array operations.
No shuffle is required.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, make_valid_utf8

from trackmill.llm.arrays import RaggedArray, to_bytes_list, split_batches
from trackmill.llm.corpus import prepare_workers, repartition_if_small, select_texts
from trackmill.llm.piece_model import PieceModel
from trackmill.llm.piece_transducer import TEXT_START, CharacterMap, PieceTransducer
from trackmill.llm.tokenizing import WordCache, split_into_words


def encode_pieces(
    documents: DataFrame, model_path: str, verify: bool = False
) -> DataFrame:
    """Return `(doc_id, ids)` for each row, with token IDs matching the SentencePiece library's output.

    `verify` adds a `round_trips` column indicating whether decoding reproduces the text. Null or empty texts produce no
    IDs, and invalid UTF-8 is replaced with U+FFFD. Ties between shortest paths are broken by the longest final piece.
    Duplicate rows are encoded separately. The model is read on the driver, so executors do not need access to the file.
    """
    model_file = _read_validated_model(model_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_cached_codec(model_file)
        for chunk in split_batches(batches):
            ids = codec.encode(chunk["text"])
            columns = {"doc_id": chunk["doc_id"], "ids": ids.as_lists()}
            if verify:
                pairs = zip(codec.decode(ids), chunk["text"].to_pylist(), strict=True)
                columns["round_trips"] = [decoded == text for decoded, text in pairs]
            yield pa.record_batch(columns)

    texts = repartition_if_small(select_texts(documents)).withColumn(
        "text", make_valid_utf8("text")
    )
    return texts.mapInArrow(
        encode_batches,
        "doc_id BIGINT, ids ARRAY<INT>" + ", round_trips BOOLEAN" * verify,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row of `encoded(doc_id, ids)` to `(doc_id, text)`.

    Null IDs, null arrays and control pieces produce no text. Out-of-vocabulary IDs decode as the unknown piece.
    """
    model_file = _read_validated_model(model_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_cached_codec(model_file)
        for chunk in split_batches(batches, "ids"):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text": codec.decode(RaggedArray.from_lists(chunk["ids"])),
                }
            )

    prepare_workers(encoded.sparkSession)
    ids = coalesce(array_compact(col("ids").cast("array<bigint>")), array())
    return repartition_if_small(
        encoded.select(col("doc_id").cast("long"), ids.alias("ids"))
    ).mapInArrow(decode_batches, "doc_id BIGINT, text STRING")


class _PieceCodec:
    """SentencePiece encoder and decoder backed by a compiled transducer and a per-word cache."""

    def __init__(self, model_file: bytes):
        model = PieceModel.parse(model_file)
        self._rewrites = None
        if model.character_map:
            self._rewrites = WordCache(
                CharacterMap(model.character_map, model.user_defined).rewrite
            )
        self._transducer = PieceTransducer(model)
        self._cuts = self._transducer.cuts()
        self._memory = WordCache(self._transducer.encode)
        self._surfaces = pa.array(self._transducer.surfaces, pa.large_binary())

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._rewrites:
            data, offsets = self._rewrites.encode(
                *split_into_words(texts, spaces=self._cuts[0])
            )
        else:
            data, offsets = RaggedArray.from_binary(texts)
        prefixed_texts = RaggedArray(
            np.insert(data.astype(np.uint8), offsets[:-1], TEXT_START),
            offsets + np.arange(len(offsets)),
        )
        ids = self._memory.encode(
            *split_into_words(prefixed_texts.as_binary(), *self._cuts)
        )
        return RaggedArray(ids.values.astype(np.int32), ids.offsets)

    def decode(self, ids: RaggedArray) -> list[str]:
        in_vocabulary = (ids.values >= 0) & (ids.values < len(self._surfaces))
        valid_ids = RaggedArray(
            np.where(in_vocabulary, ids.values, self._transducer.unknown_id),
            ids.offsets,
        )
        surfaces = RaggedArray.from_binary(self._surfaces.take(valid_ids.values))
        # A multi-byte character cannot span a text boundary or a control piece, which has an empty surface form.
        boundaries = np.union1d(ids.offsets, np.flatnonzero(surfaces.lengths == 0))
        byte_runs = to_bytes_list(
            RaggedArray(surfaces.values, surfaces.offsets[boundaries]).as_binary()
        )
        runs_by_text = (
            byte_runs[start:end]
            for start, end in pairwise(np.searchsorted(boundaries, ids.offsets))
        )
        return [
            self._transducer.restore(*ids_and_runs)
            for ids_and_runs in zip(valid_ids.rows(), runs_by_text, strict=True)
        ]


@lru_cache(maxsize=1)
def _get_cached_codec(model_file: bytes) -> _PieceCodec:
    """Return the codec, cached per worker process for reuse across tasks."""
    return _PieceCodec(model_file)


def _read_validated_model(path: str) -> bytes:
    """Read and validate the model bytes, so an unsupported model fails on the driver rather than in a task."""
    model_file = Path(path).read_bytes()
    PieceModel.parse(model_file)
    return model_file
