"""Encode a corpus as word frequency ranks, using exact counts and no "unknown" token for rare words.

Text is split on ASCII whitespace, A to Z are lowercased, and words are identified by 64-bit hashes. The vocabulary
stays in a DataFrame. The ranks of the most frequent words are sent to every task, and each block of texts looks up
its remaining words with a join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from trackmill.llm.arrays import RaggedArray, TokenizedTexts, split_batches
from trackmill.llm.corpus import repartition_if_small, stage_to_parquet, stage_blocks
from trackmill.llm.word_tree import WordTree
from trackmill.operators.ranking import with_positions
from trackmill.operators.skew import lookup_join

# Number of top ranks sent to every task. A higher value shrinks the join but never changes the ranks.
KNOWN_RANKS = 1 << 18
BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The `ranks(word, rank)` table, ranked from 1 by descending count then hash, and the `tree` of those counts."""

    ranks: DataFrame
    tree: WordTree


class Block(NamedTuple):
    """A batch of documents, with one row of `ranks` per document."""

    doc_ids: np.ndarray
    ranks: RaggedArray


def count_vocabulary(texts: DataFrame) -> Vocabulary:
    """Count and rank all words in the `text` column."""
    counts = repartition_if_small(texts.select("text")).mapInArrow(
        _count_words, "word BIGINT, count BIGINT"
    )
    counts = stage_to_parquet(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("n_words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    ranks = with_positions(counts, [], [desc("count"), "word"], "position")
    tree = WordTree.of(histogram["count"].to_numpy(), histogram["n_words"].to_numpy())
    return Vocabulary(ranks.select("word", (col("position") + 1).alias("rank")), tree)


def rank_words(
    texts: DataFrame, vocabulary: Vocabulary, known_ranks: int = KNOWN_RANKS
) -> DataFrame:
    """Encode `texts(doc_id, text)` as rows for `read_blocks`. Out-of-vocabulary words share the tree's `unseen_rank`."""
    top_ranks = (
        vocabulary.ranks.filter(col("rank") <= known_ranks).toArrow().sort_by("word")
    )
    top_hashes = top_ranks["word"].to_numpy()
    top_codes = np.append(top_ranks["rank"].to_numpy(), 0).astype(np.int32)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode each word as its rank (positive) or as a negated index into the block's `rare` words."""
        for chunk in split_batches(batches, size=BLOCK_BYTES):
            words, hashes = _split_and_hash_words(chunk["text"])
            unique_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
            positions = top_hashes.searchsorted(unique_hashes)
            is_rare = top_hashes.searchsorted(unique_hashes, "right") == positions
            codes = np.where(
                is_rare, 1 - is_rare.cumsum(dtype=np.int32), top_codes[positions]
            )[inverse_indices]
            arrays = (
                chunk["doc_id"].to_numpy(),
                words.codes.offsets,
                codes[words.codes.values],
            )
            columns = [
                *([array.tobytes()] for array in arrays),
                RaggedArray.from_rows([unique_hashes[is_rare]]).as_lists(),
            ]
            yield pa.record_batch(columns, ["doc_ids", "offsets", "codes", "rare"])

    blocks = repartition_if_small(texts).mapInArrow(
        encode, "doc_ids BINARY, offsets BINARY, codes BINARY, rare ARRAY<BIGINT>"
    )
    blocks = stage_blocks(
        blocks.withColumn("block", monotonically_increasing_id()), "coded-words"
    )
    rare_ranks = lookup_join(
        blocks.select("block", explode("rare").alias("word")),
        vocabulary.ranks,
        ["word"],
        "left",
    )
    rare_ranks = (
        rare_ranks.fillna({"rank": vocabulary.tree.unseen_rank})
        .repartition("block")
        .groupBy("block")
    )
    rare_ranks = rare_ranks.agg(
        sort_array(collect_list(struct("word", "rank")))["rank"].alias("rare_ranks")
    )
    return stage_blocks(
        repartition_if_small(
            blocks.drop("rare").join(rare_ranks, "block", "left")
        ).drop("block"),
        "ranked-words",
    )


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Decode the blocks in one partition of the `rank_words` output."""
    for batch in batches:
        for row in batch.to_struct_array():
            doc_ids, offsets = (
                np.frombuffer(row[name].as_py(), np.int64)
                for name in ("doc_ids", "offsets")
            )
            ranks = np.frombuffer(row["codes"].as_py(), np.int32).astype(np.int64)
            if len(rare_indices := np.flatnonzero(ranks <= 0)):
                ranks[rare_indices] = row["rare_ranks"].values.to_numpy()[
                    -ranks[rare_indices]
                ]
            yield Block(doc_ids, RaggedArray(ranks, offsets))


def _split_and_hash_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    return words, words.vocabulary_hashes().view(np.int64)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, size=BLOCK_BYTES):
        words, hashes = _split_and_hash_words(chunk["text"])
        counts = np.bincount(words.codes.values, minlength=len(hashes))
        yield pa.record_batch({"word": hashes[counts > 0], "count": counts[counts > 0]})
