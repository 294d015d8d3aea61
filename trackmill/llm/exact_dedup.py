"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders, Schlag and Müller, 2013).

1. Each partition (a sender) sorts short fingerprints of its texts and sends each fingerprint range to that range's
   owner as one Golomb-coded message. A sender sends a fingerprint at most twice, however often it occurs.
2. Each owner replies to every message with a bitmap of the fingerprints that it received more than once.
3. The matching rows (duplicate candidates) are marked in per-file bitmaps. Only these rows are shuffled and compared
   byte by byte. A fingerprint collision causes an extra comparison but never drops a document.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trackmill.llm import golomb
from trackmill.llm.arrays import (
    RaggedArray,
    to_bytes_list,
    lengths_to_offsets,
    run_start_mask,
)
from trackmill.llm.corpus import (
    repartition_if_small,
    stage_to_parquet,
    select_texts,
    document_struct,
)
from trackmill.llm.row_bitmaps import (
    ADDRESS_COLUMNS,
    RowBitmaps,
    select_texts_with_address,
)
from trackmill.operators.skew import lookup_join, shuffle_partitions

# Size of the fingerprint space per row. About one in this many unique texts is a false-positive candidate.
FINGERPRINTS_PER_ROW = 1024
ROWS_PER_SENDER = 1 << 20
ROWS_PER_OWNER = 1 << 21

# `slots` maps each row to the index of its fingerprint in the sender's concatenated messages.
OUTBOX_SCHEMA = pa.schema(
    {
        "file": pa.list_(pa.int64()),
        "row": pa.list_(pa.int64()),
        "slots": pa.list_(pa.int32()),
        "messages": pa.list_(pa.struct({"owner": pa.int64(), "coded": pa.binary()})),
    }
)

Normaliser = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove ASCII whitespace (space and U+0009 to U+000D) from `text`."""
    for character in " \t\n\v\f\r":
        text = replace(text, lit(character), lit(""))
    return text


def mark_exact_duplicates(
    documents: DataFrame,
    normalise: Normaliser = without_white_space,
    fingerprints_per_row: int = FINGERPRINTS_PER_ROW,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (of the normalised text) for each row.

    Rows are grouped by normalised text, so null, empty and (by default) whitespace-only texts form one group. The row
    with the most code points in its original text is kept, with ties broken by the smallest `doc_id`.
    Fully identical rows all count towards `group_size`, but exactly one row per group is `kept`.
    """
    texts = select_texts_with_address(
        documents.select("doc_id", "text"), document_struct()
    )
    candidate_bitmaps = RowBitmaps.of(
        _find_duplicate_candidates(texts, normalise, fingerprints_per_row)
    )
    verified = _verify_candidates(
        candidate_bitmaps.marked(texts, "document"), normalise
    )
    verified = verified.withColumn("text_sha256", sha2("normalised", 256))
    digest = sha2(normalise(col("text")), 256).alias("text_sha256")
    singleton_cols = {
        "keep_id": col("doc_id"),
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    unique = candidate_bitmaps.unmarked(texts, "doc_id", digest).withColumns(
        singleton_cols
    )
    output_cols = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return verified.select(output_cols).unionByName(unique.select(output_cols))


def drop_exact_duplicates(
    documents: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Deduplicate `documents` using the rules of `mark_exact_duplicates`, preserving the input columns."""
    texts = select_texts_with_address(documents, document_struct())
    candidate_bitmaps = RowBitmaps.of(
        _find_duplicate_candidates(texts, normalise, FINGERPRINTS_PER_ROW)
    )
    deduplicated = _verify_candidates(
        candidate_bitmaps.marked(texts, "document"), normalise
    ).where("kept")
    return deduplicated.select("document.*").union(
        candidate_bitmaps.unmarked(texts, "document.*")
    )


def _verify_candidates(candidates: DataFrame, normalise: Normaliser) -> DataFrame:
    """Group candidates by `normalised` text and return each `document` with `keep_id`, `group_size` and `kept`."""
    candidates = stage_to_parquet(
        candidates.select("document", monotonically_increasing_id().alias("serial")),
        "suspects",
    )
    candidates = select_texts(
        candidates.select("document.doc_id", "document.text", "*"), "document", "serial"
    )
    candidates = candidates.withColumn("normalised", normalise(col("text")))
    sort_key = struct(-length("text"), "doc_id", xxhash64("text"), "serial")
    groups = candidates.groupBy("normalised").agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    groups = groups.select(
        "normalised",
        "group_size",
        col("best.doc_id").alias("keep_id"),
        col("best.serial").alias("keep_serial"),
    )
    verified = lookup_join(
        candidates, stage_to_parquet(groups, "equal-texts"), ["normalised"]
    )
    return verified.withColumn("kept", col("serial") == col("keep_serial"))


def _find_duplicate_candidates(
    texts: DataFrame, normalise: Normaliser, fingerprints_per_row: int
) -> DataFrame:
    """Return the `ADDRESS_COLUMNS` of every row whose fingerprint is not unique."""
    n_rows = max(texts.count(), 1)
    n_owners = max(
        texts.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_OWNER)
    )
    owner_range = -(-n_rows * fingerprints_per_row // n_owners)
    fingerprint = pmod(
        xxhash64(normalise(col("text"))), lit(n_owners * owner_range).cast("long")
    )
    fingerprints = repartition_if_small(texts).select(
        *ADDRESS_COLUMNS, fingerprint.alias("fingerprint")
    )
    # Coalesce because small partitions would have too few fingerprints per owner to compress well.
    senders = fingerprints.coalesce(
        max(shuffle_partitions(texts), n_rows // ROWS_PER_SENDER)
    )
    outboxes = senders.mapInArrow(
        partial(_build_outbox_batches, owner_range), from_arrow_schema(OUTBOX_SCHEMA)
    )
    outboxes = stage_to_parquet(
        outboxes.withColumn("sender", monotonically_increasing_id()), "outboxes"
    )

    messages = outboxes.select("sender", inline("messages"))
    replies = messages.groupBy("owner").applyInArrow(
        _build_replies, "sender BIGINT, owner BIGINT, count BIGINT, bitmap BINARY"
    )
    sorted_replies = sort_array(collect_list(struct("owner", "count", "bitmap")))
    with_replies = outboxes.drop("messages").join(
        replies.groupBy("sender").agg(sorted_replies.alias("replies")), "sender"
    )
    return with_replies.mapInArrow(_read_replies, "file BIGINT, row BIGINT")


def _build_outbox_batches(
    owner_range: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= ROWS_PER_SENDER:
            yield _build_outbox(pa.Table.from_batches(buffer), owner_range)
            buffer, n_rows = [], 0
    if n_rows:
        yield _build_outbox(pa.Table.from_batches(buffer), owner_range)


def _build_outbox(table: pa.Table, owner_range: int) -> pa.RecordBatch:
    distinct, inverse, occurrences = np.unique(
        table["fingerprint"].to_numpy(), return_inverse=True, return_counts=True
    )
    send_counts = np.minimum(occurrences, 2)
    owners, range_offsets = np.divmod(np.repeat(distinct, send_counts), owner_range)
    run_starts = np.flatnonzero(run_start_mask(owners))
    messages = [
        {"owner": owner, "coded": golomb.encode(values)}
        for owner, values in zip(
            owners[run_starts].tolist(),
            np.split(range_offsets, run_starts[1:]),
            strict=True,
        )
    ]
    slots = lengths_to_offsets(send_counts)[inverse].astype(np.int32)
    return pa.record_batch(
        [*([table[name].to_numpy()] for name in ADDRESS_COLUMNS), [slots], [messages]],
        schema=OUTBOX_SCHEMA,
    )


def _build_replies(messages: pa.Table) -> pa.Table:
    decoded = [golomb.decode(payload) for payload in messages["coded"].to_pylist()]
    counts = np.array([len(values) for values in decoded])
    _, inverse, occurrences = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    bitmaps = [
        np.packbits(bits).tobytes()
        for bits in RaggedArray(
            occurrences[inverse] > 1, lengths_to_offsets(counts)
        ).rows()
    ]
    return pa.table(
        {
            "sender": messages["sender"],
            "owner": messages["owner"],
            "count": counts,
            "bitmap": bitmaps,
        }
    )


def _read_replies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sender in batch.to_struct_array():
            replies = sender["replies"].values
            bitmaps = zip(
                to_bytes_list(replies.field("bitmap")),
                replies.field("count").to_pylist(),
                strict=True,
            )
            duplicate_bits = np.concatenate(
                [
                    np.unpackbits(np.frombuffer(bits, np.uint8), count=n)
                    for bits, n in bitmaps
                ]
            )
            is_candidate = duplicate_bits[sender["slots"].values.to_numpy()] == 1
            yield pa.record_batch(
                {
                    name: sender[name].values.filter(is_candidate)
                    for name in ADDRESS_COLUMNS
                }
            )
