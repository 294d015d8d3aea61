"""Deduplicate repeated substrings using a suffix array sorted only up to the minimum match length.

When suffixes are sorted by their first `window` bytes, the ties are exactly the duplicate windows. To distribute
the sort, suffixes are grouped into segments and hash-partitioned into buckets (see `suffix_sort`):

1. Shuffle and count bucket ids without the text. A segment in a singleton bucket cannot contain duplicates.
2. Shuffle the remaining segments with their bytes. Identical segments are aggregated into a count before and after
   the shuffle, so even a passage shared by a third of the corpus is sorted only once.
3. Split any bucket that is still oversized using longer anchors, up to the full window.
4. Radix-sort the buckets in each task and emit the unique windows. Each has a single position, so results never
   need to be joined back to a large group of duplicates. All other windows from step 2 are duplicates.

Hashes are used only for partitioning. Windows are compared for equality byte by byte.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    octet_length,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from trackmill.llm.arrays import (
    RaggedArray,
    to_bytes_list,
    split_batches,
    concat_ranges,
)
from trackmill.llm.corpus import (
    repartition_if_small,
    stage_to_parquet,
    select_texts,
    document_struct,
)
from trackmill.llm.row_bitmaps import RowBitmaps, select_texts_with_address
from trackmill.llm.suffix_sort import split_into_segments, find_tied_suffixes
from trackmill.operators.skew import lookup_join

WINDOW = 200
# A bucket with more distinct segments than this is split.
SEGMENTS_PER_BUCKET = 512
SLICES_PER_BATCH = 8192

# The hash distinguishes different texts with the same doc_id.
TEXT_KEY = ["doc_id", "text_hash"]
POSITION_SCHEMA = "doc_id BIGINT, text_hash INT, start INT"
SEGMENT_SCHEMA = f"{POSITION_SCHEMA}, copies BIGINT, bucket BIGINT, bytes BINARY"
REMOVAL_RESULT_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def find_repeated_spans(
    documents: DataFrame,
    window: int = WINDOW,
    whole_characters: bool = False,
    bucket_segments: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `spans`, the remaining bytes (`kept`) and the original row (`document`) per row.

    `spans` holds the `start` and `end` of each maximal UTF-8 byte range covered by `window`-byte substrings that
    also occur elsewhere, in the same text or another. All occurrences are removed, so every copy of a duplicate row
    loses its entire text. Texts shorter than the window, including null and empty ones, are unchanged. With
    `whole_characters`, spans are expanded to character boundaries.
    """
    if window < 1:
        raise ValueError("the window must be at least one byte")
    rows = select_texts_with_address(documents, document_struct()).withColumn(
        "text_hash", F.hash("text")
    )
    candidate_runs = _find_candidate_runs(rows.select(*TEXT_KEY, "text"), window)
    bucketed = _bounded_buckets(candidate_runs, window, bucket_segments).repartition(
        "bucket"
    )
    unique_runs = bucketed.sortWithinPartitions("bucket").mapInArrow(
        partial(_find_unique_runs, window), f"{POSITION_SCHEMA}, end INT"
    )

    # Swap the bounds to subtract unique runs from the candidates: duplicates stop at their start and resume at their end.
    gaps = unique_runs.select(
        *TEXT_KEY, col("end").alias("start"), col("start").alias("end")
    )
    bounds = (
        candidate_runs.select(*TEXT_KEY, "start", "end").distinct().unionByName(gaps)
    )
    duplicate_runs = stage_to_parquet(_collect_run_bounds_by_text(bounds), "repeats")

    @arrow_udf(from_arrow_type(REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        runs = (
            _non_empty_ranges(
                _list_scalar_to_numpy(row_starts), _list_scalar_to_numpy(row_ends)
            )
            for row_starts, row_ends in zip(starts, ends, strict=True)
        )
        pairs = zip(to_bytes_list(texts), runs, strict=True)
        return pa.array(
            [
                _remove_spans(text, *run_bounds, window, whole_characters)
                for text, run_bounds in pairs
            ],
            REMOVAL_RESULT_TYPE,
        )

    bitmaps = RowBitmaps.of_documents(rows, duplicate_runs)
    affected = bitmaps.marked(rows, "*")
    unaffected = select_texts(bitmaps.unmarked(rows, "document.*"), document_struct())
    affected = affected.join(duplicate_runs, TEXT_KEY, "left").withColumn(
        "removal", remove_spans_udf("text", "starts", "ends")
    )
    unaffected = unaffected.withColumn(
        "removal", struct(array(), "text").cast(from_arrow_type(REMOVAL_RESULT_TYPE))
    )
    columns = [
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "removal.*",
        "document",
    ]
    return affected.select(*columns).unionByName(unaffected.select(*columns))


def strip_repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the spans found by `find_repeated_spans`, expanded to character boundaries, from `documents`.

    Rows without a span are unchanged. Modified rows have `n_chars` recomputed, if the column exists, and
    are dropped if only whitespace remains.
    """
    has_spans = size("spans") > 0
    text = col("kept").cast("string")
    stripped = col("document").withField("text", text)
    if "n_chars" in documents.columns:
        stripped = stripped.withField(
            "n_chars", length(text).cast(documents.schema["n_chars"].dataType)
        )
    retained = find_repeated_spans(documents, window, whole_characters=True).where(
        ~has_spans | text.rlike(r"\S")
    )
    return retained.select(
        inline(array(when(has_spans, stripped).otherwise(col("document"))))
    )


def _anchor_widths(window: int) -> list[int]:
    """Return ascending anchor widths. Short anchors give long segments that shuffle cheaply; long ones give small buckets."""
    return sorted({max(window // 4, 1), window - window // 12, window})


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs of windows [`start`, `end`) outside singleton buckets, along with their `bytes`."""

    def generate_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            row, start, end, bucket = split_into_segments(
                RaggedArray.from_binary(chunk["text"]),
                window,
                _anchor_widths(window)[0],
            )
            yield _build_location_batch(
                chunk, row, start, end=end.astype(np.int32), bucket=bucket
            )

    def generate_candidate_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            data = RaggedArray.from_binary(chunk["text"])
            runs = [
                _non_empty_ranges(
                    np.append(_list_scalar_to_numpy(singleton_ends), 0),
                    np.append(
                        _list_scalar_to_numpy(singleton_starts), n_bytes - window + 1
                    ),
                )
                for n_bytes, singleton_starts, singleton_ends in zip(
                    data.lengths, chunk["starts"], chunk["ends"], strict=True
                )
            ]
            row = np.repeat(np.arange(len(runs)), [len(starts) for starts, _ in runs])
            start, end = (np.concatenate(bounds) for bounds in zip(*runs))
            byte_slices = _extract_byte_slices(data, row, start, end + window - 1)
            yield _build_location_batch(
                chunk, row, start, end=end.astype(np.int32), bytes=byte_slices
            )

    segments = repartition_if_small(texts).mapInArrow(
        generate_segments, f"{POSITION_SCHEMA}, end INT, bucket BIGINT"
    )
    position_aggs = (F.min(name).alias(name) for name in (*TEXT_KEY, "start", "end"))
    singletons = (
        segments.groupBy("bucket")
        .agg(count("*").alias("size"), *position_aggs)
        .where("size = 1")
    )
    with_singletons = texts.join(
        _collect_run_bounds_by_text(singletons), TEXT_KEY, "left"
    )
    return stage_to_parquet(
        with_singletons.mapInArrow(
            generate_candidate_runs, f"{POSITION_SCHEMA}, end INT, bytes BINARY"
        ),
        "stretches",
    )


def _bounded_buckets(
    stretches: DataFrame, window: int, bucket_segments: int
) -> DataFrame:
    """Split candidate runs into distinct segments with a `copies` count. Positions are valid only when `copies` is 1."""

    def generate_segments(
        anchor_width: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "bytes"):
            data = RaggedArray.from_binary(chunk["bytes"])
            chunk_segments = split_into_segments(data, window, anchor_width)
            for offset in range(0, len(chunk_segments.row), SLICES_PER_BATCH):
                row, start, end, bucket = (
                    column[offset : offset + SLICES_PER_BATCH]
                    for column in chunk_segments
                )
                start_in_text = chunk["start"].to_numpy()[row] + start
                byte_slices = _extract_byte_slices(data, row, start, end + window - 1)
                yield _build_location_batch(
                    chunk,
                    row,
                    start_in_text,
                    copies=chunk["copies"].take(row),
                    bucket=bucket,
                    bytes=byte_slices,
                )

    pending = stretches.withColumn("copies", lit(1).cast("long"))
    bounded = []
    for anchor_width in _anchor_widths(window):
        segments = repartition_if_small(pending).mapInArrow(
            partial(generate_segments, anchor_width), SEGMENT_SCHEMA
        )
        position_aggs = (F.min(name).alias(name) for name in (*TEXT_KEY, "start"))
        segments = stage_to_parquet(
            segments.groupBy("bucket", "bytes").agg(
                F.sum("copies").alias("copies"), *position_aggs
            ),
            "segments",
        )
        bucket_sizes = segments.groupBy("bucket").count()
        oversized = stage_to_parquet(
            bucket_sizes.where(col("count") > bucket_segments).select("bucket"),
            "crowded",
        )
        if anchor_width == window or oversized.isEmpty():
            return reduce(DataFrame.unionByName, bounded, segments)
        bounded.append(lookup_join(segments, oversized, ["bucket"], "left_anti"))
        pending = lookup_join(segments, oversized, ["bucket"], "left_semi")


def _find_unique_runs(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort the segments' suffixes and yield the runs of windows that occur once. Input must be sorted by bucket."""
    for segments in _rebatch_by_bucket(batches):
        data = RaggedArray.from_binary(segments["bytes"])
        segment_offsets = data.offsets[:-1]
        n_windows = data.lengths - window + 1
        suffixes = concat_ranges(segment_offsets, n_windows)
        row = np.repeat(np.arange(segments.num_rows), n_windows)
        is_tied = np.zeros(len(data.values), bool)
        is_tied[
            find_tied_suffixes(
                data.values, suffixes, segments["bucket"].to_numpy()[row], window
            )
        ] = True

        is_unique = ~is_tied[suffixes] & (segments["copies"].to_numpy() == 1)[row]
        row = row[is_unique]
        suffixes = suffixes[is_unique]
        run_starts = np.flatnonzero(np.diff(suffixes + row, prepend=-2) != 1)
        start = (segments["start"].to_numpy() - segment_offsets)[
            row[run_starts]
        ] + suffixes[run_starts]
        yield _build_location_batch(
            segments,
            row[run_starts],
            start,
            end=(start + np.diff(run_starts, append=len(row))).astype(np.int32),
        )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments so that no bucket spans multiple batches."""
    carryover = []
    for chunk in split_batches(batches, "bytes"):
        combined = pa.concat_batches([*carryover, chunk])
        buckets = combined["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        carryover = [combined.slice(last_bucket_start)]
        if last_bucket_start:
            yield combined.slice(0, last_bucket_start)
    yield from carryover


def _remove_spans(
    text: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    window: int,
    whole_characters: bool,
) -> dict:
    """Remove from `text` every window that starts within the sorted ranges [`starts`, `ends`)."""
    spans, retained_parts, position = [], [], 0
    for start, end in zip(starts.tolist(), (ends + window - 1).tolist(), strict=True):
        while whole_characters and start > 0 and text[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        if spans and start <= position:
            spans[-1]["end"] = end
        else:
            spans.append({"start": start, "end": end})
            retained_parts.append(text[position:start])
        position = end
    return {"spans": spans, "kept": b"".join([*retained_parts, text[position:]])}


def _collect_run_bounds_by_text(runs: DataFrame) -> DataFrame:
    """Collect `starts` and `ends` per text. Runs are spread across partitions, so partial aggregation only adds shuffle cost."""
    by_text = (
        runs.select(*TEXT_KEY, "start", "end").repartition(*TEXT_KEY).groupBy(*TEXT_KEY)
    )
    return by_text.agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )


def _non_empty_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and pair the bounds of non-overlapping ranges, dropping empty ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    return starts[starts < ends], ends[starts < ends]


def _list_scalar_to_numpy(cell: pa.ListScalar) -> np.ndarray:
    return cell.values.to_numpy() if cell.is_valid else np.empty(0, np.int32)


def _extract_byte_slices(
    data: RaggedArray, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    buffer = data.values.tobytes()
    row_offsets = data.offsets[row]
    return pa.array(
        [
            buffer[lo:hi]
            for lo, hi in zip(
                (row_offsets + start).tolist(), (row_offsets + end).tolist()
            )
        ],
        pa.binary(),
    )


def _build_location_batch(
    source: pa.RecordBatch, row: np.ndarray, start: np.ndarray, **extra_columns
) -> pa.RecordBatch:
    """Build a batch with the `POSITION_SCHEMA` columns and `extra_columns` for the given rows of `source`."""
    key_columns = {name: source[name].take(row) for name in TEXT_KEY}
    return pa.record_batch(
        key_columns | {"start": start.astype(np.int32)} | extra_columns
    )
