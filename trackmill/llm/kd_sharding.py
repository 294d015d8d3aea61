"""Partition a corpus into size-balanced shards of similar documents using a k-d tree (Bentley, 1975).

Each document is a point with its metadata as coordinates and its byte size as weight, and each leaf is a shard. The
tree is built level by level: every node that spans several shards is split along its widest dimension at the weighted
median, or at a nearby quantile if its shard count is odd. All medians of a level are computed together and exactly by
iterative histogram refinement, so finding them does not shuffle the points.

Ties within a dimension are broken by a hash of the text. This handles skew: a source or language that dominates the
corpus is split like any other key range.

The finished tree determines a document's shard from that document alone. New documents can therefore be assigned to
existing shards, and writing the shards shuffles each text only once.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from trackmill.llm.corpus import (
    coalesce_to_cores,
    stage_to_parquet,
    select_texts,
    document_struct,
)
from trackmill.llm.row_bitmaps import RowBitmaps, select_texts_with_address
from trackmill.operators.ranking import with_positions
from trackmill.operators.skew import lookup_join

# Each tree level is broadcast and its histograms are collected to the driver, so its size must be bounded.
MAX_SHARDS = 1 << 18
# Duplicate texts stay in one shard unless their total size exceeds both the longest text and this fraction of a shard.
MAX_GROUP_FRACTION = 0.01
# A point's split key along a dimension has its coordinate in the high bits and its tie-breaker in the low bits.
COORDINATE_BITS, TIE_BITS = 20, 40
MAX_KEY = (1 << COORDINATE_BITS + TIE_BITS) - 1
# Total bins shared by the histograms of one pass, and the minimum per histogram, which takes precedence.
HISTOGRAM_BINS, LEAST_BINS = 1 << 13, 16


class ShardSplit(NamedTuple):
    """A split of the shard range [`first`, `end`) at `middle`. Keys below `key` along `dimension` go to the left."""

    first: int
    middle: int
    end: int
    dimension: int
    key: int


@dataclass(frozen=True)
class ShardTree:
    """A k-d tree of shards: its named `dimensions`, their (min, max) `extents`, and the splits in each of its `levels`."""

    dimensions: Mapping[str, Column]
    extents: Sequence[tuple[float | None, float | None]]
    levels: Sequence[Sequence[ShardSplit]]

    def route(self, df: DataFrame) -> DataFrame:
        """Add a `shard` column based on each row's own unscaled `place` and `text_hash`, without a shuffle."""
        return reduce(
            _apply_splits,
            self.levels,
            _assign_to_root(df, self.extents, col("place"), lit(None)),
        )


@dataclass(frozen=True)
class ShardPlan:
    """A shard `tree`, the document metadata it was built from (`described`), and each row's shard assignment.

    `placements` has the columns `doc_id`, `text_hash`, `size`, `text_crc32`, `shard` and `slot`, the zero-based
    row number within a shard, ordered by `doc_id`.
    """

    tree: ShardTree
    described: DataFrame
    placements: DataFrame

    @property
    def cuts(self) -> list[ShardSplit]:
        """All splits in level order, starting at the root."""
        return [split for level in self.tree.levels for split in level]


def default_dimensions() -> dict[str, Column]:
    """Return the default sharding dimensions: language, source and log-scaled text length."""
    return {
        "lang": col("lang"),
        "source": col("source"),
        "length": log1p(octet_length("text")),
    }


def plan_shards(
    documents: DataFrame,
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
    dimensions: Mapping[str, Column] | None = None,
) -> ShardPlan:
    """Partition `documents` into shards of at most roughly `target_bytes`, or into `n_shards` balanced shards.

    A row's size is the UTF-8 byte length of its text plus one, so a null or empty text has size 1. Texts are never
    split, and some shards stay empty if there are too few texts. Duplicate rows share a shard but get separate slots.
    Documents with identical text all use the metadata of the one with the smallest `doc_id`.

    All dimensions are scaled to the same range at the root, and ties for the widest go to the first. Numeric values
    keep their order, with null and non-finite values sorted first. Other types are treated as categorical and hashed.
    """
    if (target_bytes is None) == (n_shards is None) or (
        target_bytes or n_shards or 0
    ) < 1:
        raise ValueError("give either target_bytes or n_shards, as a positive number")
    dimensions = dimensions or default_dimensions()
    metadata = stage_to_parquet(
        _extract_metadata(documents, list(dimensions.values())), "described"
    )
    stats = metadata.agg(
        F.sum("size").alias("weight"),
        F.max("size").alias("longest"),
        *_extent_aggregates(len(dimensions)),
    ).first()
    total_bytes = stats.weight or 0
    n_shards = n_shards or max(-(-total_bytes // target_bytes), 1)
    if n_shards > MAX_SHARDS:
        raise ValueError(
            f"{n_shards} shards are more than the {MAX_SHARDS} that a tree may have"
        )

    max_group_bytes = max(
        stats.longest or 0, MAX_GROUP_FRACTION * total_bytes / n_shards
    )
    extents = list(zip(stats.lows, stats.highs, strict=True))
    points = _build_points(metadata, extents, max_group_bytes)
    levels = []
    shard_ranges = {0: n_shards} if total_bytes else {}
    while shard_ranges := {
        first: end for first, end in shard_ranges.items() if end - first > 1
    }:
        points = stage_to_parquet(points, "points")
        level = _find_median_splits(points, shard_ranges, len(dimensions))
        points = _apply_splits(points, level)
        levels.append(level)
        shard_ranges = {
            first: end
            for split in level
            for first, end in ((split.first, split.middle), (split.middle, split.end))
        }

    assigned = points.select(
        "doc_id", "text_hash", "size", "text_crc32", col("shard").cast("int")
    )
    placements = with_positions(assigned, ["shard"], ["doc_id", "text_hash"], "slot")
    return ShardPlan(ShardTree(dimensions, extents, levels), metadata, placements)


def assign_shards(documents: DataFrame, tree: ShardTree) -> DataFrame:
    """Assign new documents to an existing `tree`, returning `doc_id`, `shard` and the original row as `document`.

    There is no shuffle or rebalancing, so shards stay balanced only if the new documents have a similar distribution.
    Coordinates outside the tree's extents are clamped. Null, empty, long and duplicate texts are handled as in
    `plan_shards`, except that every row is routed by its own metadata.
    """
    df = select_texts(
        documents,
        document_struct(),
        _raw_coordinates(documents, list(tree.dimensions.values())),
    )
    routed = tree.route(df.withColumn("text_hash", xxhash64("text")))
    return routed.select("doc_id", col("shard").cast("int"), "document")


def write_shards(documents: DataFrame, plan: ShardPlan, path: str) -> None:
    """Write the planned `documents` to Parquet partitions `path/shard=N`, as a `document` column in slot order.

    Rows are routed through the tree as they are read. Only rows whose planned shard differs from their routed shard,
    because duplicate texts were co-located or salted, are joined with the plan.
    """
    tree = plan.tree
    join_keys = ["doc_id", "text_hash"]
    planned_shards = plan.placements.select(
        *join_keys, col("shard").alias("home")
    ).distinct()
    routed_shards = tree.route(plan.described).select(*join_keys, "shard").distinct()
    overrides = stage_to_parquet(
        planned_shards.join(routed_shards, join_keys)
        .filter("home != shard")
        .select(planned_shards.columns)
        .distinct(),
        "strays",
    )

    df = select_texts_with_address(
        documents,
        document_struct(),
        _raw_coordinates(documents, list(tree.dimensions.values())),
    )
    bitmaps = RowBitmaps.of_documents(df, overrides)
    columns = ["shard", *join_keys, "document"]
    routed = tree.route(df.withColumn("text_hash", xxhash64("text")))
    reassigned = lookup_join(
        bitmaps.marked(routed, *columns),
        overrides,
        join_keys,
        "left",
        keys_from=plan.described,
    )
    reassigned = stage_to_parquet(
        reassigned.withColumn("shard", coalesce("home", "shard")).select(columns),
        "moved",
    )
    assigned = bitmaps.unmarked(routed, *columns).union(reassigned)
    assigned.orderBy("shard", *join_keys).select("shard", "document").write.parquet(
        path, partitionBy="shard"
    )


def _raw_coordinates(documents: DataFrame, dimensions: Sequence[Column]) -> Column:
    """Return each row's unscaled coordinates as the array column `place`."""
    coordinates = []
    for column, field in zip(
        dimensions, documents.select(*dimensions).schema, strict=True
    ):
        coordinate = (
            column if isinstance(field.dataType, NumericType) else xxhash64(column)
        ).cast("double")
        # Halve the values so that the difference between any two cannot overflow to infinity.
        coordinates.append(when(F.abs(coordinate) < float("inf"), coordinate / 2))
    return array(*coordinates).alias("place")


def _extract_metadata(documents: DataFrame, dimensions: Sequence[Column]) -> DataFrame:
    """Return each document's ID, text hash, size, checksum and coordinates (`place`), dropping the text."""
    return select_texts(documents, _raw_coordinates(documents, dimensions)).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        "place",
    )


def _extent_aggregates(n_dimensions: int) -> list[Column]:
    """Return aggregate expressions for the minimum and maximum of each coordinate."""
    coordinates = [col("place")[index] for index in range(n_dimensions)]
    return [
        array(*map(F.min, coordinates)).alias("lows"),
        array(*map(F.max, coordinates)).alias("highs"),
    ]


def _build_points(
    df: DataFrame, extents: Sequence[tuple], max_group_bytes: float
) -> DataFrame:
    """Build the root node's points. Duplicate texts share coordinates and a tie-breaker, salted for oversized groups."""
    text_groups = df.groupBy("text_hash").agg(
        count("*").alias("copies"),
        F.min(struct("doc_id", "place"))["place"].alias("shared_place"),
    )
    df = lookup_join(
        df,
        stage_to_parquet(text_groups.filter("copies > 1"), "equal-texts"),
        ["text_hash"],
        "left",
    )
    salt = when(col("copies") * col("size") > max_group_bytes, col("doc_id"))
    return _assign_to_root(df, extents, coalesce("shared_place", "place"), salt).drop(
        "copies", "shared_place"
    )


def _assign_to_root(
    df: DataFrame, extents: Sequence[tuple], coordinates: Column, salt: Column
) -> DataFrame:
    """Assign all rows to shard 0, quantize their coordinates into `place`, and add the tie-breaker column `tie`."""
    quantized = []
    for index, (low, high) in enumerate(extents):
        normalized = (
            lit(0.0) if low == high else (coordinates[index] - low) / (high - low)
        )
        normalized = least(greatest(normalized, lit(0.0)), lit(1.0))
        quantized.append(floor(normalized * ((1 << COORDINATE_BITS) - 1)))
    tie_breaker = shiftrightunsigned(xxhash64("text_hash", salt), 64 - TIE_BITS)
    return df.withColumns(
        {"place": array(*quantized), "tie": tie_breaker, "shard": lit(0).cast("long")}
    )


def _apply_splits(points: DataFrame, level: Sequence[ShardSplit]) -> DataFrame:
    """Route each point to the left or right child of its current node."""
    shard = when(_split_key() >= col("key"), col("middle")).otherwise(col("shard"))
    return (
        _join_nodes(points, level, ShardSplit._fields, "left")
        .withColumn("shard", shard)
        .drop(*ShardSplit._fields)
    )


class _MedianSearch(NamedTuple):
    """Median search state for one node: the split lies `wanted` bytes into the key range [`low`, `high`]."""

    first: int
    dimension: int
    low: int
    high: int
    wanted: int = 0


class _HistogramBin(NamedTuple):
    low: int
    high: int
    weight: int


def _find_median_splits(
    points: DataFrame, shard_ranges: Mapping[int, int], n_dimensions: int
) -> list[ShardSplit]:
    """Find the weighted median split of each non-empty node.

    `shard_ranges` maps each node's first shard, which is also the `shard` value of its points, to its exclusive end.
    """
    initial_searches = [
        _MedianSearch(first, dimension, 0, MAX_KEY)
        for first in shard_ranges
        for dimension in range(n_dimensions)
    ]
    histograms, searches, splits = _compute_histograms(points, initial_searches), [], []
    for first, end in shard_ranges.items():
        node_histograms = [
            histograms[first, dimension] for dimension in range(n_dimensions)
        ]
        if node_histograms[0]:
            widths = [
                (bins[-1].high >> TIE_BITS) - (bins[0].low >> TIE_BITS)
                for bins in node_histograms
            ]
            target_weight = (
                sum(weight for _, _, weight in node_histograms[0])
                * ((end - first) // 2)
                // (end - first)
            )
            searches.append(
                _MedianSearch(
                    first, widths.index(max(widths)), 0, MAX_KEY, target_weight
                )
            )

    while True:
        pending_searches = []
        for first, dimension, _, _, target_weight in searches:
            for low, high, weight in histograms[first, dimension]:
                if target_weight < weight:
                    break
                target_weight -= weight
            if low < high:
                pending_searches.append(
                    _MedianSearch(first, dimension, low, high, target_weight)
                )
            else:
                # Assign the point that straddles the median to the side holding most of its weight.
                key = low + (2 * target_weight >= weight)
                splits.append(
                    ShardSplit(
                        first,
                        (first + shard_ranges[first]) // 2,
                        shard_ranges[first],
                        dimension,
                        key,
                    )
                )
        if not pending_searches:
            return sorted(splits)
        searches, histograms = pending_searches, _compute_histograms(
            points, pending_searches
        )


def _compute_histograms(
    points: DataFrame, searches: Sequence[_MedianSearch]
) -> dict[tuple[int, int], list[_HistogramBin]]:
    """Return the sorted, non-empty histogram bins over each search's key range, keyed by (node, dimension)."""
    n_bins = max(HISTOGRAM_BINS // len(searches), LEAST_BINS)
    keyed_points = _join_nodes(
        points, searches, _MedianSearch._fields, "inner"
    ).withColumn("key", _split_key())
    bin_index = expr(f"(key - low) DIV ((high - low) DIV {n_bins} + 1)").alias("bin")
    bins = keyed_points.filter("key BETWEEN low AND high").groupBy(
        "first", "dimension", bin_index
    )
    bins = coalesce_to_cores(
        bins.agg(F.min("key"), F.max("key"), F.sum("size")).drop("bin")
    ).toArrow()
    histograms = defaultdict(list)
    for first, dimension, *bin_stats in sorted(
        zip(*bins.to_pydict().values(), strict=True)
    ):
        histograms[first, dimension].append(_HistogramBin(*bin_stats))
    return histograms


def _join_nodes(
    points: DataFrame, nodes: Sequence[tuple], columns: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join each point with the fields of its current node."""
    node_table = pa.table(
        {
            name: pa.array([node[index] for node in nodes], pa.int64())
            for index, name in enumerate(columns)
        }
    )
    return points.join(
        broadcast(points.sparkSession.createDataFrame(node_table)),
        col("shard") == col("first"),
        how,
    )


def _split_key() -> Column:
    return shiftleft(get("place", col("dimension").cast("int")), TIE_BITS) + col("tie")
