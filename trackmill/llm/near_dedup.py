"""Near-duplicate document clustering using banded LSH over min-max signatures.

1. Documents with identical shingle sets are linked up front, and only one of them is processed further.
2. Each signature band hashes to a bucket. Members are compared only with the bucket's representative, so a bucket of
   any size costs one comparison per member. The representative is the member whose non-singleton buckets have the
   largest total size, which in a cluster of edited copies tends to be the original.
3. If a bucket's other members are now in one connected component, comparing them cannot change the result.
   The remaining buckets are resolved with an exact prefix filter, so bucket size is never capped.
4. The prefix filter runs in passes, increasing the number of candidates until all are covered. Pairs that earlier
   passes placed in the same component are never generated.

Two bitmap filters prune most dissimilar pairs: a fixed-width one during pair generation, and one that grows with text
length before the shingle sets are joined. Every edge is verified against the full shingle sets.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trackmill.llm.arrays import split_batches
from trackmill.llm.corpus import repartition_if_small, stage_to_parquet, document_struct
from trackmill.llm.minmax_hashing import (
    PARITY_WORDS,
    MinMaxHashing,
    fold_bitmaps,
    parity_bitmaps,
)
from trackmill.llm.row_bitmaps import RowBitmaps, select_texts_with_address
from trackmill.operators.components import connected_components
from trackmill.operators.skew import lookup_join, with_group_aggregates

# Approximate number of candidates per document and prefix shingle in the first pass of the prefix filter.
INITIAL_CANDIDATES = 16
CANDIDATE_GROWTH_FACTOR = 16


def group_near_duplicates(
    documents: DataFrame, hashing: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest `doc_id` in a connected component of near duplicates, and that document is kept.
    Null, empty and blank texts have no shingles and never match. Duplicate rows each get the same result.
    Different texts with the same `doc_id` form one node, which is linked to the near duplicates of each text.
    """
    texts = select_texts_with_address(documents)
    signatures = stage_to_parquet(
        _compute_signatures(texts.select("doc_id", "text"), hashing), "signatures"
    )
    nonempty_docs = signatures.filter("n_shingles > 0")
    distinct_sets = nonempty_docs.groupBy("set_digest", "buckets").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    distinct_sets = stage_to_parquet(distinct_sets, "distinct-sets")
    components = _find_components(
        texts,
        distinct_sets.select("doc_id", explode("buckets").alias("bucket")),
        hashing,
    )

    duplicate_sets = _with_components(distinct_sets.filter("copies > 1"), components)
    duplicate_sets = stage_to_parquet(
        duplicate_sets.select("set_digest", col("component").alias("of_original")),
        "copied-sets",
    )
    component = least("component", "of_original")
    return lookup_join(
        _with_components(signatures, components),
        duplicate_sets,
        ["set_digest"],
        "left",
        keys_from=signatures,
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (col("doc_id") == component).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, hashing: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Return the rows kept by `group_near_duplicates` with their original columns, deduplicating repeated rows."""
    doc_stats = group_near_duplicates(documents, hashing).groupBy("doc_id")
    doc_stats = doc_stats.agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
    affected_docs = stage_to_parquet(
        doc_stats.filter("NOT kept OR n_rows > 1"), "affected"
    )
    rows = select_texts_with_address(documents, document_struct())
    duplicate_docs = affected_docs.filter("kept")
    unaffected_rows = RowBitmaps.of_documents(rows, affected_docs).unmarked(
        rows, "document.*"
    )
    if duplicate_docs.isEmpty():
        return unaffected_rows
    dedup_key = struct("doc_id", xxhash64("text")).alias("key")
    duplicate_rows = RowBitmaps.of_documents(rows, duplicate_docs).marked(
        rows, dedup_key, "document"
    )
    return (
        duplicate_rows.dropDuplicates(["key"])
        .select("document.*")
        .union(unaffected_rows)
    )


def _compute_signatures(texts: DataFrame, hashing: MinMaxHashing) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = hashing.shingle_sets(chunk["text"])
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets.rows()]
            columns = [
                chunk["doc_id"],
                sets.lengths,
                digests,
                hashing.buckets(sets).as_lists(),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "set_digest", "buckets"]
            )

    return repartition_if_small(texts).mapInArrow(
        hash_batches,
        "doc_id BIGINT, n_shingles BIGINT, set_digest BINARY, buckets ARRAY<BIGINT>",
    )


def _find_components(
    texts: DataFrame, entries: DataFrame, hashing: MinMaxHashing
) -> DataFrame:
    """Return `(node, component)`, assigning near duplicates that share a bucket in `entries` to the same component."""
    candidates = _drop_singleton_buckets(entries).groupBy("doc_id")
    candidates = candidates.agg(
        F.sum("count").alias("company"), collect_list("bucket").alias("buckets")
    )
    candidates = stage_to_parquet(candidates, "candidates")
    sets = _build_shingle_sets(
        RowBitmaps.of_documents(texts, candidates)
        .marked(texts, "doc_id", "text")
        .distinct(),
        hashing,
    )

    members = candidates.select("doc_id", "company", explode("buckets").alias("bucket"))
    representative_id = F.min(struct(-col("company"), "doc_id"))["doc_id"]
    representatives = stage_to_parquet(
        members.groupBy("bucket").agg(representative_id.alias("leader")), "leaders"
    )
    other_members = stage_to_parquet(
        lookup_join(members.drop("company"), representatives, ["bucket"]).filter(
            "doc_id != leader"
        ),
        "followers",
    )
    pairs = other_members.select(
        col("doc_id").alias("source"), col("leader").alias("target")
    )
    components = stage_to_parquet(
        connected_components(_filter_similar_pairs(pairs, sets, hashing.percent)),
        "components",
    )

    member_components = _with_components(other_members, components)
    has_multiple_components = F.min("component") != F.max("component")
    unresolved_buckets = stage_to_parquet(
        member_components.groupBy("bucket")
        .agg(has_multiple_components.alias("mixed"))
        .filter("mixed"),
        "mixed-buckets",
    )
    if unresolved_buckets.isEmpty():
        return components
    unresolved_docs = (
        lookup_join(other_members, unresolved_buckets, ["bucket"], "left_semi")
        .select("doc_id")
        .distinct()
    )
    unresolved_docs = stage_to_parquet(
        sets.join(unresolved_docs, "doc_id"), "unsettled"
    )

    prefixes = _build_prefix_index(unresolved_docs, hashing.percent)
    n_candidates = INITIAL_CANDIDATES
    while not prefixes.isEmpty():
        salted_entries = _salt_prefix_entries(
            _with_components(prefixes, components), n_candidates
        )
        edges = _filter_similar_pairs(
            _generate_candidate_pairs(salted_entries, unresolved_docs, hashing.percent),
            unresolved_docs,
            hashing.percent,
        )
        if not edges.isEmpty():
            components = stage_to_parquet(
                connected_components(edges.union(components)), "components"
            )
        prefixes = salted_entries.filter("n_lanes > 1").select(prefixes.columns)
        n_candidates = n_candidates * CANDIDATE_GROWTH_FACTOR
    return components


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep the `entries` in buckets with more than one member, adding the bucket size as `count`."""
    return with_group_aggregates(entries, ["bucket"], count=count("*")).filter(
        "count > 1"
    )


def _build_shingle_sets(texts: DataFrame, hashing: MinMaxHashing) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = hashing.shingle_sets(chunk["text"])
            bitmaps = parity_bitmaps(sets)
            list_columns = {
                "shingles": sets,
                "bitmap": bitmaps,
                "parities": fold_bitmaps(bitmaps),
            }
            list_columns = {
                name: rows.as_lists() for name, rows in list_columns.items()
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "size": sets.lengths} | list_columns
            )

    schema = "doc_id BIGINT, size BIGINT, shingles ARRAY<BIGINT>, bitmap ARRAY<BIGINT>, parities ARRAY<BIGINT>"
    sets = texts.mapInArrow(shingle_batches, schema)
    return stage_to_parquet(
        sets.withColumn("set_id", monotonically_increasing_id()), "shingle-sets"
    )


def _filter_similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the similar `(source, target)` pairs, pruning by set size and full-width bitmap before verification."""
    pairs = stage_to_parquet(pairs.distinct(), "pairs")
    if pairs.isEmpty():
        return pairs
    source_size = col("of_source.size")
    target_size = col("of_target.size")
    distance = _hamming_distance(col("of_source.bitmap"), col("of_target.bitmap"))
    within_size_bound = 100 * least(source_size, target_size) >= percent * greatest(
        source_size, target_size
    )
    within_bitmap_bound = (100 + percent) * distance <= (100 - percent) * (
        source_size + target_size
    )
    return _confirmed(
        _join_pair_sets(pairs, sets, "size", "bitmap").filter(
            within_size_bound & within_bitmap_bound
        ),
        sets,
        percent,
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two parity bitmaps, XOR-folding the wider one to match the narrower."""
    width = least(size(left), size(right))
    zero = lit(0).cast("long")

    def fold_word(bitmap: Column, word_index: Column) -> Column:
        indices = sequence(word_index, size(bitmap) - 1, width)
        folded = aggregate(
            indices, zero, lambda acc, index: acc.bitwiseXOR(bitmap[index])
        )
        return when(size(bitmap) == width, bitmap[word_index]).otherwise(folded)

    def add_word_distance(acc: Column, word_index: Column) -> Column:
        return acc + bit_count(
            fold_word(left, word_index).bitwiseXOR(fold_word(right, word_index))
        )

    return aggregate(sequence(lit(0), width - 1), zero, add_word_distance)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the `(source, target)` pairs whose exact Jaccard similarity meets the `percent` threshold."""
    pairs = stage_to_parquet(pairs.select("source", "target").distinct(), "pairs")
    if pairs.isEmpty():
        return pairs
    intersection_size = size(
        array_intersect("of_source.shingles", "of_target.shingles")
    ).cast("long")
    is_similar = (100 + percent) * intersection_size >= percent * (
        col("of_source.size") + col("of_target.size")
    )
    return stage_to_parquet(
        _join_pair_sets(pairs, sets, "size", "shingles")
        .filter(is_similar)
        .select(pairs.columns),
        "links",
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Join `columns` from `sets` onto both sides of each pair as the structs `of_source` and `of_target`."""
    joined = pairs
    for side in ("source", "target"):
        side_sets = sets.select(
            col("doc_id").alias(side), struct(*columns).alias(f"of_{side}")
        )
        joined = lookup_join(joined, side_sets, [side], keys_from=pairs)
    return joined


def _passes_bitmap_filter(percent: int) -> Column:
    """Build a predicate checking that the `parities` of `of_source` and `of_target` are close enough to allow a match."""
    bit_count_exprs = (
        f"bit_count(of_source.parities[{index}] ^ of_target.parities[{index}])"
        for index in range(PARITY_WORDS)
    )
    return expr(
        f"{100 + percent} * ({' + '.join(bit_count_exprs)}) <= {100 - percent} * (of_source.size + of_target.size)"
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build the prefix filter index, with one entry per set and prefix shingle (Xiao et al., 2008).

    With shingles sorted by ascending frequency, similar sets must share a prefix shingle: from their first common
    shingle on, each needs enough remaining shingles to reach the required overlap. Boilerplate sorts last, so it
    generates no pairs. `reach` is the largest candidate set size for which the required overlap is still possible.
    """
    elements = sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = stage_to_parquet(
        elements.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    by_set = (
        lookup_join(elements, frequencies, ["shingle"])
        .repartition("set_id")
        .groupBy("set_id")
    )
    sorted_sets = by_set.agg(
        sort_array(collect_list(struct("count", "shingle")))["shingle"].alias("shared")
    )
    prefix_length = expr(
        f"CAST(greatest(size(shared) - ({percent} * size + 99) DIV 100 + 1, 0) AS INT)"
    )
    entries = sorted_sets.join(sets.drop("shingles"), "set_id").select(
        "set_id",
        "doc_id",
        "size",
        size("shared").cast("long").alias("n_shared"),
        posexplode(F.slice("shared", 1, prefix_length)).alias("position", "shingle"),
    )
    max_candidate_size = expr(
        f"(n_shared - position) * {100 + percent} DIV {percent} - size"
    )
    return stage_to_parquet(
        entries.select(
            "shingle", "set_id", "doc_id", "size", max_candidate_size.alias("reach")
        ),
        "prefixes",
    )


def _salt_prefix_entries(entries: DataFrame, n_candidates: int) -> DataFrame:
    """Salt each shingle's `entries` into `n_lanes` groups with about `n_candidates` probe entries each.

    Only entries outside the shingle's largest component are marked as probes (`seeks`), which avoids self-joining a
    large duplicate cluster. A shingle with a single salt value (`lane`) is fully resolved in this pass.
    """
    component_stats = entries.groupBy("shingle", "component").agg(
        count("*").alias("n"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        ceil((F.sum("n") - F.max("n")) / n_candidates).alias("n_lanes"),
        F.max(struct("n", "component"))["component"].alias("largest"),
        F.min("size").alias("least_size"),
    )
    shingle_stats = stage_to_parquet(shingle_stats.filter("n_lanes > 0"), "meetings")
    entries = lookup_join(entries, shingle_stats, ["shingle"]).filter(
        "reach >= least_size"
    )
    salt = pmod(xxhash64("doc_id", "shingle", lit(n_candidates)), "n_lanes")
    return stage_to_parquet(
        entries.withColumns(
            {"lane": salt, "seeks": col("component") != col("largest")}
        ),
        "lanes",
    )


def _generate_candidate_pairs(
    salted_entries: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return cross-component `(source, target)` pairs that share a shingle and salt and pass the size and bitmap filters."""
    matched_entries = lookup_join(
        salted_entries,
        salted_entries.filter("seeks").select("shingle").distinct(),
        ["shingle"],
        "left_semi",
    )
    entries = stage_to_parquet(
        matched_entries.join(sets.select("set_id", "parities"), "set_id"), "entries"
    )
    entry_struct = struct("doc_id", "component", "size", "reach", "parities")
    probes = entries.filter("seeks").select(
        "shingle", "lane", entry_struct.alias("of_source")
    )
    pairs = lookup_join(
        entries.select("shingle", "lane", "seeks", entry_struct.alias("of_target")),
        probes,
        ["shingle", "lane"],
    )
    pairs = pairs.filter(
        "of_source.component != of_target.component AND (NOT seeks OR of_source.doc_id > of_target.doc_id)"
    )
    pairs = pairs.filter(
        "of_source.size <= of_target.reach AND of_target.size <= of_source.reach"
    ).filter(_passes_bitmap_filter(percent))
    id_columns = ("of_source.doc_id", "of_target.doc_id")
    return pairs.select(
        greatest(*id_columns).alias("source"), least(*id_columns).alias("target")
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `component` column, defaulting to `doc_id` for documents with no edges."""
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))
