"""Exact BM25 search using MaxScore with term-pair upper bounds.

The index is partitioned by document, so building it shuffles only term counts and frequent terms do not cause skew.
It stores intersection lists for the most frequent term pairs in a query log (see `index_segments`). Queries are sent
to all segments in bounded batches. Each task carries its score thresholds across segments and returns only its local
top-k documents. An index can be saved and reused to amortize the build cost over many query runs.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    col,
    collect_set,
    desc,
    floor,
    inline,
    log,
    size,
    sort_array,
    struct,
)

from trackmill.llm.arrays import RaggedArray, split_batches, rebatch
from trackmill.llm.corpus import (
    BLOCK_SETTINGS,
    repartition_if_small,
    stage_to_parquet,
    stage_blocks,
    select_texts,
)
from trackmill.llm.index_segments import (
    MAX_DOCUMENTS,
    SEGMENT_SCHEMA,
    Bm25,
    Hits,
    Query,
    Segment,
    TermPairs,
    build_segment,
    build_postings,
    tokenize_terms,
)
from trackmill.operators.ranking import top_per_group
from trackmill.operators.skew import lookup_join, prefilter_by_keys
from trackmill.runtime.files import Folder

SEGMENT_BYTES = 8 << 20
# These two limits cap the data sent to each task. Neither affects search results.
MAX_PAIRS = 1 << 16
TERMS_PER_BLOCK = 1 << 18

HITS_SCHEMA = (
    "query_id BIGINT, doc_ids ARRAY<BIGINT>, scores ARRAY<BIGINT>, n_visited BIGINT"
)
# Written last when saving an index, so it also serves as the completion marker.
PAIRS_FILE = "pairs.json"


@dataclass(frozen=True)
class SearchIndex:
    """A BM25 index: the `weights(term, weight)` IDF table, the `segments`, and the term `pairs` they index."""

    weights: DataFrame
    segments: DataFrame
    pairs: TermPairs


def build_index(
    documents: DataFrame,
    query_log: DataFrame,
    ranking: Bm25 = Bm25(),
    max_pairs: int = MAX_PAIRS,
    segment_bytes: int = SEGMENT_BYTES,
) -> SearchIndex:
    """Index all terms in `documents`, plus the term pairs that most benefit the queries in `query_log`.

    Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts with no terms,
    including null and empty texts, are excluded from corpus statistics and never match. A very long text produces a
    larger segment. Duplicate rows are indexed as separate documents.
    """
    texts = repartition_if_small(select_texts(documents))
    schema = "term STRING, n_holders BIGINT, n_uses BIGINT, n_openings BIGINT"
    counts = texts.select("text").mapInArrow(
        partial(_count_terms, segment_bytes), schema
    )
    counts = stage_to_parquet(
        counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in counts.columns[1:])
        ),
        "terms",
    )
    n_documents, n_terms = (
        total or 0 for total in counts.agg(F.sum("n_openings"), F.sum("n_uses")).first()
    )
    idf = floor(1000 * log((2 * n_documents + 2) / (2 * col("n_holders") + 1)))
    weights = counts.select("term", idf.alias("weight"))
    pairs = _frequent_pairs(_weight_query_terms(query_log, weights), max_pairs)

    def build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, segment_bytes, MAX_DOCUMENTS):
            tokens = tokenize_terms(chunk["text"])
            norms = ranking.norms(tokens.codes.lengths, n_documents, n_terms)
            yield build_segment(chunk["doc_id"].to_numpy(), tokens, norms, pairs)

    return SearchIndex(
        weights,
        stage_blocks(texts.mapInArrow(build_segments, SEGMENT_SCHEMA), "segments"),
        pairs,
    )


def save_index(index: SearchIndex, path: str) -> None:
    """Save `index` to the directory `path` for reuse across applications. Fails if an index already exists there."""
    index.weights.write.parquet(f"{path}/weights", compression="zstd")
    index.segments.write.options(**BLOCK_SETTINGS).parquet(
        f"{path}/segments", compression="zstd"
    )
    pairs = {name: values.tolist() for name, values in index.pairs._asdict().items()}
    Folder(index.segments.sparkSession, path).publish_text(
        PAIRS_FILE, json.dumps(pairs)
    )


def load_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load an index written by `save_index`. Raises `FileNotFoundError` if it is missing or incomplete."""
    folder = Folder(spark, path)
    if not folder.has_file(PAIRS_FILE):
        raise FileNotFoundError(f"{path} holds no complete search index")
    return SearchIndex(
        spark.read.parquet(f"{path}/weights"),
        spark.read.parquet(f"{path}/segments"),
        TermPairs.from_lists(**json.loads(folder.read_text(PAIRS_FILE))),
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    limit: int,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return `(query_id, rank, doc_id, score)` for the top `limit` documents per query in `queries(query_id, text)`.

    Only positive scores are returned, so a query with no indexed terms produces no rows. Ties are broken by ascending
    `doc_id`. Terms are deduplicated within a query. Rows with the same `query_id` are merged into one query, and rows
    with a null `query_id` are dropped. Queries do not need to appear in the query log used to build the index.
    """
    if limit < 1:
        raise ValueError("the limit must be at least 1")
    hits = search_partitions(index, queries, limit, terms_per_block)
    hits = hits.select(
        "query_id", inline(arrays_zip("doc_ids", "scores")).alias("doc_id", "score")
    )
    top_hits = top_per_group(
        hits, ["query_id"], [desc("score"), asc("doc_id")], limit, "rank"
    )
    return top_hits.select("query_id", "rank", "doc_id", "score")


def search_partitions(
    index: SearchIndex,
    queries: DataFrame,
    limit: int,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return one `HITS_SCHEMA` row per query and partition with the top hits and the number of postings visited."""
    results = [index.segments.sparkSession.createDataFrame([], HITS_SCHEMA).limit(0)]
    for query_batch in _batch_queries(
        _weight_query_terms(queries, index.weights).toLocalIterator(), terms_per_block
    ):
        search_fn = partial(
            _search_partition, *_encode_queries(query_batch, index.pairs), limit
        )
        results.append(
            stage_to_parquet(index.segments.mapInArrow(search_fn, HITS_SCHEMA), "hits")
        )
    return reduce(DataFrame.union, results)


def _count_terms(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per term: document frequency, total occurrences, and documents starting with the term."""
    for chunk in rebatch(batches, segment_bytes, MAX_DOCUMENTS):
        tokens = tokenize_terms(chunk["text"])
        term_ids, offsets = tokens.codes
        term_id_arrays = (
            build_postings(tokens)[0] >> 16,
            term_ids,
            term_ids[offsets[:-1][tokens.codes.lengths > 0]],
        )
        counts = [
            np.bincount(ids, minlength=len(tokens.vocabulary)) for ids in term_id_arrays
        ]
        batch = pa.record_batch(
            [tokens.vocabulary, *counts], ["term", "n_holders", "n_uses", "n_openings"]
        )
        yield batch.filter(counts[0] > 0)


def _weight_query_terms(queries: DataFrame, weights: DataFrame) -> DataFrame:
    """Return `query_id` and `terms`, the distinct `(weight, term)` structs with positive weight, rarest first."""

    def tokenize_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            term_ids, vocabulary = tokenize_terms(chunk["text"])
            query_ids = chunk["doc_id"].take(term_ids.owners())
            yield pa.record_batch(
                {"query_id": query_ids, "term": vocabulary.take(term_ids.values)}
            )

    texts = select_texts(queries.select(col("query_id").alias("doc_id"), "text"))
    terms = stage_to_parquet(
        texts.mapInArrow(tokenize_queries, "query_id BIGINT, term STRING"),
        "query-terms",
    )
    weighted_terms = lookup_join(
        terms, prefilter_by_keys(weights, terms, ["term"]), ["term"]
    ).filter("weight > 0")
    sorted_terms = sort_array(collect_set(struct("weight", "term")), asc=False)
    return weighted_terms.groupBy("query_id").agg(sorted_terms.alias("terms"))


def _frequent_pairs(query_log: DataFrame, max_pairs: int) -> TermPairs:
    """Return the most frequent pairs of terms that are adjacent in query evaluation order (rarest first)."""
    adjacent_terms = arrays_zip("terms", F.slice("terms", 2, size("terms")))
    pairs = query_log.select(inline(adjacent_terms).alias("rarer", "commoner")).filter(
        "commoner IS NOT NULL"
    )
    pairs = (
        pairs.groupBy("rarer", "commoner")
        .count()
        .orderBy(desc("count"), "rarer", "commoner")
        .limit(max_pairs)
    )
    term_to_id = {}
    pair_term_ids = [
        term_to_id.setdefault(entry, len(term_to_id))
        for pair in pairs.drop("count").collect()
        for entry in pair
    ]
    return TermPairs.from_lists(
        [entry.term for entry in term_to_id],
        [entry.weight for entry in term_to_id],
        pair_term_ids,
    )


def _batch_queries(queries: Iterable[Row], terms_per_block: int) -> Iterator[list[Row]]:
    query_batch, n_terms = [], 0
    for query in queries:
        query_batch.append(query)
        n_terms += len(query.terms)
        if n_terms >= terms_per_block:
            yield query_batch
            query_batch, n_terms = [], 0
    if query_batch:
        yield query_batch


def _encode_queries(
    query_batch: Sequence[Row], pairs: TermPairs
) -> tuple[pa.Array, dict[int, Query]]:
    """Return the batch's distinct terms and its dictionary-encoded queries, keyed by query ID."""
    pair_terms = pairs.terms.to_pylist()
    pair_to_id = {
        (pair_terms[left], pair_terms[right]): pair_id
        for pair_id, (left, right) in enumerate(pairs.ends.tolist())
    }
    term_to_id, queries = {}, {}
    for query in query_batch:
        weights, terms = zip(*query.terms, strict=True)
        term_ids = [term_to_id.setdefault(term, len(term_to_id)) for term in terms]
        pair_ids = [pair_to_id.get(pair) for pair in pairwise((*terms, None))]
        queries[query.query_id] = Query(np.array(term_ids), np.array(weights), pair_ids)
    return pa.array(list(term_to_id), pa.string()), queries


def _search_partition(
    terms: pa.Array,
    queries: dict[int, Query],
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    top_hits = {}
    for batch in batches:
        for row in batch.to_struct_array():
            segment = Segment(row, terms)
            top_hits = {
                query_id: segment.search(query, top_hits.get(query_id, Hits()), limit)
                for query_id, query in queries.items()
            }
    if top_hits:
        doc_ids, scores, n_visited = zip(*top_hits.values(), strict=True)
        list_columns = (
            RaggedArray.from_rows(rows).as_lists() for rows in (doc_ids, scores)
        )
        yield pa.record_batch(
            [list(top_hits), *list_columns, np.array(n_visited)],
            ["query_id", *Hits._fields],
        )
