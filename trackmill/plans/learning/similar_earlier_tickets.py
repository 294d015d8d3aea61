"""Find the most similar earlier tickets on each ticket's board, so that known answers can be reused.

Similarity is the cosine of TF-IDF vectors, a sum of one weight product per shared word. Most pairs on a board share
some word, but the best matches nearly always get much of their similarity from a single one. The search uses this to
prune candidates:

1. Each word's postings are bucketed into weight bands. A ticket's threshold is raised from the minimum similarity to a
   lower bound that enough earlier tickets reach on one word alone, derived from each band's earliest creation times.
2. A pair becomes a candidate only through a word whose product reaches a given fraction of that threshold. Tickets
   with the same top-weighted words are candidates too, so that near-duplicates of long texts are found.
3. Candidates whose partial score over those words reaches a second, larger fraction are scored in full. The threshold
   is raised further as matches are found.

Candidate pairs far outnumber tickets, so they are never shuffled or written. Each board is split into blocks of bounded
size, each pair of blocks forms a tile for one task, and the task emits only each ticket's top matches. When there are
so many candidates that pruning saves nothing, the task screens all pairs instead and misses none.

The pruning ratios are calibrated on the data: an exact search runs on a bounded sample of tickets, and the largest
ratios that reach the target recall are chosen. Every ticket is queried, and all similarities are exact.
"""

import logging
import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_intersect,
    array_position,
    arrays_overlap,
    asc,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lower,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from trackmill.functions.text import words
from trackmill.operators.ranking import top_per_group
from trackmill.operators.skew import lookup_join, prefilter_by_keys, shuffle_partitions
from trackmill.plans.learning.block_search import Tile
from trackmill.runtime.scratch import materialize
from trackmill.runtime.shipping import distribute_package
from trackmill.session import scoped_settings
from trackmill.sources.tables import read_table

log = logging.getLogger(__name__)

MIN_SIMILARITY = 0.3
MAX_MATCHES = 3
RECALL = 0.98
SAMPLED_TICKETS = 1000
# Each weight band spans two consecutive powers of this ratio.
BAND_RATIO = 0.8
LEADING_WORDS = 4
# Each set of three leading (top-weighted) words is an extra index entry, marked by a weight no real word can reach.
LEADING_WEIGHT = 2.0
FLOAT_TOLERANCE = 1e-9
# Target number of tickets per word-count task.
TICKETS_PER_TASK = 50_000
# Target total number of words across the vectors of one block.
BLOCK_WORDS = 1_000_000
NO_BLOCK = -1
# Without this, the shuffle files of completed steps stay on disk until the JVM happens to run garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

PAIR_KEY = ["ticket_id", "similar_ticket_id"]
TILE = ["board_id", "low", "high"]
SCORED_SCHEMA = "ticket_id BIGINT, similar_ticket_id BIGINT, created_at TIMESTAMP_NTZ, similarity DOUBLE"


class PruningRatios(NamedTuple):
    """Fractions of a ticket's similarity threshold that a pair must reach to survive pruning.

    One word must contribute `meet` for the pair to become a candidate, and all such words must sum to `compare` for it
    to be scored in full. The defaults cap the calibrated ratios, even when the sample has few matches.
    """

    meet: float = 0.25
    compare: float = 0.35


EXACT_RATIOS = PruningRatios(meet=0.0, compare=1 - FLOAT_TOLERANCE)


def vectorize_tickets(tickets: DataFrame) -> DataFrame:
    """Return `(ticket_id, board_id, created_at, vector)` with L2-normalized TF-IDF vectors.

    Entries are `(weight, word)` structs in descending weight order. A word unique to one ticket counts towards the
    norm but is omitted from the vector.
    """
    token = explode(words(concat_ws(" ", "title", "description"))).alias("word")
    ticket_cols = ["ticket_id", "board_id", "created_at"]
    n_tickets = tickets.count()
    # Repartition before tokenizing: the raw text is smaller to shuffle than its word counts.
    texts = tickets.repartition(
        max(shuffle_partitions(tickets), n_tickets // TICKETS_PER_TASK), "ticket_id"
    )
    counts = (
        texts.select(*ticket_cols, token)
        .groupBy(*ticket_cols, xxhash64(lower("word")).alias("word"))
        .count()
    )
    counts = materialize(counts, "word-counts")
    doc_freqs = materialize(
        counts.groupBy("word").agg(count("*").alias("holders")), "holders"
    )
    tf_idf = col("count") * F.log(n_tickets / col("holders"))
    vectors = (
        lookup_join(counts, doc_freqs, ["word"])
        .withColumn("weight", tf_idf)
        .filter("weight > 0")
        .groupBy(*ticket_cols)
    )
    shared_words = collect_list(when(col("holders") > 1, struct("weight", "word")))
    # Decimal sums are order-independent, so identical texts get identical vectors.
    norm = sqrt(F.sum(F.pow("weight", 2).cast("decimal(38, 18)")))
    vectors = vectors.agg(
        sort_array(shared_words, asc=False).alias("vector"), norm.alias("length")
    ).filter("length > 0")
    normalized = transform(
        "vector",
        lambda entry: entry.withField("weight", entry["weight"] / col("length")),
    )
    return vectors.select(*ticket_cols, normalized.alias("vector"))


class TicketIndex:
    """Index of ticket vectors, in blocks of about `block_words` words, for finding up to `limit` matches per ticket.

    Among tickets with identical vectors only the oldest `limit` can be a match, so the rest are flagged as `spare`.
    """

    def __init__(
        self,
        tickets: DataFrame,
        limit: int = MAX_MATCHES,
        block_words: int = BLOCK_WORDS,
    ):
        self._limit = limit
        self._block_words = block_words
        self._vectors = vectors = materialize(
            vectorize_tickets(tickets), "vectors"
        ).filter(size("vector") > 0)
        fingerprints = vectors.withColumns(
            {"wording": xxhash64("vector"), "n_words": size("vector")}
        )
        fingerprints = materialize(fingerprints.drop("vector"), "wordings")
        oldest_first = [asc("created_at"), asc("ticket_id")]
        earliest = top_per_group(
            fingerprints, ["board_id", "wording"], oldest_first, limit, "nth"
        )
        duplicates = fingerprints.join(earliest, "ticket_id", "left_anti").select(
            "ticket_id", lit(True).alias("spare")
        )
        self._spare = materialize(duplicates, "spare-copies")
        boards = fingerprints.groupBy("board_id").agg(
            F.sum("n_words").alias("board_words")
        )
        self._boards = materialize(
            boards.withColumn("n_blocks", ceil(col("board_words") / block_words)),
            "boards",
        )
        totals = self._boards.agg(
            F.sum("board_words"), F.sum(col("board_words") * col("n_blocks"))
        ).first()
        self._n_words, self._n_tiled_words = (total or 1 for total in totals)
        self.thresholds = materialize(self._risen_thresholds(), "thresholds")

    def measure_shares(
        self, recall: float = RECALL, sample_size: int = SAMPLED_TICKETS
    ) -> PruningRatios:
        """Calibrate the pruning ratios to reach `recall` on `sample_size` tickets. Each may cause half the misses."""
        sample = (
            self._vectors.select("ticket_id")
            .orderBy(xxhash64("ticket_id"), "ticket_id")
            .limit(sample_size)
        )
        matches = self._with_thresholds(
            self.best_of(self.candidates(EXACT_RATIOS, materialize(sample, "sample")))
        )
        # The ratios must hold at the highest possible threshold, which is the similarity of the last-ranked match.
        kth_score = F.max(when(col("match_rank") == self._limit, col("similarity")))
        matches = matches.withColumn(
            "threshold",
            greatest("threshold", kth_score.over(Window.partitionBy("ticket_id"))),
        )
        word_ratios = transform(
            "products",
            lambda product: product / col("threshold") * (1 - FLOAT_TOLERANCE),
        )
        matches = [match for (match,) in matches.select(word_ratios).collect()]
        max_misses = math.floor(len(matches) * (1 - recall))
        meet_ratio = min(
            [PruningRatios().meet, *sorted(map(max, matches))[max_misses // 2 :]]
        )
        partial_scores = sorted(
            sum(ratio for ratio in match if ratio >= meet_ratio) for match in matches
        )
        ratios = PruningRatios(
            meet_ratio, min([PruningRatios().compare, *partial_scores[max_misses:]])
        )
        log.info("%d sampled matches give %s", len(matches), ratios)
        return ratios

    def candidates(
        self, ratios: PruningRatios, query_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return the id pairs from `matches`. Better pairs may be missed unless `ratios` is `EXACT_RATIOS`."""
        return self.matches(ratios, query_ids).select(PAIR_KEY)

    def matches(
        self, ratios: PruningRatios, query_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return the top pairs found under `ratios`, with `match_rank` and `similarity`.

        All tickets are queried unless `query_ids(ticket_id)` is given. Each vector is replicated to one tile per block
        of its board. The tiles are searched in passes, each of which shuffles about one copy of all vectors.
        """
        if query_ids is None:
            tiles, n_passes = self._seeking(self._vectors), round(
                self._n_tiled_words / self._n_words
            )
        else:
            queries = self._seeking(
                self._vectors.join(query_ids, "ticket_id", "left_semi")
            )
            index_cols = {
                "seeks": lit(NO_BLOCK),
                "low": col("home"),
                "high": col("home"),
            }
            query_cols = {
                "block": lit(NO_BLOCK),
                "low": col("seeks"),
                "high": col("seeks"),
            }
            tiles = (
                self._in_blocks(self._vectors)
                .withColumns(index_cols)
                .unionByName(queries.withColumns(query_cols))
            )
            n_passes = 1
        pass_id = pmod(xxhash64(*TILE), lit(n_passes))
        results = [
            materialize(self._search(tiles.filter(pass_id == n), ratios), "matches")
            for n in range(n_passes)
        ]
        return self._ranked(reduce(DataFrame.union, results)).select(
            *PAIR_KEY, "match_rank", "similarity"
        )

    def best_of(self, pairs: DataFrame) -> DataFrame:
        """Score distinct `pairs` and return the top ones with `match_rank`, `similarity` and per-word `products`."""
        pairs = materialize(pairs, "pairs")
        candidates = self._vectors.selectExpr(
            "ticket_id AS similar_ticket_id", "created_at", "vector AS other"
        )
        queries = prefilter_by_keys(
            self._vectors.select("ticket_id", "vector"), pairs, ["ticket_id"]
        )
        joined = lookup_join(
            pairs,
            prefilter_by_keys(candidates, pairs, ["similar_ticket_id"]),
            ["similar_ticket_id"],
        )
        joined = lookup_join(joined, queries, ["ticket_id"], keys_from=pairs)

        def multiply_weights(word: Column) -> Column:
            query_idx, other_idx = (
                array_position(f"{side}.word", word).cast("int") - 1
                for side in ("vector", "other")
            )
            return (
                col("vector")[query_idx]["weight"] * col("other")[other_idx]["weight"]
            )

        joined = joined.withColumn(
            "products",
            transform(array_intersect("vector.word", "other.word"), multiply_weights),
        )
        has_leading_match = arrays_overlap(
            _leading_words("vector")["word"], _leading_words("other")["word"]
        )
        cosine = aggregate("products", lit(0.0), lambda acc, product: acc + product)
        scored = joined.select(
            *PAIR_KEY,
            "created_at",
            least(cosine, lit(1.0)).alias("similarity"),
            array_append(
                "products", when(has_leading_match, LEADING_WEIGHT**2).otherwise(0)
            ).alias("products"),
        )
        return self._ranked(scored).filter(col("similarity") >= MIN_SIMILARITY)

    def _ranked(self, scored: DataFrame) -> DataFrame:
        best_first = [desc("similarity"), asc("created_at"), asc("similar_ticket_id")]
        return top_per_group(
            scored, ["ticket_id"], best_first, self._limit, "match_rank"
        )

    def _in_blocks(self, vectors: DataFrame) -> DataFrame:
        """Add each vector's `threshold`, its hashed `home` block and the `block` that indexes it (none if `spare`)."""
        flagged = lookup_join(
            self._with_thresholds(vectors),
            self._spare,
            ["ticket_id"],
            "left",
            keys_from=vectors,
        )
        block_id = pmod(xxhash64("board_id", "ticket_id"), "n_blocks")
        joined = lookup_join(flagged, self._boards, ["board_id"], keys_from=vectors)
        return joined.withColumns(
            {
                "home": block_id,
                "block": when(isnull("spare"), block_id).otherwise(NO_BLOCK),
            }
        )

    def _seeking(self, vectors: DataFrame) -> DataFrame:
        """Explode each vector to one row per block to search (`seeks`), in the `TILE` of that block and its own."""
        target_block = explode(sequence(lit(0), col("n_blocks") - 1))
        tile_cols = {"low": least("home", "seeks"), "high": greatest("home", "seeks")}
        return (
            self._in_blocks(vectors)
            .withColumn("seeks", target_block)
            .withColumns(tile_cols)
        )

    def _search(self, tiles: DataFrame, ratios: PruningRatios) -> DataFrame:
        """Return each ticket's top matches in `tiles` as rows of `SCORED_SCHEMA`."""
        distribute_package(tiles.sparkSession)
        limit, (meet_ratio, compare_ratio) = self._limit, ratios
        # Tiles are compute-heavy for their size, so use enough partitions for most large tiles to get their own.
        n_partitions = max(
            shuffle_partitions(tiles), 2 * self._n_words // self._block_words
        )
        rows = tiles.repartition(n_partitions, *TILE).select(
            *TILE,
            "ticket_id",
            "created_at",
            "block",
            "seeks",
            greatest(col("threshold") - FLOAT_TOLERANCE, lit(MIN_SIMILARITY)).alias(
                "threshold"
            ),
            size("vector").alias("n_words"),
            concat("vector", _leading_words("vector")).alias("entries"),
        )
        scored = rows.groupBy(*TILE).applyInArrow(
            lambda tile: Tile(tile, limit).matches(meet_ratio, compare_ratio),
            SCORED_SCHEMA,
        )
        return self._ranked(scored).drop("match_rank")

    def _risen_thresholds(self) -> DataFrame:
        """Return `(ticket_id, threshold)` where one word alone puts `limit` earlier tickets above `MIN_SIMILARITY`."""
        postings = self._vectors.select(
            "ticket_id", "board_id", "created_at", inline("vector")
        )
        banded = postings.filter(col("weight") > MIN_SIMILARITY).withColumn(
            "band", _weight_band(col("weight"))
        )
        earliest = top_per_group(
            banded,
            ["board_id", "word", "band"],
            [asc("created_at")],
            self._limit,
            "nth",
        )
        full_at = col("created_at").alias("full_at")
        min_weight = F.pow(BAND_RATIO, col("band") + 1).alias("floor")
        full_bands = earliest.filter(col("nth") == self._limit).select(
            "board_id", "word", full_at, min_weight
        )
        lower_bounds = (
            lookup_join(banded, full_bands, ["board_id", "word"])
            .filter("full_at < created_at")
            .groupBy("ticket_id")
        )
        lower_bounds = lower_bounds.agg(
            F.max(col("weight") * col("floor")).alias("threshold")
        )
        return lower_bounds.filter(col("threshold") > MIN_SIMILARITY)

    def _with_thresholds(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.thresholds, ["ticket_id"], "left").fillna(
            {"threshold": MIN_SIMILARITY}
        )


def find_similar_tickets(
    tickets: DataFrame, limit: int = MAX_MATCHES, recall: float = RECALL
) -> DataFrame:
    """Return `(ticket_id, similar_ticket_id, match_rank, similarity)` for each ticket's top `limit` matches.

    The search is approximate and finds about `recall` of the true matches. Ties go to the older ticket.
    """
    with scoped_settings(tickets.sparkSession, SHUFFLE_CLEANUP_CONF):
        index = TicketIndex(tickets, limit)
        return index.matches(index.measure_shares(recall))


def similar_earlier_tickets(
    spark: SparkSession, data_dir: str, *, limit: int = MAX_MATCHES
) -> DataFrame:
    """For each ticket, list the earlier tickets on its board with the most similar text."""
    return find_similar_tickets(read_table(spark, data_dir, "tickets"), limit)


def _weight_band(weight: Column) -> Column:
    return greatest(floor(F.log(weight) / math.log(BAND_RATIO)), lit(0))


def _leading_words(vector_col: str) -> Column:
    """Build one index entry per leave-one-out combination of the vector's top-weighted words."""
    top_words = F.slice(
        f"{vector_col}.word",
        1,
        when(size(vector_col) > LEADING_WORDS, LEADING_WORDS).otherwise(0),
    )
    combined_hash = aggregate(
        top_words, lit(0).cast("long"), lambda acc, word: acc.bitwiseXOR(word)
    )
    weight = lit(LEADING_WEIGHT).alias("weight")
    return transform(
        top_words,
        lambda word: struct(weight, combined_hash.bitwiseXOR(word).alias("word")),
    )
