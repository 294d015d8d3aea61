"""Saved keyword searches over titles, descriptions and comments.

Teams save searches for known problems to automatically surface the most relevant tickets on each board.
"""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    replace,
    when,
)

from trackmill.functions.text import words
from trackmill.operators.ranking import top_per_group
from trackmill.sources.tables import read_tables

SAVED_SEARCHES = ("export timeout", "login error", "größe invoice")
TITLE_WEIGHT = 3
HITS_PER_BOARD = 10


def search_tickets(
    tickets: DataFrame,
    comments: DataFrame,
    searches: Sequence[str] = SAVED_SEARCHES,
    limit: int = HITS_PER_BOARD,
) -> DataFrame:
    """Return `(search_text, board_id, hit_rank, ticket_id, score)` for the top tickets per search and board.

    A ticket matches if every space-separated search term appears as a whole word in its title, description or
    comments (case-insensitive). Each occurrence scores 1, or `TITLE_WEIGHT` in the title; newer tickets win ties.
    All searches share a single scan of the text, and only the matching occurrences are shuffled.
    """
    terms_by_search = {
        search: sorted(set(search.lower().split())) for search in searches
    }
    if not terms_by_search or not all(terms_by_search.values()):
        raise ValueError("there must be a search, and every search needs a term")
    terms = sorted(
        {term for search_terms in terms_by_search.values() for term in search_terms}
    )

    ticket_texts = tickets.selectExpr(
        "ticket_id",
        f"stack(2, title, {TITLE_WEIGHT}, description, 1) AS (text, weight)",
    )
    comment_texts = comments.select(
        "comment_id", "ticket_id", col("body").alias("text")
    )
    comment_occurrences = (
        _find_term_occurrences(comment_texts, terms)
        .distinct()
        .withColumn("weight", lit(1))
    )
    occurrences = _find_term_occurrences(ticket_texts, terms).unionByName(
        comment_occurrences.drop("comment_id")
    )

    scores = map_from_arrays(
        lit(list(terms_by_search)), array(*map(_score, terms_by_search.values()))
    )
    matches = (
        occurrences.groupBy("ticket_id")
        .agg(scores.alias("scores"))
        .select("ticket_id", explode("scores").alias("search_text", "score"))
        .filter(col("score").isNotNull())
        .join(tickets.select("ticket_id", "board_id", "created_at"), "ticket_id")
    )
    rank_order = [desc("score"), desc("created_at"), asc("ticket_id")]
    hits = top_per_group(
        matches, ["search_text", "board_id"], rank_order, limit, "hit_rank"
    )
    return hits.select("search_text", "board_id", "hit_rank", "ticket_id", "score")


def _find_term_occurrences(texts: DataFrame, terms: list[str]) -> DataFrame:
    """Tokenize `text` and replace it with one `(position, term)` row per token found in `terms`."""
    # Prefilter before tokenizing, since most texts contain no search term. Normalize the Greek sigma,
    # the only character whose lowercase form depends on context.
    normalized_text = replace(lower("text"), lit("ς"), lit("σ"))
    texts = texts.filter(
        normalized_text.rlike(
            "|".join(re.escape(term.replace("ς", "σ")) for term in terms)
        )
    )
    tokens = texts.select(
        "*", posexplode(words("text")).alias("position", "term")
    ).drop("text")
    return tokens.withColumn("term", lower("term")).filter(col("term").isin(terms))


def _score(terms: list[str]) -> Column:
    """Sum the weights of `terms`. A missing term has a null sum, which makes the whole score null."""
    return reduce(
        operator.add,
        (F.sum(when(col("term") == term, col("weight"))) for term in terms),
    )


def ticket_search(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Sequence[str] = SAVED_SEARCHES,
    limit: int = HITS_PER_BOARD,
) -> DataFrame:
    """Run the saved searches and return the top-ranked tickets for each board."""
    return search_tickets(
        *read_tables(spark, data_dir, "tickets", "ticket_comments"), searches, limit
    )
