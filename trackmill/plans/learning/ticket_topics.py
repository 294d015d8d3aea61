"""Unsupervised topic modelling of ticket text, for an overview that does not rely on reporters' labels.

Topics are seeded from the co-occurrence matrix of the most frequent words: its leading eigenvectors embed each word,
and the words farthest apart in that space each anchor a topic. A few naive Bayes iterations then refine the topics over
the full vocabulary. There is no randomness and all sums are over integers, so the result is deterministic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    expr,
    floor,
    lit,
    log,
    lower,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from trackmill.functions.text import words
from trackmill.operators.ranking import top_per_group
from trackmill.operators.skew import lookup_join
from trackmill.runtime.scratch import materialize
from trackmill.sources.tables import read_table

N_TOPICS = 10
N_KEYWORDS = 5
N_SEED_WORDS = 256
N_ITERATIONS = 2
# Each topic's word counts are smoothed with the corpus-wide counts, scaled to this fraction of an average topic.
SMOOTHING = 0.5
# Scale factor for storing weights and log-probabilities as fixed-point integers.
FIXED_POINT_SCALE = 1 << 20


def find_topics(tickets: DataFrame, n_topics: int = N_TOPICS) -> DataFrame:
    """Return `(ticket_id, topic_id, topic_size, keywords)` per ticket; the last three are null if it has no words.

    A topic's id is its smallest ticket id. Its keywords are the words whose relative document frequency in the topic
    most exceeds that across all tickets with words.
    """
    tokens = transform(
        words(concat_ws(" ", "title", "description")), lambda word: lower(word)
    )
    ticket_words = materialize(
        tickets.select("ticket_id", array_distinct(tokens).alias("words")), "bags"
    )
    postings = ticket_words.select("ticket_id", explode("words").alias("word"))
    assignments = _assign_topics(
        postings, _initial_affinities(postings, n_topics), list(range(n_topics))
    )
    for _ in range(N_ITERATIONS):
        if word_totals := dict(
            assignments.groupBy("topic").agg(F.sum("n_words")).collect()
        ):
            assignments = _assign_topics(
                postings,
                _word_log_probabilities(
                    _document_frequencies(ticket_words, assignments), word_totals
                ),
                sorted(word_totals),
            )

    topics = assignments.groupBy("topic").agg(
        F.min("ticket_id").alias("topic_id"), count("*").alias("topic_size")
    )
    topics = materialize(topics, "topics")
    topics = topics.join(
        _extract_keywords(
            materialize(_document_frequencies(ticket_words, assignments), "holders"),
            topics,
            assignments.count(),
        ),
        "topic",
    )
    enriched = assignments.join(broadcast(topics), "topic").drop("topic", "n_words")
    return ticket_words.select("ticket_id").join(enriched, "ticket_id", "left")


def ticket_topics(
    spark: SparkSession, data_dir: str, *, topics: int = N_TOPICS
) -> DataFrame:
    """Cluster tickets into topics by their text and label each topic with keywords."""
    return find_topics(read_table(spark, data_dir, "tickets"), topics)


def _initial_affinities(postings: DataFrame, n_topics: int) -> DataFrame:
    """Return `(word, affinities)` with one initial score per topic for each of the most frequent words."""
    spark = postings.sparkSession
    seed_words = (
        postings.groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .limit(N_SEED_WORDS)
        .toArrow()["word"]
    )
    word_ids = spark.createDataFrame(
        pa.table({"word": seed_words, "number": np.arange(len(seed_words))})
    )
    encoded = (
        postings.join(broadcast(word_ids), "word")
        .groupBy("ticket_id")
        .agg(collect_list("number").alias("held"))
    )
    # Long tickets produce many word pairs, so down-weight each pair by the ticket's seed word count.
    pairs = encoded.select(
        "held",
        expr(f"{FIXED_POINT_SCALE} DIV size(held) AS weight"),
        explode("held").alias("one"),
    )
    pairs = pairs.select("weight", "one", explode("held").alias("other")).filter(
        "one < other"
    )
    cooccurrence = np.zeros((len(seed_words), len(seed_words)))
    i, j, weight = (
        column.to_numpy()
        for column in pairs.groupBy("one", "other").sum("weight").toArrow().columns
    )
    cooccurrence[i, j] = cooccurrence[j, i] = weight
    affinities = pa.array(
        _anchor_word_affinities(cooccurrence, n_topics).tolist(), pa.list_(pa.int64())
    )
    return spark.createDataFrame(
        pa.table({"word": seed_words, "affinities": affinities})
    )


def _anchor_word_affinities(cooccurrence: np.ndarray, n_topics: int) -> np.ndarray:
    """Compute the word-by-topic affinity matrix from the weighted `cooccurrence` matrix."""
    if n_topics == 1 or not cooccurrence.any():
        return np.zeros((len(cooccurrence), n_topics), int)
    totals = cooccurrence.sum(axis=0)
    expected = np.outer(totals, totals) / totals.sum()
    eigenvalues, eigenvectors = np.linalg.eigh(
        (cooccurrence - expected) / np.sqrt(expected + 1)
    )
    embeddings = (eigenvectors * eigenvalues)[:, 1 - n_topics :]
    norms = np.linalg.norm(embeddings, axis=1)
    directions = embeddings / (norms[:, None] + 1e-12)
    anchors = []
    distances = np.ones(len(cooccurrence))
    for _ in range(n_topics):
        anchors.append(directions[np.argmax(distances * norms)])
        distances = np.minimum(distances, 1 - directions @ anchors[-1])
    return np.rint(
        FIXED_POINT_SCALE
        * embeddings
        / np.sqrt(totals[:, None] + 1)
        @ np.transpose(anchors)
    ).astype(int)


def _assign_topics(
    postings: DataFrame, affinities: DataFrame, topics: list[int]
) -> DataFrame:
    """Return `(ticket_id, n_words, topic)` with each ticket's top-scoring topic. Ties go to the first in `topics`."""
    scores = array(
        *(coalesce(F.sum(col("affinities")[i]), lit(0)) for i in range(len(topics)))
    )
    by_ticket = lookup_join(postings, affinities, ["word"], "left").groupBy("ticket_id")
    scored = by_ticket.agg(count("*").alias("n_words"), scores.alias("scores"))
    best_topic = element_at(
        lit(topics), array_position("scores", array_max("scores")).cast("int")
    )
    return materialize(
        scored.select("ticket_id", "n_words", best_topic.alias("topic")), "placed"
    )


def _document_frequencies(ticket_words: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each `word` with its document frequency, overall (`holders`) and per topic (sparse map `by_topic`)."""
    grouped = (
        ticket_words.join(assignments, "ticket_id")
        .select("topic", explode("words").alias("word"))
        .groupBy("word", "topic")
    )
    by_topic = map_from_entries(collect_list(struct("topic", "count"))).alias(
        "by_topic"
    )
    return (
        grouped.count().groupBy("word").agg(F.sum("count").alias("holders"), by_topic)
    )


def _word_log_probabilities(
    doc_freqs: DataFrame, word_totals: dict[int, int]
) -> DataFrame:
    """Compute each word's smoothed log-probability under each topic, given the total word count per topic."""
    prior = SMOOTHING / len(word_totals)
    probabilities = (
        (
            coalesce(try_element_at("by_topic", lit(topic)), lit(0))
            + prior * col("holders")
        )
        / (word_totals[topic] + prior * sum(word_totals.values()))
        for topic in sorted(word_totals)
    )
    return doc_freqs.select(
        "word",
        array(*(floor(FIXED_POINT_SCALE * log(p)) for p in probabilities)).alias(
            "affinities"
        ),
    )


def _extract_keywords(
    doc_freqs: DataFrame, topics: DataFrame, n_tickets: int
) -> DataFrame:
    topic_words = doc_freqs.select(
        "word", "holders", explode("by_topic").alias("topic", "count")
    ).join(topics, "topic")
    score = col("count") / col("topic_size") - col("holders") / max(n_tickets, 1)
    top_words = top_per_group(
        topic_words, ["topic"], [score.desc(), asc("word")], N_KEYWORDS, "place"
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        array_join(sorted_words, " ").alias("keywords")
    )
