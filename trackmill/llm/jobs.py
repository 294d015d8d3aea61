"""Job entry points that run each operator with its production settings on the corpus tables in a data directory."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, length, lit, posexplode, sha2, size

from trackmill.llm.boosted_rules import fit_quality_trees, classify_documents
from trackmill.llm.corpus import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_quality_labels,
    stage_to_parquet,
)
from trackmill.llm.exact_dedup import mark_exact_duplicates
from trackmill.llm.harmonic_packing import pack_documents
from trackmill.llm.kd_sharding import plan_shards
from trackmill.llm.lexical_search import build_index, search
from trackmill.llm.near_dedup import group_near_duplicates
from trackmill.llm.piece_coding import encode_pieces
from trackmill.llm.pseudo_likelihood import score_corpus
from trackmill.llm.rule_ensemble import (
    SCORE_THRESHOLD,
    RuleEnsemble,
    fit_rule_ensemble,
    score_documents,
)
from trackmill.llm.suffix_dedup import find_repeated_spans
from trackmill.llm.token_files import read_token_files, write_token_files
from trackmill.llm.token_rollups import TokenRollup
from trackmill.llm.tokenizing import TextEncoder, tokenizer_path
from trackmill.llm.whitening import fit_whitening, identity_error, whiten
from trackmill.runtime.scratch import scratch_path

# Vocabulary files under TOKENIZER_DIR, and their end-of-document token IDs.
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
STREAM_VOCABULARY = "byte_bpe_50k.json"
STREAM_END_ID = 0
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Documents are assigned to folds by the CRC-32 of their ID. Labels in the held-out fold are never used for training.
FOLDS, HELD_OUT_FOLD = 4, 2


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by how well a corpus-wide model predicts its words from their neighbours."""
    return score_corpus(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes of each document that fall in duplicated spans of at least 200 bytes."""
    return find_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token training sequences and return the position of each document piece."""
    return pack_for_training(read_documents(spark, data_dir)).drop("ids")


def token_stream_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the corpus as Simple-8b token files, read them back, and return each document's offset and checksum."""
    path = work_dir or scratch_path(spark, "token-files")
    encoder = TextEncoder.from_file(tokenizer_path(STREAM_VOCABULARY))
    write_token_files(read_documents(spark, data_dir), path, encoder, STREAM_END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and report whether they decode back to the original text."""
    encoded = encode_pieces(
        read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL_FILE), verify=True
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_pieces"), "round_trips", "ids"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace differences, and mark the document to keep in each group."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be labelled good, using a small rule ensemble trained on the labels."""
    scored = score_documents(
        read_documents(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count documents, tokens and bytes by source and language. With `work_dir`, totals are updated incrementally."""
    rollup = TokenRollup(spark, work_dir or scratch_path(spark, "token-rollup"))
    encoder = TextEncoder.from_file(tokenizer_path(STREAM_VOCABULARY))
    rollup.synchronise(uuid4().hex, encoder, read_documents(spark, data_dir))
    return rollup.totals()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by 75% overlap in five-word shingles, and mark the one to keep in each cluster."""
    return group_near_duplicates(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic statistics and whether it passes both the fixed thresholds and the boosted trees."""
    documents = read_documents(spark, data_dir)
    classified = classify_documents(
        documents, fit_quality_trees(documents, _training_labels(spark, data_dir))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return classified.select("doc_id", *count_columns, "base_failed", "kept", "score")


def shard_placements(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, clustered by language, source and length."""
    return plan_shards(
        read_documents(spark, data_dir), n_shards=shards
    ).placements.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        # Adding a shard recomputes all balanced shard boundaries, so documents have no target shard to migrate to.
        lit(None).cast("int").alias("grown_shard"),
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, *, components: int = 8
) -> DataFrame:
    """Return each vector's whitened value per leading component, and how far the covariance is from the identity."""
    embeddings = read_embeddings(spark, data_dir)
    model = fit_whitening(embeddings, components)
    whitened = stage_to_parquet(whiten(embeddings, model), "whitened")
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "index").alias(
            "explained"
        ),
        lit(identity_error(whitened, len(model.components))).alias("identity_error"),
    )


def benchmark_matches(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the top BM25 matches for each benchmark item, to reveal possible benchmark contamination."""
    queries = read_benchmark(spark, data_dir).select(
        col("item_id").alias("query_id"), "text"
    )
    index = build_index(read_documents(spark, data_dir), query_log=queries)
    return search(index, queries, limit).withColumnRenamed("query_id", "item_id")


def fit_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit a rule ensemble on the labelled documents in `data_dir`, excluding the held-out fold."""
    return fit_rule_ensemble(
        read_documents(spark, data_dir), _training_labels(spark, data_dir)
    )


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack `documents` into 2048-token sequences and return each piece with its `ids` and their checksum."""
    pieces = pack_documents(
        documents,
        TextEncoder.from_file(tokenizer_path(PACKING_VOCABULARY)),
        PACKING_END_ID,
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "ids",
    )


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_quality_labels(spark, data_dir).filter(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
