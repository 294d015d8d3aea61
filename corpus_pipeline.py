"""Corpus pipeline: filter raw documents by quality, deduplicate in three passes, and pack into training sequences.

Each stage takes the SparkSession, the previous stage's output, and the raw table directory. All stages except
the last preserve the input schema. Rows with a null `doc_id` are dropped, null text is treated as an empty string,
and empty input produces empty output. Every stage processes a very long text in full within a single task.
"""

from pyspark.sql import DataFrame, SparkSession

from trackmill.llm.corpus import read_documents, stage_to_parquet
from trackmill.llm.exact_dedup import drop_exact_duplicates
from trackmill.llm.jobs import pack_for_training, fit_quality_model
from trackmill.llm.near_dedup import drop_near_duplicates
from trackmill.llm.rule_ensemble import filter_by_quality
from trackmill.llm.suffix_dedup import strip_repeated_spans


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a rule model on the labels and keep documents scoring at least 0.7. Long documents are scored in full."""
    return filter_by_quality(docs, fit_quality_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id.

    Identical rows are also deduplicated. Very long texts are compared without truncation.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts with no words are always kept.

    Very long texts are compared using all of their shingles.
    """
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of repeated spans of at least 200 bytes, and drop documents left empty as a result.

    Very long texts are searched in full, including for spans repeated within the same text.
    """
    return strip_repeated_spans(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into 2048-token sequences. An empty text yields one token.

    Very long texts are split across as many sequences as needed.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, staging each output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage_to_parquet(stage_fn(spark, docs, sf_dir), name)
    return docs
