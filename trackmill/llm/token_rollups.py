"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

A journal records each added count with weight 1 and each retracted count with weight -1.
An insert adds a count, a delete retracts the document's current journal entry, and an update does both.
All measures are additive, so a batch's deltas are summed into the totals. The journal, totals and batch id are
committed atomically, and previously committed batch ids are skipped, which makes retries idempotent.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, octet_length, struct, xxhash64

from trackmill.llm.arrays import split_batches
from trackmill.llm.corpus import repartition_if_small, stage_to_parquet
from trackmill.llm.row_bitmaps import RowBitmaps, select_texts_with_address
from trackmill.llm.tokenizing import TextEncoder
from trackmill.sources.store import Store, Table

GROUP_COLUMNS = ["source", "lang", "tokenizer_version"]
MEASURES = ["n_documents", "n_tokens", "n_bytes"]
ENTRY_COLUMNS = ["doc_id", *GROUP_COLUMNS, "digest", "n_tokens", "n_bytes"]

TOTALS_SCHEMA = "source STRING, lang STRING, tokenizer_version STRING, n_documents BIGINT, n_tokens BIGINT, n_bytes BIGINT"
JOURNAL_SCHEMA = """doc_id BIGINT, source STRING, lang STRING, tokenizer_version STRING, digest BIGINT, n_tokens BIGINT,
    n_bytes BIGINT, weight BIGINT"""


class TokenRollup:
    """Token totals stored in `folder`. Input documents must have `doc_id`, `text`, `source` and `lang` columns.

    A null source or language forms its own group, and a null or empty text counts as a document with zero tokens.
    Each document is counted once per tokenizer version, regardless of duplicate rows. If a batch has conflicting
    rows for a `doc_id`, the one with the highest digest is used. Empty groups are omitted. Batch ids are scoped
    to a tokenizer version and may arrive in any order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(spark, folder)
        self._journal = Table(
            self._store,
            "journal",
            JOURNAL_SCHEMA,
            ["doc_id"],
            self._store.id_block("doc_id"),
        )
        self._batches = Table(
            self._store, "batches", "batch_id STRING, tokenizer_version STRING"
        )
        self._totals = Table(self._store, "totals", TOTALS_SCHEMA)

    def totals(self) -> DataFrame:
        """Return `source`, `lang`, `tokenizer_version`, `n_documents`, `n_tokens` and `n_bytes` as of the last batch."""
        return self._totals.read()

    def apply(
        self,
        batch_id: str,
        encoder: TextEncoder,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Upsert the documents in `upserts` and delete those whose `doc_id` is in `deletes`.

        Deletes take precedence over upserts, and deleting an unknown document is a no-op. Returns False without
        making changes if the batch was already applied.
        """
        if self._is_published(batch_id, encoder):
            return False
        with self._store.commit():
            counts = stage_to_parquet(
                _count_tokens(_with_digest(upserts), encoder), "token-counts"
            )
            affected_ids = counts.select("doc_id")
            if deletes is not None:
                deleted_ids = deletes.select("doc_id").distinct()
                counts, affected_ids = counts.join(
                    deleted_ids, "doc_id", "left_anti"
                ), affected_ids.union(deleted_ids)
            self._post(batch_id, encoder, counts, self._live(encoder, affected_ids))
        return True

    def synchronise(
        self, batch_id: str, encoder: TextEncoder, documents: DataFrame
    ) -> bool:
        """Apply the inserts, updates and deletes needed for the totals to match the full snapshot `documents`.

        Only new and changed documents are tokenized. Returns False if the batch was already applied.
        """
        if self._is_published(batch_id, encoder):
            return False
        with self._store.commit():
            snapshot = _with_digest(documents)
            active_entries = stage_to_parquet(self._live(encoder), "live-counts")
            if active_entries.isEmpty():
                self._post(
                    batch_id, encoder, _count_tokens(snapshot, encoder), active_entries
                )
                return True
            snapshot_digests = stage_to_parquet(
                snapshot.groupBy("doc_id").agg(F.max("digest").alias("digest")),
                "digests",
            )
            changed_digests = stage_to_parquet(
                snapshot_digests.join(
                    active_entries, ["doc_id", "digest"], "left_anti"
                ),
                "fresh-digests",
            )
            counts = _count_tokens(
                RowBitmaps.of_documents(snapshot, changed_digests).marked(
                    snapshot, "*"
                ),
                encoder,
            )
            self._post(
                batch_id,
                encoder,
                counts,
                active_entries.join(
                    snapshot_digests, ["doc_id", "digest"], "left_anti"
                ),
            )
        return True

    def _is_published(self, batch_id: str, encoder: TextEncoder) -> bool:
        batches = self._batches.read().filter(
            col("tokenizer_version") == encoder.version
        )
        return not batches.filter(col("batch_id") == batch_id).isEmpty()

    def _live(
        self, encoder: TextEncoder, documents: DataFrame | None = None
    ) -> DataFrame:
        """Return the journal entries that have not been retracted, optionally filtered to `documents`."""
        entries = (
            self._journal.read()
            if documents is None
            else self._journal.matching(documents, ["doc_id"])
        )
        return _net_signed_entries(
            entries.filter(col("tokenizer_version") == encoder.version)
        )

    def _post(
        self,
        batch_id: str,
        encoder: TextEncoder,
        additions: DataFrame,
        retractions: DataFrame,
    ) -> None:
        signed_entries = additions.select(*ENTRY_COLUMNS, lit(1).alias("weight")).union(
            retractions.select(*ENTRY_COLUMNS, lit(-1))
        )
        written_entries = self._journal.write(
            _net_signed_entries(signed_entries)
        ).rows.withColumn("n_documents", lit(1))
        deltas = written_entries.select(
            *GROUP_COLUMNS,
            *((col("weight") * col(name)).alias(name) for name in MEASURES)
        )
        totals = (
            self.totals()
            .unionByName(deltas)
            .groupBy(*GROUP_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in MEASURES))
        )
        self._totals.overwrite(totals.filter("n_documents != 0"))
        batch_marker = lit(batch_id).alias("batch_id"), lit(encoder.version).alias(
            "tokenizer_version"
        )
        self._batches.write(
            self._store.spark.range(0, 1, numPartitions=1).select(*batch_marker)
        )


def _with_digest(documents: DataFrame) -> DataFrame:
    """Select the text and grouping columns, and add a `digest` for detecting changes to any of them."""
    texts = select_texts_with_address(
        documents,
        *(col(name).cast("string").alias(name) for name in ("source", "lang"))
    )
    # xxhash64 skips nulls, so include null indicators in the hash.
    digest = xxhash64("text", isnull("source"), "source", isnull("lang"), "lang")
    return texts.withColumns(
        {"digest": digest, "n_bytes": octet_length("text").cast("long")}
    )


def _count_tokens(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Count tokens in the output of `_with_digest` and return one journal entry per `doc_id`."""

    def add_token_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(encoder.encode(chunk["text"]).lengths)
            )

    counts = repartition_if_small(documents).mapInArrow(
        add_token_counts,
        documents.drop("text").withColumn("n_tokens", col("n_bytes")).schema,
    )
    max_digest_entry = F.max(struct("digest", "source", "lang", "n_tokens", "n_bytes"))
    entries = counts.groupBy("doc_id").agg(max_digest_entry.alias("entry"))
    return entries.select(
        "doc_id", "entry.*", lit(encoder.version).alias("tokenizer_version")
    )


def _net_signed_entries(entries: DataFrame) -> DataFrame:
    """Sum the weights of identical entries and drop those that net to zero."""
    return (
        entries.groupBy(*ENTRY_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )
