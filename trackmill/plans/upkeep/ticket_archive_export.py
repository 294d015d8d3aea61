"""Archive tickets closed before a cutoff, along with their comment threads, as checksummed JSON documents.

Each ticket is one document, which Spark limits to 2 GB. For larger threads, the export can optionally be
paginated into continuation documents, which have the same `ticket_id` and a higher `page`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_and,
    coalesce,
    col,
    collect_list,
    count_if,
    first,
    flatten,
    format_string,
    lit,
    max_by,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from trackmill.functions.numbers import floor_div
from trackmill.functions.strict_json import LOSSLESS_JSON_OPTIONS
from trackmill.functions.timestamps import ntz_literal
from trackmill.operators.timeline import (
    Timeline,
    previous_non_null,
    next_non_null,
    sum_before,
)
from trackmill.plans.tracker import CLOSED_STATUSES, QUARTER_END, latest_statuses
from trackmill.runtime.scratch import materialize_for_reuse, scratch_path
from trackmill.sources.store import Store, Table
from trackmill.sources.tables import SCHEMAS, read_tables

# Long threads are split into chunks of this size, which are sorted in parallel and then concatenated.
PART_BYTES = 4 * 1024 * 1024
MAX_DOCUMENT_BYTES = 2**31 - 1
# Approximate JSON size of a comment, excluding its body.
COMMENT_OVERHEAD_BYTES = 100

DOCUMENT_SCHEMA = f"""ticket_id BIGINT, page BIGINT, continued BOOLEAN,
    ticket STRUCT<{SCHEMAS["tickets"]}, closed_at TIMESTAMP_NTZ, status STRING>,
    comments ARRAY<STRUCT<posted_at TIMESTAMP_NTZ, comment_id BIGINT, author_id BIGINT, body STRING>>,
    checksum BIGINT"""


class ArchiveError(RuntimeError):
    """The archive failed its integrity check."""


def closed_tickets(
    tickets: DataFrame, changes: DataFrame, before: datetime = QUARTER_END
) -> DataFrame:
    """Return tickets whose latest status change closed them prior to `before`, with `closed_at` and `status`."""
    statuses = latest_statuses(changes).withColumnRenamed("changed_at", "closed_at")
    is_archivable = col("status").isin(CLOSED_STATUSES) & (
        col("closed_at") < ntz_literal(before)
    )
    return tickets.join(statuses.filter(is_archivable), "ticket_id")


def build_ticket_documents(
    archivable_tickets: DataFrame, comments: DataFrame, page_bytes: int | None = None
) -> DataFrame:
    """Build `DOCUMENT_SCHEMA` rows from the output of `closed_tickets`, with comments sorted and deduplicated.

    Returns one row per ticket or, if `page_bytes` is set, one row per page of approximately that size.
    """
    documents = _paginate_comments(
        archivable_tickets, comments, page_bytes or PART_BYTES
    )
    if page_bytes is None:
        error_message = format_string(
            "the thread of ticket %d does not fit into one document; use pages",
            "ticket_id",
        )
        page = when(
            col("page") * PART_BYTES < MAX_DOCUMENT_BYTES, col("page")
        ).otherwise(raise_error(error_message))
        documents = documents.groupBy("ticket_id").agg(
            F.min("page").alias("page"),
            bool_and("continued").alias("continued"),
            first("ticket", ignorenulls=True).alias("ticket"),
            flatten(
                sort_array(collect_list(struct(page, "comments")))["comments"]
            ).alias("comments"),
        )
    return documents.withColumn("checksum", _checksum())


def _paginate_comments(
    archivable_tickets: DataFrame, comments: DataFrame, page_bytes: int
) -> DataFrame:
    """Split each thread into pages. Each ticket row sorts before its comments on one timeline, avoiding a join."""
    header_rows = archivable_tickets.select(
        "ticket_id", struct("*").alias("ticket"), lit(True).alias("is_head")
    )
    comment_rows = comments.select(
        "ticket_id", "posted_at", "comment_id", "author_id", "body"
    )
    threads = header_rows.unionByName(comment_rows, allowMissingColumns=True)
    is_comment = col("comment_id").isNotNull()
    comment_bytes = when(
        is_comment, coalesce(octet_length("body"), lit(0)) + COMMENT_OVERHEAD_BYTES
    )
    comment = when(is_comment, struct("posted_at", "comment_id", "author_id", "body"))
    return (
        Timeline.of_runs(
            threads, ["ticket_id"], ["posted_at", "comment_id"], "comment_id"
        )
        .with_columns(size=comment_bytes)
        .scan(
            follows_head=previous_non_null("is_head"),
            offset=sum_before("size"),
            next_id=next_non_null("comment_id"),
        )
        .rows()
        .filter(col("is_head") | col("follows_head"))
        .groupBy("ticket_id", floor_div(col("offset"), page_bytes).alias("page"))
        .agg(
            bool_and(col("next_id").isNotNull()).alias("continued"),
            first("ticket", ignorenulls=True).alias("ticket"),
            sort_array(collect_list(comment)).alias("comments"),
        )
    )


def _checksum() -> Column:
    return xxhash64("ticket_id", "page", "continued", "ticket", "comments")


class TicketArchive:
    """A stored ticket archive. An export replaces the previous one only after it is read back and verified."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)
        self.documents = Table(
            self.store,
            "documents",
            DOCUMENT_SCHEMA,
            file_format="json",
            options=LOSSLESS_JSON_OPTIONS,
        )

    def export(
        self,
        archivable_tickets: DataFrame,
        comments: DataFrame,
        page_bytes: int | None = None,
    ) -> None:
        """Write, verify and publish the documents for the output of `closed_tickets`."""
        with self.store.commit():
            archivable_tickets = materialize_for_reuse(
                archivable_tickets, "closed-tickets"
            )
            self.store.staged()["properties"]["n_tickets"] = archivable_tickets.count()
            self.documents.overwrite(
                build_ticket_documents(archivable_tickets, comments, page_bytes)
            )
            self.verify()

    def verify(self) -> None:
        """Raise `ArchiveError` if a document is modified, missing or duplicated."""
        n_tickets = self.store.manifest()["properties"].get("n_tickets", 0)
        checks = self.documents.read().agg(
            count_if(~col("checksum").eqNullSafe(_checksum())).alias(
                "altered documents"
            ),
            (n_tickets - F.count("ticket")).alias("missing tickets"),
            (count_if("continued") - count_if(col("page") > 0)).alias("missing pages"),
        )
        if discrepancies := {
            name: count for name, count in checks.first().asDict().items() if count
        }:
            raise ArchiveError(
                f"the archive in {self.store.path} is damaged: {discrepancies}"
            )

    def summary(self) -> DataFrame:
        """Read the archive and return each ticket's main attributes and comment statistics."""
        body_lengths = transform(
            "comments", lambda comment: coalesce(F.length(comment["body"]), lit(0))
        )
        last_comment = try_element_at("comments", lit(-1))
        ticket_fields = ("ticket_key", "closed_at", "description")
        per_ticket = self.documents.read().groupBy("ticket_id")
        return per_ticket.agg(
            *(F.max(f"ticket.{name}").alias(name) for name in ticket_fields),
            F.max("ticket.origin.channel").alias("channel"),
            F.sum(size("comments")).alias("n_comments"),
            max_by(last_comment["comment_id"], "page").alias("last_comment_id"),
            F.sum(
                aggregate(body_lengths, lit(0), lambda total, length: total + length)
            ).alias("comment_chars"),
        )


def ticket_archive_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    closed_before: datetime = QUARTER_END,
) -> DataFrame:
    """Export tickets closed before the cutoff and their comments as JSON, and return a summary of the archive."""
    tickets, changes, comments = read_tables(
        spark, data_dir, "tickets", "ticket_changes", "ticket_comments"
    )
    archive = TicketArchive(spark, work_dir or scratch_path(spark, "archive"))
    archive.export(closed_tickets(tickets, changes, closed_before), comments)
    return archive.summary()
