"""Ingest intake messages into a validated, typed and deduplicated log.

Payloads come from external systems and are untrusted. Every rejected message is quarantined with its rejection reason.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackmill.functions.strict_json import ALLOW_DUPLICATE_KEYS_SETTINGS
from trackmill.runtime.scratch import materialize, scratch_path
from trackmill.sources.store import Table
from trackmill.sources.tables import read_table
from trackmill.streaming.intake import ACCEPTED, validate_messages
from trackmill.streaming.job import StreamJob

ACCEPTED_SCHEMA = """message_id BIGINT, received_date DATE, verdict STRING, request_ref STRING,
    request_version INT, request_action STRING, board_id BIGINT, title STRING, requester_email STRING"""
QUARANTINE_SCHEMA = (
    "message_id BIGINT, received_date DATE, verdict STRING, payload STRING"
)


class IntakeLog(StreamJob):
    """Appends each message once, either to `accepted` with typed fields or to `quarantine` with its raw payload."""

    inputs = ("intake_messages",)
    settings = ALLOW_DUPLICATE_KEYS_SETTINGS

    def __init__(self, spark: SparkSession, store_path: str, boards: DataFrame):
        super().__init__(spark, store_path)
        self.boards = boards
        # Duplicates keep the original received date, so deduplication only needs to scan that date's partition.
        date_partition = self.store.period(col("received_date"))
        self.accepted = Table(
            self.store, "accepted", ACCEPTED_SCHEMA, ["message_id"], date_partition
        )
        self.quarantine = Table(
            self.store, "quarantine", QUARANTINE_SCHEMA, ["message_id"], date_partition
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn("received_date", col("received_at").cast("date"))

    def merge(self, batch_df: DataFrame) -> None:
        new_messages_df = batch_df.dropDuplicates(["message_id"])
        for table in (self.accepted, self.quarantine):
            new_messages_df = table.unseen(
                new_messages_df, table.partitions_of(batch_df)
            )
        validated_df = materialize(
            validate_messages(new_messages_df, self.boards), "checked-messages"
        )
        self.accepted.write(validated_df.filter(col("verdict") == ACCEPTED))
        self.quarantine.write(validated_df.filter(col("verdict") != ACCEPTED))

    def result(self) -> DataFrame:
        """Return every message with its validation status. Request fields are null for rejected messages."""
        accepted_df = self.accepted.read().drop("title", "requester_email")
        return accepted_df.unionByName(
            self.quarantine.read().drop("payload"), allowMissingColumns=True
        )


def intake_stream_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream raw intake messages into a typed log and a quarantine table, and return their validation statuses."""
    boards = read_table(spark, data_dir, "boards")
    return (
        IntakeLog(spark, work_dir or scratch_path(spark, "intake-log"), boards)
        .catch_up(data_dir)
        .result()
    )
