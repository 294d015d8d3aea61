"""Maintain the table of current external requests, from which tickets are created.

The table is updated from a stream of upserts and deletes. Version, not arrival order, determines the current state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from trackmill.functions.strict_json import ALLOW_DUPLICATE_KEYS_SETTINGS
from trackmill.runtime.scratch import materialize, scratch_path
from trackmill.sources.deliveries import DEFAULT_NUM_BATCHES
from trackmill.sources.spans import SourceLoad
from trackmill.sources.store import Table
from trackmill.sources.tables import read_tables
from trackmill.streaming.intake import ACCEPTED, UPSERT, validate_messages
from trackmill.streaming.job import StreamJob

REQUEST_SCHEMA = """request_ref STRING, request_version INT, message_id BIGINT, request_action STRING,
    board_id BIGINT, title STRING, requester_email STRING, first_received_at TIMESTAMP_NTZ"""


def get_latest_requests(df: DataFrame) -> DataFrame:
    """Return each request's latest `REQUEST_SCHEMA` row by version, then message id, with its earliest arrival time."""
    message = struct(
        "request_version",
        "message_id",
        "request_action",
        "board_id",
        "title",
        "requester_email",
    )
    return (
        df.groupBy("request_ref")
        .agg(
            F.max(message).alias("winner"),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select("request_ref", "winner.*", "first_received_at")
    )


class IntakeRequests(StreamJob):
    """Stores the latest message per request. Deletes are kept as tombstones so older upserts cannot undo them.

    The table is hash-partitioned by `request_ref`. A batch reads only the affected buckets and merges only the
    requests it contains.
    """

    inputs = ("intake_messages",)
    settings = ALLOW_DUPLICATE_KEYS_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        boards: DataFrame,
        first_load: SourceLoad | None = None,
    ):
        super().__init__(spark, store_path, first_load)
        self.boards = boards
        bucket = self.store.hash_bucket("request_ref")
        self.requests = Table(
            self.store, "requests", REQUEST_SCHEMA, ["request_ref"], bucket
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages

    def merge(self, batch_df: DataFrame) -> None:
        valid_df = validate_messages(batch_df, self.boards).filter(
            col("verdict") == ACCEPTED
        )
        updates_df = materialize(
            get_latest_requests(
                valid_df.withColumnRenamed("received_at", "first_received_at")
            ),
            "winners",
        )
        affected_partitions = self.requests.partitions_of(updates_df)
        existing_df = self.requests.matching(
            updates_df, ["request_ref"], affected_partitions
        )
        self.requests.replace(
            updates_df,
            get_latest_requests(updates_df.unionByName(existing_df)),
            affected_partitions,
        )

    def result(self) -> DataFrame:
        """Return the requests whose latest message is an upsert, with field values from that message only."""
        return (
            self.requests.read()
            .filter(col("request_action") == UPSERT)
            .drop("request_action")
        )


def intake_request_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream intake messages into a table of current requests."""
    boards, messages = read_tables(spark, data_dir, "boards", "intake_messages")
    job = IntakeRequests(
        spark,
        work_dir or scratch_path(spark, "requests"),
        boards,
        SourceLoad(messages, "received_at"),
    )
    return job.catch_up(data_dir, deliveries).result()
