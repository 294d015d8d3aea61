"""Base class for streaming jobs, covering startup, checkpoint recovery and backlog processing."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackmill.runtime.scratch import short_lived_scratch
from trackmill.session import scoped_settings
from trackmill.sources.deliveries import DEFAULT_NUM_BATCHES, split_by_arrival
from trackmill.sources.spans import SourceLoad
from trackmill.sources.store import Store
from trackmill.sources.tables import stream_table

# A streaming query copies the session settings at startup, so jobs that override them must start one at a time.
_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that keeps its tables and checkpoint under `store_path`.

    Spark may replay the last micro-batch after a restart. All job state is stored in its tables and
    merges are idempotent, so every row takes effect exactly once.
    """

    # Raw tables to stream, in the order they are passed to `prepare`.
    inputs: Sequence[str]
    # Session settings that apply only to this job's streaming query.
    settings: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, store_path: str, first_load: SourceLoad | None = None
    ):
        self.spark = spark
        self.store = Store(spark, store_path, first_load)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the raw streams into the input for `merge`. The result must include `received_at`."""

    @abstractmethod
    def merge(self, batch_df: DataFrame) -> None:
        """Merge a batch of prepared rows into the tables. Called inside an open commit."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def start(
        self, *streams: DataFrame, every: str | None = None, deliveries: int = 1
    ) -> StreamingQuery:
        """Start or resume the job with trigger interval `every` (e.g. '1 minute'), or run until caught up if unset.

        Each micro-batch is split into `deliveries` sub-batches, which are committed in arrival order.
        """

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                for sub_batch_df in split_by_arrival(
                    batch_df, "received_at", deliveries
                ):
                    with self.store.commit():
                        self.merge(sub_batch_df)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _start_lock, scoped_settings(self.spark, self.settings):
            return (
                self.prepare(*streams)
                .writeStream.foreachBatch(process_batch)
                .option("checkpointLocation", f"{self.store.path}/_checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, data_dir: str, deliveries: int = DEFAULT_NUM_BATCHES) -> Self:
        """Stream all unprocessed files of the job's raw tables in `data_dir`, then stop.

        A micro-batch contains whole files, and a single backlog file may span months, so each micro-batch is
        committed as `deliveries` sub-batches. One is enough when the backlog is small.
        """
        streams = (stream_table(self.spark, data_dir, name) for name in self.inputs)
        self.start(*streams, deliveries=deliveries).awaitTermination()
        return self
