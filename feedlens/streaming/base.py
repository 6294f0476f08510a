"""Base class for streaming jobs, handling the output directory, checkpoint location and trigger modes."""

import time
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlens.plans.sizing import session_settings
from feedlens.sources.sinks import CHECKPOINT_FOLDER

# Store streaming state on disk so that it is not limited by the JVM heap size.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that writes its micro-batches to tables under ``output``.

    Spark replays the last batch after a failure, so :meth:`write_batch` must be idempotent.
    :attr:`reads` lists the input columns and struct fields that the job requires.
    """

    output_mode = "append"
    reads: tuple[str, ...] = ("*",)

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's main output table. The job does not need to be running or to have run in this process."""

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    def prepare_live(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations used with a processing-time trigger."""
        return self.prepare(stream_df)

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` (e.g. ``"30 seconds"``), or use ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        prepared_df = (
            self.prepare_live(stream_df) if interval else self.prepare(stream_df)
        )
        writer = (
            prepared_df.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
        )
        with session_settings(stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS):
            return writer.start(checkpointLocation=f"{self.output}/{CHECKPOINT_FOLDER}")

    def run(self, stream_df: DataFrame, interval: str | None = None) -> Self:
        """Call :meth:`start` and block until the query finishes or is stopped."""
        query = self.start(stream_df, interval)
        try:
            # Interrupting a JVM call breaks the Py4J connection, so live jobs poll from Python instead.
            while interval and query.isActive:
                time.sleep(1)
            query.awaitTermination()
        finally:
            query.stop()
        return self
