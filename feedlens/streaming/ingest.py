"""Ingest raw JSON files into a typed statuses table and deduplicate statuses by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.workspace import ScratchTable
from feedlens.schemas import STATUSES
from feedlens.sources.feed import parse_json_lines, validate_statuses
from feedlens.sources.sinks import BatchTable
from feedlens.streaming.base import StreamJob
from feedlens.streaming.tables import KeyedTable, min_max_range


class FeedIngest(StreamJob):
    """Parses JSON lines into the nested :attr:`statuses` table and routes invalid lines to :attr:`quarantine`."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.statuses = BatchTable(spark, f"{output}/statuses", STATUSES)
        self.quarantine = BatchTable(
            spark, f"{output}/quarantine", "line string, reject_reason string"
        )

    def result(self) -> DataFrame:
        return self.statuses.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_json_lines(stream_df).withColumn(
            "line", F.when(F.isnull("status.id"), F.col("line"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validation = validate_statuses(batch_df.persist())
        try:
            self.statuses.write(validation.accepted, batch_id)
            self.quarantine.write(validation.rejected, batch_id)
        finally:
            batch_df.unpersist()


class FirstDeliveries(StreamJob):
    """Deduplicates statuses by id into :attr:`statuses`, keeping the earliest arrival.

    Duplicates can arrive at any time. Each batch detects them by reading only the stored ids and arrival times within
    its own id range (ids increase over time). A record that arrived no later than the stored one is also written, and
    the table resolves the conflict on merge, so the result does not depend on batch boundaries.
    """

    reads = ("id", "arrival_ts", "created_at", "text", "author.id")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "id bigint, first struct<arrival_ts timestamp, created_at timestamp, user_id bigint, text string>"
        self.statuses = KeyedTable(
            spark, f"{output}/statuses", schema, ["id"], {"first": F.min}, ranged=["id"]
        )

    def result(self) -> DataFrame:
        return self.statuses.read().select("id", "first.*")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        record = F.struct(
            "arrival_ts", "created_at", F.col("author.id").alias("user_id"), "text"
        )
        return stream_df.select("id", record.alias("first"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped = ScratchTable(
            batch_df.groupBy("id").agg(F.min("first").alias("first")),
            ids=min_max_range("id"),
        )
        stored = self.statuses.unmerged(batch_id, id=deduped.measured["ids"]).select(
            "id", "first.arrival_ts"
        )
        is_later_duplicate = (stored["id"] == deduped.rows["id"]) & (
            stored["arrival_ts"] < F.col("first.arrival_ts")
        )
        self.statuses.write(
            deduped.rows.join(stored, is_later_duplicate, "left_anti"), batch_id
        )
        deduped.discard()
