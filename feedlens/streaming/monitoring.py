"""Running status counts, windowed by arrival time and by event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.lexicon import Lexicon
from feedlens.functions.times import (
    MICROS,
    floor_time,
    micros_between,
    micros_to_seconds,
)
from feedlens.schemas import STATUSES
from feedlens.sources.sinks import BatchTable
from feedlens.streaming.base import StreamJob
from feedlens.streaming.tables import CounterTable, KeyedTable


class ArrivalCounts(StreamJob):
    """Maintains :attr:`counts` of received and matched statuses, and the maximum delay, per arrival-time window.

    Each batch writes partial counts that are merged on read, so late statuses are always counted.
    """

    reads = ("arrival_ts", "created_at", "text", "author.id", "place.id")

    def __init__(
        self, spark: SparkSession, output: str, lexicon: Lexicon, seconds: int = 30
    ):
        super().__init__(spark, output)
        self.lexicon = lexicon
        self.seconds = seconds
        schema = (
            "batch_start timestamp, received bigint, matched bigint, with_author bigint, with_place bigint,"
            " max_delay_seconds bigint"
        )
        self.counts = KeyedTable(
            spark,
            f"{output}/counts",
            schema,
            ["batch_start"],
            {"max_delay_seconds": F.max},
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            floor_time("arrival_ts", self.seconds).alias("batch_start"),
            self.lexicon.matches("text").alias("is_match"),
            F.isnotnull("author").alias("has_author"),
            F.isnotnull("place").alias("has_place"),
            micros_between("created_at", "arrival_ts").alias("delay"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_match = F.col("is_match")
        counts = batch_df.groupBy("batch_start").agg(
            F.count("*").alias("received"),
            F.count_if(is_match).alias("matched"),
            F.count_if(is_match & F.col("has_author")).alias("with_author"),
            F.count_if(is_match & F.col("has_place")).alias("with_place"),
            micros_to_seconds(F.max("delay")).alias("max_delay_seconds"),
        )
        self.counts.write(counts, batch_id)


class TopicCounts(StreamJob):
    """Maintains :attr:`counts` per topic and event-time window, and copies late statuses to :attr:`late`.

    A status is late if its own arrival delay exceeds ``late_after_seconds``. A watermark would make lateness depend
    on previously received data and would drop late statuses without counting them.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: Lexicon,
        seconds: int = 300,
        late_after_seconds: int = 600,
    ):
        super().__init__(spark, output)
        self.lexicon = lexicon
        self.seconds = seconds
        self.late_after_seconds = late_after_seconds
        schema = "window_start timestamp, topic string, on_time bigint, late bigint"
        self.counts = CounterTable(
            spark, f"{output}/counts", schema, ["window_start", "topic"]
        )
        self.late = BatchTable(spark, f"{output}/late", STATUSES)

    def result(self) -> DataFrame:
        return self.counts.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay = micros_between("created_at", "arrival_ts")
        return stream_df.withColumn("is_late", delay > self.late_after_seconds * MICROS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.col("is_late")
        counts = (
            batch_df.withColumn("topic", F.explode(self.lexicon.topics("text")))
            .where(F.isnotnull("created_at"))
            .groupBy(
                floor_time("created_at", self.seconds).alias("window_start"), "topic"
            )
            .agg(
                F.count_if(~is_late).alias("on_time"), F.count_if(is_late).alias("late")
            )
        )
        self.late.write(batch_df.where(is_late), batch_id)
        self.counts.write(counts, batch_id)
