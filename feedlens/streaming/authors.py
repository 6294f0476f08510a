"""Streaming jobs that maintain each author's latest profile and tweet volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens import schemas
from feedlens.operators.reports import sum_volume_by_screen_name, count_rows_per_author
from feedlens.sources import delimited
from feedlens.sources.lines import stream_lines
from feedlens.streaming.base import StreamJob
from feedlens.streaming.tables import CounterTable, UpsertTable


class ProfileUpsert(StreamJob):
    """Upserts each author's full profile into :attr:`profiles`, taken from their latest status by ``created_at``.

    A late-arriving status never overwrites a newer profile.
    """

    reads = ("id", "arrival_ts", "created_at", "author")
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        audit_fields = StructType.fromDDL(
            "status_id bigint, first_seen timestamp, last_seen timestamp"
        )
        self.profiles = UpsertTable(
            spark,
            f"{output}/profiles",
            StructType([*schemas.AUTHOR, *audit_fields]),
            ["id"],
        )

    def result(self) -> DataFrame:
        return self.profiles.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        tiebreaker_cols = [
            "arrival_ts",
            "author.statuses_count",
            "author.followers_count",
            "author.screen_name",
        ]
        status_cols = (
            F.col("created_at").alias("last_seen"),
            F.col("id").alias("status_id"),
        )
        profile_version = F.struct(*status_cols, *tiebreaker_cols, "author")
        return (
            stream_df.where(F.isnotnull("author.id"))
            .groupBy(F.col("author.id").alias("user_id"))
            .agg(
                F.max(profile_version).alias("latest"),
                F.min("created_at").alias("first_seen"),
            )
            .select(
                "latest.author.*", "latest.status_id", "first_seen", "latest.last_seen"
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.profiles.write(batch_df, batch_id)


class AuthorVolumeRefresh(StreamJob):
    """Incrementally updates the :attr:`report` of tweets per screen name from :meth:`landed_lines`.

    Each file is read once, and each account's tweet count and screen names are stored between batches. A batch adds
    its tweet counts to the known names and the cumulative counts to any new names, so the result does not depend on
    file arrival order.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.report = CounterTable(
            spark, f"{output}/report", "screen_name string, qty bigint", ["screen_name"]
        )
        self._volumes = CounterTable(
            spark, f"{output}/volumes", "id string, qty bigint", ["id"]
        )
        self._names = CounterTable(
            spark,
            f"{output}/names",
            "id string, screen_name string, seen bigint",
            ["id", "screen_name"],
        )

    def landed_lines(self, tweets_dir: str, users_dir: str) -> DataFrame:
        """Read the raw tweet and user directories as a single stream of the columns the report needs."""
        tweets = delimited.scan(
            stream_lines(self.spark, tweets_dir), schemas.RAW_TWEETS
        ).select("user_id")
        users = delimited.scan(
            stream_lines(self.spark, users_dir), schemas.RAW_USERS
        ).select("id", "screen_name")
        return tweets.unionByName(users, allowMissingColumns=True)

    def result(self) -> DataFrame:
        return self.report.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        known_names = self._names.unmerged(batch_id).drop("seen")
        batch_df.persist()
        try:
            self._volumes.write(count_rows_per_author(batch_df), batch_id)
            new_names = (
                batch_df.where(F.isnotnull("id"))
                .select("id", "screen_name")
                .subtract(known_names)
            )
            self._names.write(
                new_names.withColumn("seen", F.lit(1).cast("bigint")), batch_id
            )
        finally:
            batch_df.unpersist()
        known_name_deltas = sum_volume_by_screen_name(
            known_names, self._volumes.changes(batch_id)
        )
        new_name_totals = sum_volume_by_screen_name(
            self._names.changes(batch_id), self._volumes.unmerged(batch_id + 1)
        )
        self.report.write(known_name_deltas.union(new_name_totals), batch_id)
