"""Streaming jobs that track replies and mentions between users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.functions.lexicon import Lexicon
from feedlens.functions.times import (
    HOUR,
    MICROS,
    MINUTE,
    interval_index,
    micros_to_seconds,
)
from feedlens.operators.mentions import (
    degrees,
    explode_mentions,
    handle_owners,
    resolve_mentions,
)
from feedlens.plans.joins import join_lookup
from feedlens.plans.ranking import top_per_group
from feedlens.plans.rows import with_columns_no_pushdown
from feedlens.plans.workspace import materialize
from feedlens.sources.sinks import BatchTable
from feedlens.streaming.base import StreamJob
from feedlens.streaming.tables import CounterTable, KeyedTable, UpsertTable

_NO_PARENT = -1


class ReplyJoin(StreamJob):
    """Writes each reply posted within ``within_seconds`` of a lexicon-matching parent to :attr:`pairs`, once.

    Replies and parents can arrive in any order and arbitrarily late, so their ids and event times are stored. Each
    batch is joined only to posts within ``within_seconds`` of its event-time range, regardless of when they arrived.
    """

    reads = ("id", "created_at", "text", "author.id", "in_reply_to_status_id")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: Lexicon,
        within_seconds: int = HOUR,
    ):
        super().__init__(spark, output)
        self.lexicon = lexicon
        self._within = within_seconds * MICROS
        post_schema = StructType.fromDDL(
            "id bigint, user_id bigint, at bigint, parent_id bigint, is_match boolean"
        )
        pair_schema = StructType.fromDDL(
            "reply_id bigint, parent_id bigint, reply_user_id bigint, parent_user_id bigint, delay_seconds bigint,"
            " reply_matches boolean, at bigint"
        )
        self._posts = KeyedTable(
            spark, f"{output}/posts", post_schema, post_schema.names, ranged=["at"]
        )
        self.pairs = KeyedTable(
            spark, f"{output}/pairs", pair_schema, pair_schema.names, ranged=["at"]
        )

    def result(self) -> DataFrame:
        return self.pairs.unmerged().drop("at").distinct()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parent_id = F.col("in_reply_to_status_id")
        posts = with_columns_no_pushdown(
            stream_df.select(
                "id",
                F.col("author.id").alias("user_id"),
                "created_at",
                parent_id,
                "text",
            ),
            at=F.unix_micros("created_at"),
            parent_id=F.when(
                (parent_id != _NO_PARENT) & (parent_id != F.col("id")), parent_id
            ),
            is_match=self.lexicon.matches("text"),
        )
        return posts.where(F.isnotnull("parent_id") | F.col("is_match")).select(
            *self._posts.columns
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate before the join to avoid fan-out from redelivered parents and replies.
        batch_range = self._posts.write(batch_df.distinct(), batch_id)["at"]
        join_range = batch_range and (
            batch_range[0] - self._within,
            batch_range[1] + self._within,
        )
        new_posts = self._posts.changes(batch_id)
        stored_posts = self._posts.unmerged(batch_id, at=join_range)
        pairs = self._pair(new_posts, new_posts.union(stored_posts)).union(
            self._pair(stored_posts, new_posts)
        )
        self.pairs.write(
            pairs.subtract(self.pairs.unmerged(batch_id, at=join_range)), batch_id
        )

    def _pair(self, replies: DataFrame, parents: DataFrame) -> DataFrame:
        parents = (
            parents.where("is_match")
            .select("id", "user_id", "at")
            .toDF("parent_id", "parent_user_id", "since")
        )
        delay = F.col("at") - F.col("since")
        pairs = join_lookup(replies, parents, "parent_id").where(
            delay.between(0, self._within)
        )
        columns = (
            "id",
            "parent_id",
            "user_id",
            "parent_user_id",
            micros_to_seconds(delay),
            "is_match",
            "at",
        )
        return pairs.select(*columns).toDF(*self.pairs.columns)


class TargetAlerts(StreamJob):
    """Alerts when ``min_senders`` distinct authors mention the same handle within a tumbling arrival-time window.

    Each alert is written to :attr:`alerts` once, by the batch that reaches the threshold. :attr:`targets` holds the
    same rows with an up-to-date ``senders`` count. Mentions in retweets are ignored.

    Late statuses still count toward their own window: each batch stores its sender-handle pairs and reads back only
    the range of windows that it covers.
    """

    reads = ("arrival_ts", "text", "author.id", "retweeted_status")
    _KEYS = ["handle", "interval"]

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_senders: int = 5,
        seconds: int = 10 * MINUTE,
    ):
        super().__init__(spark, output)
        self.min_senders = min_senders
        self.seconds = seconds
        schema = "handle string, window_start timestamp, alert_at timestamp"
        self.alerts = BatchTable(spark, f"{output}/alerts", schema)
        self.targets = UpsertTable(
            spark,
            f"{output}/targets",
            f"{schema}, senders bigint",
            ["window_start", "handle"],
        )
        sender_schema = "handle string, `interval` bigint, user_id bigint, at timestamp"
        keys = [*self._KEYS, "user_id"]
        self._senders = KeyedTable(
            spark,
            f"{output}/senders",
            sender_schema,
            keys,
            {"at": F.min},
            ranged=["interval"],
        )

    def result(self) -> DataFrame:
        return self.targets.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        non_retweets = stream_df.where(
            F.isnotnull("author.id") & F.isnull("retweeted_status")
        )
        posts = non_retweets.select(
            "text", F.col("author.id").alias("user_id"), F.col("arrival_ts").alias("at")
        )
        return explode_mentions(posts, ["user_id", "at"]).where(F.col("handle") != "@")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        by_sender = batch_df.groupBy(
            "handle", interval_index("at", self.seconds).alias("interval"), "user_id"
        )
        interval_range = self._senders.write(
            by_sender.agg(F.min("at").alias("at")), batch_id
        )["interval"]
        affected_keys = self._senders.changes(batch_id).select(*self._KEYS).distinct()

        def get_targets_before(end_batch_id: int) -> DataFrame:
            stored = self._senders.unmerged(end_batch_id, interval=interval_range)
            return self._targets(
                join_lookup(stored, affected_keys, self._KEYS, "left_semi")
            )

        self.targets.write(get_targets_before(batch_id + 1), batch_id)
        new_alerts = self.targets.changes(batch_id).join(
            get_targets_before(batch_id), self.targets.keys, "left_anti"
        )
        self.alerts.write(new_alerts, batch_id)

    def _targets(self, mentions: DataFrame) -> DataFrame:
        """Return each handle and window that reached ``min_senders``, with the time the threshold was reached."""
        senders = mentions.groupBy(*self._KEYS, "user_id").agg(
            F.min("at").alias("alert_at")
        )
        earliest_senders = top_per_group(
            senders, self._KEYS, ["alert_at"], self.min_senders
        )
        sender_counts = senders.groupBy(*self._KEYS).agg(
            F.count("alert_at").alias("senders")
        )
        targets = earliest_senders.where(F.col("rank") == self.min_senders).join(
            sender_counts, self._KEYS
        )
        return targets.withColumn(
            "window_start", F.timestamp_seconds(F.col("interval") * self.seconds)
        )


class MentionDegrees(StreamJob):
    """Maintains mention in-degree and out-degree in :attr:`degrees`, resolving handles against static ``users``."""

    reads = ("text", "author.id")

    def __init__(self, spark: SparkSession, output: str, users: DataFrame):
        super().__init__(spark, output)
        self._owners = materialize(handle_owners(users))
        schema = "user_id bigint, in_degree bigint, out_degree bigint"
        self.degrees = CounterTable(spark, f"{output}/degrees", schema, ["user_id"])

    def result(self) -> DataFrame:
        return self.degrees.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("text", F.col("author.id").alias("user_id"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.degrees.write(degrees(resolve_mentions(batch_df, self._owners)), batch_id)
