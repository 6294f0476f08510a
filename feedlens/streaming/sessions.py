"""Sessionize each author's statuses, including those that arrive arbitrarily late.

Spark's session windows drop statuses behind the watermark and sort a session's rows in one task. This module instead
splits time into buckets (the ``cell`` column) as wide as the session gap. An author's posts in one bucket always share
a session, so sessionization needs only one row per bucket, even for very active authors. Times are epoch microseconds.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.lexicon import Lexicon
from feedlens.functions.times import MICROS, MINUTE
from feedlens.plans.joins import join_lookup
from feedlens.plans.workspace import ScratchTable
from feedlens.streaming.base import StreamJob
from feedlens.streaming.tables import CounterTable, KeyedTable, Range

_SESSION_KEY = ["user_id", "start", "end"]
_MAX_LONG = 2**63 - 1


class AuthorSessions(StreamJob):
    """Groups each author's statuses into sessions that end after more than ``gap_seconds`` of inactivity.

    Each batch retracts the stored sessions it affects and writes their replacements. A session that is only extended
    has its counts incremented by the new statuses. Counts are recomputed from the stored posts only when a late status
    merges multiple sessions.
    """

    reads = ("id", "created_at", "text", "author.id")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: Lexicon,
        gap_seconds: int = 30 * MINUTE,
    ):
        super().__init__(spark, output)
        self.lexicon = lexicon
        self._gap = gap_seconds * MICROS
        post_schema = "user_id bigint, id bigint, at bigint, matches bigint"
        session_schema = (
            "user_id bigint, start bigint, end bigint, statuses bigint, matched bigint"
        )
        self._posts = KeyedTable(
            spark,
            f"{output}/posts",
            post_schema,
            ["user_id", "id", "at"],
            ranged=["at", "id"],
        )
        self._sessions = CounterTable(
            spark, f"{output}/sessions", session_schema, _SESSION_KEY, ranged=["end"]
        )

    def result(self) -> DataFrame:
        """Return all sessions, including open ones, with their counts of distinct and lexicon-matching statuses."""
        return self._sessions.read().select(
            "user_id",
            F.timestamp_micros("start").alias("session_start"),
            F.timestamp_micros("end").alias("session_end"),
            "statuses",
            "matched",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(
            F.isnotnull("author.id") & F.isnotnull("created_at")
        ).select(
            F.col("author.id").alias("user_id"),
            "id",
            F.unix_micros("created_at").alias("at"),
            self.lexicon.matches("text").alias("is_match"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        posts = batch_df.groupBy("user_id", "id", "at").agg(
            F.count_if("is_match").alias("matches")
        )
        ranges = self._posts.write(posts, batch_id)
        stored_sessions = self._sessions.read(
            batch_id, end=ranges["at"] and (ranges["at"][0] - self._gap, _MAX_LONG)
        )
        spans = ScratchTable(
            self._touched_spans(self._posts.changes(batch_id), stored_sessions),
            recount_from=F.min(F.when(F.col("is_recounted"), F.col("start"))),
        )
        posts_to_count = self._posts_to_count(
            batch_id, ranges["id"], spans.measured["recount_from"]
        )
        updated = self._count(spans.rows, posts_to_count)
        retracted = spans.rows.where(F.isnotnull("statuses")).select(
            *_SESSION_KEY, -F.col("statuses"), -F.col("matched")
        )
        self._sessions.write(updated.union(retracted), batch_id)
        spans.discard()

    def _cell(self, micros_col: str) -> Column:
        return F.col(micros_col) - F.pmod(micros_col, F.lit(self._gap))

    def _touched_spans(self, posts: DataFrame, stored_sessions: DataFrame) -> DataFrame:
        """Return the new posts' buckets (with null counts) and the affected stored sessions, numbered by session."""
        buckets = posts.groupBy("user_id", self._cell("at").alias("cell"))
        user_window = Window.partitionBy("user_id").orderBy("start", "end")
        session_window = Window.partitionBy("user_id", "session")
        idle_time = F.col("start") - F.max("end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            buckets.agg(F.min("at").alias("start"), F.max("at").alias("end"))
            .unionByName(stored_sessions, allowMissingColumns=True)
            .withColumn("is_new_session", idle_time > self._gap)
            .withColumn("session", F.count_if("is_new_session").over(user_window))
            .withColumn("is_touched", F.count("cell").over(session_window) > 0)
            .withColumn("is_recounted", F.count("statuses").over(session_window) > 1)
            .where("is_touched")
            .drop("cell", "is_new_session", "is_touched")
        )

    def _posts_to_count(
        self, batch_id: int, id_range: Range | None, recount_from: int | None
    ) -> DataFrame:
        """Return the batch's posts, stored posts they may duplicate, and posts needed to recount merged sessions."""

        def add_flags(
            posts: DataFrame, was_counted: bool = False, is_recounted: bool = False
        ) -> DataFrame:
            return posts.withColumns(
                {"was_counted": F.lit(was_counted), "is_recounted": F.lit(is_recounted)}
            )

        stored = self._posts.unmerged(batch_id, id=id_range)
        to_recount = self._posts.unmerged(
            batch_id + 1, at=None if recount_from is None else (recount_from, _MAX_LONG)
        )
        new_posts = add_flags(self._posts.changes(batch_id))
        return new_posts.union(add_flags(stored, was_counted=True)).union(
            add_flags(to_recount, is_recounted=True)
        )

    def _count(self, spans: DataFrame, posts: DataFrame) -> DataFrame:
        def sum_prior(count_col: str) -> Column:
            return F.coalesce(
                F.sum(F.when(~F.col("is_recounted"), F.col(count_col))), F.lit(0)
            ).alias(count_col)

        buckets = (
            spans.groupBy("user_id", "session", "is_recounted")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                sum_prior("statuses"),
                sum_prior("matched"),
            )
            .withColumn(
                "cell",
                F.explode(F.sequence(self._cell("start"), "end", F.lit(self._gap))),
            )
        )
        was_counted = F.col("was_counted")
        is_match = F.col("matches") > 0
        return (
            join_lookup(
                posts.withColumn("cell", self._cell("at")),
                buckets,
                ["user_id", "cell", "is_recounted"],
            )
            .groupBy(*_SESSION_KEY, "statuses", "matched", "id")
            .agg(
                (~F.max(was_counted)).alias("is_new"),
                (F.max(is_match) & ~F.max(is_match & was_counted)).alias(
                    "is_new_match"
                ),
            )
            .groupBy(*_SESSION_KEY)
            .agg(
                (F.max("statuses") + F.count_if("is_new")).alias("statuses"),
                (F.max("matched") + F.count_if("is_new_match")).alias("matched"),
            )
        )
