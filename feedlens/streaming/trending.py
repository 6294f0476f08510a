"""Hashtag counts over a sliding window of arrival time, computed on the unfiltered feed."""

from abc import abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.windows import (
    SlidingWindow,
    to_heartbeat_rows,
    aggregate_panes,
    counts_at_pane_boundaries,
    top_hashtag_lists,
    extract_hashtag_uses,
    top_hashtags,
)
from feedlens.plans.rows import empty_table
from feedlens.sources.sinks import BatchTable
from feedlens.streaming.base import StreamJob
from feedlens.streaming.tables import CounterTable, UpsertTable


class _HashtagWindows(StreamJob):
    """Base job that upserts each window's summary into :attr:`published` once arrival time passes the window end.

    Each micro-batch writes its counts to :attr:`panes` and reads back only the panes of the windows it publishes.
    A status is always counted at its own arrival time, so late data causes the windows since then to be republished.
    """

    reads = ("arrival_ts", "text")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        schema: str,
        keys: list[str],
        window: SlidingWindow,
    ):
        super().__init__(spark, output)
        self.window = window
        self.published = UpsertTable(spark, f"{output}/windows", schema, keys)
        pane_schema = "pane bigint, hashtag string, uses bigint, statuses bigint"
        self.panes = CounterTable(
            spark, f"{output}/panes", pane_schema, ["pane", "hashtag"], ranged=["pane"]
        )
        self._remaining = BatchTable(spark, f"{output}/remaining", schema)

    @abstractmethod
    def _summarize(
        self, panes: DataFrame, first_window: int, last_window: int
    ) -> DataFrame:
        """Return the rows to publish for window indexes ``first_window`` through ``last_window``."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_hashtag_uses(stream, self.window)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        last_closed = self.panes.greatest("pane", batch_id)
        batch_pane_range = (
            self.panes.write(aggregate_panes(batch), batch_id)["pane"] or ()
        )
        pane_bounds = [
            pane for pane in (last_closed, *batch_pane_range) if pane is not None
        ] or [0]
        self.published.write(
            self._windows(batch_id + 1, min(pane_bounds) + 1, max(pane_bounds)),
            batch_id,
        )

    def finish(self) -> Self:
        """Flush the open windows at the end of the feed. They are superseded if the feed resumes."""
        num_batches = self.published.batch_count()
        self._remaining.write(self._open_windows(num_batches), num_batches)
        return self

    def result(self) -> DataFrame:
        """Return the published windows plus the open windows, assuming no more data arrives."""
        num_batches = self.published.batch_count()
        open_windows = (
            self._remaining.read_batches([num_batches])
            if self._remaining.has(num_batches)
            else self._open_windows(num_batches)
        )
        return self.published.read(num_batches).union(open_windows)

    def _open_windows(self, num_batches: int) -> DataFrame:
        last_closed = self.panes.greatest("pane", num_batches)
        if last_closed is None:
            return empty_table(self.spark, self._remaining.schema)
        return self._windows(
            num_batches, last_closed + 1, self._last_window(last_closed)
        )

    def _last_window(self, pane: int) -> int:
        """Return the index of the last window whose output is affected by ``pane``."""
        return pane + self.window.span

    def _windows(
        self, num_batches: int, first_window: int, last_window: int
    ) -> DataFrame:
        # Read one extra pane before the first window, because its expiry is a change that must be published.
        panes = self.panes.unmerged(
            num_batches, pane=(first_window - self.window.span - 1, last_window - 1)
        )
        return self._summarize(panes, first_window, last_window)


class TrendingHashtags(_HashtagWindows):
    """Publishes the top ``length`` hashtags per window. With ``show``, each batch prints its latest ranking."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: SlidingWindow = SlidingWindow(),
        length: int = 10,
        show: bool = False,
    ):
        schema = "window_end timestamp, hashtag string, cnt bigint, rank int"
        super().__init__(spark, output, schema, ["window_end", "rank"], window)
        self.length = length
        self.show = show

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().write_batch(batch, batch_id)
        if self.show:
            rankings = self.published.changes(batch_id)
            latest = rankings.where(
                F.col("window_end") == rankings.agg(F.max("window_end")).scalar()
            )
            latest.orderBy("rank").show(self.length, truncate=False)

    def _summarize(
        self, panes: DataFrame, first_window: int, last_window: int
    ) -> DataFrame:
        return top_hashtags(panes, self.window, self.length, first_window, last_window)


class TrendingLists(_HashtagWindows):
    """Publishes one row per window, including empty windows, with the status count and the top hashtags.

    When running on an interval, a heartbeat also closes windows, so the lists keep advancing and eventually empty
    while the feed is idle. The heartbeat source is recorded in the checkpoint, so an output must be resumed in the
    mode it was started in. With ``show``, each batch prints its lists, limited to the last ``show`` when it is
    processing a backlog.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: SlidingWindow = SlidingWindow(),
        length: int = 10,
        show: int = 0,
    ):
        schema = "window_end timestamp, received bigint, hashtags array<string>, counts array<bigint>"
        super().__init__(spark, output, schema, ["window_end"], window)
        self.length = length
        self.show = show

    def prepare_live(self, stream: DataFrame) -> DataFrame:
        rate_stream = (
            self.spark.readStream.format("rate")
            .options(rowsPerSecond=1, numPartitions=1)
            .load()
        )
        return self.prepare(stream).unionByName(
            to_heartbeat_rows(rate_stream, self.window)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().write_batch(batch, batch_id)
        if self.show:
            for row in reversed(
                self.published.changes(batch_id)
                .orderBy(F.desc("window_end"))
                .take(self.show)
            ):
                ranking = ", ".join(
                    f"{hashtag} {count}"
                    for hashtag, count in zip(row.hashtags, row.counts)
                )
                print(f"{row.window_end}  {row.received} received  {ranking}".rstrip())

    def _summarize(
        self, panes: DataFrame, first_window: int, last_window: int
    ) -> DataFrame:
        return top_hashtag_lists(
            panes, self.window, self.length, first_window, last_window
        )


class SlidingCounts(_HashtagWindows):
    """Publishes every change in each hashtag's count, including the final 0 when it expires from the window.

    A published ``delta`` of 0 retracts a change that late data has cancelled; :meth:`result` filters these rows out.
    """

    def __init__(
        self, spark: SparkSession, output: str, window: SlidingWindow = SlidingWindow()
    ):
        schema = "hashtag string, window_end timestamp, cnt bigint, delta bigint"
        super().__init__(spark, output, schema, ["window_end", "hashtag"], window)

    def result(self) -> DataFrame:
        return super().result().where(F.col("delta") != 0)

    def _last_window(self, pane: int) -> int:
        return pane + self.window.span + 1

    def _summarize(
        self, panes: DataFrame, first_window: int, last_window: int
    ) -> DataFrame:
        return counts_at_pane_boundaries(panes, self.window).where(
            self.window.is_between(first_window, last_window)
        )
