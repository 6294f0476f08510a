"""Hashtag counts over a sliding window, computed from *panes*: partial counts per slide interval of arrival time.

Spark's built-in sliding window duplicates each row for every window it falls in: 300 times for a five-minute window
with a one-second slide. This module aggregates each row into one pane and then combines panes into windows.

Panes and windows are indexed by slide intervals since the epoch. Window ``e`` ends where pane ``e`` starts, so with
``span`` panes per window it covers panes ``e - span`` to ``e - 1``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import hashtags
from feedlens.functions.times import interval_index
from feedlens.plans.joins import join_lookup
from feedlens.plans.ranking import ranking_order, top_per_group
from feedlens.plans.rows import explode_variants

_BLOCKS_PER_WINDOW = 5


@dataclass(frozen=True)
class SlidingWindow:
    """A sliding window of length ``seconds`` that ends at every multiple of ``slide`` seconds."""

    seconds: int = 300
    slide: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.seconds or self.seconds % self.slide:
            raise ValueError("the window must be a positive multiple of the slide")

    @property
    def span(self) -> int:
        """The number of panes in a window."""
        return self.seconds // self.slide

    def end_time(self, window_index: Column) -> Column:
        """Convert a window index to its ``window_end`` timestamp."""
        return F.timestamp_seconds(window_index * self.slide).alias("window_end")

    def is_between(self, first: int, last: int) -> Column:
        """Return whether ``window_end`` falls within window indices ``first`` to ``last``, inclusive."""
        return F.unix_seconds("window_end").between(
            first * self.slide, last * self.slide
        )


def extract_hashtag_uses(statuses: DataFrame, window: SlidingWindow) -> DataFrame:
    """Return one row per hashtag occurrence, with its ``pane``, ``hashtag`` and ``uses`` set to 1.

    A status without hashtags yields a null-hashtag row so that its arrival time is still recorded.
    The ``statuses`` column is 1 in the first row of each status and 0 in the others.
    """
    pane = interval_index("arrival_ts", window.slide).alias("pane")
    uses = statuses.select(
        pane, F.posexplode_outer(hashtags("text")).alias("place", "hashtag")
    )
    is_first = F.coalesce("place", F.lit(0)) == 0
    return uses.select(
        "pane",
        "hashtag",
        F.lit(1).alias("uses"),
        is_first.cast("int").alias("statuses"),
    )


def to_heartbeat_rows(heartbeats: DataFrame, window: SlidingWindow) -> DataFrame:
    """Map each stream row to a heartbeat in the :func:`extract_hashtag_uses` schema, carrying only the batch time."""
    pane = interval_index(F.current_timestamp(), window.slide)
    heartbeat_rows = heartbeats.select(
        pane, F.lit(None).cast("string"), F.lit(1), F.lit(0)
    )
    return heartbeat_rows.toDF("pane", "hashtag", "uses", "statuses")


def aggregate_panes(uses: DataFrame) -> DataFrame:
    """Sum ``uses`` and ``statuses`` per ``pane`` and ``hashtag``."""
    return uses.groupBy("pane", "hashtag").agg(
        F.sum("uses").alias("uses"), F.sum("statuses").alias("statuses")
    )


def top_hashtags(
    panes: DataFrame,
    window: SlidingWindow,
    length: int = 10,
    first: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """Return the top ``length`` hashtags with ``cnt`` and ``rank`` for windows ``first`` to ``last`` (default: all)."""
    first_window = F.greatest(F.col("pane") + 1, F.lit(first))
    last_window = F.least(F.col("pane") + window.span, F.lit(last))
    active_panes = panes.where(
        F.isnotnull("hashtag") & (first_window <= last_window)
    ).withColumns({"enters": first_window, "leaves": last_window})
    # A stream with no backlog requests only one or two windows at a time.
    is_small_range = (
        first is not None and last is not None and last - first < _BLOCKS_PER_WINDOW
    )
    if is_small_range or window.span <= _BLOCKS_PER_WINDOW:
        per_window = active_panes.withColumn(
            "end", F.explode(F.sequence("enters", "leaves"))
        )
        counts = per_window.groupBy("end", "hashtag").agg(F.sum("uses").alias("cnt"))
    else:
        counts = _count_top_candidates(
            active_panes, window.span // _BLOCKS_PER_WINDOW, length, first, last
        )
    ranked = top_per_group(counts, ["end"], ranking_order("cnt", "hashtag"), length)
    return ranked.select(window.end_time(F.col("end")), "hashtag", "cnt", "rank")


def _count_top_candidates(
    panes: DataFrame, block_size: int, length: int, first: int | None, last: int | None
) -> DataFrame:
    """Compute ``cnt`` per window ``end`` for each ``hashtag`` that could rank in the top ``length``.

    Most hashtags never approach the top, so they are pruned in blocks of ``block_size`` windows. Within a block, a
    hashtag's count has a lower bound (uses in every window) and an upper bound (uses in any window). A hashtag whose
    upper bound ranks below the lower bounds of ``length`` others is pruned; only the rest are counted per window.
    """
    first_window = F.col("enters")
    last_window = F.col("leaves")
    block = F.col("block")
    block_first = F.greatest(block * block_size, F.lit(first))
    block_last = F.least(block * block_size + (block_size - 1), F.lit(last))
    spans_block = (first_window <= block_first) & (last_window >= block_last)
    bounds = (
        panes.withColumn(
            "block",
            F.explode(
                F.sequence(
                    F.floor(first_window / block_size),
                    F.floor(last_window / block_size),
                )
            ),
        )
        .groupBy("block", "hashtag")
        .agg(
            F.sum("uses").alias("most"),
            F.sum(F.when(spans_block, F.col("uses")).otherwise(0)).alias("least"),
            # The list is bounded: at most one pane enters and one leaves per window, each with only a few rows.
            F.collect_list(
                F.when(~spans_block, F.struct(first_window, last_window, "uses"))
            ).alias("passing"),
        )
    )
    top_lower_bounds = top_per_group(
        bounds, ["block"], ranking_order("least", "hashtag"), length
    )
    thresholds = top_lower_bounds.where(F.col("rank") == length).select(
        "block", _rank_sort_key("least").alias("bar")
    )

    def add_if_in_window(acc: Column, pane: Column) -> Column:
        return F.when(
            F.col("end").between(pane["enters"], pane["leaves"]), acc + pane["uses"]
        ).otherwise(acc)

    meets_threshold = F.isnull("bar") | (_rank_sort_key("most") <= F.col("bar"))
    candidates = join_lookup(bounds, thresholds, "block", "left").where(meets_threshold)
    per_window = candidates.withColumn(
        "end", F.explode(F.sequence(block_first, block_last))
    )
    counts = per_window.select(
        "end", "hashtag", F.aggregate("passing", "least", add_if_in_window).alias("cnt")
    )
    return counts.where(F.col("cnt") > 0)


def _rank_sort_key(count_column: str) -> Column:
    """Build a sort key that orders by ``count_column`` descending, then by hashtag. Smaller keys rank higher."""
    return F.struct((-F.col(count_column)).alias("behind"), "hashtag")


def top_hashtag_lists(
    panes: DataFrame, window: SlidingWindow, length: int, first: int, last: int
) -> DataFrame:
    """Return the ``received`` status count and top ``hashtags`` and ``counts`` for windows ``first`` to ``last``."""
    # Count statuses under an empty placeholder hashtag, padding with zero-count panes so every window gets a row.
    padding = panes.sparkSession.range(first - 1, last).select("id", F.lit(0))
    arrivals = (
        panes.select("pane", F.col("statuses").alias("uses"))
        .union(padding)
        .withColumn("hashtag", F.lit(""))
    )
    status_counts = counts_at_pane_boundaries(arrivals, window).where(
        window.is_between(first, last)
    )

    ranked = top_hashtags(panes, window, length, first, last).groupBy("window_end")
    top_lists = ranked.agg(
        F.sort_array(F.collect_list(F.struct("rank", "hashtag", "cnt"))).alias("top")
    )
    return status_counts.join(top_lists, "window_end", "left").select(
        "window_end",
        F.col("cnt").alias("received"),
        F.coalesce("top.hashtag", F.array()).alias("hashtags"),
        F.coalesce("top.cnt", F.array()).alias("counts"),
    )


def count_changes(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Return the windows in which a hashtag's ``cnt`` differs from the previous window, with the ``delta``."""
    return counts_at_pane_boundaries(panes, window).where(F.col("delta") != 0)


def counts_at_pane_boundaries(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Compute a hashtag's ``cnt`` and ``delta`` from the previous window wherever one of its panes enters or leaves.

    Windows are grouped into blocks of ``span``. A pane enters in one block and leaves in the next, where it is part
    of the initial count. Each block can therefore be summed independently, sorting at most ``span`` rows per partition.
    """
    first_window = F.col("pane") + 1
    uses = F.col("uses")
    zero = F.lit(0).cast("bigint")
    boundary_events = explode_variants(
        {"end": first_window, "gained": uses, "lost": zero},
        {"end": first_window + window.span, "gained": zero, "lost": uses},
    )
    end = F.col("end")
    block_window = Window.partitionBy("hashtag", "block")
    return (
        panes.where(F.isnotnull("hashtag"))
        .select("hashtag", boundary_events)
        .groupBy("hashtag", "end")
        .agg(
            F.sum(F.col("gained") - F.col("lost")).alias("delta"),
            F.sum("lost").alias("lost"),
        )
        .withColumn("block", F.floor(end / window.span))
        .withColumn(
            "cnt",
            F.sum("lost").over(block_window)
            + F.sum("delta").over(block_window.orderBy(end)),
        )
        .select("hashtag", window.end_time(end), "cnt", "delta")
    )
