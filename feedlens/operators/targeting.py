"""Harassment signals in the mention graph: repeated targeting, pile-ons and community hostility."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.times import HOUR, utc_day
from feedlens.operators.mentions import mention_edges
from feedlens.operators.tweets import is_retweet, filter_valid_timestamps
from feedlens.plans.joins import join_lookup
from feedlens.plans.rows import explode_variants
from feedlens.plans.workspace import materialize

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def extract_direct_mentions(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Return mention edges with the tweet's ``id`` and ``posted_at``, excluding retweets and self-mentions."""
    edges = mention_edges(
        filter_valid_timestamps(tweets.where(~is_retweet())), users, ["id", "posted_at"]
    )
    return edges.where(F.col("src") != F.col("dst"))


def repeated_targeting(
    edges: DataFrame, min_tweets: int = 5, min_days: int = 3
) -> DataFrame:
    """Find senders who mention one account in many tweets over several days.

    ``answers`` counts the tweets in the reverse direction.
    """
    pair_stats = materialize(
        edges.groupBy("src", "dst").agg(
            F.count_distinct("id").alias("tweets"),
            F.count_distinct(utc_day("posted_at")).alias("days"),
            F.min("posted_at").alias("first_at"),
            F.max("posted_at").alias("last_at"),
        )
    )
    replies = pair_stats.select(
        F.col("dst").alias("src"),
        F.col("src").alias("dst"),
        F.col("tweets").alias("answers"),
    )
    flagged_pairs = pair_stats.where(
        (F.col("tweets") >= min_tweets) & (F.col("days") >= min_days)
    )
    return flagged_pairs.join(replies, ["src", "dst"], "left").fillna({"answers": 0})


def pile_on_targets(
    edges: DataFrame, min_senders: int = 5, window_seconds: int = HOUR
) -> DataFrame:
    """Find accounts mentioned by at least ``min_senders`` distinct senders in one window, with the earliest peak."""
    edges = materialize(
        edges.select("src", "dst", F.unix_seconds("posted_at").alias("second"))
    )
    totals = edges.groupBy("dst").agg(F.count_distinct("src").alias("total_senders"))
    totals = totals.where(F.col("total_senders") >= min_senders)
    peaks = (
        _count_senders_per_window(
            join_lookup(edges, totals, "dst", "left_semi"), window_seconds
        )
        .where(F.col("senders") >= min_senders)
        .groupBy("dst")
        .agg(F.max(F.struct("senders", -F.col("start"), "start")).alias("peak"))
    )
    return peaks.join(totals, "dst").select(
        F.col("dst").alias("user_id"),
        F.col("peak.senders").alias("peak_senders"),
        F.timestamp_seconds("peak.start").alias("peak_start"),
        "total_senders",
    )


def _count_senders_per_window(edges: DataFrame, window_seconds: int) -> DataFrame:
    """Count distinct ``senders`` per ``dst`` in the window that begins at each incoming edge's timestamp, ``start``.

    Time is bucketed into blocks of ``window_seconds``, so a window covers the end of one block and the beginning of
    the next. As the window slides through a block, a sender is counted until the window start passes their last edge
    in that block, and again once the window end passes their first edge in the next. This gives at most three deltas
    per sender and block, and the running sum sorts at most ``window_seconds`` rows per partition, even for hot keys.
    """
    second = F.col("second")
    block = F.floor(F.col("second") / window_seconds)
    null_time = F.lit(None).cast("bigint")
    block_bounds = explode_variants(
        {"block": block, "leaves": second + 1, "returns": null_time},
        {
            "block": block - 1,
            "leaves": null_time,
            "returns": second - window_seconds + 1,
        },
    )
    sender_bounds = edges.select("src", "dst", block_bounds).groupBy(
        "dst", "block", "src"
    )
    sender_bounds = sender_bounds.agg(
        F.max("leaves").alias("leaves"), F.min("returns").alias("returns")
    )

    def build_delta(
        required_column: str, start: Column, delta: int
    ) -> dict[str, Column]:
        return {
            "start": F.when(F.isnotnull(required_column), start),
            "change": F.lit(delta),
            "is_edge": F.lit(False),
        }

    deltas = explode_variants(
        build_delta("leaves", F.col("block") * window_seconds, 1),
        build_delta("leaves", F.col("leaves"), -1),
        build_delta("returns", F.greatest("leaves", "returns"), 1),
    )
    window_starts = edges.select("dst", block, second, F.lit(0), F.lit(True))
    return (
        sender_bounds.select("dst", "block", deltas)
        .where(F.isnotnull("start"))
        .union(window_starts)
        .groupBy("dst", "block", "start")
        .agg(F.sum("change").alias("change"), F.max("is_edge").alias("is_edge"))
        .withColumn(
            "senders",
            F.sum("change").over(Window.partitionBy("dst", "block").orderBy("start")),
        )
        .where("is_edge")
        .select("dst", "start", "senders")
    )


def community_hostility(
    tweets: DataFrame,
    users: DataFrame,
    labels: DataFrame,
    communities: DataFrame,
    min_labelled: int = 10,
) -> DataFrame:
    """Compute each community's hostile share of hand-labelled tweets and count its internal and external targets.

    ``communities`` has one row per ``user_id`` with its ``community`` and ``members``. ``share_at_least`` is the
    lower bound of the 95% Wilson score interval for ``hostile_share``; unlike the raw share, it is suitable for ranking
    communities with different sample sizes. Targets are the distinct accounts mentioned in hostile tweets, excluding
    self-mentions.
    """
    labelled = join_lookup(
        tweets.select("id", "user_id", "text"),
        labels.withColumnRenamed("tweet_id", "id"),
        "id",
    )
    labelled = materialize(join_lookup(labelled, communities, "user_id"))
    is_hostile = F.col("hostile") == 1
    counts = labelled.groupBy("community", "members").agg(
        F.count_distinct("id").alias("labelled"),
        F.count_distinct(F.when(is_hostile, F.col("id"))).alias("hostile"),
    )

    hostile_edges = mention_edges(
        labelled.where(is_hostile), users, ["community"]
    ).where(F.col("src") != F.col("dst"))
    target_communities = communities.select(
        F.col("user_id").alias("dst"), F.col("community").alias("home")
    )
    is_same_community = F.col("home").eqNullSafe(F.col("community"))
    target_counts = (
        join_lookup(
            hostile_edges.select("community", "dst").distinct(),
            target_communities,
            "dst",
            "left",
        )
        .groupBy("community")
        .agg(
            F.count_if(is_same_community).alias("targets_inside"),
            F.count_if(~is_same_community).alias("targets_outside"),
        )
    )

    n, n_hostile = F.col("labelled"), F.col("hostile")
    margin = _Z_95 * F.sqrt(n_hostile * (1 - n_hostile / n) + _Z_95**2 / 4)
    return (
        counts.where(n >= min_labelled)
        .withColumn("hostile_share", n_hostile / n)
        .withColumn(
            "share_at_least",
            F.greatest(
                (n_hostile + _Z_95**2 / 2 - margin) / (n + _Z_95**2), F.lit(0.0)
            ),
        )
        .join(target_counts, "community", "left")
        .fillna(0)
    )
