"""Hashtag analytics over the archive: inverted index, co-occurrence, burst detection and author reach."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import hashtags
from feedlens.functions.times import HOUR, interval_index, utc_day
from feedlens.operators.tweets import filter_valid_timestamps
from feedlens.plans.overlap import find_overlapping_pairs
from feedlens.plans.workspace import materialize


def explode_hashtags(posts: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per ``hashtag`` occurrence, retaining ``keep_columns``."""
    return posts.where(F.col("text").contains("#")).select(
        *keep_columns, F.explode(hashtags("text")).alias("hashtag")
    )


def hashtag_index(tweets: DataFrame) -> DataFrame:
    """Count ``occurrences`` per ``hashtag`` and ``tweet_id``, taking the maximum across rows with the same id."""

    def is_run_end(position: Column) -> Column:
        return ~F.get("tags", position - 1).eqNullSafe(F.get("tags", position))

    def encode_run(end: Column, run_index: Column) -> Column:
        length = end - F.coalesce(F.get("ends", run_index - 1), F.lit(0))
        return F.struct(
            F.get("tags", end - 1).alias("hashtag"), length.alias("occurrences")
        )

    # Run-length encode the sorted hashtags to count them within each row.
    return (
        tweets.where(F.col("text").contains("#"))
        .select(
            F.col("id").alias("tweet_id"), F.sort_array(hashtags("text")).alias("tags")
        )
        .withColumn(
            "ends",
            F.filter(F.transform("tags", lambda _, index: index + 1), is_run_end),
        )
        .select("tweet_id", F.inline(F.transform("ends", encode_run)))
        .groupBy("hashtag", "tweet_id")
        .agg(F.max("occurrences").alias("occurrences"))
    )


def hashtag_cooccurrence(tweets: DataFrame, min_cooccurrences: int = 3) -> DataFrame:
    """Return co-occurring hashtag pairs with their ``lift``, the ratio of observed to expected shared tweets."""
    uses = explode_hashtags(tweets, ["id"]).select(
        F.col("hashtag").alias("owner"), F.col("id").alias("item")
    )
    uses = materialize(uses.distinct())
    tweet_count = uses.agg(F.count_distinct("item")).scalar()
    lift = (
        F.col("shared").cast("double")
        * tweet_count
        / (F.col("size_a").cast("double") * F.col("size_b"))
    )
    return find_overlapping_pairs(uses, min_cooccurrences).select(
        F.col("a").alias("tag_a"),
        F.col("b").alias("tag_b"),
        F.col("shared").alias("together"),
        F.col("size_a").alias("tweets_a"),
        F.col("size_b").alias("tweets_b"),
        lift.alias("lift"),
    )


def hashtag_bursts(
    tweets: DataFrame, min_tweets: int = 5, factor: int = 5, prior_hours: int = 24
) -> DataFrame:
    """Find the hours in which a hashtag's tweet count is at least ``factor`` times its trailing hourly mean."""
    hourly_counts = (
        explode_hashtags(filter_valid_timestamps(tweets), ["id", "posted_at"])
        .groupBy("hashtag", interval_index("posted_at", HOUR).alias("hour"))
        .agg(F.count_distinct("id").alias("cnt"))
    )
    # Each hashtag has at most one row per hour here, so popular hashtags do not skew the window.
    prior_window = (
        Window.partitionBy("hashtag").orderBy("hour").rangeBetween(-prior_hours, -1)
    )
    return (
        hourly_counts.withColumn(
            "prior_cnt", F.coalesce(F.sum("cnt").over(prior_window), F.lit(0))
        )
        .where(
            (F.col("cnt") >= min_tweets)
            & (F.col("cnt") * prior_hours >= F.col("prior_cnt") * factor)
        )
        .select(
            "hashtag",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            "cnt",
            "prior_cnt",
        )
    )


def daily_author_sketches(tweets: DataFrame, precision: int = 12) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of authors per hashtag and UTC day (by default up to about 2 KB, 1.6% error)."""
    uses = explode_hashtags(
        filter_valid_timestamps(tweets.where(F.isnotnull("user_id"))),
        ["user_id", "posted_at"],
    )
    daily_groups = uses.groupBy("hashtag", utc_day("posted_at").alias("day"))
    return daily_groups.agg(F.hll_sketch_agg("user_id", precision).alias("sketch"))


def hashtag_reach(sketches: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate daily and trailing-week distinct authors per hashtag using only :func:`daily_author_sketches`."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy("hashtag", F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "authors_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors_week"),
        )
        .where(F.isnotnull("authors_day"))
        .withColumn("authors_week", F.greatest("authors_day", "authors_week"))
    )
