"""Post volume over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.times import (
    HOUR,
    MICROS,
    interval_index,
    micros_between,
    utc_day,
)
from feedlens.operators.tweets import (
    is_retweet,
    filter_valid_timestamps,
    tweet_and_author_counts,
)
from feedlens.plans.joins import join_lookup
from feedlens.plans.ranking import running_totals
from feedlens.plans.rows import explode_range
from feedlens.plans.workspace import ScratchTable

_UNKNOWN_OFFSET = -1


def hourly_timeline(tweets: DataFrame, trailing_hours: int = 24) -> DataFrame:
    """Count tweets, authors and retweets per hour, filling gaps with zeros, and add a trailing mean of tweets."""
    hourly = filter_valid_timestamps(tweets).groupBy(
        interval_index("posted_at", HOUR).alias("hour")
    )
    retweets = F.count_distinct(F.when(is_retweet(), F.col("id"))).alias("retweets")
    counts = ScratchTable(
        hourly.agg(*tweet_and_author_counts(), retweets), first=F.min("hour")
    )

    bounds = counts.rows.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    hour_spine = explode_range(bounds, F.col("first"), F.col("last"), "hour").select(
        "hour"
    )
    window_ends = F.explode(F.sequence("hour", F.col("hour") + (trailing_hours - 1)))
    trailing_sums = (
        counts.rows.withColumn("hour", window_ends)
        .groupBy("hour")
        .agg(F.sum("tweets").alias("trailing"))
    )
    elapsed_hours = F.col("hour") - F.lit(counts.measured["first"]) + 1
    timeline = (
        hour_spine.join(counts.rows, "hour", "left")
        .join(trailing_sums, "hour", "left")
        .fillna(0)
    )
    return timeline.select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "tweets",
        "authors",
        "retweets",
        (F.col("trailing") / F.least(elapsed_hours, F.lit(trailing_hours))).alias(
            "trailing_mean"
        ),
    )


def local_time_activity(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Count tweets and authors by local ``weekday`` (1 is Monday) and ``hour``, using each author's latest offset."""
    offsets = (
        users.where(F.col("utc_offset") != _UNKNOWN_OFFSET)
        .groupBy(F.col("id").alias("user_id"))
        .agg(
            F.max(F.struct("statuses_count", "utc_offset"))["utc_offset"].alias(
                "utc_offset"
            )
        )
    )
    posts = join_lookup(
        filter_valid_timestamps(tweets).select("id", "user_id", "posted_at"),
        offsets,
        "user_id",
    )
    local_ts = F.timestamp_seconds(F.unix_seconds("posted_at") + F.col("utc_offset"))
    weekday = F.weekday(utc_day(local_ts)) + 1
    hour = F.pmod(interval_index(local_ts, HOUR), F.lit(24)).cast("int")
    return posts.groupBy(weekday.alias("weekday"), hour.alias("hour")).agg(
        *tweet_and_author_counts()
    )


def feed_outages(statuses: DataFrame, threshold_seconds: int = 60) -> DataFrame:
    """Find gaps in the feed and count the late-arriving statuses posted during each as ``delivered_later``.

    A gap with no late arrivals indicates missing data. Arrivals are first bucketed into intervals of
    ``threshold_seconds`` and reduced to the first and last of each, since a longer gap cannot fit within one interval.
    """
    intervals = statuses.groupBy(
        interval_index("arrival_ts", threshold_seconds).alias("interval")
    )
    arrivals = intervals.agg(
        F.min("arrival_ts").alias("resumed_at"),
        F.max("arrival_ts").alias("silent_from"),
    )
    arrivals, _ = running_totals(arrivals, ["interval"], position=F.lit(1))
    gaps = (
        arrivals.select((F.col("position") + 1).alias("position"), "silent_from")
        .join(arrivals.select("position", "resumed_at"), "position")
        .select(
            "silent_from",
            "resumed_at",
            (micros_between("silent_from", "resumed_at") / MICROS).alias("seconds"),
        )
        .where(F.col("seconds") > threshold_seconds)
    )

    bounds = (
        interval_index(column, threshold_seconds)
        for column in ("silent_from", "resumed_at")
    )
    gap_intervals = gaps.withColumn("interval", F.explode(F.sequence(*bounds)))
    posts = statuses.select(
        "id",
        "created_at",
        interval_index("created_at", threshold_seconds).alias("interval"),
    )
    late_counts = (
        join_lookup(posts, gap_intervals, "interval")
        .where(
            (F.col("created_at") > F.col("silent_from"))
            & (F.col("created_at") < F.col("resumed_at"))
        )
        .groupBy("silent_from")
        .agg(F.count_distinct("id").alias("delivered_later"))
    )
    return gaps.join(late_counts, "silent_from", "left").fillna({"delivered_later": 0})
