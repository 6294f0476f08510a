"""Account analytics: screen name history, activity, account age and tweet volume concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.times import (
    DAY,
    MICROS,
    micros_between,
    parse_date_text,
    utc_day,
)
from feedlens.operators.tweets import (
    is_reply,
    is_retweet,
    tweet_and_author_counts,
    with_posted_at,
)
from feedlens.plans.joins import join_lookup
from feedlens.plans.ranking import running_totals
from feedlens.plans.rows import explode_variants

# Account age bands and their exclusive upper bounds in days.
AGE_BANDS = {"week": 7, "month": 30, "year": 365}


def screen_name_history(users: DataFrame, block_size: int = 65_536) -> DataFrame:
    """Return each account's screen names by ``version``, with the range of post counts each was valid for.

    Snapshots have no timestamp, so they are ordered by ``statuses_count``. The table can be heavily skewed toward one
    account, so its snapshots are never sorted in a single window. Name changes are numbered within blocks of
    ``block_size`` consecutive counts, and a second pass over per-block summaries computes the version offsets.
    """
    snapshots = (
        users.where(F.isnotnull("screen_name") & F.isnotnull("statuses_count"))
        .groupBy(F.col("id").alias("user_id"), F.col("statuses_count").alias("at"))
        .agg(F.max("screen_name").alias("name"))
        .withColumn("block", F.floor(F.col("at") / block_size))
    )
    block_window = Window.partitionBy("user_id", "block").orderBy("at")
    run_starts = (
        snapshots.withColumn(
            "is_start", ~F.lag("name").over(block_window).eqNullSafe(F.col("name"))
        )
        .where("is_start")
        .withColumn("run", F.row_number().over(block_window))
    )

    user_window = Window.partitionBy("user_id").orderBy("block")
    is_continuation = (
        F.lag("last_name").over(user_window).eqNullSafe(F.col("first_name"))
    )
    offsets = (
        run_starts.groupBy("user_id", "block")
        .agg(
            F.min_by("name", "at").alias("first_name"),
            F.max_by("name", "at").alias("last_name"),
            F.count("*").alias("runs"),
        )
        .withColumn("new_runs", F.col("runs") - is_continuation.cast("int"))
        .select(
            "user_id",
            "block",
            (F.sum("new_runs").over(user_window) - F.col("runs")).alias("offset"),
        )
    )

    # Each run start is the lower bound of its own version and the upper bound of the previous one.
    version = (F.col("offset") + F.col("run")).cast("int")
    null = F.lit(None)
    bounds = explode_variants(
        {
            "version": version,
            "screen_name": F.col("name"),
            "from_count": F.col("at"),
            "to_count": null,
        },
        {
            "version": version - 1,
            "screen_name": null,
            "from_count": null,
            "to_count": F.col("at"),
        },
    )
    return (
        run_starts.join(offsets, ["user_id", "block"])
        .select("user_id", bounds)
        .where(F.col("version") > 0)
        .groupBy("user_id", "version")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("screen_name", "from_count", "to_count")
            )
        )
    )


def author_profiles(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Return each author's latest screen name and follower count, tweet counts by type, and activity period."""
    posts = with_posted_at(tweets.where(F.isnotnull("user_id")))
    type_counts = (
        posts.groupBy("user_id", "id")
        .agg(
            F.max(is_retweet()).alias("is_retweet"), F.max(is_reply()).alias("is_reply")
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("tweets"),
            F.count_if("is_retweet").alias("retweets"),
            F.count_if("is_reply").alias("replies"),
        )
    )
    activity = posts.groupBy("user_id").agg(
        F.min("posted_at").alias("first_at"),
        F.max("posted_at").alias("last_at"),
        F.count_distinct(utc_day("posted_at")).alias("active_days"),
    )
    latest_snapshots = users.groupBy(F.col("id").alias("user_id")).agg(
        F.max(F.struct("statuses_count", "followers_count", "screen_name")).alias(
            "latest"
        )
    )
    profiles = type_counts.join(activity, "user_id").join(
        latest_snapshots, "user_id", "left"
    )
    return profiles.select(
        "user_id",
        "latest.screen_name",
        "latest.followers_count",
        *type_counts.columns[1:],
        *activity.columns[1:],
    )


def _floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide non-negative integers exactly, avoiding the floating-point conversion of ``/``."""
    return F.call_function("div", dividend, F.lit(divisor))


def author_concentration(tweets: DataFrame) -> DataFrame:
    """Return the share of tweets written by the most active authors, for each ``top_percent`` from 1 to 100.

    Uses a histogram of tweet counts instead of ranking individual authors. Authors with the same count share a bin,
    and each bin emits the percentiles whose cutoff falls within it.
    """
    volumes = (
        tweets.where(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.count_distinct("id").alias("volume"))
    )
    histogram = volumes.groupBy("volume").agg(F.count("*").alias("width"))
    bins, totals = running_totals(
        histogram,
        [F.desc("volume")],
        authors_so_far=F.col("width"),
        tweets_so_far=F.col("width") * F.col("volume"),
    )
    total_authors = totals["authors_so_far"]
    total_tweets = totals["tweets_so_far"]

    cumulative_authors = F.col("authors_so_far")
    min_pct = (
        _floor_divide((cumulative_authors - F.col("width")) * 100, total_authors) + 1
    )
    max_pct = _floor_divide(cumulative_authors * 100, total_authors)
    top_authors = _floor_divide(F.col("percent") * total_authors + 99, 100)
    top_tweets = F.col("tweets_so_far") - (cumulative_authors - top_authors) * F.col(
        "volume"
    )
    percentiles = bins.where(min_pct <= max_pct).withColumn(
        "percent", F.explode(F.sequence(min_pct, max_pct))
    )
    return percentiles.select(
        F.col("percent").cast("int").alias("top_percent"),
        top_authors.alias("authors"),
        top_tweets.alias("tweets"),
        F.col("volume").alias("min_volume"),
        (top_tweets / total_tweets).alias("share"),
    )


def volume_by_account_age(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Count tweets and authors by the account's ``age_band`` at the time of posting."""
    signups = users.groupBy(F.col("id").alias("user_id")).agg(
        F.min(parse_date_text("created_at")).alias("opened_at")
    )
    posts = join_lookup(
        with_posted_at(tweets).select("id", "user_id", "posted_at"),
        signups,
        "user_id",
        "left",
    )
    age = micros_between("opened_at", "posted_at")
    band = F.when(F.isnull(age) | (age < 0), "unknown")
    for name, days in AGE_BANDS.items():
        band = band.when(age < days * DAY * MICROS, name)
    return posts.groupBy(band.otherwise("older").alias("age_band")).agg(
        *tweet_and_author_counts()
    )
