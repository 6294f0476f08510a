"""Analytics for violence topics: daily share, distinctive words, audience size and community profiles.

A post is assigned a topic when its text has a phrase match for one of the topic's terms. It can have multiple topics.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.lexicon import Lexicon
from feedlens.functions.text import words
from feedlens.functions.times import utc_day
from feedlens.operators.tweets import (
    repartition_by_tweet_id,
    filter_valid_timestamps,
    tweet_and_author_counts,
)
from feedlens.plans.joins import join_lookup
from feedlens.plans.workspace import ScratchTable, materialize


def _compute_topic_shares(
    tweets: DataFrame, lexicon: Lexicon, *group_columns: str
) -> DataFrame:
    """Compute tweet count, author count and ``share`` per group and ``topic``. The null topic is the group total."""
    rows = tweets.withColumn(
        "topic",
        F.explode(F.array_append(lexicon.topics("text"), F.lit(None).cast("string"))),
    )
    counts = rows.groupBy(*group_columns, "topic").agg(*tweet_and_author_counts())
    return counts.withColumn(
        "share",
        F.col("tweets") / F.max("tweets").over(Window.partitionBy(*group_columns)),
    )


def topic_daily_share(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute tweet and author counts, tweet share and day-over-day change in tweets per UTC day and topic."""
    valid_tweets = filter_valid_timestamps(
        tweets.select("id", "user_id", "text", "created_at")
    )
    shares = _compute_topic_shares(
        valid_tweets.withColumn("day", utc_day("posted_at")), lexicon, "day"
    )
    previous_day_window = (
        Window.partitionBy("topic").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    day_change = F.col("tweets") - F.coalesce(
        F.sum("tweets").over(previous_day_window), F.lit(0)
    )
    return shares.where(F.isnotnull("topic")).withColumn("day_change", day_change)


def community_topic_profile(
    tweets: DataFrame, communities: DataFrame, lexicon: Lexicon, min_members: int = 5
) -> DataFrame:
    """Compute each topic's share of a community's tweets and its ``lift`` over the share in all eligible communities.

    ``communities`` has one row per ``user_id``, with its ``community`` and that community's number of ``members``.
    A community is eligible if it has at least ``min_members`` members.
    """
    eligible_members = communities.where(F.col("members") >= min_members)
    community_tweets = join_lookup(
        tweets.select("id", "user_id", "text"), eligible_members, "user_id"
    )
    shares = materialize(
        _compute_topic_shares(community_tweets, lexicon, "community", "members")
    )
    total_tweets = shares.where(F.isnull("topic")).agg(F.sum("tweets")).scalar()
    topic_totals = shares.groupBy("topic").agg(F.sum("tweets").alias("topic_tweets"))
    lift = F.col("share") / (F.col("topic_tweets") / total_tweets)
    profile = join_lookup(shares, topic_totals, "topic")
    return profile.select(
        "community",
        "topic",
        "members",
        "tweets",
        "authors",
        "share",
        lift.alias("lift"),
    )


def distinctive_words(
    tweets: DataFrame, lexicon: Lexicon, count_threshold: int = 20
) -> DataFrame:
    """Compute the odds ratio of each word appearing in a topic's tweets versus all other tweets.

    Words and topics are merged across rows with the same tweet id. Each count is smoothed by adding 0.5, so that a
    word never seen outside the topic has a finite ``odds_ratio``.
    """
    total_tweets = F.sum(F.when(F.isnull("word"), F.col("count")))
    counts = ScratchTable(_count_words_by_topics(tweets, lexicon), tweets=total_tweets)
    word_totals = counts.rows.groupBy("word").agg(F.sum("count").alias("anywhere"))
    per_topic = counts.rows.withColumn("topic", F.explode("topics"))
    topic_sizes = (
        per_topic.where(F.isnull("word"))
        .groupBy("topic")
        .agg(F.sum("count").alias("size"))
    )
    topic_words = per_topic.groupBy("topic", "word").agg(
        F.sum("count").alias("in_topic")
    )

    in_topic = F.col("in_topic")
    in_other = F.col("anywhere") - F.col("in_topic")
    topic_size = F.col("size")
    other_size = counts.measured["tweets"] - F.col("size")
    odds_ratio = ((in_topic + 0.5) * (other_size - in_other + 0.5)) / (
        (topic_size - in_topic + 0.5) * (in_other + 0.5)
    )
    stats = join_lookup(
        topic_words.where(in_topic > count_threshold).join(word_totals, "word"),
        topic_sizes,
        "topic",
    )
    return stats.select(
        "topic",
        "word",
        "in_topic",
        in_other.alias("elsewhere"),
        odds_ratio.alias("odds_ratio"),
    )


def _count_words_by_topics(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count tweets per ``topics`` set and ``word``. A null sentinel word, added to every tweet, gives the totals."""
    partitioned = repartition_by_tweet_id(tweets.select("id", "text"))
    tweet_topics = F.flatten(
        F.collect_set(lexicon.topics("text")).over(Window.partitionBy("id"))
    )
    tokens = F.array_append(
        words(F.coalesce("text", F.lit(""))), F.lit(None).cast("string")
    )
    tagged = partitioned.withColumn(
        "topics", F.array_sort(F.array_distinct(tweet_topics))
    )
    return (
        tagged.select("id", "topics", F.explode(tokens).alias("word"))
        .distinct()
        .groupBy("topics", "word")
        .count()
    )


def follower_quantiles(
    statuses: DataFrame, lexicon: Lexicon, accuracy: int = 10_000
) -> DataFrame:
    """Approximate the quantiles of author follower counts per topic, with a rank error of at most ``n / accuracy``."""
    values = statuses.select(
        "text", F.col("author.followers_count").alias("followers")
    ).where(F.isnotnull("followers"))
    summaries = (
        values.withColumn("topic", F.explode(lexicon.topics("text")))
        .groupBy("topic")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("followers", [0.5, 0.9, 0.99], accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantiles = (
        F.get("quantiles", index).alias(name)
        for index, name in enumerate(["p50", "p90", "p99"])
    )
    return summaries.select("topic", "n", *quantiles)
