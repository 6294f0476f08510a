"""Signals of coordinated behavior: duplicate messages, synchronized retweets and overlapping audiences."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import message_tokens
from feedlens.operators.tweets import is_retweet, filter_valid_timestamps
from feedlens.plans.joins import join_lookup
from feedlens.plans.overlap import find_overlapping_pairs
from feedlens.plans.rows import with_columns_no_pushdown
from feedlens.plans.workspace import materialize


def copy_paste_campaigns(
    tweets: DataFrame, min_authors: int = 5, min_tokens: int = 5
) -> DataFrame:
    """Find non-retweet messages posted by many accounts, ignoring case, whitespace, mentions and links."""
    originals = tweets.where(F.isnotnull("user_id") & ~is_retweet()).select(
        "id", "user_id", "text"
    )
    messages = (
        with_columns_no_pushdown(originals, tokens=message_tokens("text"))
        .where(F.size("tokens") >= min_tokens)
        .select("id", "user_id", F.array_join("tokens", " ").alias("message"))
        .withColumn("digest", F.xxhash64("message"))
    )
    # Nearly all messages are unique. Prefiltering by hash count avoids shuffling their text, with no false negatives.
    frequent_hashes = materialize(
        messages.groupBy("digest").count().where(F.col("count") >= min_authors)
    )
    return (
        join_lookup(messages, frequent_hashes, "digest", "left_semi")
        .groupBy("message")
        .agg(
            F.count_distinct("user_id").alias("authors"),
            F.count_distinct("id").alias("tweets"),
            F.min("id").alias("first_id"),
        )
        .where(F.col("authors") >= min_authors)
    )


def co_retweet_pairs(
    tweets: DataFrame, min_shared: int = 3, max_gap_seconds: int = 60
) -> DataFrame:
    """Find account pairs whose first retweets of the same tweets are repeatedly at most ``max_gap_seconds`` apart."""
    first_retweets = (
        filter_valid_timestamps(tweets.where(is_retweet() & F.isnotnull("user_id")))
        .groupBy(
            F.col("user_id").alias("owner"), F.col("retweeted_status_id").alias("item")
        )
        .agg(F.unix_seconds(F.min("posted_at")).alias("at"))
    )
    return find_overlapping_pairs(
        materialize(first_retweets), min_shared, max_gap=max_gap_seconds
    ).select(
        F.col("a").alias("user_a"),
        F.col("b").alias("user_b"),
        F.col("shared").alias("together"),
        F.col("size_a").alias("originals_a"),
        F.col("size_b").alias("originals_b"),
    )


def similar_audiences(
    edges: DataFrame, min_shared: int = 3, min_jaccard: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Find account pairs with high Jaccard similarity between the sets of other accounts that mention them."""
    audiences = (
        edges.where(F.col("src") != F.col("dst"))
        .select("dst", "src")
        .toDF("owner", "item")
    )
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    pairs = find_overlapping_pairs(
        materialize(audiences.distinct()), min_shared, min_jaccard
    )
    return pairs.select(
        F.col("a").alias("user_a"),
        F.col("b").alias("user_b"),
        "shared",
        jaccard.alias("jaccard"),
    )
