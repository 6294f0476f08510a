"""Shared definitions for archive analyses: timestamp parsing, retweet detection and tweet counting.

The archive has duplicate rows and ids, so a *tweet* is a distinct ``id`` and an *author* is a distinct ``user_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.times import parse_date_text
from feedlens.plans.rows import with_columns_no_pushdown
from feedlens.plans.sizing import is_hot_key, partitions_for

# Minimum size in bytes of a word plus its trailing separator.
_MIN_WORD_BYTES = 2


def with_posted_at(tweets: DataFrame) -> DataFrame:
    """Add ``posted_at``, which is null where ``created_at`` cannot be parsed."""
    return with_columns_no_pushdown(tweets, posted_at=parse_date_text("created_at"))


def filter_valid_timestamps(tweets: DataFrame) -> DataFrame:
    """Add ``posted_at`` and drop rows without a valid timestamp."""
    return with_posted_at(tweets).where(F.isnotnull("posted_at"))


def is_retweet() -> Column:
    """Return whether a row references a retweeted status. Upstream writers use null, 0 and -1 for none."""
    return F.coalesce(F.col("retweeted_status_id") > 0, F.lit(False))


def is_reply() -> Column:
    """Return whether a row references a parent status. Upstream writers use null, an empty string and -1 for none."""
    return F.coalesce(~F.col("in_reply_to_status_id_str").isin("", "-1"), F.lit(False))


def estimate_word_partitions(tweets: DataFrame) -> int:
    """Scan the total size of ``text`` and return a partition count sized for its maximum possible word count.

    Adaptive query execution sizes partitions by compressed bytes, far less than the memory needed after tokenization.
    """
    text_bytes = tweets.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return partitions_for(tweets.sparkSession, text_bytes // _MIN_WORD_BYTES)


def repartition_by_tweet_id(
    tweets: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Drop null ids and repartition by ``id``. ``num_partitions`` defaults to :func:`estimate_word_partitions`.

    A distinct count of ids per word would shuffle every word of every text. Shuffling the texts once up front lets
    each tweet's words be deduplicated within their partition, so only partial counts are shuffled afterwards.
    """
    return tweets.where(F.isnotnull("id")).repartition(
        num_partitions or estimate_word_partitions(tweets), "id"
    )


def find_skewed_authors(tweets: DataFrame) -> DataFrame:
    """Return each ``user_id`` whose tweets may contain too many words for a single task."""
    authors = tweets.groupBy("user_id").agg(
        F.sum(F.octet_length("text")).alias("text_bytes")
    )
    return authors.where(is_hot_key(F.col("text_bytes") / _MIN_WORD_BYTES)).select(
        "user_id"
    )


def find_author_conflicts(tweets: DataFrame, num_partitions: int) -> DataFrame:
    """Return each tweet ``id`` whose rows have conflicting ``user_id`` values, including a mix of null and non-null."""
    has_conflict = (F.min("user_id") != F.max("user_id")) | F.count("user_id").between(
        1, F.count("*") - 1
    )
    ids = (
        repartition_by_tweet_id(tweets.select("id", "user_id"), num_partitions)
        .groupBy("id")
        .agg(has_conflict.alias("is_disputed"))
    )
    return ids.where("is_disputed").select("id")


def tweet_and_author_counts() -> tuple[Column, Column]:
    """Return the distinct-count aggregates ``tweets`` and ``authors``.

    Spark partitions distinct counts by the counted value, so hot grouping keys do not cause skew.
    """
    return F.count_distinct("id").alias("tweets"), F.count_distinct("user_id").alias(
        "authors"
    )
