"""Frequent words and phrases (n-grams) in tweets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import ASCII_WORD, UNICODE_WORD, ngrams, tokens, words
from feedlens.operators.tweets import (
    repartition_by_tweet_id,
    find_author_conflicts,
    find_skewed_authors,
    estimate_word_partitions,
)
from feedlens.plans.joins import with_bloom_flag
from feedlens.plans.sizing import session_settings
from feedlens.plans.workspace import materialize


def explode_ngrams(
    posts: DataFrame,
    keep: Sequence[str],
    length_threshold: int = 6,
    word_pattern: str = UNICODE_WORD,
    max_words: int = 2,
) -> DataFrame:
    """Explode each input row into its distinct n-grams longer than ``length_threshold``, retaining ``keep`` columns."""
    tokenized = posts.select(*keep, words("text", word_pattern).alias("words"))
    exploded = tokenized.select(
        *keep, F.explode(ngrams("words", max_words)).alias("ngram")
    )
    return exploded.where(F.length("ngram") > length_threshold)


def common_expressions(
    tweets: DataFrame,
    length_threshold: int = 6,
    count_threshold: int = 20,
    word_pattern: str = ASCII_WORD,
    max_words: int = 2,
) -> DataFrame:
    """Return each ``ngram`` found in more than ``count_threshold`` distinct tweets, with that count as ``cnt``.

    The default pattern splits words at accented letters; pass ``UNICODE_WORD`` to keep them intact.
    """
    exploded = explode_ngrams(
        repartition_by_tweet_id(tweets.select("id", "text")),
        ["id"],
        length_threshold,
        word_pattern,
        max_words,
    )
    counts = exploded.distinct().groupBy("ngram").agg(F.count("*").alias("cnt"))
    return counts.where(F.col("cnt") > count_threshold)


def _partial_counts_by_author(
    posts: DataFrame, num_partitions: int, length_threshold: int
) -> DataFrame:
    """Compute partial ``tweets`` and ``authors`` counts per ``ngram`` with one shuffle, before exploding the texts.

    Rows flagged ``is_disputed`` count only toward ``authors``, since the tweet's other rows may be in other partitions.
    """
    exploded = explode_ngrams(
        posts.repartition(num_partitions, "user_id"),
        ["id", "user_id", "is_disputed"],
        length_threshold,
    )
    prev_id = F.lag("id").over(Window.partitionBy("ngram", "user_id").orderBy("id"))
    is_new_tweet = ~F.col("id").eqNullSafe(F.col("previous")) & ~F.col("is_disputed")
    return exploded.withColumn("previous", prev_id).select(
        "ngram",
        is_new_tweet.cast("long").alias("tweets"),
        F.isnull("previous").cast("long").alias("authors"),
    )


def _partial_counts_by_tweet(
    posts: DataFrame, num_partitions: int, length_threshold: int
) -> DataFrame:
    """Compute partial ``tweets`` and ``authors`` counts per ``ngram`` by shuffling all (n-gram, author) pairs."""
    exploded = explode_ngrams(
        repartition_by_tweet_id(posts.select("id", "user_id", "text"), num_partitions),
        ["id", "user_id"],
        length_threshold,
    )
    # Rows with the same id can have conflicting authors. Count every author, but count the tweet only once.
    is_first = (
        F.row_number().over(Window.partitionBy("id", "ngram").orderBy("user_id")) == 1
    )
    flagged = exploded.withColumn("is_first", is_first)
    pairs = flagged.groupBy("ngram", "user_id").agg(
        F.count_if("is_first").alias("tweets")
    )
    return pairs.select(
        "ngram", "tweets", F.isnotnull("user_id").cast("long").alias("authors")
    )


def ngram_frequencies(
    tweets: DataFrame, length_threshold: int = 6, count_threshold: int = 20
) -> DataFrame:
    """Return frequent n-grams of Unicode words with their word, tweet and author counts.

    There are nearly as many (n-gram, author) pairs as words, so texts are partitioned by author and the pairs are
    counted within each partition. Rows with skewed or null authors, and tweets with conflicting authors, fall back
    to partitioning by tweet id.
    """
    num_partitions = estimate_word_partitions(tweets)
    posts = tweets.select("id", "user_id", "text").where(F.isnotnull("id"))
    flagged = with_bloom_flag(
        posts, find_skewed_authors(posts), "user_id", "is_prolific"
    )
    flagged = with_bloom_flag(
        flagged, find_author_conflicts(posts, num_partitions), "id", "is_disputed"
    )
    is_skewed = F.col("is_prolific") | F.isnull("user_id")
    # Disputed rows can go through both paths. Null out their author in the fallback path to avoid double counting.
    fallback = flagged.where(is_skewed | F.col("is_disputed")).withColumn(
        "user_id", F.when(is_skewed, F.col("user_id"))
    )
    counts = (
        _partial_counts_by_author(
            flagged.where(~is_skewed), num_partitions, length_threshold
        )
        .union(_partial_counts_by_tweet(fallback, num_partitions, length_threshold))
        .groupBy("ngram")
        .agg(F.sum("tweets").alias("cnt"), F.sum("authors").alias("authors"))
        .where(F.col("cnt") > count_threshold)
        .select("ngram", F.size(tokens("ngram")).alias("n_words"), "cnt", "authors")
    )
    # The number of n-grams and (n-gram, author) pairs scales with the word count, so they need small partitions too.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    with session_settings(tweets.sparkSession, shuffle_conf):
        return materialize(counts)
