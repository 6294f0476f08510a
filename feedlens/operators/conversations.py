"""Conversation structure: reply threads, retweet cascades and the account interaction graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.fields import parse_numeric_id
from feedlens.graph.paths import find_roots
from feedlens.operators.mentions import mention_edges
from feedlens.operators.tweets import is_retweet, with_posted_at
from feedlens.plans.joins import join_lookup
from feedlens.plans.ranking import running_totals
from feedlens.plans.rows import explode_variants
from feedlens.plans.workspace import materialize


def reply_threads(tweets: DataFrame) -> DataFrame:
    """Return each tweet's thread ``root_id``, its ``depth``, whether the root was collected, and the thread size.

    A parent must be an older post (one with a smaller id), which rules out cycles.
    """
    reply_to_id = parse_numeric_id(F.col("in_reply_to_status_id_str"))
    parent = F.min(F.when((reply_to_id > 0) & (reply_to_id < F.col("id")), reply_to_id))
    posts = materialize(tweets.groupBy("id").agg(parent.alias("parent")))
    roots = posts.where(F.isnull("parent")).select(
        "id", F.col("id").alias("root_id"), F.lit(0).alias("depth")
    )
    nodes = roots.union(find_roots(posts.where(F.isnotnull("parent"))))
    threads = nodes.groupBy("root_id").agg(
        (F.min("depth") == 0).alias("root_collected"), F.count("*").alias("thread_size")
    )
    return join_lookup(nodes, threads, "root_id").select(
        "id", "root_id", "depth", "root_collected", "thread_size"
    )


def retweet_cascades(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Return the author, retweet and retweeter counts, follower reach and cascade timing of each retweeted tweet."""
    retweets = with_posted_at(tweets.where(is_retweet())).withColumnRenamed(
        "retweeted_status_id", "original_id"
    )
    retweets = materialize(retweets.select("original_id", "id", "user_id", "posted_at"))

    followers = users.groupBy(F.col("id").alias("user_id")).agg(
        F.max("followers_count").alias("followers")
    )
    reach = (
        join_lookup(
            retweets.select("original_id", "user_id").distinct(),
            followers,
            "user_id",
            "left",
        )
        .groupBy("original_id")
        .agg(
            F.count("user_id").alias("retweeters"),
            F.coalesce(F.sum("followers"), F.lit(0)).alias("audience"),
        )
    )
    authors = tweets.groupBy(F.col("id").alias("original_id")).agg(
        F.min("user_id").alias("original_user_id")
    )
    cascades = (
        _cascade_timing(retweets)
        .join(reach, "original_id")
        .join(authors, "original_id", "left")
    )
    return cascades.select(
        "original_id",
        "original_user_id",
        "retweets",
        "retweeters",
        "audience",
        "first_at",
        "half_at",
        "last_at",
    )


def _cascade_timing(retweets: DataFrame) -> DataFrame:
    """Return the retweet count and the first, median and last retweet timestamps for each original tweet.

    The median is exact. It uses a global running count, so a viral cascade is distributed across many tasks.
    """
    timeline = (
        retweets.groupBy("original_id", "id")
        .agg(F.min("posted_at").alias("at"))
        .groupBy("original_id", "at")
        .agg(F.count("*").alias("retweets"), F.count("at").alias("dated"))
    )
    timeline, _ = running_totals(
        timeline, ["original_id", "at"], position=F.col("dated")
    )
    prev_position = F.col("position") - F.col("dated")
    summaries = timeline.groupBy("original_id").agg(
        F.sum("retweets").alias("retweets"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        (F.min(prev_position) + F.ceil(F.sum("dated") / 2)).alias("middle"),
    )
    contains_median = (prev_position < F.col("middle")) & (
        F.col("middle") <= F.col("position")
    )
    return (
        join_lookup(timeline.drop("retweets"), summaries, "original_id")
        .where(contains_median | F.isnull("first_at"))
        .select(
            "original_id",
            "retweets",
            "first_at",
            F.col("at").alias("half_at"),
            "last_at",
        )
    )


def interaction_graph(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Count the ``replies``, ``retweets`` and ``quotes`` from each ``src`` account to each ``dst`` account.

    ``tweets`` counts tweets of any of the three types, and ``unmentioned`` the subset missing from the mention graph.
    Replies reference their target account directly. Retweets and quotes resolve to the original tweet's smallest
    ``user_id`` and are dropped if the original was not collected. Self-loops are included.
    """
    posts = tweets.where(F.isnotnull("user_id")).withColumnRenamed("user_id", "src")
    reply_target = parse_numeric_id(F.col("in_reply_to_user_id_str")).alias("dst")
    replies = posts.select(
        "id", "src", reply_target, F.lit("replies").alias("kind")
    ).where(F.col("dst") > 0)
    originals = explode_variants(
        {"original": F.col("retweeted_status_id"), "kind": F.lit("retweets")},
        {"original": F.col("quoted_status_id"), "kind": F.lit("quotes")},
    )
    authors = posts.groupBy(F.col("id").alias("original")).agg(
        F.min("src").alias("dst")
    )
    reposts = join_lookup(
        posts.select("id", "src", originals).where(F.col("original") > 0),
        authors,
        "original",
    )
    mentions = mention_edges(tweets, users, ["id"]).withColumn(
        "kind", F.lit("mentions")
    )

    edge_types = ["replies", "retweets", "quotes"]
    edges = replies.unionByName(reposts.drop("original")).unionByName(mentions)
    return (
        edges.groupBy("src", "dst", "id")
        .agg(
            *(
                F.bool_or(F.col("kind") == edge_type).alias(edge_type)
                for edge_type in [*edge_types, "mentions"]
            )
        )
        .where(F.greatest(*edge_types))
        .groupBy("src", "dst")
        .agg(
            *(F.count_if(edge_type).alias(edge_type) for edge_type in edge_types),
            F.count("*").alias("tweets"),
            F.count_if(~F.col("mentions")).alias("unmentioned"),
        )
    )
