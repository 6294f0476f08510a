"""Hashtag diffusion between accounts over the mention graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.graph.edges import with_endpoint_attribute
from feedlens.graph.paths import find_roots
from feedlens.operators.hashtags import explode_hashtags
from feedlens.operators.mentions import mention_edges
from feedlens.operators.tweets import filter_valid_timestamps
from feedlens.plans.joins import join_lookup
from feedlens.plans.workspace import materialize

_ADOPTION_KEY = ["hashtag", "user_id"]


def hashtag_diffusion(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Return the adoption (first use) time, source account and cascade seed for each ``hashtag`` and ``user_id``.

    ``exposures`` counts the strictly earlier adopters that the account had mentioned by its own adoption time.
    ``source_id`` is the most recent of those adopters, with ties broken by smallest id. ``seed_id`` is the root of
    the source chain and ``generation`` is the number of hops to it. Rows with no timestamp or author are excluded.
    """
    posts = filter_valid_timestamps(tweets.where(F.isnotnull("user_id")))
    occurrences = explode_hashtags(posts, ["user_id", "posted_at"])
    adoptions = materialize(
        occurrences.groupBy(_ADOPTION_KEY).agg(F.min("posted_at").alias("adopted_at"))
    )
    mentions = mention_edges(posts, users, ["posted_at"]).where(
        F.col("src") != F.col("dst")
    )
    edges = mentions.groupBy("src", "dst").agg(F.min("posted_at").alias("since"))
    exposures = materialize(_compute_exposures(adoptions, edges))

    def build_adoption_key(user_col: str) -> Column:
        return F.struct("hashtag", F.col(user_col).alias("user_id"))

    parents = exposures.select(
        build_adoption_key("user_id").alias("id"),
        build_adoption_key("source_id").alias("parent"),
    )
    seeds = find_roots(parents).select(
        "id.*", F.col("ancestor.user_id").alias("seed_id"), "depth"
    )
    cascades = adoptions.join(exposures, _ADOPTION_KEY, "left").join(
        seeds, _ADOPTION_KEY, "left"
    )
    return cascades.select(
        *_ADOPTION_KEY,
        "adopted_at",
        F.coalesce("exposures", F.lit(0)).alias("exposures"),
        "source_id",
        F.coalesce("seed_id", "user_id").alias("seed_id"),
        F.coalesce("depth", F.lit(0)).alias("generation"),
    )


def _compute_exposures(adoptions: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``exposures`` and ``source_id`` for adoptions with at least one exposure.

    To find an edge's shared hashtags, the endpoint with fewer hashtags is joined first and its hashtags are looked
    up at the other. This limits join fan-out: a hub account's many hashtags are never multiplied by its many edges.
    """
    hashtag_counts = adoptions.groupBy(F.col("user_id").alias("id")).agg(
        F.count("*").alias("hashtags")
    )
    from_src = F.col("from_src")

    def select_by_direction(from_src_col: str, from_dst_col: str) -> Column:
        return F.when(from_src, F.col(from_src_col)).otherwise(F.col(from_dst_col))

    flagged = with_endpoint_attribute(edges, hashtag_counts, "hashtags").withColumn(
        "from_src", F.col("src_hashtags") <= F.col("dst_hashtags")
    )
    oriented = flagged.withColumns(
        {
            "near": select_by_direction("src", "dst"),
            "far": select_by_direction("dst", "src"),
        }
    )
    candidates = join_lookup(
        oriented, adoptions.toDF("hashtag", "near", "near_at"), "near"
    )
    shared_hashtags = join_lookup(
        candidates, adoptions.toDF("hashtag", "far", "far_at"), ["hashtag", "far"]
    )
    src_at = select_by_direction("near_at", "far_at")
    dst_at = select_by_direction("far_at", "near_at")
    exposures = shared_hashtags.where((dst_at < src_at) & (F.col("since") <= src_at))
    latest_adopter = F.min(F.struct(-F.unix_micros(dst_at), "dst"))["dst"]
    return exposures.groupBy("hashtag", F.col("src").alias("user_id")).agg(
        F.count("*").alias("exposures"), latest_adopter.alias("source_id")
    )
