"""The mention graph, with a directed edge from a tweet's author (``src``) to each known account mentioned (``dst``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from feedlens.functions.text import account_handle, mentioned_handle, mentions
from feedlens.functions.times import utc_day
from feedlens.operators.reports import distinct_screen_names
from feedlens.operators.tweets import filter_valid_timestamps, tweet_and_author_counts
from feedlens.plans.joins import join_lookup
from feedlens.plans.ranking import ranking_order, top_per_group
from feedlens.plans.rows import explode_variants
from feedlens.schemas import USERS

# Placeholder profile name for authors missing from the users table.
DEFAULT_NAME = "John Doe"


def explode_mentions(posts: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per mention with its ``handle``, retaining ``keep_columns``."""
    mention_tokens = posts.select(
        *keep_columns, F.explode(mentions("text")).alias("token")
    )
    return mention_tokens.select(
        *keep_columns, mentioned_handle("token").alias("handle")
    )


def _handle_user_pairs(users: DataFrame) -> DataFrame:
    return users.where(F.isnotnull("screen_name")).select(
        account_handle("screen_name").alias("handle"), "id"
    )


def handle_owners(users: DataFrame) -> DataFrame:
    """Map each ``handle`` to an account ``dst``, choosing the largest (newest) id if several accounts have used it."""
    return _handle_user_pairs(users).groupBy("handle").agg(F.max("id").alias("dst"))


def handle_lookup(users: DataFrame) -> DataFrame:
    """Return each ``handle`` with its owner's ``user_id`` and the number of accounts that used it (``claimants``)."""
    pairs = _handle_user_pairs(users).distinct()
    return pairs.groupBy("handle").agg(
        F.max("id").alias("user_id"), F.count("*").alias("claimants")
    )


def resolve_mentions(
    posts: DataFrame, owners: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one edge per mention of a handle in :func:`handle_owners`, retaining the post's ``keep_columns``."""
    mention_rows = explode_mentions(
        posts.where(F.isnotnull("user_id")), ["user_id", *keep_columns]
    )
    return join_lookup(mention_rows, owners, "handle").select(
        F.col("user_id").alias("src"), "dst", *keep_columns
    )


def mention_edges(
    tweets: DataFrame, users: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the edge list. Repeated mentions, duplicate rows and self-mentions each produce an edge."""
    return resolve_mentions(tweets, handle_owners(users), keep_columns)


def mentions_per_handle(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Count mentions of each known ``handle`` as ``cnt``, including those in tweets without an author."""
    counts = (
        explode_mentions(tweets, []).groupBy("handle").agg(F.count("*").alias("cnt"))
    )
    return counts.join(handle_owners(users), "handle", "left_semi")


def unresolved_mentions(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Count mentions, tweets and authors for handles that match no known user and so produce no edge."""
    mention_rows = explode_mentions(tweets, ["id", "user_id"])
    unmatched = join_lookup(mention_rows, handle_owners(users), "handle", "left_anti")
    return unmatched.groupBy("handle").agg(
        F.count("*").alias("mentions"), *tweet_and_author_counts()
    )


def graph_vertices(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Return each account's latest profile snapshot. Senders without one get a placeholder flagged ``is_default``."""

    def default_value(field: StructField) -> Column:
        if isinstance(field.dataType, StringType):
            return F.lit(DEFAULT_NAME if field.name == "name" else "")
        return F.lit(0).cast(field.dataType)

    fields = [field for field in USERS if field.name != "id"]
    # statuses_count increases over time; the other fields are only deterministic tie-breakers.
    snapshot = F.struct(
        "statuses_count",
        *(field.name for field in fields if field.name != "statuses_count")
    )
    senders = edges.select(F.col("src").alias("id")).distinct()
    accounts = users.select("id", snapshot.alias("profile")).unionByName(
        senders, allowMissingColumns=True
    )
    is_default = F.isnull("profile")
    profile_columns = (
        F.when(is_default, default_value(field))
        .otherwise(F.col("profile")[field.name])
        .alias(field.name)
        for field in fields
    )
    latest_profiles = accounts.groupBy("id").agg(F.max("profile").alias("profile"))
    return latest_profiles.select(
        "id", *profile_columns, is_default.alias("is_default")
    )


def _explode_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint ``user_id``, with ``received`` true for the destination."""
    endpoints = explode_variants(
        {"user_id": F.col("dst"), "received": F.lit(True)},
        {"user_id": F.col("src"), "received": F.lit(False)},
    )
    return edges.select("*", endpoints)


def degrees(edges: DataFrame) -> DataFrame:
    """Compute the in-degree and out-degree of each ``user_id``."""
    is_incoming = F.col("received")
    counts = (
        F.count_if(is_incoming).alias("in_degree"),
        F.count_if(~is_incoming).alias("out_degree"),
    )
    return _explode_edge_endpoints(edges).groupBy("user_id").agg(*counts)


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Compute :func:`degrees` plus the number of distinct neighbours in each direction."""
    is_incoming = F.col("received")
    return (
        _explode_edge_endpoints(
            edges.groupBy("src", "dst").agg(F.count("*").alias("edges"))
        )
        .groupBy("user_id")
        .agg(
            F.sum(F.when(is_incoming, F.col("edges")).otherwise(0)).alias("in_degree"),
            F.sum(F.when(~is_incoming, F.col("edges")).otherwise(0)).alias(
                "out_degree"
            ),
            F.count_if(is_incoming).alias("mentioned_by"),
            F.count_if(~is_incoming).alias("mentions_to"),
        )
    )


def degrees_by_screen_name(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Return the distinct ``screen_name`` and ``degree`` pairs for two rankings, identified by ``list``.

    ``influencers`` counts mentions received and ``influenced`` counts mentions made. A renamed account appears under
    each of its screen names. Accounts missing from ``users`` are dropped.
    """
    list_entries = explode_variants(
        {"list": F.lit("influencers"), "degree": F.col("in_degree")},
        {"list": F.lit("influenced"), "degree": F.col("out_degree")},
    )
    user_degrees = distinct_screen_names(users).join(
        degrees(edges).withColumnRenamed("user_id", "id"), "id"
    )
    return (
        user_degrees.select("screen_name", list_entries)
        .where(F.col("degree") > 0)
        .distinct()
    )


def influence_ranking(edges: DataFrame, users: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` ranked rows of each list in :func:`degrees_by_screen_name`."""
    ranked = top_per_group(
        degrees_by_screen_name(edges, users),
        ["list"],
        ranking_order("degree", "screen_name"),
        top_n,
    )
    return ranked.select("list", "rank", "screen_name", "degree")


def format_influence_report(ranking: DataFrame) -> DataFrame:
    """Format each row of :func:`influence_ranking` as a report ``line``."""
    verb = F.when(F.col("list") == "influencers", "influences").otherwise(
        "is influenced by"
    )
    return ranking.select(
        "list",
        "rank",
        F.format_string("%s %s %d", "screen_name", verb, "degree").alias("line"),
    )


def daily_top_influencers(
    tweets: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most mentioned accounts per UTC day, with their previous day's rank (null if unranked)."""
    edges = mention_edges(filter_valid_timestamps(tweets), users, ["posted_at"])
    daily = edges.groupBy(
        utc_day("posted_at").alias("day"), F.col("dst").alias("user_id")
    )
    ranked = top_per_group(
        daily.agg(F.count("*").alias("degree")),
        ["day"],
        ranking_order("degree", "user_id"),
        top_n,
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    previous_rank = F.when(
        F.lag("day").over(user_window) == F.date_sub("day", 1),
        F.lag("rank").over(user_window),
    )
    return ranked.select(
        "day", "rank", "user_id", "degree", previous_rank.alias("previous_rank")
    )


def mutual_mentions(edges: DataFrame) -> DataFrame:
    """Find pairs of accounts that mention each other; ``balance`` is 1 when both directions have equal counts."""
    return (
        edges.groupBy(
            F.least("src", "dst").alias("user_a"),
            F.greatest("src", "dst").alias("user_b"),
        )
        .agg(
            F.count_if(F.col("src") < F.col("dst")).alias("a_to_b"),
            F.count_if(F.col("src") > F.col("dst")).alias("b_to_a"),
        )
        .where(F.least("a_to_b", "b_to_a") > 0)
        .withColumn(
            "balance", F.least("a_to_b", "b_to_a") / F.greatest("a_to_b", "b_to_a")
        )
    )
