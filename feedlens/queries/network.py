"""Mention graph analytics: centrality, connected components, communities, k-cores and shortest paths."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.times import utc_week
from feedlens.graph import (
    betweenness,
    centrality,
    cohesion,
    communities,
    components,
    evolution,
    paths,
)
from feedlens.operators import targeting, topics
from feedlens.operators.mentions import mention_edges
from feedlens.operators.tweets import filter_valid_timestamps
from feedlens.plans.ranking import ranking_order, top
from feedlens.plans.workspace import materialize
from feedlens.queries.sql_parts import HAS_TERM, UNDIRECTED_EDGES, edges_sql
from feedlens.sources.dataset import Dataset
from feedlens.sources.sinks import write_table


def _load_mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return mention_edges(dataset.tweets, dataset.users)


def _rename_id_to_user_id(vertices: DataFrame) -> DataFrame:
    return vertices.withColumnRenamed("id", "user_id")


def mention_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank using 20 iterations."""
    return _rename_id_to_user_id(
        centrality.pagerank(_load_mention_edges(spark, data_dir))
    )


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's HITS authority and hub scores using 20 iterations."""
    return _rename_id_to_user_id(
        centrality.hubs_and_authorities(_load_mention_edges(spark, data_dir))
    )


def mention_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's betweenness centrality to identify accounts that bridge communities."""
    return _rename_id_to_user_id(
        betweenness.betweenness(_load_mention_edges(spark, data_dir))
    )


def mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every known account and every sender to its weakly connected component."""
    edges = materialize(_load_mention_edges(spark, data_dir).distinct())
    accounts = (
        Dataset(spark, data_dir)
        .users.select("id")
        .union(edges.select("src"))
        .distinct()
    )
    return _rename_id_to_user_id(components.connected_components(edges, accounts))


def mention_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to its strongly connected component in the mention graph."""
    return _rename_id_to_user_id(
        components.strongly_connected_components(_load_mention_edges(spark, data_dir))
    )


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each account's community assignment from label propagation."""
    return write_table(
        _rename_id_to_user_id(
            communities.propagate_labels(_load_mention_edges(spark, data_dir))
        )
    )


MENTION_COMMUNITIES_SQL = f"""
WITH RECURSIVE links AS {UNDIRECTED_EDGES},
ballots AS (
    SELECT src, dst FROM links QUALIFY count(*) OVER (PARTITION BY src) <= 100 UNION SELECT src, src FROM links),
labelled AS (
    SELECT DISTINCT src AS user_id, src AS community, 0 AS iteration FROM links
    UNION ALL
    SELECT dst, first(community ORDER BY votes DESC, community), iteration + 1
    FROM (SELECT dst, community, iteration, count(*) AS votes FROM labelled JOIN ballots ON src = user_id
          WHERE iteration < 10 GROUP BY ALL)
    GROUP BY dst, iteration)
SELECT user_id, community, count(*) OVER (PARTITION BY community) AS members FROM labelled WHERE iteration = 10
"""


def community_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's share of a community's tweets and its lift over the overall share."""
    dataset = Dataset(spark, data_dir)
    memberships = _rename_id_to_user_id(
        communities.propagate_labels(_load_mention_edges(spark, data_dir))
    )
    return topics.community_topic_profile(
        dataset.tweets, memberships, dataset.lexicon()
    )


COMMUNITY_TOPIC_PROFILE_SQL = f"""
WITH posts AS (SELECT * FROM tweets JOIN ({MENTION_COMMUNITIES_SQL}) USING (user_id) WHERE members >= 5),
totals AS (SELECT community, count(DISTINCT id) AS total FROM posts GROUP BY community),
counts AS (
    SELECT community, topic, members, count(DISTINCT id) AS tweets, count(DISTINCT user_id) AS authors
    FROM posts JOIN lexicon ON {HAS_TERM} GROUP BY ALL)
SELECT counts.*, tweets / total AS share,
    tweets / total / (sum(tweets) OVER (PARTITION BY topic) / (SELECT sum(total) FROM totals)) AS lift
FROM counts JOIN totals USING (community)
"""


def community_hostility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's hostile tweet share from manual labels, with internal and external target counts."""
    dataset = Dataset(spark, data_dir)
    memberships = _rename_id_to_user_id(
        communities.propagate_labels(_load_mention_edges(spark, data_dir))
    )
    return targeting.community_hostility(
        dataset.tweets, dataset.users, dataset.tweet_labels, memberships
    )


COMMUNITY_HOSTILITY_SQL = f"""
WITH communities AS ({MENTION_COMMUNITIES_SQL}),
posts AS (SELECT * FROM tweets JOIN tweet_labels ON tweet_id = id JOIN communities USING (user_id)),
counts AS (
    SELECT community, members, count(DISTINCT id) AS n, count(DISTINCT id) FILTER (hostile = 1) AS k, k / n AS p
    FROM posts GROUP BY community, members HAVING n >= 10),
attacks AS (
    SELECT sent.community, dst, sent.community = target.community AS is_inside
    FROM {edges_sql("posts")} sent JOIN communities target ON target.user_id = dst WHERE hostile = 1 AND src <> dst)
SELECT community, members, n AS labelled, k AS hostile, p AS hostile_share,
    if(k = 0, 0, p + 1.96 ** 2 / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n * n))) / (1 + 1.96 ** 2 / n)
        AS share_at_least,
    count(DISTINCT dst) FILTER (is_inside) AS targets_inside,
    count(DISTINCT dst) FILTER (NOT is_inside) AS targets_outside
FROM counts LEFT JOIN attacks USING (community) GROUP BY community, members, n, k, p
"""


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a community by optimizing modularity."""
    return _rename_id_to_user_id(
        communities.modularity_communities(_load_mention_edges(spark, data_dir))
    )


def community_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekly communities and track whether they formed, grew, shrank, merged, split or faded."""
    dataset = Dataset(spark, data_dir)
    edges = mention_edges(
        filter_valid_timestamps(dataset.tweets).withColumn(
            "week", utc_week("posted_at")
        ),
        dataset.users,
        ["week"],
    )
    return evolution.track_communities(evolution.weekly_communities(edges))


def mention_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's triangle count and local clustering coefficient."""
    return _rename_id_to_user_id(
        cohesion.triangles(_load_mention_edges(spark, data_dir))
    )


MENTION_TRIANGLES_SQL = f"""
WITH links AS {UNDIRECTED_EDGES},
closed AS (
    SELECT a.src, count(*) AS n FROM links a JOIN links b ON a.src = b.src AND a.dst < b.dst
    JOIN links c ON c.src = a.dst AND c.dst = b.dst GROUP BY a.src)
SELECT src AS user_id, k AS neighbours, coalesce(n, 0) AS triangles, coalesce(n / (k * (k - 1) / 2), 0) AS clustering
FROM (SELECT src, count(*) AS k FROM links GROUP BY src) LEFT JOIN closed USING (src)
"""


def mention_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's core number in the k-core decomposition of the mention graph."""
    return _rename_id_to_user_id(
        cohesion.core_numbers(_load_mention_edges(spark, data_dir))
    )


def influencer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop distance to the nearest of the 10 most mentioned accounts."""
    edges = materialize(_load_mention_edges(spark, data_dir))
    influencers = top(
        edges.groupBy("dst").count().toDF("id", "degree"),
        ranking_order("degree", "id"),
        10,
    )
    return paths.distances_to(edges, influencers).toDF(
        "user_id", "hops", "influencer_id"
    )


def approx_influence_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that can reach each account within one hop (exact) and two and three hops (approximate)."""
    return _rename_id_to_user_id(
        paths.approximate_reach(_load_mention_edges(spark, data_dir))
    )
