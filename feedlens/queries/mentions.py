"""Queries that build the mention graph and aggregate its edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators import mentions
from feedlens.plans.ranking import ranking_order, top
from feedlens.queries.sql_parts import EDGES, TIMESTAMPED_POSTS, edges_sql, mentions_sql
from feedlens.sources.dataset import Dataset
from feedlens.sources.sinks import write_table


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the handle of every mention in the archive, whether or not it resolves to an account."""
    return mentions.explode_mentions(Dataset(spark, data_dir).tweets, ["id"])


EXTRACT_MENTIONS_SQL = f"SELECT id, handle FROM {mentions_sql('tweets')}"


def handle_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each handle to a user ID and count the distinct accounts that have used it."""
    return mentions.handle_lookup(Dataset(spark, data_dir).users)


HANDLE_LOOKUP_SQL = """
SELECT '@' || lower(screen_name) AS handle, max(id) AS user_id, count(DISTINCT id) AS claimants
FROM users WHERE screen_name NOTNULL GROUP BY handle
"""


def unresolved_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mentioned handles that do not match any collected user."""
    dataset = Dataset(spark, data_dir)
    return mentions.unresolved_mentions(dataset.tweets, dataset.users)


UNRESOLVED_MENTIONS_SQL = f"""
SELECT handle, count(*) AS mentions, count(DISTINCT id) AS tweets, count(DISTINCT user_id) AS authors
FROM {mentions_sql("tweets")} ANTI JOIN ({HANDLE_LOOKUP_SQL}) USING (handle) GROUP BY handle
"""


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the edge table: one row per mention, with the tweet ID and text."""
    dataset = Dataset(spark, data_dir)
    edges = mentions.mention_edges(dataset.tweets, dataset.users, ["id", "text"])
    return write_table(edges.withColumnRenamed("id", "tweet_id"))


MENTION_EDGES_SQL = f"SELECT src, dst, id AS tweet_id, text FROM {EDGES}"


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the vertex table: one profile per account, with a default profile for unknown senders."""
    dataset = Dataset(spark, data_dir)
    return write_table(
        mentions.graph_vertices(
            mentions.mention_edges(dataset.tweets, dataset.users), dataset.users
        )
    )


GRAPH_VERTICES_SQL = f"""
SELECT *, false AS is_default FROM users
QUALIFY row_number() OVER (PARTITION BY id ORDER BY statuses_count DESC, {" DESC, ".join(schemas.USERS.names)} DESC) = 1
UNION ALL
SELECT DISTINCT src, 'John Doe', '', '', '', '', false, 0, 0, 0, 0, 0, '', 0, '', false, '', '', true
FROM {EDGES} WHERE src NOT IN (SELECT id FROM users)
"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's in-degree, out-degree and distinct neighbour count in each direction."""
    dataset = Dataset(spark, data_dir)
    return mentions.vertex_degrees(
        mentions.mention_edges(dataset.tweets, dataset.users)
    )


VERTEX_DEGREES_SQL = f"""
WITH edges AS {EDGES},
received AS (SELECT dst AS user_id, count(*) AS n, count(DISTINCT src) AS others FROM edges GROUP BY dst),
sent AS (SELECT src AS user_id, count(*) AS n, count(DISTINCT dst) AS others FROM edges GROUP BY src)
SELECT user_id, coalesce(received.n, 0) AS in_degree, coalesce(sent.n, 0) AS out_degree,
    coalesce(received.others, 0) AS mentioned_by, coalesce(sent.others, 0) AS mentions_to
FROM received FULL JOIN sent USING (user_id)
"""


def named_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's full influencers (in-degree) and influenced (out-degree) lists by screen name."""
    dataset = Dataset(spark, data_dir)
    return mentions.degrees_by_screen_name(
        mentions.mention_edges(dataset.tweets, dataset.users), dataset.users
    )


NAMED_DEGREES_SQL = f"""
SELECT DISTINCT screen_name, list, degree
FROM (SELECT user_id AS id, unnest(['influencers', 'influenced']) AS list, unnest([in_degree, out_degree]) AS degree
      FROM ({VERTEX_DEGREES_SQL})) JOIN users USING (id)
WHERE degree > 0
"""


def _top_by_degree(degrees: DataFrame, list_name: str) -> DataFrame:
    return top(
        degrees.where(F.col("list") == list_name).drop("list"),
        ranking_order("degree", "screen_name"),
        10,
    )


def top_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 screen names in the archive by mentions received."""
    return _top_by_degree(named_degrees(spark, data_dir), "influencers")


TOP_INFLUENCERS_SQL = f"""
SELECT screen_name, degree FROM ({NAMED_DEGREES_SQL}) WHERE list = 'influencers' ORDER BY degree DESC, 1 LIMIT 10
"""


def top_influenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 screen names in the archive by mentions sent."""
    return _top_by_degree(named_degrees(spark, data_dir), "influenced")


TOP_INFLUENCED_SQL = f"""
SELECT screen_name, degree FROM ({NAMED_DEGREES_SQL}) WHERE list = 'influenced' ORDER BY degree DESC, 1 LIMIT 10
"""


def daily_top_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most mentioned accounts per day, with their rank on the previous day."""
    dataset = Dataset(spark, data_dir)
    return mentions.daily_top_influencers(dataset.tweets, dataset.users)


DAILY_TOP_INFLUENCERS_SQL = f"""
WITH lists AS (
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY degree DESC, dst)::INT AS rank, dst AS user_id, degree
    FROM (SELECT day, dst, count(*) AS degree FROM {edges_sql(TIMESTAMPED_POSTS)} GROUP BY day, dst) QUALIFY rank <= 10)
SELECT today.*, yesterday.rank AS previous_rank
FROM lists today LEFT JOIN lists yesterday ON yesterday.user_id = today.user_id AND yesterday.day = today.day - 1
"""


def mutual_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of accounts that mention each other."""
    dataset = Dataset(spark, data_dir)
    return mentions.mutual_mentions(
        mentions.mention_edges(dataset.tweets, dataset.users)
    )


MUTUAL_MENTIONS_SQL = f"""
WITH pairs AS (SELECT src, dst, count(*) AS n FROM {EDGES} GROUP BY src, dst)
SELECT a.src AS user_a, a.dst AS user_b, a.n AS a_to_b, b.n AS b_to_a, least(a.n, b.n) / greatest(a.n, b.n) AS balance
FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""
