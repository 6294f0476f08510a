"""Queries on behaviour patterns: harassment, coordination, and how conversations and retweets spread."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import conversations, coordination, diffusion, targeting
from feedlens.operators.mentions import mention_edges
from feedlens.queries.sql_parts import (
    EDGES,
    POSTS,
    SIMPLE_EDGES,
    TIMESTAMPED_POSTS,
    edges_sql,
    hashtags_sql,
)
from feedlens.sources.dataset import Dataset
from feedlens.sources.sinks import write_table

_DIRECT_MENTIONS = f"(SELECT src, dst, id, posted_at, day FROM {edges_sql(TIMESTAMPED_POSTS)} WHERE src <> dst AND NOT is_retweet)"


def repeated_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders who repeatedly mention one account over several days, and count reciprocal mentions."""
    dataset = Dataset(spark, data_dir)
    return targeting.repeated_targeting(
        targeting.extract_direct_mentions(dataset.tweets, dataset.users)
    )


REPEATED_TARGETING_SQL = f"""
WITH pairs AS (
    SELECT src, dst, count(DISTINCT id) AS tweets, count(DISTINCT day) AS days, min(posted_at) AS first_at,
        max(posted_at) AS last_at
    FROM {_DIRECT_MENTIONS} GROUP BY src, dst)
SELECT sent.*, coalesce(back.tweets, 0) AS answers
FROM pairs sent LEFT JOIN pairs back ON back.src = sent.dst AND back.dst = sent.src
WHERE sent.tweets >= 5 AND sent.days >= 3
"""


def pile_on_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts mentioned by many distinct senders within one hour, with the peak window for each."""
    dataset = Dataset(spark, data_dir)
    return targeting.pile_on_targets(
        targeting.extract_direct_mentions(dataset.tweets, dataset.users)
    )


PILE_ON_TARGETS_SQL = f"""
WITH edges AS {_DIRECT_MENTIONS},
windows AS (
    SELECT starts.dst AS user_id, count(DISTINCT src) AS peak_senders, peak_start
    FROM (SELECT DISTINCT dst, posted_at AS peak_start FROM edges) starts
    JOIN edges ON edges.dst = starts.dst AND posted_at >= peak_start AND posted_at < peak_start + INTERVAL 1 HOUR
    GROUP BY starts.dst, peak_start HAVING peak_senders >= 5)
SELECT *, (SELECT count(DISTINCT src) FROM edges WHERE dst = user_id) AS total_senders FROM windows
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY peak_senders DESC, peak_start) = 1
"""


def copy_paste_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages posted by many accounts, excluding retweets."""
    return coordination.copy_paste_campaigns(Dataset(spark, data_dir).tweets)


COPY_PASTE_CAMPAIGNS_SQL = rf"""
SELECT array_to_string(tokens, ' ') AS message, count(DISTINCT user_id) AS authors, count(DISTINCT id) AS tweets,
    min(id) AS first_id
FROM (SELECT id, user_id,
          [t FOR t IN regexp_split_to_array(lower(text), '[ \t\r\n]+') IF NOT regexp_matches(t, '^($|@|https?://)')]
              AS tokens
      FROM {POSTS} WHERE user_id NOTNULL AND NOT is_retweet)
WHERE len(tokens) >= 5 GROUP BY message HAVING authors >= 5
"""


def co_retweet_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that repeatedly retweet the same tweets within a minute of each other."""
    return coordination.co_retweet_pairs(Dataset(spark, data_dir).tweets)


CO_RETWEET_PAIRS_SQL = f"""
WITH firsts AS (
    SELECT user_id, retweeted_status_id AS original, epoch(min(posted_at)) AS second,
        count(*) OVER (PARTITION BY user_id) AS originals
    FROM {TIMESTAMPED_POSTS} WHERE is_retweet AND user_id NOTNULL GROUP BY user_id, retweeted_status_id)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS together, a.originals AS originals_a,
    b.originals AS originals_b
FROM firsts a JOIN firsts b ON a.original = b.original AND a.user_id < b.user_id AND abs(a.second - b.second) <= 60
GROUP BY ALL HAVING together >= 3
"""


def similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts mentioned by similar sets of users, measured by Jaccard similarity."""
    dataset = Dataset(spark, data_dir)
    return coordination.similar_audiences(mention_edges(dataset.tweets, dataset.users))


SIMILAR_AUDIENCES_SQL = f"""
WITH audiences AS (SELECT *, count(*) OVER (PARTITION BY dst) AS size FROM {SIMPLE_EDGES})
SELECT a.dst AS user_a, b.dst AS user_b, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.src = b.src AND a.dst < b.dst
GROUP BY a.dst, b.dst, a.size, b.size HAVING shared >= 3 AND 5 * shared >= a.size + b.size - shared
"""


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reach and speed of each retweet cascade."""
    dataset = Dataset(spark, data_dir)
    return conversations.retweet_cascades(dataset.tweets, dataset.users)


RETWEET_CASCADES_SQL = f"""
WITH retweets AS (SELECT retweeted_status_id AS original_id, id, user_id, posted_at FROM {POSTS} WHERE is_retweet),
pace AS (
    SELECT original_id, count(*) AS retweets, list(moment ORDER BY moment) FILTER (moment NOTNULL) AS times
    FROM (SELECT original_id, min(posted_at) AS moment FROM retweets GROUP BY original_id, id) GROUP BY original_id),
reach AS (
    SELECT original_id, count(user_id) AS retweeters, coalesce(sum(followers), 0)::BIGINT AS audience
    FROM (SELECT DISTINCT original_id, user_id FROM retweets)
    LEFT JOIN (SELECT id AS user_id, max(followers_count) AS followers FROM users GROUP BY id) USING (user_id)
    GROUP BY original_id)
SELECT original_id, (SELECT min(user_id) FROM tweets WHERE id = original_id) AS original_user_id, pace.retweets,
    retweeters, audience, times[1] AS first_at, times[(len(times) + 1) // 2] AS half_at, times[-1] AS last_at
FROM pace JOIN reach USING (original_id)
"""


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thread root, reply depth and thread size for each tweet."""
    return conversations.reply_threads(Dataset(spark, data_dir).tweets)


REPLY_THREADS_SQL = r"""
WITH RECURSIVE parents AS (
    SELECT id, min(named) FILTER (named > 0 AND named < id) AS parent
    FROM (SELECT id, try_cast(regexp_extract(in_reply_to_status_id_str, '^\d+$') AS BIGINT) AS named FROM tweets)
    GROUP BY id),
climb AS (
    SELECT id, id AS reached, 0 AS depth FROM parents
    UNION ALL
    SELECT climb.id, parent, depth + 1 FROM climb JOIN parents ON parents.id = reached WHERE parent NOTNULL)
SELECT *, root_id IN (SELECT id FROM tweets) AS root_collected, count(*) OVER (PARTITION BY root_id) AS thread_size
FROM (SELECT id, arg_max(reached, depth) AS root_id, max(depth) AS depth FROM climb GROUP BY id)
"""


def interaction_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return reply, retweet and quote edges, with counts of the tweets missing from the mention graph."""
    dataset = Dataset(spark, data_dir)
    return write_table(conversations.interaction_graph(dataset.tweets, dataset.users))


INTERACTION_GRAPH_SQL = rf"""
WITH authors AS (SELECT id AS original, min(user_id) AS dst FROM tweets GROUP BY id),
links AS (
    SELECT id, user_id AS src, try_cast(regexp_extract(in_reply_to_user_id_str, '^\d+$') AS BIGINT) AS dst,
        'reply' AS kind
    FROM tweets WHERE dst > 0
    UNION SELECT id, user_id, dst, 'retweet' FROM tweets JOIN authors ON original = retweeted_status_id AND original > 0
    UNION SELECT id, user_id, dst, 'quote' FROM tweets JOIN authors ON original = quoted_status_id AND original > 0)
SELECT src, dst, count(*) FILTER (kind = 'reply') AS replies, count(*) FILTER (kind = 'retweet') AS retweets,
    count(*) FILTER (kind = 'quote') AS quotes, count(DISTINCT id) AS tweets,
    count(DISTINCT id) FILTER (is_mentioned ISNULL) AS unmentioned
FROM links LEFT JOIN (SELECT DISTINCT id, src, dst, true AS is_mentioned FROM {EDGES}) USING (id, src, dst)
WHERE src NOTNULL AND dst NOTNULL GROUP BY src, dst
"""


def hashtag_diffusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each hashtag adoption to an earlier adopter the user had mentioned, and find each chain's seed."""
    dataset = Dataset(spark, data_dir)
    return diffusion.hashtag_diffusion(dataset.tweets, dataset.users)


HASHTAG_DIFFUSION_SQL = f"""
WITH RECURSIVE adoptions AS (
    SELECT hashtag, user_id, min(posted_at) AS adopted_at FROM {hashtags_sql(TIMESTAMPED_POSTS)}
    WHERE user_id NOTNULL GROUP BY ALL),
contacts AS (
    SELECT DISTINCT own.hashtag, src AS user_id, dst, other.adopted_at
    FROM {edges_sql(TIMESTAMPED_POSTS)} JOIN adoptions own ON own.user_id = src AND posted_at <= own.adopted_at
    JOIN adoptions other ON other.user_id = dst AND other.hashtag = own.hashtag AND other.adopted_at < own.adopted_at),
sources AS MATERIALIZED (
    SELECT hashtag, user_id, count(*) AS n, first(dst ORDER BY adopted_at DESC, dst) AS source_id
    FROM contacts GROUP BY ALL),
chains AS (
    SELECT hashtag, user_id, user_id AS seed_id, 0 AS generation
    FROM adoptions ANTI JOIN sources USING (hashtag, user_id)
    UNION ALL
    SELECT sources.hashtag, sources.user_id, seed_id, generation + 1
    FROM chains JOIN sources ON sources.hashtag = chains.hashtag AND source_id = chains.user_id)
SELECT hashtag, user_id, adopted_at, coalesce(n, 0) AS exposures, source_id, seed_id, generation
FROM adoptions JOIN chains USING (hashtag, user_id) LEFT JOIN sources USING (hashtag, user_id)
"""
