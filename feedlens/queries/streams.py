"""Queries that replay the recorded feed through each streaming job, with a stop and restart halfway."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.workspace import scratch_path
from feedlens.queries.captures import STORED_AUTHOR_VOLUME_SQL
from feedlens.queries.sql_parts import (
    FEED,
    HAS_TERM,
    edges_sql,
    hashtags_sql,
    mentions_sql,
)
from feedlens.sources.dataset import Dataset
from feedlens.streaming.authors import AuthorVolumeRefresh, ProfileUpsert
from feedlens.streaming.expressions import FrequentExpressions
from feedlens.streaming.ingest import FirstDeliveries
from feedlens.streaming.interactions import MentionDegrees, ReplyJoin, TargetAlerts
from feedlens.streaming.monitoring import ArrivalCounts, TopicCounts
from feedlens.streaming.replay import land_files_in_batches, replay
from feedlens.streaming.sessions import AuthorSessions
from feedlens.streaming.trending import SlidingCounts, TrendingHashtags, TrendingLists

_PANES = f"""(
    SELECT hashtag, date_trunc('second', arrival_ts) AS pane, count(*) AS uses FROM {hashtags_sql(FEED)} GROUP BY ALL)"""


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags per five-minute window, sliding every second."""
    job = TrendingHashtags(spark, scratch_path(spark, "trending"))
    return replay(job, Dataset(spark, data_dir).statuses).result()


TRENDING_HASHTAGS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, hashtag)::INT AS rank
FROM (SELECT pane + to_seconds(later) AS window_end, hashtag, sum(uses)::BIGINT AS cnt
      FROM (SELECT *, unnest(range(1, 301)) AS later FROM {_PANES}) GROUP BY ALL)
QUALIFY rank <= 10
"""


def trending_by_the_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing five-minute status count and trending hashtags for every second, including empty windows."""
    job = TrendingLists(spark, scratch_path(spark, "lists"))
    return replay(job, Dataset(spark, data_dir).statuses).finish().result()


TRENDING_BY_THE_CLOCK_SQL = f"""
WITH arrivals AS (SELECT date_trunc('second', arrival_ts) AS pane, count(*) AS n FROM {FEED} GROUP BY pane),
seconds AS (SELECT unnest(range(min(pane), max(pane) + INTERVAL 300 SECOND, INTERVAL 1 SECOND)) AS pane FROM arrivals),
lists AS (
    SELECT window_end - INTERVAL 1 SECOND AS pane, list(hashtag ORDER BY rank) AS tags, list(cnt ORDER BY rank) AS uses
    FROM ({TRENDING_HASHTAGS_SQL}) GROUP BY pane)
SELECT pane + INTERVAL 1 SECOND AS window_end,
    coalesce(sum(n) OVER (ORDER BY pane ROWS 299 PRECEDING), 0)::BIGINT AS received,
    coalesce(tags, []) AS hashtags, coalesce(uses, []) AS counts
FROM seconds LEFT JOIN arrivals USING (pane) LEFT JOIN lists USING (pane)
"""


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-second changes in each hashtag's five-minute sliding count."""
    job = SlidingCounts(spark, scratch_path(spark, "sliding"))
    return replay(job, Dataset(spark, data_dir).statuses).result()


STREAM_SLIDING_COUNTS_SQL = f"""
SELECT hashtag, window_end, (sum(delta) OVER (PARTITION BY hashtag ORDER BY window_end))::BIGINT AS cnt, delta
FROM (SELECT hashtag, pane + to_seconds(later) AS window_end, sum(step)::BIGINT AS delta
      FROM (SELECT *, unnest([1, 301]) AS later, unnest([uses, -uses]) AS step FROM {_PANES})
      GROUP BY ALL HAVING delta <> 0)
"""


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return received and matched status counts and the maximum delay per 30-second arrival window."""
    dataset = Dataset(spark, data_dir)
    return replay(
        ArrivalCounts(spark, scratch_path(spark, "arrivals"), dataset.lexicon()),
        dataset.statuses,
    ).result()


STREAM_BATCH_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 30 SECOND, arrival_ts) AS batch_start, count(*) AS received,
    count(*) FILTER (is_match) AS matched, count(author) FILTER (is_match) AS with_author,
    count(place) FILTER (is_match) AS with_place,
    floor(max(epoch_us(arrival_ts) - epoch_us(created_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM {FEED} GROUP BY batch_start
"""


def stream_event_time_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late statuses per topic and five-minute event-time window."""
    dataset = Dataset(spark, data_dir)
    return replay(
        TopicCounts(spark, scratch_path(spark, "topics"), dataset.lexicon()),
        dataset.statuses,
    ).result()


STREAM_EVENT_TIME_TOPICS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, created_at) AS window_start, topic,
    count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late
FROM (SELECT created_at, arrival_ts > created_at + INTERVAL 600 SECOND AS is_late,
          unnest((SELECT list(DISTINCT topic) FROM lexicon WHERE {HAS_TERM})) AS topic
      FROM {FEED})
GROUP BY ALL
"""


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate statuses, keeping the first delivery of each."""
    job = FirstDeliveries(spark, scratch_path(spark, "deliveries"))
    return replay(job, Dataset(spark, data_dir).statuses).result()


STREAM_FIRST_DELIVERIES_SQL = f"""
SELECT id, arrival_ts, created_at, user_id, text FROM {FEED}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts, created_at, user_id NULLS FIRST, text NULLS FIRST) = 1
"""


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's posts and count the statuses and lexicon matches per session."""
    dataset = Dataset(spark, data_dir)
    return replay(
        AuthorSessions(spark, scratch_path(spark, "sessions"), dataset.lexicon()),
        dataset.statuses,
    ).result()


STREAM_AUTHOR_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT user_id, id, created_at, is_match,
        created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTE AS is_new
    FROM {FEED} WHERE user_id NOTNULL)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(DISTINCT id) AS statuses,
    count(DISTINCT id) FILTER (is_match) AS matched
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY created_at) AS number FROM gaps)
GROUP BY user_id, number
"""


def stream_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest screen name and counters, with first-seen and last-seen timestamps."""
    job = replay(
        ProfileUpsert(spark, scratch_path(spark, "profiles")),
        Dataset(spark, data_dir).statuses,
    )
    return job.result().select(
        F.col("id").alias("user_id"),
        "status_id",
        "screen_name",
        "followers_count",
        "statuses_count",
        "first_seen",
        "last_seen",
    )


STREAM_USER_UPSERT_SQL = f"""
SELECT user_id, id AS status_id, author.screen_name, author.followers_count, author.statuses_count,
    min(created_at) OVER (PARTITION BY user_id) AS first_seen, created_at AS last_seen
FROM {FEED} WHERE user_id NOTNULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY created_at DESC, id DESC, arrival_ts DESC, author.statuses_count DESC, author.followers_count DESC,
        author.screen_name DESC)
"""


def stream_reply_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replies posted within an hour of a lexicon-matching parent status, whether or not the reply matches."""
    dataset = Dataset(spark, data_dir)
    return replay(
        ReplyJoin(spark, scratch_path(spark, "replies"), dataset.lexicon()),
        dataset.statuses,
    ).result()


STREAM_REPLY_JOIN_SQL = f"""
WITH feed AS {FEED}
SELECT DISTINCT reply.id AS reply_id, parent.id AS parent_id, reply.user_id AS reply_user_id,
    parent.user_id AS parent_user_id,
    (epoch_us(reply.created_at) - epoch_us(parent.created_at)) // 1000000 AS delay_seconds,
    reply.is_match AS reply_matches
FROM feed reply JOIN feed parent ON parent.id = nullif(reply.in_reply_to_status_id, -1)
WHERE parent.is_match AND parent.id <> reply.id
    AND reply.created_at BETWEEN parent.created_at AND parent.created_at + INTERVAL 1 HOUR
"""


def stream_target_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts and final sender counts for handles mentioned by five or more authors in a ten-minute window."""
    job = TargetAlerts(spark, scratch_path(spark, "alerts"))
    return replay(job, Dataset(spark, data_dir).statuses).result()


STREAM_TARGET_ALERTS_SQL = f"""
SELECT handle, window_start, list(first_at ORDER BY first_at)[5] AS alert_at, count(*) AS senders
FROM (SELECT handle, time_bucket(INTERVAL 10 MINUTE, arrival_ts) AS window_start, user_id, min(arrival_ts) AS first_at
      FROM {mentions_sql(FEED)} WHERE handle <> '@' AND user_id NOTNULL AND retweeted_status ISNULL GROUP BY ALL)
GROUP BY handle, window_start HAVING senders >= 5
"""


def stream_mention_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mention in-degree and out-degree in the feed, resolving handles against known users."""
    dataset = Dataset(spark, data_dir)
    return replay(
        MentionDegrees(spark, scratch_path(spark, "degrees"), dataset.users),
        dataset.statuses,
    ).result()


STREAM_MENTION_DEGREES_SQL = f"""
SELECT account AS user_id, count(*) FILTER (received) AS in_degree, count(*) FILTER (NOT received) AS out_degree
FROM (SELECT unnest([dst, src]) AS account, unnest([true, false]) AS received FROM {edges_sql(FEED)}) GROUP BY account
"""


def approx_frequent_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for expressions that account for at least 0.1% of all expressions in the feed."""
    job = FrequentExpressions(spark, scratch_path(spark, "expressions"))
    return replay(job, Dataset(spark, data_dir).statuses).result()


def refresh_author_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report of tweet counts per screen name, refreshed after each batch of raw files lands."""
    dataset = Dataset(spark, data_dir)
    job = AuthorVolumeRefresh(spark, scratch_path(spark, "volume"))
    for folders in zip(
        land_files_in_batches(dataset.packed_lines("tweet_lines")),
        land_files_in_batches(dataset.packed_lines("user_lines")),
    ):
        job.run(job.landed_lines(*folders))
    return job.result()


REFRESH_AUTHOR_VOLUME_SQL = STORED_AUTHOR_VOLUME_SQL
