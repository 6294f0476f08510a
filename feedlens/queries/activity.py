"""Queries on tweet volume by time, location and author."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import accounts, activity, places, reports
from feedlens.queries.sql_parts import (
    FEED,
    UNDIRECTED_EDGES,
    POSTS,
    TIMESTAMPED_POSTS,
    parse_timestamp_sql,
)
from feedlens.sources.dataset import Dataset


def tweets_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive rows by the hour of day in the raw timestamp string, with no top-N limit."""
    return reports.tweets_per_hour(Dataset(spark, data_dir).tweets)


TWEETS_PER_HOUR_SQL = r"""
SELECT hour, count(hour) AS cnt
FROM (SELECT regexp_extract(created_at, '\S{3} \S{3} \S\S (\S\S):\S\S:\S\S \S{5}', 1) AS written,
          if(regexp_full_match(written, '[+-]?\d+'), try_cast(written AS INT), NULL) AS hour
      FROM tweets)
GROUP BY hour
"""


def archived_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors of archived tweets, with one row per distinct id, name and screen name."""
    dataset = Dataset(spark, data_dir)
    return reports.active_authors(dataset.users, dataset.tweets)


ARCHIVED_AUTHORS_SQL = "SELECT DISTINCT id, name, screen_name FROM users WHERE id IN (SELECT user_id FROM tweets)"


def tweets_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive rows by screen name, with no top-N limit."""
    dataset = Dataset(spark, data_dir)
    return reports.tweets_per_name(dataset.users, dataset.tweets)


TWEETS_PER_NAME_SQL = """
SELECT screen_name, count(*) AS qty
FROM (SELECT DISTINCT id AS user_id, screen_name FROM users) JOIN tweets USING (user_id) GROUP BY screen_name
"""


def hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled time series of hourly tweet volume with a 24-hour trailing mean."""
    return activity.hourly_timeline(Dataset(spark, data_dir).tweets)


HOURLY_TIMELINE_SQL = f"""
WITH posts AS (SELECT *, date_trunc('hour', posted_at) AS hour_start FROM {TIMESTAMPED_POSTS}),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM posts),
counts AS (
    SELECT hour_start, count(DISTINCT id) AS tweets, count(DISTINCT user_id) AS authors,
        count(DISTINCT id) FILTER (is_retweet) AS retweets
    FROM hours LEFT JOIN posts USING (hour_start) GROUP BY hour_start)
SELECT *, avg(tweets) OVER (ORDER BY hour_start ROWS 23 PRECEDING) AS trailing_mean FROM counts
"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed outages longer than a minute and count the late-arriving tweets posted during each."""
    return activity.feed_outages(Dataset(spark, data_dir).statuses)


FEED_OUTAGES_SQL = f"""
WITH feed AS {FEED},
gaps AS (SELECT lag(arrival_ts) OVER (ORDER BY arrival_ts) AS silent_from, arrival_ts AS resumed_at FROM feed),
silences AS (SELECT *, (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS seconds FROM gaps WHERE seconds > 60)
SELECT silences.*, count(DISTINCT id) AS delivered_later
FROM silences LEFT JOIN feed ON created_at > silent_from AND created_at < resumed_at GROUP BY ALL
"""


def local_time_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets by weekday and hour in the author's local time."""
    dataset = Dataset(spark, data_dir)
    return activity.local_time_activity(dataset.tweets, dataset.users)


LOCAL_TIME_ACTIVITY_SQL = f"""
WITH offsets AS (
    SELECT id AS user_id, first(utc_offset ORDER BY statuses_count DESC NULLS LAST, utc_offset DESC) AS shift
    FROM users WHERE utc_offset <> -1 GROUP BY id)
SELECT isodow(local)::INT AS weekday, hour(local)::INT AS hour, count(DISTINCT id) AS tweets,
    count(DISTINCT user_id) AS authors
FROM (SELECT id, user_id, posted_at + to_seconds(shift) AS local FROM {TIMESTAMPED_POSTS} JOIN offsets USING (user_id))
GROUP BY ALL
"""


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up tweet and author counts by place, by country and in total."""
    dataset = Dataset(spark, data_dir)
    return places.geo_rollup(dataset.tweets, dataset.places)


GEO_ROLLUP_SQL = """
SELECT CASE grouping(country_code, place_id) WHEN 0 THEN 'place' WHEN 1 THEN 'country' ELSE 'all' END AS level,
    country_code, place_id, count(DISTINCT id) AS tweets, count(DISTINCT user_id) AS authors
FROM (SELECT id, user_id, place_id,
          coalesce((SELECT min(nullif(country_code, '')) FROM places WHERE places.id = place_id), 'unknown')
              AS country_code
      FROM tweets WHERE place_id <> '')
GROUP BY ROLLUP (country_code, place_id)
"""


def author_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each account's primary place from geotags, falling back to its profile, then mention graph neighbours."""
    dataset = Dataset(spark, data_dir)
    return places.author_places(dataset.tweets, dataset.users, dataset.places)


AUTHOR_PLACES_SQL = f"""
WITH known AS (FROM places WHERE id <> ''),
tagged AS (
    SELECT user_id, first(place_id ORDER BY n DESC, place_id) AS by_tag
    FROM (SELECT user_id, place_id, count(DISTINCT id) AS n FROM tweets
          WHERE user_id NOTNULL AND place_id IN (SELECT id FROM known) GROUP BY ALL)
    GROUP BY user_id),
named AS (
    SELECT spelling, min(id) AS place_id
    FROM (SELECT id, unnest([lower(name), lower(full_name)]) AS spelling FROM known)
    GROUP BY spelling HAVING count(DISTINCT id) = 1),
stated AS (
    SELECT id AS user_id, min(place_id) AS by_profile FROM users JOIN named ON lower(location) = spelling
    WHERE location <> '' GROUP BY id),
own AS (FROM tagged FULL JOIN stated USING (user_id)),
voted AS (
    SELECT dst AS user_id, first(place_id ORDER BY n DESC, place_id) AS by_vote
    FROM (SELECT dst, coalesce(by_tag, by_profile) AS place_id, count(*) AS n FROM {UNDIRECTED_EDGES} JOIN own ON user_id = src
          GROUP BY ALL)
    GROUP BY dst)
SELECT user_id, coalesce(by_tag, by_profile, by_vote) AS place_id,
    CASE WHEN by_tag NOTNULL THEN 'geotag' WHEN by_profile NOTNULL THEN 'profile'
        WHEN by_vote NOTNULL THEN 'neighbours' ELSE 'unknown' END AS basis
FROM (SELECT user_id FROM tweets WHERE user_id NOTNULL UNION SELECT id FROM users)
LEFT JOIN own USING (user_id) LEFT JOIN voted USING (user_id)
"""


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one activity profile per author."""
    dataset = Dataset(spark, data_dir)
    return accounts.author_profiles(dataset.tweets, dataset.users)


AUTHOR_PROFILES_SQL = f"""
WITH latest AS (
    SELECT id AS user_id, screen_name, followers_count FROM users
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY statuses_count DESC, followers_count DESC, screen_name DESC))
SELECT user_id, screen_name, followers_count, count(DISTINCT id) AS tweets,
    count(DISTINCT id) FILTER (is_retweet) AS retweets,
    count(DISTINCT id) FILTER (in_reply_to_status_id_str NOT IN ('', '-1')) AS replies,
    min(posted_at) AS first_at, max(posted_at) AS last_at, count(DISTINCT posted_at::DATE) AS active_days
FROM {POSTS} LEFT JOIN latest USING (user_id) WHERE user_id NOTNULL GROUP BY ALL
"""


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of tweets posted by the most active authors, at each percentile."""
    return accounts.author_concentration(Dataset(spark, data_dir).tweets)


AUTHOR_CONCENTRATION_SQL = """
WITH volumes AS (SELECT user_id, count(DISTINCT id) AS volume FROM tweets WHERE user_id NOTNULL GROUP BY user_id),
ranked AS (
    SELECT row_number() OVER busiest AS authors, (sum(volume) OVER busiest)::BIGINT AS tweets, volume AS min_volume,
        sum(volume) OVER busiest / sum(volume) OVER () AS share
    FROM volumes WINDOW busiest AS (ORDER BY volume DESC, user_id)),
percents AS (
    SELECT p::INT AS top_percent, ((SELECT count(*) FROM volumes) * p + 99) // 100 AS authors FROM range(1, 101) t(p))
SELECT * FROM percents JOIN ranked USING (authors)
"""


def volume_by_account_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets and authors by account age at the time of posting."""
    dataset = Dataset(spark, data_dir)
    return accounts.volume_by_account_age(dataset.tweets, dataset.users)


VOLUME_BY_ACCOUNT_AGE_SQL = f"""
WITH openings AS (SELECT id AS user_id, min({parse_timestamp_sql("created_at")}) AS opened_at FROM users GROUP BY id)
SELECT CASE WHEN days ISNULL OR days < 0 THEN 'unknown' WHEN days < 7 THEN 'week' WHEN days < 30 THEN 'month'
        WHEN days < 365 THEN 'year' ELSE 'older' END AS age_band,
    count(DISTINCT id) AS tweets, count(DISTINCT user_id) AS authors
FROM (SELECT id, user_id, (epoch(posted_at) - epoch(opened_at)) / 86400 AS days
      FROM {POSTS} LEFT JOIN openings USING (user_id))
GROUP BY age_band
"""
