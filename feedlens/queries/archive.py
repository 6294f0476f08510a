"""Archive maintenance: merges, compaction, exports, audits, and dimension tables built from repeated snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens import schemas
from feedlens.jobs import archive
from feedlens.operators import accounts, places
from feedlens.operators.archive import audit
from feedlens.plans.workspace import scratch_path
from feedlens.queries.sql_parts import POSTS, accepted, edges_sql, parse_timestamp_sql
from feedlens.sources.dataset import Dataset
from feedlens.sources.sinks import write_table


def export_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export tweets, users and places as unquoted comma-delimited text and return the exported records."""
    return archive.export_delimited(spark, data_dir, scratch_path(spark, "export"))


def _export_lines_sql(table: str, schema: StructType) -> str:
    values = ", ".join(f"coalesce({name}::VARCHAR, 'null')" for name in schema.names)
    return f"SELECT '{table}' AS entity, concat_ws(',', {values}) AS line FROM {table}"


EXPORT_DELIMITED_SQL = f"""
{_export_lines_sql("tweets", schemas.TWEETS)}
UNION ALL {_export_lines_sql("users", schemas.USERS)}
UNION ALL {_export_lines_sql("places", schemas.PLACES)}
"""


def export_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate a quoted export of tweets, users and places, and return the tweets read back from it."""
    return archive.export_quoted(spark, data_dir, scratch_path(spark, "export"))


EXPORT_QUOTED_SQL = "SELECT * FROM tweets"


def merge_tweet_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw files into the archive and return each tweet's counters, merge outcome, author and text."""
    dataset = Dataset(spark, data_dir)
    raw_files = dataset.unpack("tweet_lines")
    merged_df = archive.merge_archive(
        spark, raw_files, scratch_path(spark, "archive"), initial=dataset.path("tweets")
    )
    return merged_df.select(
        "id", "retweet_count", "favorite_count", "outcome", "user_id", "text"
    )


MERGE_TWEET_ARCHIVE_SQL = f"""
SELECT id, retweet_count, favorite_count,
    CASE WHEN is_archived THEN 'unchanged' WHEN id IN (SELECT id FROM tweets) THEN 'updated' ELSE 'inserted' END
        AS outcome,
    user_id, text
FROM (SELECT *, true AS is_archived FROM tweets
      UNION ALL SELECT *, false FROM {accepted("tweet_lines", schemas.TWEETS)} WHERE id <> 0)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY retweet_count DESC, favorite_count DESC, is_archived DESC, {" DESC, ".join(schemas.TWEETS.names)} DESC)
"""


def compact_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive as deduplicated daily partitions and return row and tweet counts per day."""
    return archive.compact_archive(
        spark, Dataset(spark, data_dir).path("tweets"), scratch_path(spark, "compacted")
    )


COMPACT_ARCHIVE_BY_DAY_SQL = f"""
SELECT posted_at::DATE AS day, sum(copies)::BIGINT AS rows_in, count(*) AS rows_written, count(DISTINCT id) AS tweets
FROM (SELECT *, count(*) AS copies FROM {POSTS} GROUP BY ALL) GROUP BY day
"""


def captures_to_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw files, merge them into the archive and return a daily summary of the result."""
    dataset = Dataset(spark, data_dir)
    raw_files = dataset.unpack("tweet_lines"), dataset.unpack("user_lines")
    return archive.report_captures(
        spark, data_dir, *raw_files, scratch_path(spark, "daily")
    )


CAPTURES_TO_DAILY_REPORT_SQL = f"""
WITH accounts AS (FROM users UNION ALL FROM {accepted("user_lines", schemas.USERS)} WHERE id <> 0),
posts AS (
    SELECT *, ({parse_timestamp_sql("created_at")})::DATE AS day, id NOT IN (SELECT id FROM tweets) AS is_added
    FROM (FROM tweets UNION ALL FROM {accepted("tweet_lines", schemas.TWEETS)} WHERE id <> 0)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY retweet_count DESC, favorite_count DESC, user_id DESC, text DESC, created_at DESC)),
received AS (SELECT day AS mentioned_on, dst, count(*) AS n FROM {edges_sql("posts", "accounts")} GROUP BY ALL)
SELECT day, tweets, added, authors, coalesce(sum(n), 0)::BIGINT AS mentions,
    first(dst ORDER BY n DESC, dst) AS top_user_id
FROM (SELECT day, count(*) AS tweets, count(*) FILTER (is_added) AS added, count(DISTINCT user_id) AS authors
      FROM posts GROUP BY day)
LEFT JOIN received ON day IS NOT DISTINCT FROM mentioned_on GROUP BY day, tweets, added, authors
"""


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run seven data quality checks on the archive and return ``violations`` and ``checked`` counts for each."""
    dataset = Dataset(spark, data_dir)
    return audit(dataset.tweets, dataset.users, dataset.places)


ARCHIVE_AUDIT_SQL = f"""
SELECT 'repeated_id' AS check_name, count(*) - count(DISTINCT id) AS violations, count(*) AS checked FROM tweets
UNION ALL SELECT 'no_author', count(*) FILTER (user_id ISNULL), count(*) FROM tweets
UNION ALL SELECT 'unknown_author', count(user_id) FILTER (user_id NOT IN (SELECT id FROM users)), count(*) FROM tweets
UNION ALL SELECT 'unknown_place', count(*) FILTER (place_id <> '' AND place_id NOT IN (SELECT id FROM places)), count(*)
    FROM tweets
UNION ALL SELECT 'bad_date', count(*) FILTER (posted_at ISNULL), count(*) FROM {POSTS}
UNION ALL SELECT 'renamed_user', count(*) FILTER (n > 1), count(*)
    FROM (SELECT count(DISTINCT screen_name) AS n FROM users GROUP BY id)
UNION ALL SELECT 'shared_handle', count(*) FILTER (n > 1), count(*)
    FROM (SELECT count(DISTINCT id) AS n FROM users WHERE screen_name NOTNULL GROUP BY lower(screen_name))
"""


def screen_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the versioned history of each account's screen names."""
    return write_table(accounts.screen_name_history(Dataset(spark, data_dir).users))


SCREEN_NAME_HISTORY_SQL = """
WITH snapshots AS (
    SELECT id AS user_id, statuses_count AS from_count, max(screen_name) AS screen_name FROM users
    WHERE screen_name NOTNULL AND statuses_count NOTNULL GROUP BY ALL),
starts AS (
    SELECT * FROM snapshots
    QUALIFY screen_name IS DISTINCT FROM lag(screen_name) OVER (PARTITION BY user_id ORDER BY from_count))
SELECT user_id, (row_number() OVER runs)::INT AS version, screen_name, from_count,
    lead(from_count) OVER runs AS to_count
FROM starts WINDOW runs AS (PARTITION BY user_id ORDER BY from_count)
"""


def place_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the place dimension table, with one record per place."""
    return write_table(places.place_dimension(Dataset(spark, data_dir).places))


def _mode_sql(column: str) -> str:
    values_sql = f"SELECT {column} FROM places WHERE id = place.id AND {column} <> '' GROUP BY {column}"
    return f"({values_sql} ORDER BY count(*) DESC, {column} LIMIT 1) AS {column}"


PLACE_DIMENSION_SQL = f"""
SELECT id, {", ".join(map(_mode_sql, ["name", "place_type", "country", "country_code", "full_name"]))},
    sightings, country_spellings
FROM (SELECT id, count(*) AS sightings, count(DISTINCT nullif(country, '')) AS country_spellings
      FROM places GROUP BY id) AS place
"""
