"""Ingestion and reporting queries for raw capture files. Each query first unpacks its line tables to text files."""

from pyspark.sql import DataFrame, SparkSession

from feedlens import schemas
from feedlens.jobs import ingest, reports
from feedlens.operators.mentions import format_influence_report
from feedlens.plans.workspace import scratch_path
from feedlens.queries.sql_parts import (
    ASCII_WORDS,
    accepted,
    influence_ranking_sql,
    ngrams_sql,
    scan_sql,
    validate_sql,
)
from feedlens.sources.dataset import Dataset
from feedlens.sources.lines import read_lines

_RAW_TWEETS = scan_sql("tweet_lines", schemas.RAW_TWEETS)
_RAW_USERS = scan_sql("user_lines", schemas.RAW_USERS)


def _unpack_tweet_files(spark: SparkSession, data_dir: str) -> str:
    return Dataset(spark, data_dir).unpack("tweet_lines")


def _unpack_user_files(spark: SparkSession, data_dir: str) -> str:
    return Dataset(spark, data_dir).unpack("user_lines")


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tweet files as unparsed lines."""
    return read_lines(spark, _unpack_tweet_files(spark, data_dir))


SCAN_LINES_SQL = "SELECT line FROM tweet_lines"


def scan_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw tweet line permissively into 14 columns."""
    return ingest.scan_tweets(spark, _unpack_tweet_files(spark, data_dir))


SCAN_TWEETS_SQL = f"SELECT * FROM {_RAW_TWEETS}"


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw user line permissively into 18 columns."""
    return ingest.scan_users(spark, _unpack_user_files(spark, data_dir))


SCAN_USERS_SQL = f"SELECT * FROM {_RAW_USERS}"


def scan_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quoted CSV place files into seven columns, dropping malformed lines."""
    return ingest.ingest_places(spark, Dataset(spark, data_dir).unpack("place_lines"))


SCAN_PLACES_SQL = """
WITH records AS (
    SELECT regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields FROM place_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){7}')),
unquoted AS (
    SELECT [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '') FOR f IN fields] AS v FROM records)
SELECT v[1] AS id, v[2] AS name, v[3] AS place_type, v[4] AS url, v[5] AS country, v[6] AS country_code,
    v[7] AS full_name
FROM unquoted
"""


def ingest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows for the raw tweet lines that pass strict validation."""
    return ingest.ingest_tweets(spark, _unpack_tweet_files(spark, data_dir))


INGEST_TWEETS_SQL = f"SELECT * FROM {accepted('tweet_lines', schemas.TWEETS)}"


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows for the raw user lines that pass strict validation."""
    return ingest.ingest_users(spark, _unpack_user_files(spark, data_dir))


INGEST_USERS_SQL = f"SELECT * FROM {accepted('user_lines', schemas.USERS)}"


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw tweet and user lines that fail strict validation, with the rejection reason."""
    return ingest.quarantine(
        spark, _unpack_tweet_files(spark, data_dir), _unpack_user_files(spark, data_dir)
    )


INGEST_REJECTS_SQL = f"""
SELECT * FROM (
    SELECT 'tweets' AS entity, line, reject_reason, bad_column FROM {validate_sql("tweet_lines", schemas.TWEETS)}
    UNION ALL
    SELECT 'users', line, reject_reason, bad_column FROM {validate_sql("user_lines", schemas.USERS)})
WHERE reject_reason NOTNULL
"""


def recover_shifted_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover tweets whose fields were shifted by commas embedded in the text."""
    return ingest.recover_tweets(spark, _unpack_tweet_files(spark, data_dir))


RECOVER_SHIFTED_TWEETS_SQL = r"""
WITH shifted AS (
    SELECT f, array_to_string(f[2:-13], ',') AS body FROM (SELECT string_split(line, ',') AS f FROM tweet_lines)
    WHERE len(f) > 14 AND regexp_full_match(f[1], '\d+') AND try_cast(f[1] AS BIGINT) NOTNULL
        AND regexp_matches(f[-12], '^[A-Za-z]{3} [A-Za-z]{3} \d\d \d\d:\d\d:\d\d'))
SELECT f[1]::BIGINT AS id, if(body LIKE '"%"', replace(body[2:-2], '""', '"'), body) AS text, f[-12] AS created_at,
    if(regexp_full_match(f[-8], '\d+'), try_cast(f[-8] AS BIGINT), NULL) AS user_id, f[-1] AS lang
FROM shifted
"""


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hours of the day by raw tweet line count."""
    return reports.busiest_hours(spark, _unpack_tweet_files(spark, data_dir))


BUSIEST_HOURS_SQL = rf"""
WITH hours AS (
    SELECT regexp_extract(created_at, '\S{{3}} \S{{3}} \S\S (\S\S):\S\S:\S\S \S{{5}}', 1) AS written FROM {_RAW_TWEETS})
SELECT hour, count(hour) AS cnt
FROM (SELECT if(regexp_full_match(written, '[+-]?\d+'), try_cast(written AS INT), NULL) AS hour FROM hours)
GROUP BY hour ORDER BY cnt DESC, hour LIMIT 10
"""


def active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (id, name, screen_name) rows for users with at least one tweet in the raw files."""
    return reports.active_authors(
        spark, _unpack_tweet_files(spark, data_dir), _unpack_user_files(spark, data_dir)
    )


ACTIVE_AUTHORS_SQL = f"""
SELECT DISTINCT id, name, screen_name FROM {_RAW_USERS} WHERE id IN (SELECT user_id FROM {_RAW_TWEETS})
"""


def stored_author_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full table of raw tweet counts per screen name to Parquet and read it back."""
    output_path = scratch_path(spark, "author-volume")
    input_paths = _unpack_tweet_files(spark, data_dir), _unpack_user_files(
        spark, data_dir
    )
    top_authors = reports.author_volume(
        spark, *input_paths, output=output_path, output_format="parquet"
    )
    return spark.read.schema(top_authors.schema).parquet(output_path)


STORED_AUTHOR_VOLUME_SQL = f"""
SELECT screen_name, count(*) AS qty
FROM (SELECT DISTINCT id AS user_id, screen_name FROM {_RAW_USERS}) JOIN {_RAW_TWEETS} USING (user_id)
GROUP BY screen_name
"""


def author_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 screen names by raw tweet line count."""
    return reports.author_volume(
        spark, _unpack_tweet_files(spark, data_dir), _unpack_user_files(spark, data_dir)
    )


AUTHOR_VOLUME_SQL = (
    f"{STORED_AUTHOR_VOLUME_SQL} ORDER BY qty DESC, screen_name NULLS LAST LIMIT 10"
)


def common_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unigrams and bigrams in the raw tweets by document frequency."""
    return reports.common_expressions(spark, _unpack_tweet_files(spark, data_dir))


COMMON_EXPRESSIONS_SQL = f"""
SELECT ngram, count(DISTINCT id) AS cnt FROM {ngrams_sql(_RAW_TWEETS, ASCII_WORDS)}
GROUP BY ngram HAVING cnt > 20 ORDER BY cnt DESC, ngram LIMIT 10
"""


def influence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users in the raw files by mentions received and the top 10 by mentions sent."""
    return reports.influence_ranking(
        spark, _unpack_tweet_files(spark, data_dir), _unpack_user_files(spark, data_dir)
    )


INFLUENCE_RANKING_SQL = influence_ranking_sql(
    accepted("tweet_lines", schemas.TWEETS), accepted("user_lines", schemas.USERS)
)


def influence_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the influence ranking as a text report, one ``line`` per row."""
    return format_influence_report(influence_ranking(spark, data_dir))


INFLUENCE_REPORT_LINES_SQL = f"""
SELECT list, rank, screen_name || if(list = 'influencers', ' influences ', ' is influenced by ') || degree AS line
FROM ({INFLUENCE_RANKING_SQL})
"""
