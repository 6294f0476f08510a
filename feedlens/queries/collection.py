"""Queries that load the feed into flat tables: status flattening, the collector and landed JSON ingestion."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs import live, reports
from feedlens.operators import statuses
from feedlens.plans.workspace import scratch_path
from feedlens.queries.sql_parts import (
    ASCII_WORDS,
    MATCHING_STATUSES,
    date_text,
    influence_ranking_sql,
    mentions_sql,
    ngrams_sql,
    parse_timestamp_sql,
)
from feedlens.sources.dataset import Dataset
from feedlens.streaming.collector import Collector


def _flat_tweets_sql(feed: str) -> str:
    return f"""
    SELECT id, text, {date_text("created_at")} AS created_at,
        in_reply_to_status_id::VARCHAR AS in_reply_to_status_id_str,
        in_reply_to_user_id::VARCHAR AS in_reply_to_user_id_str, in_reply_to_screen_name, author.id AS user_id,
        place.id AS place_id, quoted_status_id, quoted_status NOTNULL AS is_quote_status,
        retweeted_status.id AS retweeted_status_id, retweet_count, favorite_count, lang
    FROM {feed}"""


def _flat_users_sql(feed: str) -> str:
    authors = f"(SELECT author.* FROM {feed} WHERE author NOTNULL)"
    return f"SELECT * REPLACE ({date_text('created_at')} AS created_at) FROM {authors}"


def flatten_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the unfiltered feed to the tweets table schema."""
    return statuses.flatten_tweets(Dataset(spark, data_dir).statuses)


FLATTEN_TWEETS_SQL = _flat_tweets_sql("statuses")


def flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the author of each feed status to the users table schema."""
    return statuses.flatten_users(Dataset(spark, data_dir).statuses)


FLATTEN_USERS_SQL = _flat_users_sql("statuses")


def flatten_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the place of each feed status to the places table schema."""
    return statuses.flatten_places(Dataset(spark, data_dir).statuses)


FLATTEN_PLACES_SQL = "SELECT place.* FROM statuses WHERE place NOTNULL"


def _run_collector(
    spark: SparkSession, data_dir: str, delimited: bool = False
) -> Collector:
    dataset = Dataset(spark, data_dir)
    output_path = scratch_path(spark, "collected")
    return live.collect(
        spark,
        dataset.feed_source,
        output_path,
        dataset.path("lexicon"),
        once=True,
        delimited=delimited,
    )


def collect_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on the feed and return its tweets table."""
    return _run_collector(spark, data_dir).tweets.read()


COLLECT_MATCHING_SQL = _flat_tweets_sql(MATCHING_STATUSES)


def collect_author_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on the feed and return its users table."""
    return _run_collector(spark, data_dir).users.read()


COLLECT_AUTHOR_SNAPSHOTS_SQL = _flat_users_sql(MATCHING_STATUSES)


def collect_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on the feed and return its places table."""
    return _run_collector(spark, data_dir).places.read()


COLLECT_PLACES_SQL = f"SELECT place.* FROM {MATCHING_STATUSES} WHERE place NOTNULL"


def collect_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on the feed and return all lines of its comma-separated tweets, users and places files."""
    collector = _run_collector(spark, data_dir, delimited=True)
    tables = {
        "tweets": collector.tweets,
        "users": collector.users,
        "places": collector.places,
    }
    line_dfs = (
        table.read().select(F.lit(entity).alias("entity"), "line")
        for entity, table in tables.items()
    )
    return reduce(DataFrame.union, line_dfs)


def _collector_lines_sql(entity: str, query: str) -> str:
    record = "array_to_string([UNPACK(coalesce(COLUMNS(*)::VARCHAR, 'null'))], ',') || chr(10)"
    lines = rf"regexp_extract_all({record}, '([^\r\n]*)(\r\n?|\n)', 1)"
    return f"SELECT '{entity}' AS entity, unnest({lines}) AS line FROM ({query})"


COLLECT_DELIMITED_SQL = f"""
{_collector_lines_sql("tweets", COLLECT_MATCHING_SQL)}
UNION ALL {_collector_lines_sql("users", COLLECT_AUTHOR_SNAPSHOTS_SQL)}
UNION ALL {_collector_lines_sql("places", COLLECT_PLACES_SQL)}
"""


def collect_to_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and return the top 10 users by mentions received and the top 10 by mentions sent."""
    return reports.rank_influence(spark, _run_collector(spark, data_dir).output)


COLLECT_TO_INFLUENCE_SQL = influence_ranking_sql(
    MATCHING_STATUSES,
    f"(SELECT author.* FROM {MATCHING_STATUSES} WHERE author.id NOTNULL AND author.screen_name NOTNULL)",
)


def feed_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector on the feed and report the top hours, authors, n-grams and mentioned handles."""
    dataset = Dataset(spark, data_dir)
    return live.collect_and_report(
        spark,
        dataset.feed_source,
        scratch_path(spark, "collected"),
        dataset.path("lexicon"),
    )


FEED_TO_REPORTS_SQL = f"""
WITH kept AS {MATCHING_STATUSES},
names AS (SELECT DISTINCT user_id, author.screen_name AS item FROM kept WHERE author.screen_name NOTNULL),
items AS (
    SELECT 'hours' AS report, strftime(created_at, '%H') AS item, count(*) AS cnt FROM kept GROUP BY item
    UNION ALL SELECT 'authors', item, count(*) FROM names JOIN kept USING (user_id) GROUP BY item
    UNION ALL SELECT 'expressions', ngram, count(DISTINCT id) AS n FROM {ngrams_sql("kept", ASCII_WORDS)}
        GROUP BY ngram HAVING n > 20
    UNION ALL SELECT 'mentioned', handle, count(*) FROM {mentions_sql("kept")}
        WHERE handle IN (SELECT '@' || lower(item) FROM names) GROUP BY handle)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY cnt DESC, item)::INT AS rank, item, cnt
FROM items QUALIFY rank <= 10
"""


def ingest_feed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed's landed JSON files and return the main status fields."""
    job = live.ingest_feed(
        spark,
        Dataset(spark, data_dir).unpack("feed_lines"),
        scratch_path(spark, "feed"),
        once=True,
    )
    return job.statuses.read().select(
        "id",
        "text",
        "created_at",
        F.col("author.id").alias("user_id"),
        "author.screen_name",
        F.col("place.id").alias("place_id"),
        F.col("retweeted_status.id").alias("retweeted_status_id"),
        "lang",
    )


INGEST_FEED_JSON_SQL = f"""
SELECT (doc->>'id')::BIGINT AS id, doc->>'text' AS text, {parse_timestamp_sql("(doc->>'created_at')")} AS created_at,
    try_cast(doc->>'$.author.id' AS BIGINT) AS user_id, doc->>'$.author.screen_name' AS screen_name,
    doc->>'$.place.id' AS place_id, try_cast(doc->>'$.retweeted_status.id' AS BIGINT) AS retweeted_status_id,
    doc->>'lang' AS lang
FROM (SELECT if(json_valid(line), line, NULL) AS doc FROM feed_lines)
WHERE json_type(doc, 'id') IN ('BIGINT', 'UBIGINT') AND try_cast(doc->>'id' AS BIGINT) NOTNULL
"""
