"""Load raw capture files into tables.

The ingest jobs write two new tables under ``output``: ``accepted`` contains the typed rows and is returned, and
``rejected`` contains all other lines with their rejection reasons.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.plans.workspace import observe, scratch_path
from feedlens.sources import delimited, quoted
from feedlens.sources.lines import read_lines
from feedlens.sources.sinks import write_table

_log = logging.getLogger(__name__)


def scan_tweets(spark: SparkSession, tweet_files: str) -> DataFrame:
    """Read raw tweet files leniently: one row per line, with nulls for missing or unparseable fields."""
    return delimited.scan(read_lines(spark, tweet_files), schemas.RAW_TWEETS)


def scan_users(spark: SparkSession, user_files: str) -> DataFrame:
    """Read raw user files leniently: one row per line, with nulls for missing or unparseable fields."""
    return delimited.scan(read_lines(spark, user_files), schemas.RAW_USERS)


def _observe_line_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    return observe(df, lines=F.count("*"))


def _ingest(
    spark: SparkSession,
    files: str,
    validate: Callable[[DataFrame], delimited.ValidationResult],
    output: str | None,
) -> DataFrame:
    """Write the accepted and rejected tables, and reconcile their observed row counts with the input line count."""
    output = output or scratch_path(spark, "ingest")
    lines, input_obs = _observe_line_count(read_lines(spark, files))
    validated = validate(lines)
    rejected, rejected_obs = _observe_line_count(validated.rejected)
    accepted, accepted_obs = _observe_line_count(validated.accepted)
    write_table(rejected, f"{output}/rejected")
    table = write_table(accepted, f"{output}/accepted")

    total, num_accepted, num_rejected = (
        obs.get["lines"] for obs in (input_obs, accepted_obs, rejected_obs)
    )
    if num_accepted + num_rejected != total:
        raise RuntimeError(
            f"{files} changed while being read: {total} lines, but {num_accepted} accepted and {num_rejected} rejected"
        )
    _log.info(
        "%s: %d lines, %d accepted, %d rejected, kept in %s/rejected",
        files,
        total,
        num_accepted,
        num_rejected,
        output,
    )
    return table


def ingest_tweets(
    spark: SparkSession,
    tweet_files: str,
    output: str | None = None,
    null_token: str | None = None,
) -> DataFrame:
    """Validate raw tweet files strictly and write them as a typed table."""
    return _ingest(
        spark,
        tweet_files,
        lambda lines: delimited.validate_materialized(
            lines, schemas.TWEETS, null_token
        ),
        output,
    )


def ingest_users(
    spark: SparkSession,
    user_files: str,
    output: str | None = None,
    null_token: str | None = None,
) -> DataFrame:
    """Validate raw user files strictly and write them as a typed table."""
    return _ingest(
        spark,
        user_files,
        lambda lines: delimited.validate_materialized(lines, schemas.USERS, null_token),
        output,
    )


def ingest_places(
    spark: SparkSession, place_files: str, output: str | None = None
) -> DataFrame:
    """Validate quoted place files and write them as a table."""
    return _ingest(
        spark, place_files, lambda lines: quoted.validate(lines, schemas.PLACES), output
    )


def quarantine(
    spark: SparkSession, tweet_files: str, user_files: str, output: str | None = None
) -> DataFrame:
    """Write all tweet and user lines that fail strict validation to one table, with their rejection reasons."""
    tweets = delimited.validate(read_lines(spark, tweet_files), schemas.TWEETS).rejected
    users = delimited.validate(read_lines(spark, user_files), schemas.USERS).rejected
    rejected = tweets.select(F.lit("tweets").alias("entity"), "*").union(
        users.select(F.lit("users"), "*")
    )
    return write_table(rejected, output)


def recover_tweets(
    spark: SparkSession, tweet_files: str, output: str | None = None
) -> DataFrame:
    """Recover and write tweets whose fields were shifted by commas in the text, breaking strict and lenient parsing."""
    return write_table(
        delimited.recover_shifted_tweets(read_lines(spark, tweet_files)), output
    )
