"""Standard reports computed directly from raw capture files. Malformed lines never fail a job.

Paths may be files or directories on any file system that Spark can access. If ``output`` is set, a job also writes
its full sorted result to that new directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions.text import ASCII_WORD, UNICODE_WORD
from feedlens.jobs.ingest import scan_tweets, scan_users
from feedlens.operators import expressions, mentions, reports
from feedlens.plans.ranking import ranking_order, top
from feedlens.plans.workspace import materialize, observe, scratch_path
from feedlens.sources import delimited
from feedlens.sources.dataset import Dataset
from feedlens.sources.lines import read_lines
from feedlens.sources.sinks import write_report, write_table


def _publish_report(
    result: DataFrame,
    order: Sequence[Column | str],
    length: int | None,
    output: str | None,
    output_format: str,
) -> DataFrame:
    if output:
        result = materialize(result)
        write_report(top(result, order, None), output, output_format)
    return top(result, order, length)


def busiest_hours(
    spark: SparkSession,
    tweet_files: str,
    length: int = 10,
    output: str | None = None,
    output_format: str = "tsv",
) -> DataFrame:
    """Return the hours of the day with the most tweets."""
    hourly_counts = reports.tweets_per_hour(scan_tweets(spark, tweet_files))
    return _publish_report(
        hourly_counts, ranking_order("cnt", "hour"), length, output, output_format
    )


def active_authors(
    spark: SparkSession,
    tweet_files: str,
    user_files: str,
    length: int = 10,
    output: str | None = None,
    output_format: str = "tsv",
) -> DataFrame:
    """Return users with at least one tweet, one row per user and name, and print ``length`` arbitrary rows."""
    authors = materialize(
        reports.active_authors(
            scan_users(spark, user_files), scan_tweets(spark, tweet_files)
        )
    )
    if output:
        write_report(top(authors, authors.columns, None), output, output_format)
    authors.limit(length).show(length, truncate=False)
    return authors


def author_volume(
    spark: SparkSession,
    tweet_files: str,
    user_files: str,
    length: int = 10,
    output: str | None = None,
    output_format: str = "tsv",
) -> DataFrame:
    """Return the screen names with the most tweets."""
    tweet_counts = reports.tweets_per_name(
        scan_users(spark, user_files), scan_tweets(spark, tweet_files)
    )
    return _publish_report(
        tweet_counts, ranking_order("qty", "screen_name"), length, output, output_format
    )


def common_expressions(
    spark: SparkSession,
    tweet_files: str,
    longer_than: int = 6,
    more_than: int = 20,
    length: int = 10,
    keep_accents: bool = False,
    output: str | None = None,
    output_format: str = "tsv",
) -> DataFrame:
    """Return the top unigrams and bigrams by tweet count. Accented letters split words unless ``keep_accents``."""
    pattern = UNICODE_WORD if keep_accents else ASCII_WORD
    counts = expressions.common_expressions(
        scan_tweets(spark, tweet_files), longer_than, more_than, pattern
    )
    return _publish_report(
        counts, ranking_order("cnt", "ngram"), length, output, output_format
    )


def influence_ranking(
    spark: SparkSession,
    tweet_files: str,
    user_files: str,
    length: int = 10,
    output: str | None = None,
    null_token: str | None = None,
    quiet: bool = False,
) -> DataFrame:
    """Rank users by mentions received and mentions made, using only lines that pass strict validation.

    Writes and prints ``ranking`` and ``malformed_tweets``, which contains the tweet lines with unparseable values.
    """
    output = output or scratch_path(spark, "influence")
    tweet_lines = read_lines(spark, tweet_files)
    tweets = delimited.validate_materialized(
        tweet_lines, schemas.TWEETS, null_token, keep=["user_id", "text"]
    )
    users = delimited.validate(read_lines(spark, user_files), schemas.USERS, null_token)
    names = materialize(reports.distinct_screen_names(users.accepted))
    edges = mentions.mention_edges(tweets.accepted, names)
    ranking = write_table(
        mentions.influence_ranking(edges, names, length), f"{output}/ranking"
    )
    malformed, malformed_obs = observe(
        tweets.rejected.where(F.isnotnull("bad_column")), lines=F.count("*")
    )
    malformed = write_table(malformed, f"{output}/malformed_tweets")
    if not quiet:
        print(
            f"Tweet lines with values that do not parse: {malformed_obs.get['lines']}"
        )
        for row in malformed.take(length):
            print(f"  {row.bad_column}: {row.line}")
        _print_ranking(ranking, length)
    return ranking


def rank_influence(
    spark: SparkSession,
    data_dir: str,
    length: int = 10,
    output: str | None = None,
    quiet: bool = False,
) -> DataFrame:
    """Write and print the influence ranking for a dataset directory, such as the collector's output."""
    data = Dataset(spark, data_dir)
    names = materialize(
        reports.distinct_screen_names(data.users.where(F.isnotnull("screen_name")))
    )
    ranking = write_table(
        mentions.influence_ranking(
            mentions.mention_edges(data.tweets, names), names, length
        ),
        output,
    )
    if not quiet:
        _print_ranking(ranking, length)
    return ranking


def _print_ranking(ranking: DataFrame, length: int) -> None:
    report_rows = top(
        mentions.format_influence_report(ranking), ["rank"], 2 * length
    ).collect()
    for name in ("influencers", "influenced"):
        print(
            f"\nTop {length} {name}:",
            *(row.line for row in report_rows if row.list == name),
            sep="\n",
        )
