"""Streaming jobs that read the feed from a landing directory of ``parquet`` or ``json`` files.

A job triggers a micro-batch every ``interval`` until stopped; with ``once`` it processes the available data and exits.
Restarting with the same ``output`` resumes from the checkpoint. ``lexicon`` is the path to a Parquet table with
``term`` and ``topic`` columns; if omitted, the built-in terms are used. A table with more than ``max_terms`` terms
is rejected.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions.lexicon import MAX_TERMS, Lexicon
from feedlens.operators.expressions import common_expressions
from feedlens.operators.mentions import mentions_per_handle
from feedlens.operators.reports import tweets_per_hour, tweets_per_name
from feedlens.operators.windows import SlidingWindow
from feedlens.plans.ranking import ranking_order, top_per_group
from feedlens.sources.dataset import Dataset
from feedlens.sources.feed import stream_json_lines, stream_statuses
from feedlens.sources.sinks import BatchTable
from feedlens.streaming.authors import AuthorVolumeRefresh, ProfileUpsert
from feedlens.streaming.collector import Collector
from feedlens.streaming.expressions import FrequentExpressions
from feedlens.streaming.ingest import FeedIngest, FirstDeliveries
from feedlens.streaming.interactions import MentionDegrees, ReplyJoin, TargetAlerts
from feedlens.streaming.monitoring import ArrivalCounts, TopicCounts
from feedlens.streaming.sessions import AuthorSessions
from feedlens.streaming.trending import SlidingCounts, TrendingHashtags, TrendingLists


def _load_lexicon(spark: SparkSession, path: str | None, max_terms: int) -> Lexicon:
    if not path:
        return Lexicon.default()
    return Lexicon.from_table(
        spark.read.schema(schemas.LEXICON).parquet(path), max_terms
    )


def collect(
    spark: SparkSession,
    source: str,
    output: str,
    lexicon: str | None = None,
    interval: str = "30 seconds",
    once: bool = False,
    phrases: bool = False,
    delimited: bool = False,
    source_format: str = "parquet",
    max_terms: int = MAX_TERMS,
) -> Collector:
    """Filter the feed to statuses that match a lexicon term and write them as tweets, users and places.

    The output is a dataset directory for the analysis jobs or, with ``delimited``, raw files for the standard reports.
    """
    job = Collector(
        spark, output, _load_lexicon(spark, lexicon, max_terms), phrases, delimited
    )
    return job.run(
        stream_statuses(spark, source, source_format), None if once else interval
    )


def collect_and_report(
    spark: SparkSession,
    source: str,
    output: str,
    lexicon: str | None = None,
    length: int = 10,
    source_format: str = "parquet",
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Collect the available statuses, then rank hours, authors, n-grams and mentioned handles over all collected data.

    Each run appends the four rankings to ``<output>/reports`` as a new batch.
    """
    collect(
        spark,
        source,
        output,
        lexicon,
        once=True,
        source_format=source_format,
        max_terms=max_terms,
    )
    collected = Dataset(spark, output)
    tweets, users = collected.tweets, collected.users

    def to_report_rows(
        name: str, counts: DataFrame, item_col: Column | str, count_col: str
    ) -> DataFrame:
        return counts.select(F.lit(name), item_col, count_col).toDF(
            "report", "item", "cnt"
        )

    report_dfs = [
        to_report_rows(
            "hours",
            tweets_per_hour(tweets),
            F.lpad(F.col("hour").cast("string"), 2, "0"),
            "cnt",
        ),
        to_report_rows("authors", tweets_per_name(users, tweets), "screen_name", "qty"),
        to_report_rows("expressions", common_expressions(tweets), "ngram", "cnt"),
        to_report_rows(
            "mentioned", mentions_per_handle(tweets, users), "handle", "cnt"
        ),
    ]
    item_counts = reduce(DataFrame.union, report_dfs).where(F.isnotnull("item"))
    reports = BatchTable(
        spark, f"{output}/reports", "report string, rank int, item string, cnt bigint"
    )
    reports.append(
        top_per_group(item_counts, ["report"], ranking_order("cnt", "item"), length)
    )
    return reports.read_latest()


def trend(
    spark: SparkSession,
    source: str,
    output: str,
    window: int = 300,
    slide: int = 1,
    length: int = 10,
    once: bool = False,
    quiet: bool = False,
    source_format: str = "parquet",
) -> TrendingHashtags:
    """Write and print the top hashtags of the last ``window`` seconds, every ``slide`` seconds."""
    job = TrendingHashtags(
        spark, output, SlidingWindow(window, slide), length, show=not quiet
    )
    return job.run(
        stream_statuses(spark, source, source_format),
        None if once else f"{slide} seconds",
    )


def trend_by_clock(
    spark: SparkSession,
    source: str,
    output: str,
    window: int = 300,
    slide: int = 1,
    length: int = 10,
    once: bool = False,
    max_printed: int = 60,
    source_format: str = "parquet",
) -> TrendingLists:
    """Write and print the trending list every ``slide`` seconds of wall-clock time, even when the feed is idle.

    A batch that processes a backlog prints only its last ``max_printed`` lists. With ``once`` the feed is treated
    as bounded, and the remaining windows are flushed at the end.
    """
    job = TrendingLists(
        spark, output, SlidingWindow(window, slide), length, max_printed
    )
    stream = stream_statuses(spark, source, source_format)
    return job.run(stream).finish() if once else job.run(stream, f"{slide} seconds")


def ingest_feed(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str = "30 seconds",
    once: bool = False,
) -> FeedIngest:
    """Parse incoming JSON files into a typed table of statuses, and quarantine lines that are not valid statuses."""
    return FeedIngest(spark, output).run(
        stream_json_lines(spark, source), None if once else interval
    )


def refresh_author_volume(
    spark: SparkSession, tweet_files: str, user_files: str, output: str
) -> DataFrame:
    """Incrementally update the stored tweet counts per screen name from new raw tweet and user files."""
    job = AuthorVolumeRefresh(spark, output)
    return job.run(job.landed_lines(tweet_files, user_files)).result()


def watch(
    spark: SparkSession,
    subject: str,
    source: str,
    output: str,
    lexicon: str | None = None,
    users: str | None = None,
    interval: str = "30 seconds",
    once: bool = False,
    source_format: str = "parquet",
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Run the streaming job for ``subject`` with its default settings, keeping its result table up to date.

    Subjects: arrivals, topics, hashtag-counts, expressions, first-deliveries, profiles, sessions, replies, targets,
    and degrees, which requires the path to a ``users`` table.
    """
    terms = _load_lexicon(spark, lexicon, max_terms)
    job_factories = {
        "arrivals": lambda: ArrivalCounts(spark, output, terms),
        "topics": lambda: TopicCounts(spark, output, terms),
        "hashtag-counts": lambda: SlidingCounts(spark, output),
        "expressions": lambda: FrequentExpressions(spark, output),
        "first-deliveries": lambda: FirstDeliveries(spark, output),
        "profiles": lambda: ProfileUpsert(spark, output),
        "sessions": lambda: AuthorSessions(spark, output, terms),
        "replies": lambda: ReplyJoin(spark, output, terms),
        "targets": lambda: TargetAlerts(spark, output),
        "degrees": lambda: MentionDegrees(
            spark, output, spark.read.schema(schemas.USERS).parquet(users)
        ),
    }
    if subject not in job_factories:
        raise ValueError(
            f"unknown subject {subject!r}; choose one of {', '.join(job_factories)}"
        )
    if subject == "degrees" and not users:
        raise ValueError("degrees needs a users table to resolve handles against")
    return (
        job_factories[subject]()
        .run(stream_statuses(spark, source, source_format), None if once else interval)
        .result()
    )
