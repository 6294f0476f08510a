"""Jobs that maintain and export the tweet archive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.operators.archive import (
    daily_report,
    deduplicate_tweets,
    merge_tweets,
    update_merged,
    with_day,
)
from feedlens.operators.compaction import (
    deduplicate_and_repartition,
    compute_daily_stats,
)
from feedlens.plans.workspace import materialize, observe
from feedlens.schemas import TWEETS, USERS
from feedlens.sources import delimited, quoted
from feedlens.sources.dataset import Dataset
from feedlens.sources.filesystem import claim_output_dir, make_dirs, move_to_superseded
from feedlens.sources.lines import read_lines, write_lines
from feedlens.sources.sinks import BatchTable
from feedlens.sources.versions import (
    VERSION,
    VersionedTable,
    filter_partitions,
    get_partition_values,
)

# Tweet IDs encode a millisecond timestamp above the lowest 22 bits, so a range of 2 ** 48 IDs spans about 19 hours.
_ID_RANGE_BITS = 48


def _read_tweets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TWEETS).parquet(path, recursiveFileLookup=True)


def _extend_tweet_schema(columns_ddl: str) -> StructType:
    return StructType([*TWEETS, *StructType.fromDDL(columns_ddl)])


def _open_merged_table(spark: SparkSession, archive: str) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{archive}/tweets",
        _extend_tweet_schema("outcome string, id_range bigint"),
    )


def _validate_and_quarantine(
    spark: SparkSession, files: str, schema: StructType, quarantine: str
) -> DataFrame:
    """Return the valid rows of raw files, appending lines that are invalid or have no ID to ``quarantine``."""
    validated = delimited.validate_materialized(
        read_lines(spark, files), schema, required=["id"]
    )
    BatchTable(spark, quarantine, validated.rejected.schema).append(validated.rejected)
    return validated.accepted


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read a merged archive, including each tweet's outcome in the last completed merge."""
    table = _open_merged_table(spark, archive)
    outcome = F.when(
        F.col(VERSION) == max(table.versions(), default=0), F.col("outcome")
    ).otherwise("unchanged")
    return table.read().select(*TWEETS.names, outcome.alias("outcome"))


def merge_archive(
    spark: SparkSession, tweet_files: str, archive: str, initial: str | None = None
) -> DataFrame:
    """Upsert raw tweet files into the archive, keeping one row per tweet with its highest counter values.

    The archive is partitioned by ID range. Each run reads only the affected partitions and writes new versions of
    them, so an interrupted run leaves the archive unchanged and is safe to retry. The first run is seeded from the
    ``initial`` table. Lines that are invalid or have no ID are quarantined in ``<archive>/rejected``.
    """
    table = _open_merged_table(spark, archive)
    id_range = {"id_range": F.shiftright("id", _ID_RANGE_BITS)}
    new_tweets = _validate_and_quarantine(
        spark, tweet_files, TWEETS, f"{archive}/rejected"
    )
    affected_ranges = get_partition_values(new_tweets.withColumns(id_range), "id_range")
    if initial and not table.versions():
        merged = merge_tweets(_read_tweets(spark, initial), new_tweets)
    else:
        merged = update_merged(
            filter_partitions(table.read(), "id_range", affected_ranges), new_tweets
        )
    table.replace(merged.withColumns(id_range), "id_range", affected_ranges)
    return read_archive(spark, archive)


def report_captures(
    spark: SparkSession, data_dir: str, tweet_files: str, user_files: str, output: str
) -> DataFrame:
    """Validate raw files, merge them into an archive partitioned by day, and return its daily report.

    The first run is seeded from the tweets and users in ``data_dir``. Later runs write new versions of the affected
    partitions only, and an interrupted run is safe to retry. ``output`` is itself a dataset directory for the
    analysis jobs. It also stores the rejected lines, and each run appends its report to ``reports`` as a new batch.
    """
    initial = Dataset(spark, data_dir)
    users = BatchTable(spark, f"{output}/users", USERS)
    new_users = _validate_and_quarantine(
        spark, user_files, USERS, f"{output}/rejected_users"
    )
    users.append(
        new_users.subtract(users.read())
        if users.batches()
        else initial.users.union(new_users)
    )

    tweets = VersionedTable(
        spark, f"{output}/tweets", _extend_tweet_schema("is_added boolean, day date")
    )
    new_tweets = _validate_and_quarantine(
        spark, tweet_files, TWEETS, f"{output}/rejected_tweets"
    ).withColumn("is_added", F.lit(True))
    # An update can change a tweet's date, so partitions that currently contain the incoming IDs are also affected.
    superseded = tweets.read().join(new_tweets, "id", "left_semi")
    affected_days = get_partition_values(
        with_day(new_tweets).select("day").union(superseded.select("day")), "day"
    )
    if tweets.versions():
        existing_tweets = filter_partitions(tweets.read(), "day", affected_days).select(
            *new_tweets.columns
        )
    else:
        existing_tweets = initial.tweets.withColumn("is_added", F.lit(False))
    tweets.replace(
        with_day(deduplicate_tweets(existing_tweets.union(new_tweets))),
        "day",
        affected_days,
    )

    report = daily_report(tweets.read(), users.read())
    reports = BatchTable(spark, f"{output}/reports", report.schema)
    reports.append(report)
    return reports.read_latest()


def compact_archive(
    spark: SparkSession, tweets: str, output: str, day: str | None = None
) -> DataFrame:
    """Compact small tweet files into a deduplicated table partitioned by UTC day, and return counts per day.

    Each run appends only the rows missing from ``<output>/tweets``, optionally restricted to ``day`` (YYYY-MM-DD).
    Nothing is overwritten, so late-arriving data and reruns are safe. Rows without a valid timestamp are written to
    the null partition.
    """
    claim_output_dir(spark, output, "compact_archive")
    table_path = f"{output}/tweets"
    make_dirs(spark, table_path)
    input_df = with_day(_read_tweets(spark, tweets))
    if day:
        input_df = input_df.where(F.col("day") == F.to_date(F.lit(day)))
    stats = materialize(compute_daily_stats(input_df))
    days = get_partition_values(stats, "day")

    def read_existing() -> DataFrame:
        return filter_partitions(
            spark.read.schema(_extend_tweet_schema("day date")).parquet(table_path),
            "day",
            days,
        )

    def append(df: DataFrame) -> None:
        df.write.mode("append").partitionBy("day").parquet(table_path)

    # If a partition already exists or has many duplicates, its new files can only be sized after deduplication.
    rebalance_days = get_partition_values(
        read_existing().select("day").union(stats.where("is_crowded").select("day")),
        "day",
    )
    if rebalance_days:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        append(
            filter_partitions(input_df, "day", rebalance_days)
            .subtract(read_existing())
            .hint("rebalance", "day")
        )
    append(
        deduplicate_and_repartition(
            input_df, stats.subtract(filter_partitions(stats, "day", rebalance_days))
        )
    )
    output_counts = (
        read_existing()
        .groupBy(F.col("day").alias("stored_day"))
        .agg(F.count("*").alias("rows_written"), F.count_distinct("id").alias("tweets"))
    )
    return (
        stats.select("day", "rows_in")
        .join(output_counts, F.col("day").eqNullSafe(F.col("stored_day")))
        .drop("stored_day")
    )


def _load_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    data = Dataset(spark, data_dir)
    return {"tweets": data.tweets, "users": data.users, "places": data.places}


def export_delimited(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Export tweets, users and places as unquoted comma-delimited files, replacing any previous export.

    Returns each record as ``entity`` and ``line``. The format is lossy: commas and line breaks in values are not
    escaped. The previous export's three directories are moved to ``<output>/_superseded``.
    """
    claim_output_dir(spark, output, "export_delimited")
    records = []
    for entity, table in _load_tables(spark, data_dir).items():
        lines = delimited.serialize(table)
        move_to_superseded(spark, f"{output}/{entity}")
        write_lines(lines, f"{output}/{entity}")
        records.append(lines.select(F.lit(entity).alias("entity"), "line"))
    return reduce(DataFrame.union, records)


def export_quoted(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Export tweets, users and places as quoted files in new directories, and verify that each table round-trips.

    Returns the tweets read back from the export.
    """
    read_back = {}
    for entity, table in _load_tables(spark, data_dir).items():
        observed_df, table_fingerprint = observe(
            table, **quoted.fingerprint_aggregates(table.columns)
        )
        write_lines(quoted.serialize(observed_df), f"{output}/{entity}")
        read_back[entity] = quoted.read(spark, f"{output}/{entity}", table.schema)
        if quoted.fingerprint(read_back[entity]).asDict() != table_fingerprint.get:
            raise RuntimeError(
                f"{output}/{entity} does not read back as the table it was written from"
            )
    return read_back["tweets"]
