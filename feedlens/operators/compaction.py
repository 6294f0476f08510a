"""Deduplicate tweet rows and repartition each ``day`` into output files in a single shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedlens.plans.sizing import advisory_partition_bytes
from feedlens.schemas import TWEETS

# Hash buckets per day for skew detection. Buckets are similar in size unless one holds a heavily duplicated row.
_HASH_BUCKETS = 64

# Maximum extra data that such duplicates may add to a write task, as a fraction of the target file size.
_MAX_SURPLUS = 0.1


def _row_bucket(num_buckets: Column | int) -> Column:
    """Hash the full row into one of ``num_buckets``. Exact duplicates share a bucket; other rows of an id may not."""
    return F.pmod(F.xxhash64(*TWEETS.names), num_buckets)


def compute_daily_stats(tweets: DataFrame) -> DataFrame:
    """Return the row count (``rows_in``), file count (``files``) and duplicate skew flag (``is_crowded``) per ``day``.

    The target file size is the session's advisory partition size, measured in bytes of raw column values.
    """
    file_bytes = advisory_partition_bytes(tweets.sparkSession)
    row_bytes = sum(
        (
            F.coalesce(F.octet_length(field.name), F.lit(0))
            if isinstance(field.dataType, StringType)
            else 8
        )
        for field in TWEETS
    )
    buckets = tweets.groupBy("day", _row_bucket(_HASH_BUCKETS)).agg(
        F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    )
    return buckets.groupBy("day").agg(
        F.sum("rows").alias("rows_in"),
        F.ceil(F.sum("bytes") / file_bytes).alias("files"),
        (
            F.max("bytes") - F.sum("bytes") / _HASH_BUCKETS > file_bytes * _MAX_SURPLUS
        ).alias("is_crowded"),
    )


def deduplicate_and_repartition(tweets: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Return the distinct rows of the days in ``daily_stats``, with one partition per output file.

    ``daily_stats`` comes from :func:`compute_daily_stats`. All duplicates of a row are shuffled to the same task, so
    this is unsuitable for skewed days (``is_crowded``).
    """
    file_offset = F.sum("files").over(Window.orderBy("day")) - F.col("files")
    layout = daily_stats.select(
        F.col("day").alias("file_day"), "files", file_offset.alias("first_file")
    )
    bucketed = tweets.join(
        F.broadcast(layout), F.col("day").eqNullSafe(F.col("file_day"))
    ).select(
        *tweets.columns,
        (F.col("first_file") + _row_bucket(F.col("files"))).cast("int").alias("file")
    )
    repartitioned = bucketed.repartitionById(
        daily_stats.agg(F.sum("files")).first()[0] or 1, "file"
    )
    # Deduplicate with the sort that a write partitioned by day needs anyway; distinct() would buffer all rows again.
    row_number = F.row_number().over(
        Window.partitionBy("day", *TWEETS.names, "file").orderBy("id")
    )
    return (
        repartitioned.withColumn("copy", row_number)
        .where(F.col("copy") == 1)
        .select(*tweets.columns)
    )
