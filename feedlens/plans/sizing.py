"""Partition sizing for data that adaptive query execution (AQE) cannot resize: cached edges and streaming state."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession

MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 2_000_000

# Hash partitioning is balanced only with many keys per task; at 100 keys, task sizes vary by about 10%.
_MIN_KEYS_PER_TASK = 100

# When every step writes its result to a table, its shuffle files can be deleted as soon as it finishes.
FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}

# A table of ids is many times larger as a broadcast than on disk, so decide on broadcasting from runtime size only.
SMALL_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "256k",
}


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Return a partition count of one per core, adjusted to avoid undersized or oversized partitions."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_ROWS_PER_TASK)
    )
    return max(2, parallelism, math.ceil(rows / MAX_ROWS_PER_TASK))


def is_hot_key(rows: Column) -> Column:
    """Check whether a key with this row count would skew partitions sized by :func:`partitions_for`."""
    return rows > MAX_ROWS_PER_TASK / _MIN_KEYS_PER_TASK


def advisory_partition_bytes(spark: SparkSession) -> int:
    """Return this session's AQE advisory partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
