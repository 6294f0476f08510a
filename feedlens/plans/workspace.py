"""Scratch tables stored in a directory shared by all executors.

Lineage is truncated by writing a table rather than caching. A written table survives executor loss and gives the
planner accurate size statistics, so later joins broadcast it only when it really is small.
"""

import os
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.rows import empty_table
from feedlens.sources.filesystem import MARKER_OPTION, ManagedDirectory

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_app_scratch_dirs: dict[str, ManagedDirectory] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return "file:" + os.path.abspath(tempfile.gettempdir())
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted when the application exits."""
    base_dir = get_checkpoint_dir(spark).rstrip("/")
    if base_dir not in _app_scratch_dirs:
        _app_scratch_dirs[base_dir] = ManagedDirectory(
            spark, f"{base_dir}/feedlens-{uuid.uuid4().hex}"
        )
        _app_scratch_dirs[base_dir].keep_until_exit()
    return f"{_app_scratch_dirs[base_dir].path}/{prefix}-{uuid.uuid4().hex[:12]}"


def observe(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are computed during the next write, without a separate Spark job."""
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


class ScratchTable:
    """Checkpointed state for an iterative algorithm. Each save writes the new state, then deletes the previous one."""

    def __init__(self, df: DataFrame, **metrics: Column):
        self._folder: ManagedDirectory | None = None
        self.rows = df
        self.measured: dict[str, Any] = {}
        self.save(df, **metrics)

    def save(self, df: DataFrame, **metrics: Column) -> None:
        """Write ``df`` as the new :attr:`rows` and store the observed ``metrics`` in :attr:`measured`."""
        spark = df.sparkSession
        table_dir = ManagedDirectory(spark, scratch_path(spark, "table"))
        observation = None
        if metrics:
            df, observation = observe(df, **metrics)
        df.write.option(MARKER_OPTION, False).parquet(table_dir.path)
        self.discard()
        self._folder = table_dir
        self.rows = spark.read.schema(df.schema).parquet(table_dir.path)
        self.measured = observation.get if observation else {}

    def discard(self) -> None:
        """Remove the files; :attr:`rows` cannot be read afterwards."""
        if self._folder:
            self._folder.remove()
            self._folder = None


class ScratchLog:
    """Append-only state for an iterative algorithm, so each iteration writes only its new rows.

    :attr:`latest` is read as a separate table with its own size statistics. The planner broadcasts it once it is
    small, so it can be joined to :attr:`earlier` without shuffling the previously written rows.
    """

    def __init__(self, df: DataFrame):
        self._path = scratch_path(df.sparkSession, "log")
        self._files: set[str] = set()
        self.rows = self.earlier = self.latest = empty_table(df.sparkSession, df.schema)
        self.added = 0
        self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append a batch with the same schema, exposing it as :attr:`latest` and its row count as :attr:`added`."""
        spark, schema = df.sparkSession, self.rows.schema
        observed_df, observation = observe(df, added=F.count("*"))
        observed_df.write.mode("append").option(MARKER_OPTION, False).parquet(
            self._path
        )
        self.earlier, self.rows = self.rows, spark.read.schema(schema).parquet(
            self._path
        )
        previous_files, self._files = self._files, set(self.rows.inputFiles())
        self.latest = spark.read.schema(schema).parquet(
            *sorted(self._files - previous_files)
        )
        self.added = observation.get["added"]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back for reuse. It stays readable until the application exits."""
    return ScratchTable(df).rows
