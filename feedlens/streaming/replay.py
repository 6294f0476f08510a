"""Replay a recorded feed or packed capture files through a streaming job, for backfills and test runs."""

import itertools
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.plans.sizing import partitions_for, session_settings
from feedlens.plans.workspace import scratch_path
from feedlens.sources.feed import stream_statuses
from feedlens.sources.filesystem import ManagedDirectory
from feedlens.sources.lines import write_lines
from feedlens.streaming.base import StreamJob


def replay[Job: StreamJob](job: Job, statuses: DataFrame, slices: int = 2) -> Job:
    """Replay statuses through a new job in ``slices`` equal arrival-time intervals, running it after each in order.

    The job stops between slices and resumes from its checkpoint, like a scheduled job. Only the columns it reads are
    written to the landing directory.
    """
    spark = statuses.sparkSession
    ts_col = F.col("arrival_ts")
    count, min_ts, max_ts = statuses.agg(
        F.count("*"), F.unix_micros(F.min(ts_col)), F.unix_micros(F.max(ts_col))
    ).first()
    if not count:
        return job
    bounds = [
        F.timestamp_micros(F.lit(min_ts + (max_ts + 1 - min_ts) * i // slices))
        for i in range(slices + 1)
    ]
    landing_dir = ManagedDirectory(spark, scratch_path(spark, "inbox"))
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": partitions_for(spark, count)}
    ):
        for slice_index, (start, end) in enumerate(itertools.pairwise(bounds)):
            slice_df = statuses.where((ts_col >= start) & (ts_col < end))
            _select_nested_fields(slice_df, job.reads).write.parquet(
                f"{landing_dir.path}/slice-{slice_index}"
            )
            job.run(stream_statuses(spark, landing_dir.path))
    landing_dir.remove()
    return job


def _select_nested_fields(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Select columns by path. ``struct.field`` prunes the struct to that field; null structs stay null."""

    def project_path(path: str) -> Column:
        struct, _, field = path.partition(".")
        return (
            F.when(F.isnotnull(struct), F.struct(path)).alias(struct)
            if field
            else F.col(path)
        )

    return df.select(*map(project_path, paths))


def land_files_in_batches(
    packed_lines: DataFrame, num_batches: int = 3
) -> Iterator[str]:
    """Unpack capture files into one directory in batches of whole files, yielding its path after each batch."""
    path = scratch_path(packed_lines.sparkSession, "landed")
    for i in range(num_batches):
        write_lines(
            packed_lines.where(F.pmod(F.hash("source_file"), F.lit(num_batches)) == i),
            f"{path}/wave-{i}",
        )
        yield path
