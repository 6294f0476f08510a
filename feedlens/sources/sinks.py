"""Output sinks: Parquet tables, TSV reports and tables partitioned by batch."""

from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from feedlens.plans.rows import empty_table
from feedlens.plans.workspace import observe, scratch_path
from feedlens.sources import delimited, filesystem

# Checkpoint location, relative to a streaming job's output directory.
CHECKPOINT_FOLDER = "_checkpoint"

_BATCH_PREFIX = "batch="


def write_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists.

    Without a path, the table is written to a scratch directory that lasts until the application exits.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "result")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a report to a new directory as ``parquet`` or ``tsv`` files. File names sort in row order."""
    if file_format == "parquet":
        df.write.parquet(path)
    elif file_format == "tsv":
        df.write.csv(
            path,
            sep="\t",
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    else:
        raise ValueError(
            f"reports are stored as 'parquet' or 'tsv', not {file_format!r}"
        )


def read_parquet_dirs(
    spark: SparkSession, paths: list[str], schema: StructType, **options: str
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    return (
        spark.read.options(**options).schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


class BatchTable:
    """A Parquet table with one ``batch=<n>`` directory per batch.

    Readers see only committed batches, and a committed batch is never rewritten. Writes are therefore idempotent:
    a job interrupted at any point can retry its last batch without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own_folders: dict[int, filesystem.ManagedDirectory] = {}

    def folder(self, batch_id: int) -> str:
        """Return the directory path for a batch."""
        return f"{self.path}/{_BATCH_PREFIX}{batch_id}"

    def has(self, batch_id: int) -> bool:
        """Check whether a batch is committed."""
        return filesystem.is_write_complete(self.spark, self.folder(batch_id))

    def batches(self, before: int | None = None) -> list[int]:
        """Return committed batch ids in ascending order, limited to ids below ``before`` if given."""
        names = filesystem.finished_subfolders(self.spark, self.path)
        batch_ids = sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def write(self, df: DataFrame, batch_id: int, **metrics: Column) -> dict[str, Any]:
        """Write a batch unless it is already committed, and return the ``metrics`` observed over its rows."""
        df = df.select(*self.schema.names)
        observation = None
        if metrics:
            df, observation = observe(df, **metrics)
        if self.has(batch_id):
            # Evaluate the batch anyway: a streaming query commits its state only when the rows are consumed.
            df.write.format("noop").mode("append").save()
        else:
            batch_dir = self.folder(batch_id)
            filesystem.move_to_superseded(self.spark, batch_dir)
            self._own_folders[batch_id] = filesystem.ManagedDirectory(
                self.spark, batch_dir
            )
            # The _SUCCESS marker commits the batch, so enable it even if the cluster config disables it.
            self._writer(df).option(filesystem.MARKER_OPTION, True).save(batch_dir)
        return observation.get if observation else {}

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next batch after the latest committed one."""
        self.write(df, max(self.batches(), default=-1) + 1)

    def forget_before(self, batch_id: int) -> None:
        """Delete batches before ``batch_id`` written by this instance. Batches from other runs are retained."""
        for expired_id in [
            written_id for written_id in self._own_folders if written_id < batch_id
        ]:
            self._own_folders.pop(expired_id).remove()

    def read_batches(self, batch_ids: list[int]) -> DataFrame:
        """Read the given batches."""
        return read_parquet_dirs(
            self.spark, list(map(self.folder, batch_ids)), self.schema
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, limited to ids below ``before`` if given."""
        return self.read_batches(self.batches(before))

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch, for tables where each batch is a full snapshot."""
        return self.read_batches(
            [before - 1]
            if before and self.has(before - 1)
            else self.batches(before)[-1:]
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")


class DelimitedBatchTable(BatchTable):
    """A :class:`BatchTable` stored as unquoted comma-delimited text and read back as a ``line`` column."""

    def read_batches(self, batch_ids: list[int]) -> DataFrame:
        return self.spark.read.text(list(map(self.folder, batch_ids))).toDF("line")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return delimited.serialize(df).write.format("text")
