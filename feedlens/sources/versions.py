"""A copy-on-write Parquet table where each update writes new versions of only the affected partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from feedlens.sources import filesystem
from feedlens.sources.sinks import read_parquet_dirs

VERSION = "version"

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    """A table stored as ``<path>/version=<n>/<column>=<value>``; each partition is read from its latest version.

    A version is visible only once committed, and files are never modified or deleted. An interrupted update
    therefore leaves the table unchanged, and readers need no lock.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def versions(self) -> list[int]:
        """Return committed version numbers in ascending order."""
        names = filesystem.finished_subfolders(self.spark, self.path)
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{VERSION}=")
        )

    def read(self) -> DataFrame:
        """Read the latest version of each partition, including the ``version`` column."""
        latest_paths = {
            partition: f"{self._folder(version)}/{partition}"
            for version in self.versions()
            for partition in filesystem.list_partition_dirs(
                self.spark, self._folder(version)
            )
        }
        schema = StructType([*self.schema, StructField(VERSION, IntegerType())])
        return read_parquet_dirs(
            self.spark, list(latest_paths.values()), schema, basePath=self.path
        ).select(*schema.names)

    def replace(self, df: DataFrame, column: str, partition_values: list) -> None:
        """Overwrite the given partitions with ``df`` in a new version. Listed partitions with no rows are emptied."""
        version = max(self.versions(), default=-1) + 1
        while filesystem.exists(self.spark, self._folder(version)):
            version += 1
        version_dir = self._folder(version)
        for value in partition_values:
            filesystem.make_dirs(
                self.spark,
                f"{version_dir}/{column}={_NULL_PARTITION if value is None else value}",
            )
        # Rebalance so small partitions are written as one file and large ones are split across tasks.
        writer = (
            df.select(*self.schema.names)
            .hint("rebalance", column)
            .write.partitionBy(column)
        )
        writer.mode("append").option(filesystem.MARKER_OPTION, True).parquet(
            version_dir
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION}={version}"


def get_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column. The result is small: one value per partition directory."""
    return [row[0] for row in df.select(column).distinct().collect()]


def filter_partitions(df: DataFrame, column: str, partition_values: list) -> DataFrame:
    """Filter to the given partition values, which may include None. Partition pruning skips the rest."""
    is_selected = F.col(column).isin(
        [value for value in partition_values if value is not None]
    )
    return df.where(
        is_selected | F.isnull(column) if None in partition_values else is_selected
    )
