"""Read a directory of tables, each a ``<table>.parquet`` file or directory, or a ``<table>`` job output directory.

The output directory of the collector, a merge or a compaction can be read directly as a dataset. So can a
directory whose ``tweets``, ``users`` and ``places`` subdirectories were written by the ingest jobs.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens import schemas
from feedlens.functions.lexicon import Lexicon
from feedlens.plans.workspace import scratch_path
from feedlens.sources import filesystem
from feedlens.sources.lines import write_lines
from feedlens.sources.sinks import CHECKPOINT_FOLDER, BatchTable
from feedlens.sources.versions import VersionedTable

_COLLECTOR_SCHEMAS = {
    "tweets": schemas.TWEETS,
    "users": schemas.USERS,
    "places": schemas.PLACES,
}


@dataclass(frozen=True)
class Dataset:
    """The tables in a dataset directory, read with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a plain Parquet table."""
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        """Detect a table's storage layout and read it, excluding uncommitted writes."""
        table_dir = f"{self.folder}/{table}"
        reader = self.spark.read.schema(schema)
        if filesystem.exists(self.spark, self.path(table)):
            return reader.parquet(self.path(table))
        if table in _COLLECTOR_SCHEMAS and filesystem.exists(
            self.spark, f"{self.folder}/{CHECKPOINT_FOLDER}"
        ):
            return BatchTable(self.spark, table_dir, schema).read_batches(
                self._collected_batches
            )
        if filesystem.exists(self.spark, f"{table_dir}/accepted"):
            return reader.parquet(f"{table_dir}/accepted")
        partition_columns = {
            name.partition("=")[0]
            for name in filesystem.list_partition_dirs(self.spark, table_dir)
        }
        for partition_column, table_class in {
            "batch": BatchTable,
            "version": VersionedTable,
        }.items():
            if partition_column in partition_columns:
                return (
                    table_class(self.spark, table_dir, schema)
                    .read()
                    .select(*schema.names)
                )
        return reader.parquet(table_dir).select(*schema.names)

    @cached_property
    def _collected_batches(self) -> list[int]:
        """Ids of the batches committed in all three collector tables, cached on first read for consistency."""
        tables = (
            BatchTable(self.spark, f"{self.folder}/{name}", schema)
            for name, schema in _COLLECTOR_SCHEMAS.items()
        )
        return sorted(set.intersection(*(set(table.batches()) for table in tables)))

    @property
    def tweets(self) -> DataFrame:
        """The archive of collected tweets, which may contain duplicate ids and duplicate rows."""
        return self._read("tweets", schemas.TWEETS)

    @property
    def users(self) -> DataFrame:
        """One author snapshot per collected tweet."""
        return self._read("users", schemas.USERS)

    @property
    def places(self) -> DataFrame:
        """One place record per collected tweet that has a place."""
        return self._read("places", schemas.PLACES)

    @property
    def statuses(self) -> DataFrame:
        """The recorded, unfiltered feed, one row per delivery."""
        return self._read("statuses", schemas.STATUSES)

    @property
    def tweet_labels(self) -> DataFrame:
        """Manual labels for a subset of the archive."""
        return self._read("tweet_labels", schemas.TWEET_LABELS)

    def lexicon(self) -> Lexicon:
        """Load the dataset's lexicon, falling back to the built-in default if it has none."""
        if not filesystem.exists(self.spark, self.path("lexicon")):
            return Lexicon.default()
        return Lexicon.from_table(self._read("lexicon", schemas.LEXICON))

    @property
    def feed_source(self) -> str:
        """A glob matching the recorded feed, since a streaming source accepts a glob but not a single file path."""
        return self.path("{statuses}")

    def packed_lines(self, table: str) -> DataFrame:
        """Read raw capture files packed into a table with ``source_file`` and ``line`` columns."""
        return self._read(table, schemas.PACKED_LINES)

    def unpack(self, table: str) -> str:
        """Write a table of packed lines as text files to a scratch directory and return its path."""
        output_dir = scratch_path(self.spark, table)
        write_lines(self.packed_lines(table), output_dir)
        return output_dir
