"""Keyed merge-on-read Parquet tables whose streaming update and lookup costs scale with batch size, not table history.

Each batch writes only its changes, and readers merge them. Every few batches are compacted into one rollup directory,
every few rollups into a larger one, and so on for a fixed number of levels. The table's directories can be derived
from the batch count, so a batch needs no directory listing, and compaction never rewrites the whole table.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedlens.sources import filesystem
from feedlens.sources.sinks import BatchTable, read_parquet_dirs

type Range = tuple[int, int]

_BATCH = "batch_id"
_ROLLUP_LEVELS = 4
_RANGES_METADATA_FILE = "_ranges.json"


def min_max_range(column: str) -> Column:
    """Return an aggregate expression for a column's min/max :data:`Range`, or null if it has no non-null values."""
    return F.when(F.count(column) > 0, F.array(F.min(column), F.max(column)))


class KeyedTable:
    """A table under ``path`` with one row per distinct combination of ``keys``.

    Values written for the same key are combined using the column's aggregate function in ``merge``, which defaults to
    sum. Each directory stores min/max statistics for the integer columns in ``ranged``, so range queries can skip
    directories that do not overlap the requested range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]] | None = None,
        ranged: Sequence[str] = (),
        rollup_every: int = 8,
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark = spark
        self.columns = schema.names
        self.keys = list(keys)
        self.values = [name for name in schema.names if name not in keys]
        self._aggregates = merge or {}
        self._ranged = list(ranged)
        self._rollup_every = rollup_every
        self._schema = StructType([*schema.fields, StructField(_BATCH, LongType())])
        level_names = [
            "changes",
            *(f"rollups-{level}" for level in range(1, _ROLLUP_LEVELS + 1)),
        ]
        self._levels = [
            BatchTable(spark, f"{path}/{name}", self._schema) for name in level_names
        ]
        self._notes: dict[str, dict[str, Range | None]] = {}

    def write(self, changes: DataFrame, batch_id: int) -> dict[str, Range | None]:
        """Idempotently apply the next batch's changes and return their min/max ranges, each None for an empty batch."""
        ranges = self._write_folder(0, changes, batch_id)
        for level in range(1, len(self._levels)):
            size = self._rollup_every**level
            if (batch_id + 1) % size:
                break
            source_table = self._levels[level - 1]
            source_df = source_table.read_batches(
                list(range(batch_id, batch_id - size, -size // self._rollup_every))
            )
            self._write_folder(
                level,
                self._merge(source_df).orderBy(*self._ranged, *self.keys),
                batch_id,
            )
            # Delete only the previous rollup's inputs, which readers have had time to finish with.
            source_table.forget_before(batch_id + 1 - size)
        active_folders = {*self._folders(batch_id), *self._folders(batch_id + 1)}
        self._notes = {
            folder: stats
            for folder, stats in self._notes.items()
            if folder in active_folders
        }
        return ranges

    def batch_count(self) -> int:
        """Return the number of applied batches. This lists directories, so running jobs use their batch id instead."""
        return max(self._levels[0].batches(), default=-1) + 1

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by a recent batch."""
        return self._levels[0].read_batches([batch_id]).select(*self.columns)

    def read(
        self, before: int | None = None, **range_filters: Range | None
    ) -> DataFrame:
        """Read the current table, or its state before batch ``before``, filtered by inclusive column ranges."""
        return self._merge(self._stored(before, range_filters)).select(*self.columns)

    def unmerged(
        self, before: int | None = None, **range_filters: Range | None
    ) -> DataFrame:
        """Like :meth:`read`, but skip the merge and its shuffle, for callers that filter or aggregate anyway."""
        return self._stored(before, range_filters).select(*self.columns)

    def greatest(self, column: str, before: int) -> int | None:
        """Return the maximum value of a ``ranged`` column before batch ``before``."""
        ranges = (self._note(folder)[column] for folder in self._folders(before))
        return max((high for _, high in filter(None, ranges)), default=None)

    def _merge(self, df: DataFrame) -> DataFrame:
        if not self.values:
            return df.select(*self.keys).distinct()
        agg_exprs = (
            self._aggregates.get(name, F.sum)(name).alias(name) for name in self.values
        )
        return df.groupBy(*self.keys).agg(*agg_exprs)

    def _stored(
        self, before: int | None, range_filters: Mapping[str, Range | None]
    ) -> DataFrame:
        def overlaps(folder: str, column: str) -> bool:
            requested = range_filters[column]
            stored = self._note(folder)[column]
            return (
                bool(requested and stored)
                and requested[0] <= stored[1]
                and stored[0] <= requested[1]
            )

        folders = self._folders(self.batch_count() if before is None else before)
        matching_folders = [
            folder
            for folder in folders
            if all(overlaps(folder, column) for column in range_filters)
        ]
        df = read_parquet_dirs(self.spark, matching_folders, self._schema)
        for column in range_filters if matching_folders else ():
            df = df.where(F.col(column).between(*range_filters[column]))
        return df

    def _folders(self, before: int) -> Iterator[str]:
        """Yield the fewest directories covering batches ``[0, before)``. Only the latest rollups can be incomplete."""
        end = before
        while end:
            levels = [
                level
                for level in range(len(self._levels))
                if end % self._rollup_every**level == 0
            ]
            while (
                end == before
                and levels[-1]
                and not self._levels[levels[-1]].has(end - 1)
            ):
                levels.pop()
            yield self._levels[levels[-1]].folder(end - 1)
            end -= self._rollup_every ** levels[-1]

    def _write_folder(
        self, level: int, df: DataFrame, batch_id: int
    ) -> dict[str, Range | None]:
        table = self._levels[level]
        batch_df = df.withColumn(_BATCH, F.lit(batch_id).cast("bigint"))
        ranges = table.write(
            batch_df, batch_id, **{name: min_max_range(name) for name in self._ranged}
        )
        self._notes[table.folder(batch_id)] = ranges
        if ranges:
            filesystem.write_metadata(
                self.spark, f"{table.folder(batch_id)}/{_RANGES_METADATA_FILE}", ranges
            )
        return ranges

    def _note(self, folder: str) -> dict[str, Range | None]:
        """Return a directory's min/max statistics, recomputing them if the job stopped before they were written."""
        if folder not in self._notes:
            self._notes[folder] = filesystem.read_metadata(
                self.spark, f"{folder}/{_RANGES_METADATA_FILE}"
            )
        if self._notes[folder] is None:
            agg_exprs = (min_max_range(name).alias(name) for name in self._ranged)
            self._notes[folder] = (
                read_parquet_dirs(self.spark, [folder], self._schema)
                .agg(*agg_exprs)
                .first()
                .asDict()
            )
        return self._notes[folder]


class UpsertTable(KeyedTable):
    """A keyed table that keeps the row from the latest batch for each key."""

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(F.max_by(name, _BATCH).alias(name) for name in self.values)
        )


class CounterTable(KeyedTable):
    """A keyed table that sums values per key across batches and drops keys whose totals are all zero."""

    def _merge(self, df: DataFrame) -> DataFrame:
        return (
            super()._merge(df).where(F.array_max(F.array(*map(F.abs, self.values))) > 0)
        )
