"""Pairwise comparison within groups, with bounded task size regardless of group size.

Each group is split into blocks, and a tile pairs a block with another block or with itself. Pairs are materialized
only as cells of a tile's matrix; a tile outputs at most one row per member unless the caller requests the edges.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlens.plans.joins import join_lookup


@dataclass(frozen=True)
class Tile:
    """A tile's members sorted by ascending ``id``, with the row indices of its ``left`` and ``right`` blocks."""

    members: pa.Table
    left: np.ndarray
    right: np.ndarray

    def column(self, name: str) -> pa.Array:
        """Return a column of ``members`` as a contiguous array."""
        return self.members[name].combine_chunks()

    def pairs(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the member indices of each unique pair flagged in a left-by-right match matrix."""
        rows, columns = np.nonzero(
            np.triu(matches, 1) if np.array_equal(self.left, self.right) else matches
        )
        return self.left[rows], self.right[columns]

    def cells(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert pairs of member indices to row and column indices in a left-by-right matrix."""
        return np.searchsorted(self.left, left_indices), np.searchsorted(
            self.right, right_indices
        )

    def roots(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        """Return the smallest index in each member's connected component, given edges between ``src`` and ``dst``."""
        parent = np.arange(len(self.members))
        while (unmerged := parent[src] != parent[dst]).any():
            src = parent[src[unmerged]]
            dst = parent[dst[unmerged]]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
        return parent


def assign_tiles(
    members: DataFrame, block_fraction: Column, is_probe: Column | None = None
) -> DataFrame:
    """Replicate each member ``id`` of a ``group`` once per tile it belongs to.

    ``block_fraction`` is the fraction of a block's capacity that a member uses. Each member is paired with each probe
    of its group in exactly one tile, so the cost of a group with few probes is linear in its size. By default all
    members are probes.
    """
    members = members.withColumn(
        "is_probe", F.lit(True) if is_probe is None else is_probe
    )
    probe = F.col("is_probe")
    block_fraction = F.least(block_fraction, F.lit(1.0))
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("group_size"),
        (F.sum(block_fraction) <= 1).alias("fits"),
        F.ceil(F.sum(F.when(probe, block_fraction))).alias("probe_blocks"),
        F.ceil(F.sum(F.when(probe, 0).otherwise(block_fraction))).alias("other_blocks"),
    )
    fits_one_block = F.col("fits")
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    tiled_df = join_lookup(
        members,
        group_stats.where((F.col("group_size") > 1) & (probe_blocks > 0)),
        "group",
    )

    id_hash = F.xxhash64("id")
    block = (
        F.when(fits_one_block, 0)
        .when(probe, F.pmod(id_hash, probe_blocks))
        .otherwise(probe_blocks + F.pmod(id_hash, other_blocks))
    )
    num_tiles = (
        F.when(fits_one_block, 1)
        .when(probe, probe_blocks + other_blocks)
        .otherwise(probe_blocks)
    )
    tiled_df = tiled_df.select(
        *members.columns,
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)),
    )
    tile_key_cols = {
        "left_block": F.least("block", "col"),
        "right_block": F.greatest("block", "col"),
    }
    return tiled_df.withColumns(tile_key_cols).drop("col", "is_probe")


def compare_in_tiles(
    tiled_df: DataFrame, compare: Callable[[Tile], Sequence], schema: str
) -> DataFrame:
    """Apply ``compare`` to each tile from :func:`assign_tiles`; it must return the columns of ``schema``."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def compare_tile(members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        block = members["block"].to_numpy()
        left, right = (
            np.flatnonzero(block == members[side][0].as_py())
            for side in ("left_block", "right_block")
        )
        return pa.table(list(compare(Tile(members, left, right))), schema=arrow_schema)

    return tiled_df.groupBy("group", "left_block", "right_block").applyInArrow(
        compare_tile, result_type
    )
