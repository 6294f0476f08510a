"""Betweenness centrality: how often a vertex lies on the shortest paths between other vertices.

Edge direction, parallel edges and self-loops are ignored.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.graph import sheets
from feedlens.graph.edges import symmetrize_edges, vertices_of, with_endpoint_attribute
from feedlens.plans.sizing import (
    FREE_SHUFFLE_FILES,
    MAX_ROWS_PER_TASK,
    SMALL_BROADCASTS,
    partitions_for,
    session_settings,
)
from feedlens.plans.workspace import ScratchLog, ScratchTable, materialize

# Maximum number of (vertex, pivot) pairs on disk at once. A batch always includes one lane, even if it exceeds this.
PAIRS_PER_WAVE = 2**28


def betweenness(edges: DataFrame, pivots: int = 1_024, seed: int = 0) -> DataFrame:
    """Estimate the normalized ``betweenness`` centrality of each ``id`` with at least one neighbour.

    Samples ``pivots`` vertices by hash, counts shortest paths from them over the whole graph with no depth limit,
    then accumulates dependencies in a backward pass (Brandes and Pich, 2007). The cost is that of ``pivots``
    parallel breadth-first searches. Regardless of graph size, the standard error of a score p is at most about
    sqrt(p / pivots). A vertex on no shortest path scores exactly 0, and all scores are exact if every vertex is a pivot.

    Vertices are partitioned into blocks of bounded size, and pivots into groups called lanes. Each step shuffles one
    packed matrix per lane and block pair instead of one row per pivot and edge. Lanes run in batches, each of which
    deletes its scratch files.
    """
    if pivots < 1:
        raise ValueError("at least one pivot is needed")
    symmetric_edges = ScratchTable(symmetrize_edges(edges), size=F.count("*"))
    num_blocks = max(2, math.ceil(symmetric_edges.measured["size"] / MAX_ROWS_PER_TASK))
    vertex_blocks = vertices_of(symmetric_edges.rows).withColumn(
        "block", F.pmod(F.xxhash64("id"), num_blocks).cast("int")
    )
    slot = F.row_number().over(Window.partitionBy("block").orderBy("id")) - 1
    vertices = ScratchTable(
        vertex_blocks.withColumn("slot", slot),
        size=F.count("*"),
        width=F.max("slot") + 1,
    )
    num_vertices = vertices.measured["size"]
    if num_vertices < 3:
        return vertices.rows.select("id", F.lit(0.0).alias("betweenness"))

    pivots = min(pivots, num_vertices)
    frontier = materialize(_build_initial_frontier(vertices.rows, pivots, seed))
    num_lanes = math.ceil(pivots / sheets.PIVOTS_PER_LANE)
    batch_size = min(
        num_lanes, max(1, PAIRS_PER_WAVE // (num_vertices * sheets.PIVOTS_PER_LANE))
    )
    spark = edges.sparkSession
    with session_settings(spark, FREE_SHUFFLE_FILES | SMALL_BROADCASTS):
        tiles = materialize(_build_adjacency_tiles(symmetric_edges.rows, vertices.rows))
    num_partitions = partitions_for(
        spark, symmetric_edges.measured["size"] * batch_size
    )
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.enabled": False,
    }
    dependencies = ScratchLog(
        vertices.rows.select("block", "slot", F.lit(0.0).alias("share"))
    )
    with session_settings(spark, settings | FREE_SHUFFLE_FILES):
        # Replicate the tiles per lane and cache them so every step and batch reuses the same partitions.
        tiles = tiles.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(batch_size - 1)))
        )
        search = _BlockSearch(
            tiles.repartition(num_partitions, "block", "lane").persist(),
            vertices.measured["width"],
        )
        try:
            for offset in range(0, num_lanes, batch_size):
                batch = frontier.withColumn("lane", F.col("lane") - offset).where(
                    F.col("lane").between(0, batch_size - 1)
                )
                search.add_shares(batch, dependencies)
        finally:
            search.tiles.unpersist()
    scale = num_vertices / pivots / ((num_vertices - 1) * (num_vertices - 2))
    totals = dependencies.rows.groupBy("block", "slot").agg(
        F.least(F.sum("share") * scale, F.lit(1.0)).alias("betweenness")
    )
    return totals.join(vertices.rows.hint("merge"), ["block", "slot"]).select(
        "id", "betweenness"
    )


def _build_initial_frontier(vertices: DataFrame, pivots: int, seed: int) -> DataFrame:
    sort_keys = [F.xxhash64("id", F.lit(seed)), "id"]
    sampled = (
        vertices.orderBy(*sort_keys)
        .limit(pivots)
        .withColumn("number", F.row_number().over(Window.orderBy(*sort_keys)) - 1)
    )
    index = F.col("number")
    lane_size = sheets.PIVOTS_PER_LANE
    assigned = sampled.select(
        "block",
        "slot",
        (index / lane_size).cast("int").alias("lane"),
        (index % lane_size).alias("row"),
    )
    return assigned.groupBy("block", "lane").applyInArrow(
        sheets.start, sheets.BLOCK_MATRIX_SCHEMA
    )


def _build_adjacency_tiles(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    endpoints = with_endpoint_attribute(
        edges, vertices.withColumn("place", F.struct("block", "slot")), "place"
    )
    block_edges = endpoints.select("src_place.*", "dst_place.*").toDF(
        "block", "sender", "target", "receiver"
    )
    return block_edges.groupBy("block", "target").applyInArrow(
        sheets.tile, sheets.TILE_SCHEMA
    )


@dataclass(frozen=True)
class _BlockSearch:
    """Multi-source breadth-first search over adjacency ``tiles``, with at most ``width`` vertices per block."""

    tiles: DataFrame
    width: int

    def add_shares(self, frontier: DataFrame, dependencies: ScratchLog) -> None:
        """Append each vertex's dependency score (``share``) for the pivots in ``frontier`` to ``dependencies``."""
        levels = self._count_paths(frontier)
        messages = frontier.limit(0)
        for level in reversed(levels):
            level.save(
                self._apply(sheets.gather, messages, level.rows, sheets.SHARE_SCHEMA)
            )
            messages = self._apply(
                sheets.send, level.rows.drop("slot", "share"), self.tiles
            )
        all_levels = reduce(DataFrame.union, (level.rows for level in levels))
        contributions = all_levels.select(
            "block", F.inline(F.arrays_zip("slot", "share"))
        )
        dependencies.append(
            contributions.groupBy("block", "slot").agg(F.sum("share").alias("share"))
        )
        for level in levels:
            level.discard()

    def _count_paths(self, frontier: DataFrame) -> list[ScratchTable]:
        """Return shortest-path counts from the pivots, with one table per BFS level starting at distance 1."""
        levels = [ScratchTable(frontier, size=F.count("*"))]
        while levels[-1].measured["size"]:
            messages = self._apply(sheets.send, levels[-1].rows, self.tiles)
            # The graph is undirected, so a step can only revisit vertices in the last two levels.
            visited = reduce(DataFrame.union, (level.rows for level in levels[-2:]))
            levels.append(
                ScratchTable(
                    self._apply(sheets.reach, messages, visited), size=F.count("*")
                )
            )
        levels.pop(0).discard()
        levels.pop().discard()
        return levels

    def _apply(
        self,
        kernel: Callable,
        left_df: DataFrame,
        right_df: DataFrame,
        schema: str = sheets.BLOCK_MATRIX_SCHEMA,
    ) -> DataFrame:
        width = self.width
        # Re-alias the columns to avoid ambiguous references when both sides read the same table.
        left, right = (
            df.toDF(*df.columns).groupBy(F.col("block"), F.col("lane"))
            for df in (left_df, right_df)
        )
        return left.cogroup(right).applyInArrow(
            lambda key, lhs, rhs: kernel(width, key, lhs, rhs), schema
        )
