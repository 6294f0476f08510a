"""Edge list utilities and the edge index that iterative algorithms use for message passing.

Vertex ids may be of any orderable type unless an algorithm says otherwise.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.plans.joins import join_lookup
from feedlens.plans.rows import explode_variants
from feedlens.plans.sizing import MIN_ROWS_PER_TASK, partitions_for, session_settings
from feedlens.plans.workspace import ScratchTable


def simple_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the undirected graph, with one edge in each direction per pair of neighbours."""
    src, dst = F.col("src"), F.col("dst")
    return simple_edges(
        edges.select(
            explode_variants({"src": src, "dst": dst}, {"src": dst, "dst": src})
        )
    )


def vertices_of(edges: DataFrame) -> DataFrame:
    """Return the ``id`` of every distinct edge endpoint."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def neighbour_counts(links: DataFrame) -> DataFrame:
    """Count the ``neighbours`` of each ``id`` in the output of :func:`symmetrize_edges`."""
    return links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("neighbours"))


def with_endpoint_attribute(
    edges: DataFrame, vertices: DataFrame, column: str
) -> DataFrame:
    """Join a vertex column onto both endpoints as ``src_<column>`` and ``dst_<column>``, dropping unmatched edges."""
    for endpoint in ("src", "dst"):
        edges = join_lookup(
            edges,
            vertices.select(
                F.col("id").alias(endpoint), F.col(column).alias(f"{endpoint}_{column}")
            ),
            endpoint,
        )
    return edges


def relabel_groups_by_min_id(assignment: DataFrame, column: str) -> DataFrame:
    """Relabel each group in ``column`` with its smallest ``id`` and add the group size as ``members``."""
    groups = assignment.groupBy(column).agg(
        F.min("id").alias("smallest"), F.count("*").alias("members")
    )
    return join_lookup(assignment, groups, column).select(
        "id", F.col("smallest").alias(column), "members"
    )


@dataclass(frozen=True)
class EdgeIndex:
    """Cached edges, partitioned by ``src`` so that only vertex state is shuffled. See :func:`indexed`."""

    edges: DataFrame
    hubs: DataFrame | None
    partitions: int

    def send(self, state: DataFrame) -> DataFrame:
        """Join the state of each vertex ``id`` onto its outgoing edges, keeping the columns of both."""
        src_state = state.withColumnRenamed("id", "src")
        if self.hubs is None:
            return self.edges.join(src_state.hint("shuffle_hash"), "src")
        src_state = _with_shard(
            src_state,
            self.hubs,
            lambda num_shards: F.explode(F.sequence(F.lit(0), num_shards - 1)),
        )
        return self.edges.join(src_state.hint("shuffle_hash"), ["src", "shard"]).drop(
            "shard"
        )


def _with_shard(
    df: DataFrame, hubs: DataFrame, shard_fn: Callable[[Column], Column]
) -> DataFrame:
    num_shards = F.coalesce("shards", F.lit(1))
    return (
        df.join(F.broadcast(hubs), "src", "left")
        .withColumn("shard", shard_fn(num_shards))
        .drop("shards")
    )


@contextmanager
def indexed(edges: DataFrame) -> Iterator[EdgeIndex]:
    """Repartition and cache the edges once for all iterations inside a ``with`` block.

    A hub is a vertex whose edges alone would fill half a partition. Its edges are salted into shards and its state
    is replicated to each shard. There are at most two hubs per partition, so the hub list is safe to broadcast.
    The cache is backed by a scratch table, from which partitions are rebuilt if an executor is lost.
    """
    spark = edges.sparkSession
    edge_table = ScratchTable(edges, edges=F.count("*"))
    size = edge_table.measured["edges"]
    num_partitions = partitions_for(spark, size)
    hubs = _find_hubs(
        edge_table.rows, size, max(MIN_ROWS_PER_TASK, size // num_partitions) // 2 + 1
    )
    if hubs is None:
        partitioned = edge_table.rows.repartition(num_partitions, "src")
    else:
        sharded = _with_shard(
            edge_table.rows,
            hubs,
            lambda num_shards: F.pmod(F.xxhash64("dst"), num_shards),
        )
        partitioned = sharded.repartition(num_partitions, "src", "shard")
    partitioned = partitioned.sortWithinPartitions("src")
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        # Partition sizing and skew are handled here, so the iterations do not need adaptive query execution.
        "spark.sql.adaptive.enabled": False,
        # Let identical stages share one generated class, so the JVM only has to optimize it once.
        "spark.sql.codegen.useIdInClassName": False,
    }
    with session_settings(spark, settings):
        try:
            yield EdgeIndex(partitioned.persist(), hubs, num_partitions)
        finally:
            partitioned.unpersist()
            edge_table.discard()


def _find_hubs(edges: DataFrame, size: int, shard_size: int) -> DataFrame | None:
    if size <= shard_size:
        return None
    shard_counts = edges.groupBy("src").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    hubs = ScratchTable(shard_counts.where(F.col("shards") > 1), hubs=F.count("*"))
    return hubs.rows if hubs.measured["hubs"] else None


def apply_repeatedly(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    """Apply ``step`` for the given number of iterations within a single query plan."""
    for _ in range(iterations):
        state = step(state)
    return state


def split_iterations(iterations: int, save_every: int = 5) -> list[int]:
    """Split ``iterations`` into batches to run between checkpoints and return the batch sizes."""
    return [
        min(save_every, iterations - completed)
        for completed in range(0, iterations, save_every)
    ]
