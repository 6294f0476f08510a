"""Directed path algorithms: shortest distances to a set of targets, tree roots and depths, and approximate reach."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.graph.edges import indexed, simple_edges, vertices_of
from feedlens.plans.joins import join_lookup
from feedlens.plans.workspace import ScratchLog, ScratchTable, materialize


def distances_to(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest ``target`` and its distance in ``hops`` for each ``id`` that can reach one of ``targets``.

    Ties go to the smallest target. Runs a multi-source breadth-first search over the reversed edges, with no hop
    limit. Each iteration expands only newly visited vertices and writes only the vertices it reaches.
    """
    visits = ScratchLog(
        targets.select("id", F.lit(0).alias("hops"), F.col("id").alias("target"))
    )
    with indexed(simple_edges(edges).toDF("dst", "src")) as graph:
        while visits.added:
            already_visited = visits.earlier.join(visits.latest, "id", "left_semi")
            messages = graph.send(
                visits.latest.join(already_visited, "id", "left_anti")
            ).groupBy(F.col("dst").alias("id"))
            visits.append(
                messages.agg(
                    (F.min("hops") + 1).alias("hops"), F.min("target").alias("target")
                )
            )
    return (
        visits.rows.groupBy("id")
        .agg(F.min(F.struct("hops", "target")).alias("best"))
        .select("id", "best.*")
    )


def find_roots(children: DataFrame) -> DataFrame:
    """Return the root ``ancestor`` and ``depth`` of each ``id`` in a forest defined by the ``parent`` column.

    Uses pointer jumping, so a chain of length n takes about log2(n) iterations. Resolved vertices are written once
    and used only for lookups afterwards.
    """
    unresolved = children.select("id", "parent", F.lit(1), F.lit(False)).toDF(
        "id", "ancestor", "depth", "done"
    )
    resolved: list[DataFrame] = []
    while True:
        ancestor_lookup = reduce(DataFrame.union, resolved, unresolved).toDF(
            "ancestor", "next", "further", "next_done"
        )
        updated = join_lookup(unresolved, ancestor_lookup, "ancestor", "left").select(
            "id",
            F.coalesce("next", "ancestor").alias("ancestor"),
            (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"),
            F.coalesce("next_done", F.lit(True)).alias("done"),
        )
        table = ScratchTable(updated, climbing=F.count_if(~F.col("done")))
        resolved.append(table.rows.where("done"))
        if not table.measured["climbing"]:
            return reduce(DataFrame.union, resolved).drop("done")
        unresolved = table.rows.where(~F.col("done"))


def approximate_reach(
    edges: DataFrame, max_hops: int = 3, precision: int = 10
) -> DataFrame:
    """Estimate ``reach_<h>``, the number of other vertices that can reach each ``id`` within ``h`` hops.

    Only vertices with an incoming edge from another vertex are returned. ``reach_1`` is exact. Beyond that, each
    vertex keeps a HyperLogLog sketch of the vertices that reach it and merges in its predecessors' sketches at
    every hop (Boldi, Rosa and Vigna, 2011). At the default precision a sketch takes at most about half a kilobyte
    and has a relative error of about 3%.
    """
    links = materialize(simple_edges(edges))
    vertices = materialize(vertices_of(links))
    reach = links.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("reach_1"))
    with indexed(links.union(vertices.select("id", "id"))) as graph:
        dst_id = F.col("dst").alias("id")
        sketches = graph.edges.groupBy(dst_id).agg(
            F.hll_sketch_agg("src", precision).alias("sketch")
        )
        for hops in range(2, max_hops + 1):
            messages = graph.send(sketches).groupBy(dst_id)
            sketches = materialize(
                messages.agg(F.hll_union_agg("sketch").alias("sketch"))
            )
            # Subtract one because each sketch includes its own vertex.
            estimate = F.greatest(
                F.hll_sketch_estimate("sketch") - 1, f"reach_{hops - 1}"
            )
            reach = (
                reach.join(sketches, "id")
                .withColumn(f"reach_{hops}", estimate)
                .drop("sketch")
            )
    return reach
