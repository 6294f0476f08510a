"""Connected and strongly connected components. Both algorithms run to convergence, regardless of path length."""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.graph.edges import (
    EdgeIndex,
    indexed,
    relabel_groups_by_min_id,
    apply_repeatedly,
    vertices_of,
    with_endpoint_attribute,
)
from feedlens.plans.joins import join_lookup
from feedlens.plans.rows import explode_variants
from feedlens.plans.sizing import session_settings
from feedlens.plans.workspace import ScratchTable, materialize

_LEVELS_PER_ORDERING = 4
_HOPS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the ``component`` and its size, ``members``, for each distinct ``id`` in ``vertices``.

    Components are labelled by their smallest id, and edge direction is ignored. Uses randomized contraction
    (Bögeholz, Brand and Todor, 2020): every vertex merges into the lowest-hash vertex of its neighbourhood until
    no edges remain. This takes a logarithmic number of levels, even for a long chain, and each is smaller than the last.
    """

    def canonicalize_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        endpoints = (
            F.least(src_col, dst_col).alias("src"),
            F.greatest(src_col, dst_col).alias("dst"),
        )
        return df.where(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()

    links = ScratchTable(canonicalize_edges(edges, "src", "dst"), links=F.count("*"))
    merges: list[DataFrame] = []
    while links.measured["links"]:
        # Reuse the hash order for a few levels so a large group, with the lowest hash of many ids, absorbs its neighbours.
        merges.append(
            materialize(
                _min_rank_neighbours(
                    links.rows, seed=len(merges) // _LEVELS_PER_ORDERING
                )
            )
        )
        contracted = canonicalize_edges(
            with_endpoint_attribute(links.rows, merges[-1], "into"),
            "src_into",
            "dst_into",
        )
        links.save(contracted, links=F.count("*"))

    # A label can remain in use by a group that no longer contains its vertex, but only within that vertex's component.
    def compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = join_lookup(earlier, later.toDF("into", "onward"), "into", "left")
        return joined.select("id", F.coalesce("onward", "into").alias("into"))

    labels = reduce(
        compose_merges,
        [*reversed(merges), vertices.select("id", F.col("id").alias("into"))],
    )
    return relabel_groups_by_min_id(
        materialize(labels.withColumnRenamed("into", "component")), "component"
    )


def _min_rank_neighbours(links: DataFrame, seed: int) -> DataFrame:
    def hash_vertex(vertex_col: str) -> Column:
        return F.xxhash64(vertex_col, F.lit(seed))

    min_endpoint = F.when(
        hash_vertex("src") <= hash_vertex("dst"), F.col("src")
    ).otherwise(F.col("dst"))
    candidates = links.select(
        F.explode(F.array("src", "dst")).alias("id"), min_endpoint.alias("into")
    )
    return candidates.groupBy("id").agg(
        F.min_by("into", hash_vertex("into")).alias("into")
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected ``component`` and its size, ``members``, for each vertex ``id`` in ``edges``.

    Each pass labels a vertex with its lowest-rank ancestor and lowest-rank descendant. If the two match, they
    identify the vertex's component. An edge between differently labelled vertices cannot lie on a cycle and is
    dropped, which splits the remaining graph into subgraphs that the next pass processes in parallel.
    """
    links = materialize(edges.select("src", "dst").distinct())
    remaining = ScratchTable(
        links.where(F.col("src") != F.col("dst")), edges=F.count("*")
    )
    resolved = [links.limit(0).toDF("id", "component")]
    for seed in itertools.count():
        if not remaining.measured["edges"]:
            break
        ranks = materialize(_rank_scc_candidates(remaining.rows, seed))
        remaining.save(
            with_endpoint_attribute(remaining.rows, ranks, "rank").select("src", "dst"),
            edges=F.count("*"),
        )
        if not remaining.measured["edges"]:
            break
        labels = _min_reachable_ranks(remaining.rows, ranks)
        is_resolved = F.col("ancestor") == F.col("descendant")
        resolved.append(labels.where(is_resolved).select("id", "ancestor.id"))
        subgraphs = labels.where(~is_resolved).select(
            "id", F.array("ancestor.id", "descendant.id").alias("piece")
        )
        internal_edges = with_endpoint_attribute(
            remaining.rows, subgraphs, "piece"
        ).where(F.col("src_piece") == F.col("dst_piece"))
        remaining.save(internal_edges.select("src", "dst"), edges=F.count("*"))

    assigned = vertices_of(links).join(reduce(DataFrame.union, resolved), "id", "left")
    return relabel_groups_by_min_id(
        materialize(assigned.withColumn("component", F.coalesce("component", "id"))),
        "component",
    )


def _rank_scc_candidates(edges: DataFrame, seed: int) -> DataFrame:
    """Rank the vertices that have both incoming and outgoing edges.

    High-degree vertices get the lowest ``rank`` because they tend to belong to large components.
    """
    endpoints = explode_variants(
        {"id": F.col("src"), "out": F.lit(True)},
        {"id": F.col("dst"), "out": F.lit(False)},
    )
    min_degree = F.least(F.count_if("out"), F.count_if(~F.col("out")))
    rank = F.struct(
        (-F.floor(F.log2("through"))).alias("size"),
        F.xxhash64("id", F.lit(seed)).alias("luck"),
        "id",
    )
    candidates = (
        edges.select(endpoints)
        .groupBy("id")
        .agg(min_degree.alias("through"))
        .where(F.col("through") > 0)
    )
    return candidates.select("id", rank.alias("rank"))


def _min_reachable_ranks(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the minimum rank among vertices that reach each ``id`` (``ancestor``) and that it reaches (``descendant``)."""
    src = F.col("src")
    dst = F.col("dst")
    true = F.lit(True)
    false = F.lit(False)
    directions = explode_variants(
        {"src": src, "dst": dst, "down": true, "up": false},
        {"src": dst, "dst": src, "down": false, "up": true},
    )
    message_edges = edges.select(directions).union(ranks.select("id", "id", true, true))
    labels = ScratchTable(
        ranks.select(
            "id", F.col("rank").alias("ancestor"), F.col("rank").alias("descendant")
        )
    )
    with indexed(message_edges) as graph:
        for num_checkpoints in itertools.count(1):
            updated_labels = apply_repeatedly(
                lambda state: _propagate_min_ranks(graph, state),
                labels.rows,
                _HOPS_PER_CHECKPOINT,
            )
            labels.save(updated_labels, changed=F.count_if("changed"))
            if not labels.measured["changed"]:
                break
            if num_checkpoints > 1:
                with session_settings(
                    edges.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    labels.save(_jump_pointers(labels.rows))
    return labels.rows


def _propagate_min_ranks(graph: EdgeIndex, labels: DataFrame) -> DataFrame:
    """Propagate both labels one hop. A self-loop marked both ``down`` and ``up`` carries each vertex's current labels."""
    ancestor = F.min(F.when(F.col("down"), F.col("ancestor")))
    descendant = F.min(F.when(F.col("up"), F.col("descendant")))
    previous_ids = F.min(
        F.when(F.col("down") & F.col("up"), F.array("ancestor.id", "descendant.id"))
    )
    changed = F.array(ancestor["id"], descendant["id"]) != previous_ids
    messages = graph.send(labels.drop("changed")).groupBy(F.col("dst").alias("id"))
    return messages.agg(
        changed.alias("changed"),
        ancestor.alias("ancestor"),
        descendant.alias("descendant"),
    )


def _jump_pointers(labels: DataFrame) -> DataFrame:
    """Jump to the ancestor's ancestor and the descendant's descendant, so that long paths converge in few steps."""
    updated_labels = labels.drop("changed")
    for label_col in ("ancestor", "descendant"):
        lookup = labels.select(F.col("id").alias("via"), label_col)
        updated_labels = join_lookup(
            updated_labels.withColumn("via", F.col(label_col)["id"]).drop(label_col),
            lookup,
            "via",
        ).drop("via")
    return updated_labels
