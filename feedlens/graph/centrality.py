"""PageRank and HITS centrality, which weight incoming edges by the importance of their source."""

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.graph.edges import (
    EdgeIndex,
    indexed,
    split_iterations,
    apply_repeatedly,
    simple_edges,
    vertices_of,
)
from feedlens.plans.joins import join_lookup
from feedlens.plans.rows import explode_variants
from feedlens.plans.workspace import ScratchTable, materialize


def _sum_incoming_scores(
    graph: EdgeIndex, scores: DataFrame, contribution: Column
) -> DataFrame:
    return (
        graph.send(scores)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum(contribution).alias("score"))
    )


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each 64-bit ``id`` with an edge to or from another vertex. Scores sum to 1.

    Parallel edges add weight, and dangling vertices (no outgoing edges) distribute their score uniformly.

    A virtual vertex holds the teleport and dangling mass and propagates it with the mean transition probabilities
    of all vertices. Each iteration is then one step along weighted edges, with no global sum or vertex list needed.
    """
    edge_counts = materialize(
        edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").count()
    )
    endpoints = explode_variants(
        {"id": F.col("src"), "sent": F.col("count")},
        {"id": F.col("dst"), "sent": F.lit(0)},
    )
    out_degrees = ScratchTable(
        edge_counts.select(endpoints).groupBy("id").agg(F.sum("sent").alias("sent")),
        vertices=F.count("*"),
    )
    vertices = out_degrees.rows
    num_vertices = out_degrees.measured["vertices"]
    virtual_id = F.lit(_find_unused_id(vertices))

    edge_transitions = join_lookup(
        edge_counts, vertices.withColumnRenamed("id", "src"), "src"
    ).select("src", "dst", (damping * F.col("count") / F.col("sent")).alias("share"))
    transitions = edge_transitions.union(
        vertices.select(
            "id", virtual_id, F.when(F.col("sent") > 0, 1 - damping).otherwise(1.0)
        )
    )
    virtual_transitions = (
        transitions.groupBy("dst")
        .agg((F.sum("share") / num_vertices).alias("share"))
        .withColumn("src", virtual_id)
    )

    state = ScratchTable(
        edges.sparkSession.range(0, 1, 1, 1).select(
            virtual_id.alias("id"), F.lit(1.0).alias("score")
        )
    )
    contribution = F.col("score") * F.col("share")
    with indexed(transitions.unionByName(virtual_transitions)) as graph:
        for num_steps in split_iterations(iterations, save_every=10):
            state.save(
                apply_repeatedly(
                    lambda scores: _sum_incoming_scores(graph, scores, contribution),
                    state.rows,
                    num_steps,
                )
            )

    virtual_score = state.rows.where(F.col("id") == virtual_id).select("score").scalar()
    score = F.coalesce("score", F.lit(0.0)) + virtual_score / num_vertices
    return vertices.join(state.rows, "id", "left").select("id", score.alias("score"))


def _find_unused_id(vertices: DataFrame) -> int:
    rng = random.Random(0)
    while True:
        candidate = -(2**62) - rng.getrandbits(61)
        if vertices.where(F.col("id") == candidate).isEmpty():
            return candidate


def hubs_and_authorities(edges: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute Kleinberg's HITS ``authority`` and ``hub`` scores for each ``id`` with an edge to or from another vertex.

    Good hubs link to good authorities, and good authorities are linked from good hubs. Each column sums to 1. The
    updates are linear, so normalizing only at checkpoints is equivalent to normalizing after every step.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    distinct_edges = materialize(simple_edges(edges))
    vertices = materialize(vertices_of(distinct_edges))
    score = F.col("score")

    def normalize(table: ScratchTable, output_col: str = "score") -> DataFrame:
        return table.rows.select(
            "id", (score / F.lit(table.measured["total"])).alias(output_col)
        )

    def checkpoint(scores: DataFrame) -> ScratchTable:
        return ScratchTable(scores, total=F.sum(score))

    with indexed(distinct_edges) as forward, indexed(
        distinct_edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ) as reverse:

        def update_authorities(scores: DataFrame) -> DataFrame:
            return _sum_incoming_scores(
                forward, _sum_incoming_scores(reverse, scores, score), score
            )

        authorities = checkpoint(
            _sum_incoming_scores(
                forward, vertices.withColumn("score", F.lit(1.0)), score
            )
        )
        for num_steps in split_iterations(iterations - 1):
            authorities.save(
                apply_repeatedly(update_authorities, normalize(authorities), num_steps),
                total=F.sum(score),
            )
        hubs = checkpoint(_sum_incoming_scores(reverse, normalize(authorities), score))
    with_authority = vertices.join(normalize(authorities, "authority"), "id", "left")
    return with_authority.join(normalize(hubs, "hub"), "id", "left").fillna(0)
