"""Triangle counting and k-core decomposition. Edge direction, parallel edges and self-loops are ignored."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.graph.edges import (
    symmetrize_edges,
    indexed,
    neighbour_counts,
    with_endpoint_attribute,
)
from feedlens.plans.rows import explode_variants
from feedlens.plans.workspace import ScratchLog, materialize

# Sentinel upper bound on the core number of a neighbour that has not sent an estimate yet.
_UNBOUNDED = 2**62


def triangles(edges: DataFrame) -> DataFrame:
    """Compute the degree (``neighbours``), ``triangles`` count and local ``clustering`` coefficient of each ``id``.

    Each edge is oriented towards its higher-degree endpoint. This bounds out-degree by sqrt(2m) for m edges, even
    for hubs, and each triangle is found exactly once, as a common out-neighbour of an edge's endpoints.
    """
    symmetric_edges = materialize(symmetrize_edges(edges))
    vertices = materialize(neighbour_counts(symmetric_edges))
    src_degree = F.col("src_neighbours")
    dst_degree = F.col("dst_neighbours")
    is_degree_ordered = (src_degree < dst_degree) | (
        (src_degree == dst_degree) & (F.col("src") < F.col("dst"))
    )
    oriented_edges = materialize(
        with_endpoint_attribute(symmetric_edges, vertices, "neighbours")
        .where(is_degree_ordered)
        .select("src", "dst")
    )
    adjacency = materialize(
        oriented_edges.groupBy(F.col("src").alias("id")).agg(
            F.collect_list("dst").alias("above")
        )
    )

    common_neighbour = F.explode(F.array_intersect("src_above", "dst_above"))
    triangle_rows = with_endpoint_attribute(
        oriented_edges, adjacency, "above"
    ).withColumn("apex", common_neighbour)
    triangle_vertices = triangle_rows.select(
        F.explode(F.array("src", "dst", "apex")).alias("id")
    )
    counts = triangle_vertices.groupBy("id").agg(F.count("*").alias("triangles"))
    max_triangles = F.col("neighbours") / 2 * (F.col("neighbours") - 1)
    return (
        vertices.join(counts, "id", "left")
        .withColumn("clustering", F.try_divide("triangles", max_triangles))
        .fillna(0)
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Compute the degree (``neighbours``) and exact ``core_number`` of each ``id``.

    The core number is the largest k for which the vertex belongs to a subgraph of minimum degree k. Each vertex
    starts from its degree and repeatedly lowers its estimate to the h-index of its neighbours' estimates,
    which converges to the core numbers for all k at once (Montresor, De Pellegrini and Miorandi, 2013).

    Each vertex keeps a histogram of its neighbours' estimates, which stays small even for hubs. Only vertices whose
    estimate decreased send deltas, and only the updated histograms are re-evaluated.
    """
    symmetric_edges = materialize(symmetrize_edges(edges))
    vertices = materialize(neighbour_counts(symmetric_edges))
    histograms = ScratchLog(
        vertices.select("id", F.lit(_UNBOUNDED).alias("estimate"), "neighbours")
    )
    deltas = explode_variants(
        {"estimate": F.col("before"), "change": F.lit(-1)},
        {"estimate": F.col("now"), "change": F.lit(1)},
    )
    with indexed(symmetric_edges) as graph:
        while histograms.added:
            estimates = _estimate_core_numbers(
                histograms.earlier.join(histograms.latest, "id", "left_semi"),
                histograms.latest,
            )
            messages = graph.send(
                estimates.where(F.col("now") < F.col("before"))
            ).select("dst", deltas)
            grouped_messages = messages.groupBy(F.col("dst").alias("id"), "estimate")
            histograms.append(grouped_messages.agg(F.sum("change").alias("neighbours")))
    converged = _estimate_core_numbers(histograms.earlier, histograms.latest)
    return vertices.join(
        converged.select("id", F.col("now").cast("int").alias("core_number")), "id"
    )


def _estimate_core_numbers(histograms: DataFrame, deltas: DataFrame) -> DataFrame:
    """Compute the h-index of each ``id``'s histogram without (``before``) and with (``now``) the latest deltas."""
    entries = histograms.withColumn("before", F.col("neighbours")).union(
        deltas.withColumn("before", F.lit(0))
    )
    window = Window.partitionBy("id").orderBy(F.desc("estimate"))
    cumulative = entries.withColumns(
        {
            "before": F.sum("before").over(window),
            "now": F.sum("neighbours").over(window),
        }
    )

    def h_index(count_col: str) -> Column:
        return F.coalesce(
            F.nullifzero(F.max(F.least("estimate", count_col))), F.lit(_UNBOUNDED)
        ).alias(count_col)

    return cumulative.groupBy("id").agg(h_index("before"), h_index("now"))
