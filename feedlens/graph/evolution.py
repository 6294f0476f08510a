"""Track how communities change from week to week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.graph.communities import (
    split_disconnected_communities,
    propagate_weighted_labels,
)
from feedlens.graph.edges import vertices_of
from feedlens.plans.joins import join_lookup
from feedlens.plans.workspace import ScratchTable, materialize


def weekly_communities(edges: DataFrame, lookback_weeks: int = 3) -> DataFrame:
    """Return ``week``, ``id``, ``community`` and ``members`` for edges with a ``week`` date column.

    A single week's graph is too sparse to give stable clusters. Each week is therefore clustered together with the
    edges of the previous ``lookback_weeks``, and the clusters are then split into connected components using only
    that week's edges. Later weeks do not affect the result. Vertices are keyed by week and id, so all weeks are
    processed in parallel.
    """

    def key_by_week(column: str) -> Column:
        return F.struct("week", F.col(column).alias("id")).alias(column)

    edges = materialize(
        edges.where(F.col("src") != F.col("dst"))
        .select("week", "src", "dst")
        .distinct()
    )
    weekly_edges = edges.select(key_by_week("src"), key_by_week("dst"))
    window_weeks = F.explode(
        F.sequence(
            "week", F.date_add("week", 7 * lookback_weeks), F.expr("INTERVAL 7 DAYS")
        )
    )
    windowed_edges = join_lookup(
        edges.withColumn("week", window_weeks),
        edges.select("week").distinct(),
        "week",
        "left_semi",
    )
    labels = propagate_weighted_labels(
        windowed_edges.select(key_by_week("src"), key_by_week("dst"))
    )
    communities = split_disconnected_communities(
        weekly_edges,
        materialize(labels.join(vertices_of(weekly_edges), "id", "left_semi")),
    )
    return communities.select(
        "id.week", "id.id", F.col("community.id").alias("community"), "members"
    )


def track_communities(
    memberships: DataFrame,
    min_members: int = 5,
    min_overlap: float = 0.3,
    min_change: float = 0.2,
) -> DataFrame:
    """Return one lifecycle ``event`` per week and community in the output of :func:`weekly_communities`.

    A community descends from one in the previous week if they share at least two members, making up at least
    ``min_overlap`` of the smaller one. ``previous_community`` is the ancestor with the largest overlap. The events are:

    * ``formed``: it has no ancestor.
    * ``merged``: it has several ``ancestors``.
    * ``split``: its only ancestor has other descendants too.
    * ``grew``, ``shrank`` or ``continued``: it is the sole descendant, and its size rose by at least the fraction
      ``min_change``, fell by at least that fraction, or did neither.
    * ``faded``: it has no descendant. Reported with zero members in the following week, if the data covers that week.
    """
    table = ScratchTable(memberships, last_week=F.max("week"))
    eligible = table.rows.where(F.col("members") >= min_members)
    previous = eligible.select(
        F.date_add("week", 7).alias("week"),
        "id",
        F.col("community").alias("previous_community"),
        F.col("members").alias("previous_members"),
    )
    overlap = F.col("shared")
    members = F.col("members")
    previous_members = F.col("previous_members")
    transitions = materialize(
        eligible.join(previous, ["week", "id"])
        .groupBy(
            "week", "community", "members", "previous_community", "previous_members"
        )
        .agg(F.count("*").alias("shared"))
        .where(
            (overlap >= 2)
            & (overlap >= min_overlap * F.least(members, previous_members))
        )
    )
    descendant_counts = transitions.groupBy("week", "previous_community").agg(
        F.count("*").alias("heirs")
    )
    best_match = F.min(
        F.struct(-overlap, "previous_community", "previous_members", "shared")
    ).alias("closest")
    ancestry = transitions.groupBy("week", "community").agg(
        F.count("*").alias("ancestors"), best_match
    )

    communities = (
        eligible.select("week", "community", "members")
        .distinct()
        .join(
            ancestry.select("week", "community", "ancestors", "closest.*"),
            ["week", "community"],
            "left",
        )
    )
    active = join_lookup(
        communities, descendant_counts, ["week", "previous_community"], "left"
    ).withColumn("event", _classify_event(min_change))
    faded = (
        previous.drop("id")
        .distinct()
        .where(F.col("week") <= F.lit(table.measured["last_week"]))
        .join(descendant_counts, ["week", "previous_community"], "left_anti")
        .withColumns(
            {"community": F.col("previous_community"), "event": F.lit("faded")}
        )
    )
    events = active.unionByName(faded, allowMissingColumns=True).fillna(
        0, ["members", "ancestors", "shared"]
    )
    return events.select(
        "week",
        "community",
        "event",
        "members",
        "ancestors",
        "previous_community",
        "previous_members",
        "shared",
    )


def _classify_event(min_change: float) -> Column:
    size_change = F.col("members") - F.col("previous_members")
    threshold = min_change * F.col("previous_members")
    return (
        F.when(F.isnull("ancestors"), "formed")
        .when(F.col("ancestors") > 1, "merged")
        .when(F.col("heirs") > 1, "split")
        .when(size_change >= threshold, "grew")
        .when(-size_change >= threshold, "shrank")
        .otherwise("continued")
    )
