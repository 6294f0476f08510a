"""Communities: groups of vertices with more links among themselves than to the rest."""

import itertools
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.graph.components import connected_components
from feedlens.graph.edges import (
    EdgeIndex,
    symmetrize_edges,
    indexed,
    split_iterations,
    neighbour_counts,
    apply_repeatedly,
    with_endpoint_attribute,
)
from feedlens.plans.joins import join_lookup, bloom_prefilter
from feedlens.plans.ranking import running_totals
from feedlens.plans.rows import explode_variants
from feedlens.plans.workspace import ScratchLog, ScratchTable, materialize

_VOTES_PER_SAVE = 5

# Sending only the changes takes more jobs per vote. It pays in a graph of this size once this share wants to move.
_MANY_VERTICES = 50_000
_FEW_RESTLESS = 0.3


def propagate_labels(
    edges: DataFrame, iterations: int = 10, max_voter_neighbours: int = 100
) -> DataFrame:
    """Each ``id`` that has a neighbour, with its ``community`` by label propagation and that one's ``members``.

    All vertices at once take the label with most votes, the smallest on a tie, so the result is repeatable. A
    vertex votes for itself and for its neighbours, except that a hub votes only for itself: its label would
    otherwise swallow every community. Each starts with its own id.
    """
    links = materialize(symmetrize_edges(edges))
    vertices = materialize(neighbour_counts(links))
    voters = vertices.where(F.col("neighbours") <= max_voter_neighbours).select(
        F.col("id").alias("src")
    )
    ballots = join_lookup(links, voters, "src", "left_semi").union(
        vertices.select("id", "id")
    )

    labels = ScratchTable(vertices.select("id", F.col("id").alias("community")))
    winner = F.min(F.struct(-F.col("count"), "community"))["community"].alias(
        "community"
    )
    with indexed(ballots) as graph:

        def vote(state: DataFrame) -> DataFrame:
            return (
                graph.send(state)
                .groupBy("dst", "community")
                .count()
                .groupBy(F.col("dst").alias("id"))
                .agg(winner)
            )

        for leg in split_iterations(iterations):
            labels.save(apply_repeatedly(vote, labels.rows, leg))
    sizes = labels.rows.groupBy("community").agg(F.count("*").alias("members"))
    return join_lookup(labels.rows, sizes, "community").select(
        "id", "community", "members"
    )


def propagate_weighted_labels(edges: DataFrame) -> DataFrame:
    """Each ``id`` that has a neighbour, with its ``community`` by weighted votes, once no vertex wants to change.

    Every link votes, with a weight of one over the geometric mean of the degrees at its ends. So a hub's label
    does not swallow the groups around it, while a dense group of any size holds together. The weights are the same
    both ways, so a change made alone always adds agreement; a hashed quarter of the vertices sits out each vote,
    which ends any swapping. The result for one part of the graph does not depend on parts not connected with it.

    Most vertices settle within a few votes and the rest take many, in which only the changed ballots are sent.
    """
    links = materialize(symmetrize_edges(edges))
    # Small numbers stand in for the ids, in the hashed order that breaks ties.
    counts = materialize(neighbour_counts(links)).withColumn("luck", F.xxhash64("id"))
    numbered, totals = running_totals(counts, ["luck", "id"], number=F.lit(1))
    vertices = materialize(numbered)
    size = totals["number"]
    ends = with_endpoint_attribute(
        links, vertices.withColumn("end", F.struct("number", "neighbours")), "end"
    )
    # Whole numbers add up the same in any order.
    weight = F.ceil(
        2**30 / (F.sqrt("src_end.neighbours") * F.sqrt("dst_end.neighbours"))
    )
    ballots = ends.select("src_end.number", "dst_end.number", weight).toDF(
        "src", "dst", "weight"
    )
    labels = ScratchTable(
        vertices.select("number", "number", "luck").toDF("id", "community", "luck")
    )
    restless = size
    few = _FEW_RESTLESS * size if size >= _MANY_VERTICES else 0
    with indexed(ballots.union(vertices.select("number", "number", F.lit(0)))) as graph:
        while restless > few:
            voted = apply_repeatedly(
                partial(_run_weighted_vote, graph), labels.rows, _VOTES_PER_SAVE
            )
            labels.save(voted, restless=F.count_if("is_restless"))
            restless = labels.measured["restless"]
        if restless:
            labels.save(_propagate_incrementally(graph, labels.rows))
    ids = vertices.select("number", "id")
    named = (
        labels.rows.select("id", "community")
        .toDF("number", "label")
        .join(ids, "number")
    )
    return join_lookup(named, ids.toDF("label", "community"), "label").select(
        "id", "community"
    )


def _run_weighted_vote(graph: EdgeIndex, labels: DataFrame) -> DataFrame:
    """A vertex's ballot to itself has no weight; it brings along the label and the luck that the vertex has."""
    best = _top_voted_community()
    home = F.max_by("community", "luck")
    luck = F.max("luck")
    tallies = _tally_votes(graph, labels).groupBy("id")
    return tallies.agg(
        F.when(_is_active(luck), best).otherwise(home).alias("community"),
        F.xxhash64(luck).alias("luck"),
        (best != home).alias("is_restless"),
    )


def _tally_votes(graph: EdgeIndex, labels: DataFrame) -> DataFrame:
    """The ``votes`` that each ``id`` receives for a ``community``; the row of its own one has its ``luck``."""
    options = graph.send(labels).groupBy(F.col("dst").alias("id"), "community")
    own_luck = F.max(F.when(F.col("weight") == 0, F.col("luck")))
    return options.agg(F.sum("weight").alias("votes"), own_luck.alias("luck"))


def _top_voted_community() -> Column:
    return F.max(F.struct("votes", "community"))["community"]


def _is_active(luck: Column) -> Column:
    return F.pmod(luck, 4) > 0


def _propagate_incrementally(graph: EdgeIndex, labels: DataFrame) -> DataFrame:
    """The labels that repeating :func:`_weighted_vote` ends in, at the cost of what changes on the way.

    The tallies are written once. A vertex that moves appends corrections to those of its neighbours and to its own
    mark of ``home``. Only these are added up again, and those of the restless vertices that sat out.
    """
    tallies = ScratchLog(
        _tally_votes(graph, labels).withColumn("home", F.isnotnull("luck").cast("int"))
    )

    def find_restless(rows: DataFrame) -> DataFrame:
        sums = (
            F.sum("votes").alias("votes"),
            F.sum("home").alias("home"),
            F.max("luck").alias("luck"),
        )
        choice = (
            _top_voted_community().alias("best"),
            F.max_by("community", "home").alias("own"),
            F.max("luck").alias("luck"),
        )
        choices = rows.groupBy("id", "community").agg(*sums).groupBy("id").agg(*choice)
        return choices.where(F.col("best") != F.col("own"))

    sign, weight = F.col("sign"), F.col("weight")
    change = explode_variants(
        {"community": F.col("best"), "sign": F.lit(1)},
        {"community": F.col("own"), "sign": F.lit(-1)},
    )
    correction = (
        "dst",
        "community",
        sign * weight,
        F.lit(None).cast("long"),
        F.when(weight == 0, sign).otherwise(0),
    )
    restless = ScratchTable(find_restless(tallies.rows), restless=F.count("*"))
    for votes_held in itertools.count():
        if not restless.measured["restless"]:
            break
        luck = F.aggregate(
            F.array_repeat(F.lit(0), votes_held),
            F.col("luck"),
            lambda earlier, _: F.xxhash64(earlier),
        )
        moves = restless.rows.where(_is_active(luck)).select("id", change)
        tallies.append(
            graph.send(moves).select(*correction).toDF(*tallies.rows.columns)
        )
        unsettled = tallies.latest.select("id").union(restless.rows.select("id"))
        restless.save(
            find_restless(bloom_prefilter(tallies.rows, unsettled)),
            restless=F.count("*"),
        )
    homes = (
        tallies.rows.where(F.col("home") != 0)
        .groupBy("id", "community")
        .agg(F.sum("home").alias("home"))
    )
    return homes.where(F.col("home") > 0).drop("home")


def split_disconnected_communities(
    edges: DataFrame, assignment: DataFrame
) -> DataFrame:
    """Split each ``community`` into the pieces that its inner edges hold together, named after their smallest id."""
    inner = with_endpoint_attribute(edges, assignment, "community").where(
        F.col("src_community") == F.col("dst_community")
    )
    return connected_components(inner, assignment).withColumnRenamed(
        "component", "community"
    )


def modularity(links: DataFrame, assignment: DataFrame) -> DataFrame:
    """One row with the ``modularity`` of an assignment of ``id`` to ``community``, for links held both ways."""
    is_inner = F.col("src_community") == F.col("dst_community")
    communities = with_endpoint_attribute(links, assignment, "community").groupBy(
        "src_community"
    )
    sums = communities.agg(
        F.count_if(is_inner).alias("inner"), F.count("*").cast("double").alias("ends")
    )
    all_ends = F.sum("ends")
    return sums.agg(
        (F.sum("inner") / all_ends - F.sum(F.col("ends") ** 2) / all_ends**2).alias(
            "modularity"
        )
    )


def modularity_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Each ``id`` that has a neighbour, with its ``community`` and ``members``, and the grouping's ``modularity``.

    This is the Louvain method (Blondel and others, 2008): vertices move to the neighbouring community that raises
    modularity most, communities become the vertices of the next level, and so on until less than ``min_gain`` is
    to be had. A community that came apart on the way is then split into its pieces, which only raises the value.
    """
    table = ScratchTable(symmetrize_edges(edges), ends=F.count("*"))
    links = table.rows
    mover = _LouvainOptimizer(table.measured["ends"], min_gain)
    level = links.withColumn("weight", F.lit(1).cast("bigint"))
    groupings = [mover.settle(level)]
    while mover.found_gain:
        merged = with_endpoint_attribute(level, groupings[-1], "community").groupBy(
            "src_community", "dst_community"
        )
        level = materialize(merged.agg(F.sum("weight")).toDF("src", "dst", "weight"))
        groupings.append(mover.settle(level))

    def follow(higher: DataFrame, lower: DataFrame) -> DataFrame:
        return join_lookup(
            lower.toDF("id", "part"), higher.toDF("part", "community"), "part"
        ).drop("part")

    communities = materialize(
        split_disconnected_communities(
            links, materialize(reduce(follow, reversed(groupings)))
        )
    )
    return communities.withColumn("modularity", modularity(links, communities).scalar())


class _LouvainOptimizer:
    """Moves the vertices of one level after another between communities."""

    def __init__(self, all_ends: int, min_gain: float):
        self.found_gain = False
        self._min_gain = min_gain
        self._seeds = itertools.count()

        degree = F.col("degree")
        is_home = F.col("is_home")
        others = F.col("volume") - F.when(is_home, degree).otherwise(0)
        gain = (F.col("weight") - degree * (others / all_ends)) * 2 / all_ends
        option = F.struct(
            gain.alias("gain"), is_home, F.xxhash64("community"), "community"
        )
        self._choices = (
            F.max(option).alias("best"),
            F.max(F.when(is_home, option)).alias("home"),
        )

    def settle(self, links: DataFrame) -> DataFrame:
        """Start every vertex alone and let them move; return the ``id`` and ``community`` of each."""
        degrees = links.groupBy(F.col("src").alias("id")).agg(
            F.sum("weight").alias("degree")
        )
        state = ScratchTable(degrees.withColumn("community", F.col("id")))
        receivers = state.rows.select(F.col("id").alias("dst"), "degree")
        self.found_gain = False
        with indexed(
            join_lookup(links.where(F.col("src") != F.col("dst")), receivers, "dst")
        ) as graph:
            for seed in self._seeds:
                state.save(
                    self._sweep(graph, state.rows, seed), on_offer=F.sum("on_offer")
                )
                if (state.measured["on_offer"] or 0) < self._min_gain:
                    break
                self.found_gain = True
        return state.rows.select("id", "community")

    def _sweep(self, graph: EdgeIndex, state: DataFrame, seed: int) -> DataFrame:
        """Move a random half of the vertices to their best community; were all to move, neighbours would just swap.

        ``on_offer`` is the modularity that each vertex's best move would add if it alone were made.
        """
        members = _with_volumes(state, graph.partitions)
        option = ["degree", "community", "volume"]
        offers = graph.send(members.drop("degree")).select(
            "dst", *option, "weight", F.lit(False)
        )
        may_move = F.xxhash64("id", F.lit(seed)) < 0
        return (
            members.select(
                "id", *option, F.lit(0).alias("weight"), F.lit(True).alias("is_home")
            )
            .union(offers)
            .groupBy("id", *option)
            .agg(F.sum("weight").alias("weight"), F.max("is_home").alias("is_home"))
            .groupBy("id", "degree")
            .agg(*self._choices)
            .select(
                "id",
                "degree",
                F.when(may_move, F.col("best"))
                .otherwise(F.col("home"))["community"]
                .alias("community"),
                (F.col("best.gain") - F.col("home.gain")).alias("on_offer"),
            )
        )


def _with_volumes(state: DataFrame, salts: int) -> DataFrame:
    """Add the ``volume``, the summed degrees, of each vertex's community. Salting spreads a large community."""
    salted = state.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
    volumes = salted.groupBy("community").agg(
        F.sum("degree").alias("volume"), F.collect_set("salt").alias("salt")
    )
    return salted.join(
        volumes.withColumn("salt", F.explode("salt")), ["community", "salt"]
    ).drop("salt")
