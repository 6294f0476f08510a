"""Link prediction on the mention graph: predict whom each account will start to mention.

The model is a short random walk on the undirected graph of past mentions. With equal probability, an account moves
to a neighbour, to a two-hop neighbour, or to any account in proportion to its popularity. If several walks along
edges reach the same account, only the most probable one counts.

This rule defines a score for every candidate, and the top-k lists are exact even though few candidates are evaluated.
All walks through a given neighbour are equally likely, so only their most popular endpoints can reach the top k
through that neighbour. A hub therefore has the same per-sender candidate limit as any other neighbour.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.times import DAY
from feedlens.graph.edges import symmetrize_edges, neighbour_counts
from feedlens.plans.joins import join_lookup
from feedlens.plans.ranking import ranking_order, running_totals, top_per_group
from feedlens.plans.rows import explode_range
from feedlens.plans.workspace import ScratchTable, materialize

_PAIR_KEY = ["src", "dst"]


@dataclass(frozen=True)
class Forecast:
    """Ranked lists of ``dst`` per ``src``: the model's ``predictions`` and a popularity ``baseline``."""

    predictions: DataFrame
    baseline: DataFrame


def split_by_time(
    edges: DataFrame, held_out_days: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Split distinct pairs into those first seen at least ``held_out_days`` before the latest edge, and newer ones."""
    epoch_seconds = F.unix_seconds("posted_at")
    pairs = edges.where(F.col("src") != F.col("dst")).groupBy(*_PAIR_KEY)
    table = ScratchTable(
        pairs.agg(
            F.min(epoch_seconds).alias("first"), F.max(epoch_seconds).alias("last")
        ),
        latest=F.max("last"),
    )
    is_past = (
        F.col("first")
        <= F.lit(table.measured["latest"]).cast("bigint") - held_out_days * DAY
    )
    return table.rows.where(is_past).select(*_PAIR_KEY), table.rows.where(
        ~is_past
    ).select(*_PAIR_KEY)


def forecast(past_pairs: DataFrame, length: int = 10) -> Forecast:
    """For each sender in the distinct ``past_pairs``, rank the top ``length`` accounts mentioned only by others."""
    in_degrees = past_pairs.groupBy("dst").agg(F.count("*").alias("senders"))
    ranked, totals = running_totals(
        in_degrees,
        ranking_order("senders", "dst"),
        place=F.lit(1),
        pairs=F.col("senders"),
    )
    popularity = materialize(
        ranked.select(
            "dst", "place", (F.col("senders") / totals["pairs"]).alias("popularity")
        )
    )
    # Only the sender and their past mentions can be excluded, so out-degree + 1 extra candidates are enough.
    candidate_limits = materialize(
        past_pairs.groupBy("src").agg((F.count("*") + 1 + length).alias("places"))
    )
    baseline = materialize(
        _popular_candidates(past_pairs, candidate_limits, popularity, length)
    )

    undirected_edges = materialize(symmetrize_edges(past_pairs))
    transition_probs = neighbour_counts(undirected_edges).select(
        F.col("id").alias("src"), (1 / F.col("neighbours")).alias("chance")
    )
    transitions = materialize(join_lookup(undirected_edges, transition_probs, "src"))
    first_hops = join_lookup(transitions, candidate_limits, "src")
    walks = (
        first_hops.select(*_PAIR_KEY, "chance")
        .union(_two_hop_candidates(first_hops, transitions, popularity))
        .union(baseline.select(*_PAIR_KEY, F.lit(0.0)))
        .groupBy(*_PAIR_KEY)
        .agg(F.max("chance").alias("chance"))
    )

    candidates = join_lookup(_filter_new_pairs(walks, past_pairs), popularity, "dst")
    # Round so that floating-point error does not break ties between equal scores.
    score = F.round((F.col("chance") + F.col("popularity")) / 3, 14)
    top_k = top_per_group(
        candidates.withColumn("score", score),
        ["src"],
        ranking_order("score", "place"),
        length,
    )
    return Forecast(top_k.select("src", "rank", "dst", "score"), baseline)


def _filter_new_pairs(pairs: DataFrame, past_pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("src") != F.col("dst")).join(
        past_pairs, _PAIR_KEY, "left_anti"
    )


def _two_hop_candidates(
    first_hops: DataFrame, transitions: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Extend each first hop to its endpoint's most popular neighbours, up to the sender's limit (``places``)."""
    second_hops = join_lookup(
        transitions.select(*_PAIR_KEY, "chance").toDF("via", "dst", "onward"),
        popularity,
        "dst",
    )
    indexed, _ = running_totals(second_hops, ["via", "place"], position=F.lit(1))
    indexed = materialize(indexed.select("position", "via", "dst", "onward"))
    position_ranges = indexed.groupBy("via").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    walks = join_lookup(
        first_hops.withColumnRenamed("dst", "via"), position_ranges, "via"
    )
    positions = explode_range(
        walks,
        F.col("first"),
        F.least("last", F.col("first") + F.col("places") - 1),
        "position",
    )
    return join_lookup(positions, indexed.drop("via"), "position").select(
        *_PAIR_KEY, F.col("chance") * F.col("onward")
    )


def _popular_candidates(
    past_pairs: DataFrame,
    candidate_limits: DataFrame,
    popularity: DataFrame,
    length: int,
) -> DataFrame:
    """Return the most popular accounts that each sender has not yet mentioned."""
    ranks = explode_range(
        candidate_limits, F.lit(1).cast("bigint"), F.col("places"), "place"
    )
    new_pairs = _filter_new_pairs(join_lookup(ranks, popularity, "place"), past_pairs)
    return top_per_group(new_pairs, ["src"], ["place"], length).select(
        "src", "rank", "dst"
    )


def hits(prediction: Forecast, new_pairs: DataFrame) -> DataFrame:
    """For each ``method``, count the predicted pairs (``suggested``) and those that occur in ``new_pairs`` (``hits``)."""
    ground_truth = new_pairs.withColumn("is_hit", F.lit(True))

    def count_hits(method: str, predicted_pairs: DataFrame) -> DataFrame:
        return predicted_pairs.join(ground_truth, _PAIR_KEY, "left").agg(
            F.lit(method).alias("method"),
            F.count("*").alias("suggested"),
            F.count("is_hit").alias("hits"),
        )

    return count_hits("model", prediction.predictions).union(
        count_hits("popularity", prediction.baseline)
    )
