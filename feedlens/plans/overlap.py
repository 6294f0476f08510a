"""Exact set similarity join that avoids generating a pair for all sets that share a frequent item.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). If two sets must share ``n`` items, their rarest shared
item is not among the ``n - 1`` most frequent of either. Each set is therefore split into a suffix of its most frequent
items and a prefix of the rest, and candidate pairs are generated from prefixes only. Suffix items are then looked up
for each candidate to make its count exact. An item in nearly every set falls in every suffix and generates no pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.plans.joins import join_lookup
from feedlens.plans.workspace import materialize

OWNERS_PER_SALT = 1_000


def find_overlapping_pairs(
    members_df: DataFrame,
    min_shared: int,
    min_jaccard: Fraction = Fraction(0),
    max_gap: int | None = None,
) -> DataFrame:
    """Find owner pairs with at least ``min_shared`` shared items and a Jaccard similarity of at least ``min_jaccard``.

    ``members_df`` has one row per ``owner`` and ``item``. If ``max_gap`` is set, it also needs an integer ``at``
    column, and an item counts as shared only if the two ``at`` values differ by at most ``max_gap``.

    Returns the columns ``a`` and ``b`` (with ``a < b``), ``shared``, ``size_a`` and ``size_b``.
    """
    if max_gap is None:
        members_df = members_df.withColumn("at", F.lit(0))
        max_gap = 0
    members_df = materialize(_with_cutoffs(members_df, min_shared, min_jaccard))
    is_suffix = F.col("popularity") > F.col("cutoff")

    def meets_thresholds(overlap: Column) -> Column:
        union_size = F.col("size_a") + F.col("size_b") - overlap
        return (overlap >= min_shared) & (
            overlap * min_jaccard.denominator >= union_size * min_jaccard.numerator
        )

    pairs_df = _count_prefix_overlap(
        members_df.where(~is_suffix),
        max_gap,
        meets_thresholds(F.least("size_a", "size_b")),
    )
    pairs_df = pairs_df.where(meets_thresholds(F.col("met") + F.col("held_back")))
    return _add_suffix_overlap(pairs_df, members_df, is_suffix, max_gap).where(
        meets_thresholds(F.col("shared"))
    )


def _with_cutoffs(
    members_df: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Add each item's frequency (``popularity``) and each owner's ``size``, ``cutoff`` and suffix size (``held_back``).

    Items with a frequency above the cutoff form the owner's suffix. The cutoff is computed from a histogram of the
    owner's item frequencies, which has fewer than sqrt(2 * N) rows for a table of N rows. Owners with too few items
    to form a pair are dropped.
    """
    item_counts_df = members_df.groupBy("item").agg(F.count("*").alias("popularity"))
    members_df = materialize(join_lookup(members_df, item_counts_df, "item"))

    owner_window = Window.partitionBy("owner")
    preceding_window = owner_window.orderBy(F.desc("popularity")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_size = F.col("held_back")
    size = F.col("size")
    is_valid_suffix = (suffix_size < min_shared) | (
        suffix_size * min_jaccard.denominator < size * min_jaccard.numerator
    )
    cutoffs_df = (
        members_df.groupBy("owner", "popularity")
        .agg(F.count("*").alias("items"))
        .withColumn(
            "held_back", F.coalesce(F.sum("items").over(preceding_window), F.lit(0))
        )
        .withColumn("size", F.sum("items").over(owner_window))
        .where((size >= min_shared) & is_valid_suffix)
        .groupBy("owner", "size")
        .agg(F.min("popularity").alias("cutoff"), F.max("held_back").alias("held_back"))
    )
    return join_lookup(members_df, cutoffs_df, "owner")


def _count_prefix_overlap(
    prefix_df: DataFrame, max_gap: int, size_filter: Column
) -> DataFrame:
    """Count the items in both owners' prefixes for each candidate pair, as ``met``.

    Any other shared item is in the suffix of the owner with the lower cutoff, the ``holder``. The join is salted in
    proportion to item frequency, and bucketed by time to prune rows more than ``max_gap`` apart.
    """
    num_salts = F.ceil(F.col("popularity") / OWNERS_PER_SALT)

    def time_bucket(offset: int) -> Column:
        return F.floor((F.col("at") + offset) / (max_gap + 1))

    left_df = prefix_df.withColumns(
        {"salt": F.pmod(F.xxhash64("owner"), num_salts), "slot": time_bucket(0)}
    )
    right_df = prefix_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    right_df = right_df.withColumn(
        "slot", F.explode(F.sequence(time_bucket(-max_gap), time_bucket(max_gap)))
    )
    use_left_suffix = F.col("l.cutoff") <= F.col("r.cutoff")
    return (
        left_df.alias("l")
        .join(right_df.alias("r"), ["item", "salt", "slot"])
        .where(
            (F.col("l.owner") < F.col("r.owner"))
            & (F.abs(F.col("l.at") - F.col("r.at")) <= max_gap)
        )
        .groupBy(
            F.col("l.owner").alias("a"),
            F.col("r.owner").alias("b"),
            F.col("l.size").alias("size_a"),
            F.col("r.size").alias("size_b"),
            F.when(use_left_suffix, F.col("l.owner"))
            .otherwise(F.col("r.owner"))
            .alias("holder"),
            F.when(use_left_suffix, F.col("l.held_back"))
            .otherwise(F.col("r.held_back"))
            .alias("held_back"),
        )
        .agg(F.count("*").alias("met"))
        .where(size_filter)
    )


def _add_suffix_overlap(
    pairs_df: DataFrame, members_df: DataFrame, is_suffix: Column, max_gap: int
) -> DataFrame:
    """Compute each pair's exact overlap by adding the suffix items of ``holder`` that the other owner also has."""
    suffix_df = members_df.where(is_suffix).select(
        F.col("owner").alias("holder"), "item", "at"
    )
    partner_items_df = members_df.select(
        F.col("owner").alias("partner"), "item", F.col("at").alias("partner_at")
    )
    partner = F.when(F.col("holder") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    probe_df = join_lookup(pairs_df, suffix_df, "holder", "left").withColumn(
        "partner", partner
    )
    suffix_overlap = F.count_if(F.abs(F.col("at") - F.col("partner_at")) <= max_gap)
    return (
        join_lookup(probe_df, partner_items_df, ["partner", "item"], "left")
        .groupBy("a", "b", "size_a", "size_b")
        .agg((F.max("met") + suffix_overlap).alias("shared"))
        .select("a", "b", "shared", "size_a", "size_b")
    )
