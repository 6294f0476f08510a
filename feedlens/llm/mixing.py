"""Sample sources to target weights with exact word budgets.

Each document gets a hash-based sampling key. Rows are range-partitioned and sorted by source and key, so a large
source spans many tasks, and running totals of size are computed across partitions. Each source contributes as many
full epochs as fit its budget, then documents in key order until the budget is exhausted. Only built-in Spark
functions are used; the sort carries sizes rather than text, and the source list is never collected to the driver.

Documents have ``doc_id``, ``text`` and ``source`` columns. Size is the whitespace-delimited word count, or 0 for null
text. Null sources and ids are treated as ordinary values. Duplicate rows are counted separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.columns import BLANKS, text_or_empty, words_of
from feedlens.plans.joins import join_lookup
from feedlens.plans.ranking import running_totals
from feedlens.plans.workspace import materialize


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked, _ = running_totals(sources, [F.asc_nulls_last("source")], rank=F.lit(1))
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        weights[((F.col("rank") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source``, ``source_size``, ``target`` and ``taken`` (words sampled).

    The budget is ``budget_share`` of the total word count, allocated to sources by their ``weight`` in ``weights``.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Sources
    without a positive weight contribute nothing. Per source, ``taken`` sums to the target rounded to a whole word.
    Only the ``doc_id``, ``text`` and ``source`` columns of ``docs`` are read.
    """
    plan = _build_mix_plan(docs, weights, budget_share, max_epochs, seed)
    return plan.select("doc_id", "size", "source", "source_size", "target", "taken")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, emitting a document with all its columns each time it is sampled.

    At most one document per source is truncated to fit the word budget. The plan is aggregated to one row per source,
    holding its full epoch count and cutoff, so each document's repeat count needs only a per-source lookup.
    """
    plan = _build_mix_plan(docs, weights, budget_share, max_epochs, seed).where(
        F.col("taken") > 0
    )
    candidate = F.when(
        F.col("words_left") > 0,
        F.struct(F.struct("key", "doc_id").alias("place"), "words_left", "size"),
    )
    cutoffs = materialize(
        plan.groupBy("origin").agg(
            F.max("epochs").alias("epochs"), F.max(candidate).alias("cut")
        )
    )
    keyed_docs = docs.where(F.col("text").rlike(f"[^{BLANKS}]")).select(
        F.struct("source").alias("origin"),
        F.struct(_sampling_key(seed).alias("key"), "doc_id").alias("place"),
        F.struct("*").alias("row"),
    )
    keyed_docs = join_lookup(keyed_docs, cutoffs, "origin")

    sort_key = F.col("place")
    cutoff_key = F.col("cut.place")
    n_copies = F.col("epochs") + F.when(sort_key < cutoff_key, 1).otherwise(0)
    full_docs = keyed_docs.select(
        "row", F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
    ).select("row")
    return full_docs.union(
        _fill_remaining_budget(keyed_docs.where(sort_key == cutoff_key))
    ).select("row.*")


def _fill_remaining_budget(cutoff_docs: DataFrame) -> DataFrame:
    """Fill each source's remaining word budget from the document at its cutoff, which may have duplicate rows."""
    size = F.col("cut.size")
    text = F.col("row.text")
    words_left = F.col("words_left")
    words_left_per_copy = F.explode(F.sequence("cut.words_left", F.lit(1), -size))
    copies = cutoff_docs.dropDuplicates(["origin"]).withColumn(
        "words_left", words_left_per_copy
    )
    sampled_text = F.when(words_left >= size, text).otherwise(
        _first_words(text, words_left.cast("int"))
    )
    return copies.select(F.col("row").withField("text", sampled_text).alias("row"))


def _sampling_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "source", "text")


def _first_words(text: Column, n_words: Column) -> Column:
    return F.array_join(
        F.slice(F.split(text, f"(?<=[^{BLANKS}])(?=[{BLANKS}])"), 1, n_words), ""
    )


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int, seed: int
) -> DataFrame:
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget cannot be negative, and a source needs at least one epoch"
        )
    size = F.size(words_of(text_or_empty("text"))).cast("long")
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", _sampling_key(seed).alias("key"), size.alias("size")
        )
    )
    sorted_docs, totals = running_totals(
        doc_sizes, ["source", "key", "doc_id"], end=F.col("size")
    )

    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, _ = running_totals(
        materialize(sources), ["source"], source_end=F.col("source_size")
    )
    source_weights = weights.groupBy(source_key).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = sources.select(source_key, "source_size", "source_end").join(
        source_weights, "origin", "left"
    )
    targets = _with_targets(
        materialize(sources), budget_share * totals["end"], max_epochs
    )

    size = F.col("size")
    source_size = F.col("source_size")
    budget = F.round("target").cast("long")
    word_offset = F.col("end") - size - (F.col("source_end") - source_size)
    # The source's full epoch count, and the budget remaining at this row in the final partial epoch.
    epochs = F.when(size > 0, F.call_function("div", budget, source_size)).otherwise(0)
    words_left = F.when(
        size > 0, F.greatest(budget % source_size - word_offset, F.lit(0))
    ).otherwise(0)
    return join_lookup(
        sorted_docs.select("*", source_key), targets, "origin"
    ).withColumns(
        {
            "epochs": epochs,
            "words_left": words_left,
            "taken": epochs * size + F.least(size, words_left),
        }
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common scale factor, capped at its capacity.

    Sources saturate in order of capacity / weight. Assuming that exactly the sources before a given one are saturated
    gives a lower bound on the scale factor. One of these bounds is exact, so the scale factor is their maximum.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    cumulative, totals = running_totals(
        sources.where(weight > 0),
        [capacity / weight, "origin"],
        capacities=capacity,
        weights=weight,
    )
    remaining_budget = budget - (F.col("capacities") - capacity)
    remaining_weight = F.greatest(
        totals["weights"] - (F.col("weights") - weight), weight
    )
    scale = cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.when(weight > 0, F.least(weight * scale, capacity)).otherwise(0.0)
    )
