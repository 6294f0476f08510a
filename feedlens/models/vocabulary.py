"""Propose slang and spelling variants for the lexicon based on word co-occurrence.

Each word is represented by a vector of its positive pointwise mutual information (PPMI) with its context words,
which performs about as well as trained embeddings (Levy, Goldberg and Dagan, 2015). The vectors are stored as a
sparse table, so neither the vocabulary nor a model has to fit on one machine, and the result is deterministic.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.lexicon import Lexicon
from feedlens.functions.text import content_words
from feedlens.plans.joins import join_lookup
from feedlens.plans.ranking import ranking_order, top_per_group
from feedlens.plans.rows import explode_variants
from feedlens.plans.workspace import materialize

# Smoothing exponent for the context distribution, so that rare context words do not dominate the vectors.
_SMOOTHING = 0.75


def _tokenize_with_lexicon(text_col: str, lexicon: Lexicon) -> Column:
    """Tokenize a text column, treating each multi-word lexicon term as a single token."""
    phrases = sorted(
        (term for term in lexicon.terms if " " in term), key=len, reverse=True
    )
    pattern = "|".join(
        [*(f"{re.escape(phrase)}(?![^ ])" for phrase in phrases), "[^ ]+"]
    )
    return F.regexp_extract_all(
        F.array_join(content_words(text_col), " "), F.lit(pattern), 0
    )


def word_vectors(
    sentences: DataFrame, window_size: int = 2, min_count: int = 2
) -> DataFrame:
    """Build PPMI vectors from the ``words`` arrays, one (``word``, ``context``, ``weight``) row per non-zero entry."""

    def zip_with_offset(offset: int) -> Column:
        shifted = F.slice("words", offset + 1, F.size("words"))
        return F.arrays_zip(F.col("words").alias("first"), shifted.alias("second"))

    first, second = F.col("first"), F.col("second")
    window_pairs = F.concat(*map(zip_with_offset, range(1, window_size + 1)))
    pairs = sentences.select(F.inline(window_pairs)).where(F.isnotnull(second))
    symmetric_pairs = explode_variants(
        {"word": first, "context": second}, {"word": second, "context": first}
    )
    counts = materialize(
        pairs.select(symmetric_pairs).groupBy("word", "context").count()
    )
    totals = materialize(counts.groupBy("word").agg(F.sum("count").alias("total")))

    smoothed = F.col("total") ** _SMOOTHING
    context_probs = totals.select(
        "word", smoothed / totals.agg(F.sum(smoothed)).scalar()
    ).toDF("context", "chance")
    pair_stats = join_lookup(
        join_lookup(counts.where(F.col("count") >= min_count), totals, "word"),
        context_probs,
        "context",
    )
    pmi = F.log(F.col("count") / F.col("total") / F.col("chance"))
    return pair_stats.select("word", "context", pmi.alias("weight")).where(
        F.col("weight") > 0
    )


def propose_terms(
    statuses: DataFrame, lexicon: Lexicon, top_n: int = 10, min_texts: int = 5
) -> DataFrame:
    """Return the most similar non-lexicon words for each lexicon ``term``, ranked by cosine ``similarity``.

    Identical texts, such as redeliveries and most retweets, are deduplicated. ``texts`` counts the texts containing
    the ``candidate``. ``missed_texts`` counts those the collector currently drops, which is the potential gain from
    adding the word.
    """
    texts = statuses.where(F.isnotnull("text")).select("text").distinct()
    sentences = materialize(
        texts.select(
            _tokenize_with_lexicon("text", lexicon).alias("words"),
            lexicon.matches("text").alias("is_collected"),
        )
    )
    vectors = materialize(word_vectors(sentences))
    norms = vectors.groupBy("word").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    doc_counts = (
        sentences.select(
            F.explode(F.array_distinct("words")).alias("word"), "is_collected"
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("texts"),
            F.count_if(~F.col("is_collected")).alias("missed_texts"),
        )
        .where(F.col("texts") >= min_texts)
    )

    # Compare words with lexicon terms only, so the join fan-out per context is bounded by the lexicon size.
    is_term = F.col("word").isin(lexicon.terms)
    term_vectors = vectors.where(is_term).toDF("term", "context", "term_weight")
    dot_products = (
        join_lookup(vectors.where(~is_term), term_vectors, "context")
        .groupBy("word", "term")
        .agg(F.sum(F.col("weight") * F.col("term_weight")).alias("product"))
    )
    similarities = join_lookup(
        dot_products.join(doc_counts, "word").join(norms, "word"),
        norms.where(is_term).toDF("term", "term_norm"),
        "term",
    ).withColumn(
        "similarity", F.round(F.col("product") / F.col("norm") / F.col("term_norm"), 9)
    )
    return top_per_group(
        similarities, ["term"], ranking_order("similarity", "word"), top_n
    ).select(
        "term",
        lexicon.topic_of(F.col("term")).alias("topic"),
        "rank",
        F.col("word").alias("candidate"),
        "similarity",
        "texts",
        "missed_texts",
    )
