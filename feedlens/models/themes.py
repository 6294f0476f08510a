"""Unsupervised topic modeling of the collected tweets with latent Dirichlet allocation (LDA)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import content_words
from feedlens.models.lda import with_topic_distributions
from feedlens.plans.ranking import ranking_order, top_per_group
from feedlens.plans.sizing import partitions_for
from feedlens.plans.workspace import ScratchTable, materialize

_MIN_LETTERS = 3
_MAX_DOCUMENT_FREQUENCY = 0.3


@dataclass(frozen=True)
class Themes:
    """LDA results: ``themes`` holds the ``leading_words`` per ``theme``, ``mixes`` the theme distribution per tweet."""

    themes: DataFrame
    mixes: DataFrame


def discover_themes(
    tweets: DataFrame,
    themes: int = 8,
    num_top_words: int = 10,
    width: int = 2**15,
    iterations: int = 20,
    seed: int = 0,
) -> Themes:
    """Fit an LDA model with ``themes`` topics and infer the theme distribution of each distinct tweet.

    ``mixes`` contains the tweet ``id``, its dominant ``theme`` with that theme's ``weight`` and ``leading_words``,
    and the full distribution as ``mix``. All columns except ``id`` are null for tweets that contain only very short
    or very common words.

    Words are hashed into ``width`` features, so rare words are not dropped. Every training iteration uses the full
    dataset.
    """
    texts = tweets.groupBy("id").agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    words = F.filter(content_words("text"), lambda word: F.length(word) >= _MIN_LETTERS)
    corpus = ScratchTable(
        texts.select("id", words.alias("words")),
        tweets=F.count("*"),
        words=F.sum(F.size("words")),
    )
    if not corpus.measured["words"]:
        return _build_themes(
            corpus.rows.select("id", F.array(F.lit(0.0)).alias("mix")), []
        )

    # Size partitions by word count, since the table's byte size understates training cost. Sort for reproducibility.
    num_partitions = partitions_for(tweets.sparkSession, corpus.measured["words"])
    documents = _drop_common_words(corpus.rows, corpus.measured["tweets"]).repartition(
        num_partitions, "id"
    )
    distributions = with_topic_distributions(
        documents.sortWithinPartitions("id"), themes, width, iterations, seed
    )
    return _build_themes(
        distributions, _rank_top_words(distributions, themes, num_top_words)
    )


def _drop_common_words(documents: DataFrame, num_documents: int) -> DataFrame:
    """Drop words that exceed the maximum document frequency.

    They are safe to collect to the driver: their number is at most a small multiple of the mean words per tweet.
    """
    doc_counts = (
        documents.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    stop_words = [
        row.word
        for row in doc_counts.where(
            F.col("count") > _MAX_DOCUMENT_FREQUENCY * num_documents
        ).collect()
    ]
    return documents.withColumn(
        "words", F.filter("words", lambda word: ~word.isin(stop_words))
    )


def _rank_top_words(
    distributions: DataFrame, themes: int, top_n: int
) -> list[list[str]]:
    """Return each theme's top words, ranked by weighted count times the log of their lift over the corpus.

    Each occurrence is weighted by its tweet's theme distribution. A word is ranked only in the theme where its lift
    is highest.
    """
    word_weights = distributions.select(F.explode("words").alias("word"), "mix").select(
        "word", F.posexplode("mix")
    )
    counts = ScratchTable(
        word_weights.groupBy("word", F.col("pos").alias("theme"))
        .agg(F.sum("col").alias("uses"))
        .where(F.col("uses") > 0),
        sizes=F.array(
            *(
                F.sum(F.when(F.col("theme") == theme, F.col("uses")))
                for theme in range(themes)
            )
        ),
    )
    totals = [total or 0.0 for total in counts.measured["sizes"]]
    lift = (
        F.col("uses")
        / F.sum("uses").over(Window.partitionBy("word"))
        * sum(totals)
        / F.lit(totals)[F.col("theme")]
    )
    assignments = top_per_group(
        counts.rows.withColumn("lift", lift),
        ["word"],
        ranking_order("lift", "theme"),
        1,
    )
    scored = assignments.withColumn("weight", F.col("uses") * F.log("lift"))
    top_words = (
        top_per_group(scored, ["theme"], ranking_order("weight", "word"), top_n)
        .orderBy("rank")
        .collect()
    )
    return [
        [row.word for row in top_words if row.theme == theme] for theme in range(themes)
    ]


def _build_themes(distributions: DataFrame, top_words: list[list[str]]) -> Themes:
    words_by_theme = F.lit(top_words).cast("array<array<string>>")
    weight = F.array_max("mix")
    top_theme = (F.array_position("mix", weight) - 1).cast("int")
    mixes = distributions.withColumn("mix", F.when(weight > 0, F.col("mix"))).select(
        "id",
        top_theme.alias("theme"),
        weight.alias("weight"),
        F.get(words_by_theme, top_theme).alias("leading_words"),
        "mix",
    )
    return Themes(
        distributions.sparkSession.tvf.posexplode(words_by_theme).toDF(
            "theme", "leading_words"
        ),
        mixes,
    )
