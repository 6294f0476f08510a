"""Online variational Bayes for latent Dirichlet allocation (Hoffman, Blei and Bach, 2010), for many short texts.

MLlib's ``LDA`` runs inference one document at a time, so overhead dominates for a ten-word document. Here each task
vectorizes inference over thousands of documents. The priors, update steps, tolerance and random draws match MLlib's
with a subsampling rate and a learning offset of 1, so the same seed produces the same model.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.workspace import materialize

_LEARNING_DECAY = 0.51
_TOLERANCE = 1e-3
_START_SHAPE = 100.0

# Run inference on slices of about this many words, so the arrays fit in the CPU cache.
_WORDS_PER_SLICE = 40_000

# Pickle this module by value, so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_topic_distributions(
    documents: DataFrame, themes: int, width: int, iterations: int, seed: int
) -> DataFrame:
    """Fit LDA with ``themes`` topics and return each document's ``id``, ``words`` and topic distribution (``mix``).

    Words are hashed to ``width`` features. Each task loads a whole partition into memory, so partition sizes must be
    bounded. A document without words gets an all-zero distribution.
    """
    spark = documents.sparkSession
    hashing_tf = HashingTF(numFeatures=width, inputCol="words", outputCol="features")
    empty_doc = spark.range(1).select(F.array().cast("array<string>").alias("words"))
    initial_model = LDA(k=themes, maxIter=0, seed=seed).fit(
        hashing_tf.transform(empty_doc)
    )
    vectors = hashing_tf.transform(documents).withColumn(
        "features", F.unwrap_udt("features")
    )
    term_counts = vectors.select(
        "id", "words", "features.indices", "features.values"
    ).persist()
    try:
        weights = _fit_topic_weights(
            term_counts, initial_model.topicsMatrix().toArray().T, iterations, seed
        )
        initial_weights = _initial_topic_weights(
            spark, themes, initial_model._java_obj.oldLocalModel().seed()
        )
        infer_topics = partial(
            _infer_batches, _word_probabilities(weights), initial_weights
        )
        schema = documents.select(
            "id", "words", F.lit(None).cast("array<double>").alias("mix")
        ).schema
        return materialize(term_counts.mapInArrow(infer_topics, schema))
    finally:
        term_counts.unpersist()


def _fit_topic_weights(
    term_counts: DataFrame, weights: np.ndarray, iterations: int, seed: int
) -> np.ndarray:
    """Iteratively update the topic-word weights from the sufficient statistics of a bootstrap sample of the corpus."""
    spark = term_counts.sparkSession
    num_topics = len(weights)
    num_partitions = term_counts.rdd.getNumPartitions()
    rng = spark._jvm.java.util.Random(seed)
    # Skip the first seed, which was used to initialize the weights.
    _, *seeds = (rng.nextLong() for _ in range(1 + 2 * iterations))
    columns = [f"uses_{topic}" for topic in range(num_topics)]
    schema = ", ".join(["feature long", *(f"{column} double" for column in columns)])
    num_updates = 0
    for _ in range(iterations):
        sample = (
            term_counts.drop("words")
            .sample(True, 1.0, seeds.pop(0))
            .withColumn("part", F.spark_partition_id())
        )
        initial_weights = [
            _initial_topic_weights(spark, num_topics, seeds[0] + partition)
            for partition in range(num_partitions)
        ]
        compute_stats = partial(
            _compute_sufficient_stats,
            _word_probabilities(weights),
            initial_weights,
            ["feature", *columns],
        )
        totals = (
            sample.mapInArrow(compute_stats, schema)
            .groupBy("feature")
            .sum(*columns)
            .toArrow()
        )
        if not len(totals):
            continue
        seeds.pop(0)
        num_updates += 1
        features, *sums = (column.to_numpy() for column in totals.columns)
        stats = np.zeros_like(weights)
        stats[:, features] = sums
        learning_rate = (1 + num_updates) ** -_LEARNING_DECAY
        weights = (1 - learning_rate) * weights + learning_rate * (
            stats + 1 / num_topics
        )
    return weights


def _initial_topic_weights(spark: SparkSession, themes: int, seed: int) -> np.ndarray:
    """Draw near-uniform initial document-topic weights with the same random generator as MLlib."""
    rng_class = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_halves[0], seed_halves[1] = np.array([seed], ">i8").view(">i4").tolist()
    distributions = spark._jvm.breeze.stats.distributions
    gamma = distributions.Gamma(
        _START_SHAPE, 1 / _START_SHAPE, distributions.RandBasis(rng_class(seed_halves))
    )
    return np.array([gamma.draw() for _ in range(themes)])


def _compute_sufficient_stats(
    chances: np.ndarray,
    starts: list[np.ndarray],
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's expected topic-feature counts. Documents sampled repeatedly are inferred only once."""
    if not (batches := list(batches)):
        return
    texts = pa.concat_batches(batches)
    ids = texts["id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    _, first_indices, sample_counts = np.unique(
        ids, return_index=True, return_counts=True
    )
    stats = np.zeros(chances.shape)
    for rows, features, counts in _iter_padded_slices(texts.take(first_indices)):
        word_probs = chances.take(features, axis=1)
        exp_elog_theta = _exp_digamma(
            _infer_topic_weights(word_probs, counts, starts[texts["part"][0].as_py()])
        )
        expected_counts = (
            word_probs
            * exp_elog_theta[:, None]
            * (
                _normalize_counts(word_probs, counts, exp_elog_theta)
                * sample_counts[rows]
            )
        )
        for topic_stats, topic_counts in zip(stats, expected_counts):
            np.add.at(topic_stats, features.ravel(), topic_counts.ravel())
    # Always emit feature 0, to distinguish a sample of empty documents from an empty sample.
    output_features = np.union1d(0, np.flatnonzero(stats.any(axis=0)))
    yield pa.record_batch([output_features, *stats[:, output_features]], names)


def _infer_batches(
    chances: np.ndarray, start: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distributions = np.zeros((len(batch), len(start)))
        for rows, features, counts in _iter_padded_slices(batch):
            weights = _infer_topic_weights(
                chances.take(features, axis=1), counts, start
            )
            distributions[rows] = (weights / weights.sum(axis=0)).T
        distribution_array = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(start), distributions.ravel()
        )
        yield batch.select(["id", "words"]).append_column("mix", distribution_array)


def _iter_padded_slices(
    texts: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, features and zero-padded counts for documents of similar length, one column per document."""
    offsets = texts["indices"].offsets.to_numpy()
    features, counts = (
        texts[name].flatten().to_numpy() for name in ("indices", "values")
    )
    sizes = np.diff(offsets)
    remaining = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
    while len(remaining):
        positions = np.arange(sizes[remaining[0]])[:, None]
        rows, remaining = np.split(
            remaining, [max(1, _WORDS_PER_SLICE // len(positions))]
        )
        flat_indices = (
            offsets[rows] - offsets[0] + np.minimum(positions, sizes[rows] - 1)
        )
        yield rows, features[flat_indices], counts[flat_indices] * (
            positions < sizes[rows]
        )


def _infer_topic_weights(
    word_probs: np.ndarray, counts: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Iterate each document's topic weights to convergence, given the per-topic probabilities of its words."""
    num_topics, _, num_docs = word_probs.shape
    weights, final_weights = np.repeat(start[:, None], num_docs, axis=1), np.empty(
        (num_topics, num_docs)
    )
    doc_indices, is_active = np.arange(num_docs), np.ones(num_docs, bool)
    while len(doc_indices):
        exp_elog_theta = _exp_digamma(weights)
        previous, weights = (
            weights,
            exp_elog_theta
            * np.einsum(
                "kwt,wt->kt",
                word_probs,
                _normalize_counts(word_probs, counts, exp_elog_theta),
            )
            + 1 / num_topics,
        )
        converged = np.flatnonzero(
            is_active
            & ~(np.abs(weights - previous).sum(axis=0) / num_topics > _TOLERANCE)
        )
        final_weights[:, doc_indices[converged]], is_active[converged] = (
            weights[:, converged],
            False,
        )
        # Dropping converged documents copies the rest, so compact only once at least a third have converged.
        if 3 * len(active_indices := np.flatnonzero(is_active)) <= 2 * len(doc_indices):
            word_probs, counts, weights, doc_indices, is_active = (
                values.take(active_indices, axis=-1)
                for values in (word_probs, counts, weights, doc_indices, is_active)
            )
    return final_weights


def _normalize_counts(
    word_probs: np.ndarray, counts: np.ndarray, exp_elog_theta: np.ndarray
) -> np.ndarray:
    return counts / (np.einsum("kwt,kt->wt", word_probs, exp_elog_theta) + 1e-100)


def _word_probabilities(weights: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        _exp_digamma(weights) / _exp_digamma(weights.sum(axis=1, keepdims=True))
    )


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(values))`` using the asymptotic series at ``values + 6``.

    The six reciprocal terms of the digamma recurrence are summed in pairs and subtracted to undo the shift.
    """
    shifted = values + 6
    product = values * (values + 5)
    inverse = 1 / shifted
    inverse_squared = inverse * inverse
    series = np.zeros_like(values)
    for coefficient in (
        -1 / 12,
        691 / 32760,
        -1 / 132,
        1 / 240,
        -1 / 252,
        1 / 120,
        -1 / 12,
    ):
        series += coefficient
        series *= inverse_squared
    series -= 0.5 * inverse + (2 * values + 5) * (
        1 / product + 1 / (product + 4) + 1 / (product + 6)
    )
    return shifted * np.exp(series)
