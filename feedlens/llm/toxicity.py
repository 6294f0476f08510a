"""Score document toxicity with ordinal regression on word and word-stem features.

Features are binary and not normalized by text length, so a few abusive words are not diluted in a long document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import with_computed_columns
from feedlens.llm.columns import text_or_empty
from feedlens.llm.ordinal import fit_ordinal, compute_scores, sigmoid
from feedlens.llm.words import ALPHANUMERIC, Ragged, Words, text_bytes
from feedlens.plans.workspace import ScratchTable

STEM_BYTES = 6

# Minimum z-score for feature selection: standard errors by which a feature's mean grade must exceed the overall mean.
MIN_EVIDENCE = 3.0


@dataclass(frozen=True)
class SeverityModel:
    """Sorted hashes of the selected features (``cues``), their weights, the grades and the thresholds between grades."""

    cues: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        scores = compute_scores(
            _lookup_feature_indices(_extract_features(texts), self.cues), self.weights
        )
        return -np.diff(sigmoid(scores[:, None] - self.thresholds), prepend=1, append=0)


def fit_severity_model(
    examples: DataFrame,
    top_grade_steps: int = 1,
    max_examples: int = 20_000,
    max_features: int = 2_048,
    penalty: float = 0.5,
) -> SeverityModel:
    """Fit a model on the ``text`` and integer ``label`` columns, where 0 is harmless and higher grades are more toxic.

    Binary labels carry no severity information. With ``top_grade_steps`` above 1, examples of the highest grade are
    ranked by an initial fit and split by quantile into that many grades, and the model is refitted.

    Training uses at most ``max_examples`` distinct examples, sampled by hash. Spark selects the ``max_features``
    features most strongly associated with high grades, and only their occurrences in the sample are collected to the
    driver. Unlabelled examples are ignored. If only one grade remains, the model always predicts it; if none remains,
    it predicts grade 0.
    """
    texts = examples.where(F.isnotnull("label")).select(
        text_or_empty("text").alias("text"), F.col("label").cast("int")
    )
    featurized = with_computed_columns(
        texts,
        F.col("text"),
        lambda batch: [_extract_features(batch).distinct().to_arrow()],
        "features array<long>",
    )
    feature_table = ScratchTable(
        featurized.select(
            "label", "features", F.xxhash64("label", "features").alias("key")
        )
    )
    sampled_keys = (
        feature_table.rows.select("key").distinct().orderBy("key").limit(max_examples)
    )
    sample = ScratchTable(
        feature_table.rows.join(F.broadcast(sampled_keys), "key").dropDuplicates(
            ["key"]
        ),
        size=F.count("*"),
        mean=F.avg("label"),
        variance=F.var_pop("label"),
    )
    feature_table.discard()
    vocabulary = _select_features(sample.rows, max_features, **sample.measured)
    feature_indices, grades = _collect_training_data(sample.rows, vocabulary)
    sample.discard()

    model = _fit_model(feature_indices, grades, vocabulary, penalty)
    if top_grade_steps > 1 and len(model.grades) > 1:
        is_top_grade = grades == grades.max()
        scores = compute_scores(feature_indices, model.weights)
        bin_edges = np.quantile(
            scores[is_top_grade], np.arange(1, top_grade_steps) / top_grade_steps
        )
        model = _fit_model(
            feature_indices,
            grades + is_top_grade * np.searchsorted(bin_edges, scores),
            vocabulary,
            penalty,
        )
    is_active = model.weights > 0
    return SeverityModel(
        vocabulary[is_active], model.weights[is_active], model.grades, model.thresholds
    )


def score_toxicity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade), ``p_toxic`` and a ``toxic`` flag to each document.

    ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is true when it is at least ``cutoff``. Null and
    empty texts get the minimum score, like any text with no selected features. All rows are preserved, including
    duplicates, and existing columns with these names are overwritten. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> tuple:
        probabilities = model.grade_probabilities(texts)
        median = model.grades[(probabilities.cumsum(axis=1) > 0.5).argmax(axis=1)]
        p_toxic = probabilities[:, model.grades > 0].sum(axis=1).clip(0, 1)
        return probabilities @ model.grades, median, p_toxic, p_toxic >= cutoff

    return with_computed_columns(
        docs,
        text_or_empty(text_col),
        score_batch,
        "severity double, grade int, p_toxic double, toxic boolean",
    )


def _extract_features(texts: pa.Array) -> Ragged:
    words = Words(text_bytes(texts), ALPHANUMERIC)
    word_hashes = words.hashes()
    stem_hashes = words.hashes(STEM_BYTES)
    return Ragged(
        np.column_stack([word_hashes.values, stem_hashes.values]).ravel(),
        2 * word_hashes.bounds,
    )


def _lookup_feature_indices(features: Ragged, vocabulary: np.ndarray) -> Ragged:
    """Map each text's features to distinct ``vocabulary`` indices, dropping out-of-vocabulary features."""
    # Few features are in the vocabulary, and a lookup table on the low 16 bits rejects the rest faster than a search.
    prefilter = np.zeros(1 << 16, bool)
    prefilter[vocabulary.astype(np.uint16)] = True
    features = features.where(prefilter[features.values.astype(np.uint16)])
    indices = np.searchsorted(vocabulary[:-1], features.values)
    return (
        Ragged(indices, features.bounds)
        .where(vocabulary[indices] == features.values)
        .distinct()
    )


def _select_features(
    sample: DataFrame,
    max_features: int,
    size: int,
    mean: float | None,
    variance: float | None,
) -> np.ndarray:
    if not variance:
        return np.zeros(0, np.int64)
    doc_freq = F.count("*")
    z_score = F.try_divide(
        F.sum("label") - doc_freq * mean,
        F.sqrt(variance * doc_freq * (1 - doc_freq / size)),
    )
    top_features = (
        sample.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(doc_freq.alias("holders"), z_score.alias("evidence"))
        .where((F.col("holders") > 1) & (F.col("evidence") >= MIN_EVIDENCE))
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
    )
    return np.sort(
        np.array([row["feature"] for row in top_features.collect()], np.int64)
    )


def _collect_training_data(
    sample: DataFrame, vocabulary: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    def lookup_batch(features: pa.Array) -> list[pa.Array]:
        return [
            _lookup_feature_indices(Ragged.from_arrow(features), vocabulary).to_arrow()
        ]

    indexed = with_computed_columns(
        sample, F.col("features"), lookup_batch, "cues array<int>"
    )
    table = indexed.select("key", "label", "cues").toArrow().sort_by("key")
    return Ragged.from_arrow(table["cues"].combine_chunks()), table["label"].to_numpy()


def _fit_model(
    feature_indices: Ragged, grades: np.ndarray, vocabulary: np.ndarray, penalty: float
) -> SeverityModel:
    unique_grades, levels = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_ordinal(feature_indices, levels, len(vocabulary), penalty)
    return SeverityModel(
        vocabulary,
        weights,
        unique_grades if len(unique_grades) else np.zeros(1, int),
        thresholds,
    )
