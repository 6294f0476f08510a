"""A quality classifier learnt from trusted documents and the unlabelled corpus, without any example of a bad one.

It minimizes the non-negative unbiased risk of Kiryo, Niu, du Plessis and Sugiyama (2017)::

    prior * E_trusted[loss as good] + max(0, E_corpus[loss as bad] - prior * E_trusted[loss as bad])

where the prior is the share of good documents in the corpus. With a linear model and the logistic loss this is the
larger of two convex functions, which Newton's method minimizes in a few steps. Texts are read once. Each step is
one pass over the features of all documents, and only sums of a fixed size leave the executors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm import style
from feedlens.llm.batches import with_computed_columns
from feedlens.llm.columns import text_or_empty, with_struct_fields
from feedlens.llm.ordinal import sigmoid

# A constant 1 is appended to the features; its weight is the intercept.
_WIDTH = style.NUM_FEATURES + 1
_SCORE_BINS = np.linspace(-8, 8, 801)
_MIN_SPREAD = 0.01
_MIN_GAIN = 1e-4
_MAX_PASSES = 40


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per style feature, an intercept, and the class prior used in training."""

    weights: tuple[float, ...]
    intercept: float
    prior: float


def with_style_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace the ``style`` feature vector column. Write the result to a table before fitting on it."""
    return with_computed_columns(
        docs,
        text_or_empty(text),
        lambda texts: [list(style.style_features(texts))],
        "style array<double>",
    )


def fit_quality_model(
    trusted_df: DataFrame,
    corpus_df: DataFrame,
    prior: float | None = None,
    ridge: float = 1e-3,
) -> QualityModel:
    """Fit a model on the ``style`` features of all trusted and corpus documents; the two inputs may overlap.

    ``prior`` is estimated if not provided. Duplicate rows are counted each time. If either input is empty, the
    returned model scores every text 0.5.
    """
    train_df = trusted_df.select("style", F.lit(True).alias("trusted")).union(
        corpus_df.select("style", F.lit(False))
    )
    moments = _sums(train_df, lambda features: features.T @ features).reshape(
        2, _WIDTH, _WIDTH
    )
    counts = moments[:, -1, -1]
    if not counts.all():
        return QualityModel(
            (0.0,) * style.NUM_FEATURES, 0.0, 0.5 if prior is None else prior
        )
    trusted_moments, corpus_moments = moments / counts[:, None, None]

    # Scaling the L2 penalty by each feature's variance is equivalent to standardizing the features.
    variances = np.maximum(
        corpus_moments.diagonal() - corpus_moments[-1] ** 2, _MIN_SPREAD**2
    )
    penalty = np.diag(np.append(variances[:-1], 1e-6)) * (ridge + 1 / counts[0])
    if prior is None:
        density_ratio = np.linalg.solve(corpus_moments + penalty, trusted_moments[-1])
        prior = _estimate_prior(train_df, density_ratio)
    weights = _minimize_risk(train_df, counts, prior, penalty).round(8).tolist()
    return QualityModel(tuple(weights[:-1]), weights[-1], prior)


def score_quality(
    features_df: DataFrame, model: QualityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= cutoff``) to the output of :func:`with_style_features`.

    Null and empty texts also have features, so they are scored too. All rows are preserved, including duplicates,
    and existing columns with these names are overwritten.
    """
    terms = (F.col("style")[idx] * weight for idx, weight in enumerate(model.weights))
    score = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return with_struct_fields(
        features_df,
        F.struct(
            score.alias("score"), (score >= cutoff).cast("int").alias("predicted")
        ),
    )


def _sums(
    train_df: DataFrame, stat_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``stat_fn`` over feature batches. Row 0 holds the totals for trusted documents, row 1 for the corpus."""
    shape = (2, stat_fn(np.zeros((0, _WIDTH))).size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = (
                batch["style"].flatten().to_numpy().reshape(-1, style.NUM_FEATURES)
            )
            design_matrix = np.column_stack([features, np.ones(len(features))])
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            sums += [
                stat_fn(design_matrix[is_trusted]).ravel(),
                stat_fn(design_matrix[~is_trusted]).ravel(),
            ]
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = train_df.mapInArrow(sum_partition, "place long, value double")
    totals = np.zeros(shape)
    for idx, total in partial_sums.groupBy("place").sum("value").collect():
        totals.flat[idx] = total
    return totals


def _estimate_prior(train_df: DataFrame, weights: np.ndarray) -> float:
    """Estimate the class prior by best-bin estimation (Garg, Wu, Smola, Balakrishnan and Lipton, 2021).

    ``weights`` must score good texts higher. Above a score that no bad document reaches, the corpus fraction equals
    the prior times the trusted fraction. Overestimating the prior causes false positives while underestimating it
    does little harm, so the estimation error is subtracted.
    """

    def compute_histogram(features: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.digitize(features @ weights, _SCORE_BINS), minlength=len(_SCORE_BINS) + 1
        )

    tail_counts = _sums(train_df, compute_histogram)[:, ::-1].cumsum(axis=1)
    tail_counts = tail_counts[:, tail_counts[0] > 0]
    trusted_fraction, corpus_fraction = tail_counts / tail_counts[:, -1:]
    error = np.sqrt(1 / tail_counts[:, -1]).sum() / 2
    best_bin = np.argmin((corpus_fraction + 2 * error) / trusted_fraction)
    return float(
        np.clip(
            (corpus_fraction[best_bin] - error) / trusted_fraction[best_bin], 0.01, 0.99
        )
    )


class _Expansion(NamedTuple):
    """Second-order Taylor expansion: a function's value, gradient and Hessian at a point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray) -> "_Expansion":
        return cls(
            packed[0],
            packed[1 : _WIDTH + 1],
            packed[_WIDTH + 1 :].reshape(_WIDTH, _WIDTH),
        )

    def pack(self) -> np.ndarray:
        return np.concatenate([[self.value], self.gradient, self.hessian.ravel()])


def _logistic_loss(features: np.ndarray, weights: np.ndarray, label: int) -> np.ndarray:
    """Return the packed loss, gradient and Hessian with every row assigned ``label`` (1 for good, -1 for bad)."""
    neg_margins = -label * (features @ weights)
    error_probs = sigmoid(neg_margins)
    hessian = features.T * (error_probs * (1 - error_probs)) @ features
    return _Expansion(
        np.logaddexp(0, neg_margins).sum(), -label * error_probs @ features, hessian
    ).pack()


def _compute_risks(
    train_df: DataFrame,
    counts: np.ndarray,
    prior: float,
    penalty: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return packed expansions of the regularized risk for both branches of the ``max``; the larger is the true risk."""
    losses = _sums(
        train_df,
        lambda features: np.stack(
            [_logistic_loss(features, weights, label) for label in (1, -1)]
        ),
    )
    (trusted_pos_loss, trusted_neg_loss), (_, corpus_neg_loss) = (
        losses / counts[:, None]
    ).reshape(2, 2, -1)
    clamped = (
        prior * trusted_pos_loss
        + _Expansion(weights @ penalty @ weights / 2, penalty @ weights, penalty).pack()
    )
    return np.stack([clamped, clamped + corpus_neg_loss - prior * trusted_neg_loss])


def _newton_step(risks: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the predicted risk after a Newton step, and the step itself.

    By duality, the minimum of the maximum of two convex functions is the highest minimum of their convex combinations.
    """
    mixtures = (
        _Expansion.unpack((1 - alpha) * risks[0] + alpha * risks[1])
        for alpha in np.linspace(0, 1, 201)
    )
    steps = (
        (mixture, -np.linalg.solve(mixture.hessian, mixture.gradient))
        for mixture in mixtures
    )
    return max(
        ((mix.value + mix.gradient @ step / 2, step) for mix, step in steps),
        key=lambda candidate: candidate[0],
    )


def _minimize_risk(
    train_df: DataFrame, counts: np.ndarray, prior: float, penalty: np.ndarray
) -> np.ndarray:
    weights = np.zeros(_WIDTH)
    step = np.zeros(_WIDTH)
    best_risk = np.inf
    for _ in range(_MAX_PASSES):
        risks = _compute_risks(train_df, counts, prior, penalty, weights + step)
        if risks[:, 0].max() >= best_risk:
            step = step / 2
            continue
        weights = weights + step
        best_risk = risks[:, 0].max()
        predicted_risk, step = _newton_step(risks)
        if best_risk - predicted_risk < _MIN_GAIN:
            break
    return weights
