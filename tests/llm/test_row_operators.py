"""Tests that all row-level operators handle duplicate rows, column name collisions and empty tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import bpe, style
from feedlens.llm.corpus import load_tokenizer
from feedlens.llm.licenses import scan_licenses
from feedlens.llm.quality_classifier import (
    QualityModel,
    score_quality,
    with_style_features,
)
from feedlens.llm.quality_rules import LikelihoodRatios, apply_quality_rules
from feedlens.llm.secrets import redact_secrets, scan_secrets
from feedlens.llm.toxicity import SeverityModel, score_toxicity
from tests.support import table

OPERATORS = {
    "toxicity": lambda docs: score_toxicity(
        docs, SeverityModel(np.array([1]), np.ones(1), np.arange(2), np.ones(1))
    ),
    "licenses": scan_licenses,
    "quality rules": lambda docs: apply_quality_rules(
        docs, LikelihoodRatios((0.5, -0.5))
    ),
    "quality classifier": lambda docs: score_quality(
        with_style_features(docs), QualityModel((1.0,) * style.NUM_FEATURES, 0.0, 0.5)
    ),
    "encoding": lambda docs: bpe.encode(docs, load_tokenizer()),
    "secrets": scan_secrets,
    "redaction": redact_secrets,
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_preserves_input_rows_and_columns_and_overwrites_colliding_columns(
    spark, operator
):
    rows = [(1, "same text", 1, 2), (1, "same text", 1, 2), (None, None, None, None)]
    docs = table(spark, "doc_id long, text string, `a.b` int, col int", rows)
    baseline = operator(docs)
    baseline_rows = baseline.collect()
    assert [row[:4] for row in baseline_rows] == rows and baseline_rows[
        0
    ] == baseline_rows[1]

    collision_result = operator(
        docs.withColumns(
            {name.upper(): F.lit("clash") for name in baseline.columns[4:]}
        )
    )
    assert [row.asDict() for row in collision_result.collect()] == [
        row.asDict() for row in baseline_rows
    ]

    empty_result = operator(table(spark, docs.schema, []))
    assert empty_result.columns == baseline.columns and not empty_result.collect()
