import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_style_features,
)
from feedlens.llm.quality_rules import (
    LikelihoodRatios,
    apply_quality_rules,
    fit_likelihood_ratios,
)
from feedlens.plans.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_words,
    words,
)
from tests.support import assert_rows, get_executed_plan

GOOD, BAD = 900, 300


@pytest.fixture(scope="module")
def corpus(spark):
    """Return clean synthetic documents followed by documents corrupted in one of four ways."""
    rng = random.Random(0)
    corruptions = [
        lambda tokens: " | ".join(tokens),
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: "### ".join(tokens),
        lambda tokens: " ".join(token for token in tokens[:4] for _ in range(25)),
    ]
    clean = [
        " ".join(random_words(rng, rng.randint(30, 200))) + "." for _ in range(GOOD)
    ]
    return documents(
        spark,
        clean
        + [
            corruptions[i % 4](random_words(rng, rng.randint(30, 200)))
            for i in range(BAD)
        ],
    )


def expected_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * repeated > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        0.0,
        failed,
        not failed,
    )


def test_metrics_match_brute_force_without_python_udfs_or_shuffle(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "A\t", "#<", "\n", " \n", "\r\n", "🙂"], k=k))
        for k in range(150)
    ]
    texts += [
        "a b c d e a b c d e " + " ".join(map(str, range(num_unique)))
        for num_unique in (39, 40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9 10",
        "ab c d e f a bc d e f",
    ]
    result = apply_quality_rules(
        documents(spark, texts), LikelihoodRatios((0.0,))
    ).drop("text")
    assert_rows(
        result, [(i, *expected_quality_metrics(text)) for i, text in enumerate(texts)]
    )
    assert (
        "Python" not in (plan := get_executed_plan(result)) and "Exchange" not in plan
    )


def test_log_ratios_match_hand_computed_values(spark):
    # Both n-grams of "a" occur once in the trusted corpus and once in the raw corpus.
    # Those of "b" occur three times, in the raw corpus only.
    ratios = fit_likelihood_ratios(
        documents(spark, ["a"]),
        documents(spark, ["a", "b", "b", "b", None]),
        smoothing=1,
    )
    rows = collect_sorted(
        apply_quality_rules(documents(spark, ["a", "b", "unseen", None]), ratios)
    )
    assert [row.log_ratio for row in rows] == pytest.approx(
        [np.log(2 / 1.25), np.log(1 / 1.75), 0, 0], abs=1e-4
    )


def test_rules_keep_clean_text_outside_trusted_set_and_drop_corrupted_text(corpus):
    ratios = fit_likelihood_ratios(corpus.where(F.col("doc_id") < 300), corpus)
    assert [
        row.kept for row in collect_sorted(apply_quality_rules(corpus, ratios))
    ] == [True] * GOOD + [False] * BAD


def test_classifier_estimates_prior_and_detects_corrupted_text_without_negative_labels(
    spark, corpus
):
    features = materialize(with_style_features(corpus))
    model = fit_quality_model(features.where(F.col("doc_id") < 300), features)
    assert model.prior == pytest.approx(GOOD / (GOOD + BAD), abs=0.08)
    predicted = [
        row.predicted
        for row in collect_sorted(score_quality(features, model, cutoff=0.3))
    ]
    assert np.mean(predicted[300:GOOD]) > 0.99 and np.mean(predicted[GOOD:]) < 0.01
    edge_case_scores = score_quality(
        with_style_features(documents(spark, EDGE_CASE_TEXTS)), model
    )
    assert all(0 <= row.score <= 1 for row in edge_case_scores.collect())


def test_both_models_are_neutral_without_trusted_texts(spark):
    empty_docs = documents(spark, [])
    raw_docs = documents(spark, ["a b", None])
    assert not any(fit_likelihood_ratios(empty_docs, raw_docs).by_bucket)
    model = fit_quality_model(
        with_style_features(empty_docs), with_style_features(raw_docs)
    )
    assert [
        row.score
        for row in score_quality(with_style_features(raw_docs), model).collect()
    ] == [0.5, 0.5]
