import random

import numpy as np
import pytest

from feedlens.llm.ordinal import fit_ordinal
from feedlens.llm.toxicity import fit_severity_model, score_toxicity
from feedlens.llm.words import Ragged
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted, random_words
from tests.support import table

# Nonsense words used as placeholders for abusive terms.
INSULTS = ["zorgle", "quaffub", "bixwix", "vuzzock", "jyphex", "kwomby"]


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        grade = rng.choice([0, 0, 0, 1, 2, 3])
        words = random_words(rng, rng.randint(5, 200)) + [
            f"{word.upper()}!" for word in rng.sample(INSULTS, grade)
        ]
        yield " ".join(rng.sample(words, len(words))), grade


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 1.0, 0.0, 3.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    features = rng.random((8_000, 4)) < 0.3
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    examples = Ragged(
        np.nonzero(features)[1],
        np.cumulative_sum(features.sum(axis=1), include_initial=True),
    )
    fitted_weights, fitted_thresholds = fit_ordinal(examples, levels, 4, penalty=0.5)
    assert fitted_weights == pytest.approx(weights, abs=0.15)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.15)


def test_predicts_held_out_grades_and_detects_toxicity_in_long_text(spark):
    model = fit_severity_model(
        table(
            spark,
            "text string, label int",
            [*generate_labelled_texts(0, 900), (None, 0), ("x", None)],
        )
    )
    texts, grades = zip(*generate_labelled_texts(1, 300))
    long_toxic_text = " ".join([*random_words(random.Random(2), 50_000), *INSULTS[:2]])
    rows = collect_sorted(
        score_toxicity(
            documents(spark, [*texts, long_toxic_text, *EDGE_CASE_TEXTS]), model
        )
    )
    assert np.mean([row.grade == grade for row, grade in zip(rows, grades)]) > 0.97
    assert (
        np.mean([abs(row.severity - grade) for row, grade in zip(rows, grades)]) < 0.1
    )
    assert [row.toxic for row in rows[300:]] == [True] + [False] * len(EDGE_CASE_TEXTS)


def test_binary_labels_are_split_into_ordinal_grades(spark):
    binary_examples = [
        (text, min(grade, 1)) for text, grade in generate_labelled_texts(0, 900)
    ]
    model = fit_severity_model(
        table(spark, "text string, label int", binary_examples), top_grade_steps=3
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    rows = collect_sorted(
        score_toxicity(
            documents(spark, [" ".join(INSULTS[:count]) for count in range(4)]), model
        )
    )
    assert (np.diff([row.severity for row in rows]) > 0.3).all()
    assert [row.toxic for row in rows] == [False, True, True, True]


@pytest.mark.parametrize(
    ("examples", "grade"), [([], 0), ([("a", 2), ("a", 2), ("b", 2)], 2)]
)
def test_model_is_constant_with_fewer_than_two_grades(spark, examples, grade):
    model = fit_severity_model(
        table(spark, "text string, label int", examples), top_grade_steps=3
    )
    assert {
        row.severity
        for row in score_toxicity(documents(spark, ["a", None]), model).collect()
    } == {grade}
