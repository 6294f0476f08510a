import random
from collections import Counter

import pytest

from feedlens.llm.mixing import cyclic_weights, mix_sources, plan_mix
from feedlens.plans.sizing import session_settings
from tests.llm.support import collect_sorted, words
from tests.support import assert_rows, table

DOCUMENTS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = table(
        spark,
        DOCUMENTS,
        [(0, "", source) for source in ["a", None, "B", "🙂", "\uff21", "a"]],
    )
    assert_rows(
        cyclic_weights(docs, (5, 2, 1)),
        [("B", 5.0), ("a", 2.0), ("\uff21", 1.0), ("🙂", 5.0), (None, 2.0)],
    )


def test_plan_meets_exact_word_targets_regardless_of_partitioning(spark):
    sources = (
        ["tiny"] * 2 + ["small"] * 15 + ["hot"] * 160 + [None] * 20 + ["unweighted"] * 3
    )
    docs = table(
        spark,
        DOCUMENTS,
        [(i, "word " * 10, source) for i, source in enumerate(sources)],
    )
    weights = table(
        spark,
        WEIGHTS,
        [("tiny", 5.0), ("small", 2.0), ("hot", 2.0), (None, 1.0), ("absent", 9.0)],
    )
    # Of the 2000-word budget, "tiny" is capped at 60. Redistributing its excess pushes "small" over its cap of 450,
    # leaving 1490 for the other two weighted sources.
    targets = {
        "tiny": 60,
        "small": 450,
        "hot": 1490 * 2 / 3,
        None: 1490 / 3,
        "unweighted": 0,
    }
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        rows = collect_sorted(plan_mix(docs.repartition(5), weights))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.source_size for row in source_rows} == {10 * len(source_rows)}
        assert sum(row.taken for row in source_rows) == round(target)
        assert (
            max(row.taken for row in source_rows)
            - min(row.taken for row in source_rows)
            <= 10
        )
        assert sum(row.taken % 10 > 0 for row in source_rows) <= 1
    assert collect_sorted(plan_mix(docs, weights)) == rows


def test_mix_meets_exact_budget_with_edge_case_rows(spark):
    rng = random.Random(0)
    texts = ["\t".join(f" w{k}" for k in range(rng.randint(1, 40))) for _ in range(60)]
    rows = [(i, text, rng.choice(["a", "a", None])) for i, text in enumerate(texts)]
    rows += [
        rows[0],
        rows[0],
        (None, "no id here", "a"),
        (70, None, "a"),
        (71, "", "blank"),
        (72, "x " * 500, "a"),
    ]
    docs = table(
        spark,
        f"{DOCUMENTS}, size string, row int",
        [(*row, "clash", None) for row in rows],
    )
    mixed = mix_sources(
        docs,
        table(spark, WEIGHTS, [("a", 1.0), (None, 1.0), ("blank", 1.0)]),
        max_epochs=9,
    ).collect()

    words_per_source = Counter()
    for row in mixed:
        words_per_source[row.source] += len(words(row.text))
    half_budget = (sum(len(words(text)) for _, text, _ in rows) + 1) // 2
    assert words_per_source == {"a": half_budget, None: half_budget}
    originals = {doc_id: text for doc_id, text, _ in rows}
    assert all(
        originals[row.doc_id].startswith(row.text) and row.size == "clash"
        for row in mixed
    )
    assert sum(originals[row.doc_id] != row.text for row in mixed) <= 2


@pytest.mark.parametrize("budget_share", [0.37, 1.0, 2.53])
def test_mix_matches_planned_word_count_per_document(spark, budget_share):
    rows = [(i, "word " * (i % 7), "varied") for i in range(60)] + [
        (99, "one two three", "copies")
    ] * 40
    docs = table(spark, DOCUMENTS, rows)
    weights = table(spark, WEIGHTS, [("varied", 174.0), ("copies", 120.0)])
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(docs, weights, budget_share).collect():
        planned_counts[row.doc_id] += row.taken
    for row in mix_sources(docs, weights, budget_share).collect():
        actual_counts[row.doc_id] += len(words(row.text))
    assert actual_counts == planned_counts


def test_empty_table_returns_empty_mix(spark):
    docs = table(spark, DOCUMENTS, [])
    assert not plan_mix(docs, cyclic_weights(docs, (1,))).collect()
