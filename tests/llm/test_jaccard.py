import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedlens.llm import jaccard
from feedlens.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_links
from feedlens.llm.partenum import PartEnum
from feedlens.llm.tiles import assign_tiles
from feedlens.plans.joins import bloom_prefilter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    min_id_per_component,
    words,
)
from tests.support import assert_rows, get_executed_plan, table


def shingles(text, size=5):
    tokens = words(lower(text))
    return frozenset(
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    )


def similar_pairs(shingle_sets, threshold_pct=80):
    for (a, left), (b, right) in itertools.combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= threshold_pct * (
            union_size := len(left) + len(right) - len(left & right)
        ):
            yield a, b, len(left & right) / union_size


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    word_ids = itertools.count()

    def make_unique_words(length):
        return [f"w{next(word_ids)}" for _ in range(length)]

    def replace_random_words(original, num_edits):
        edited = list(original)
        for position in rng.sample(range(len(original)), num_edits):
            edited[position] = make_unique_words(1)[0]
        return edited

    original = make_unique_words(150)
    chain = make_unique_words(400)
    template = make_unique_words(100)
    samples = [replace_random_words(original, rng.randint(1, 4)) for _ in range(120)]
    samples += [chain[start : start + 100] for start in range(0, 300, 10)]
    samples += [template + make_unique_words(rng.randint(9, 30)) for _ in range(60)]
    # Add pairs exactly at and just below the threshold, including pairs that cross size band boundaries.
    for size, extra in itertools.product((4, 8, 12, 28, 60, 64, 252, 1000), (0, 1)):
        longer = make_unique_words(size * 5 // 4 + 4 + extra)
        samples += [longer, longer[: size + 4]]
    samples = [" ".join(tokens) for tokens in samples] + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "b a",
        "É",
        "é",
    ]
    samples += [samples[0].upper().replace(" ", "\n ")] * 30
    rng.shuffle(samples)
    return samples


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(19, 20), Fraction(1)]
)
def test_sets_at_threshold_share_required_signatures(threshold):
    rng = np.random.default_rng(0)
    scheme = PartEnum(threshold)
    for union_size in [*range(1, 140)] * 8 + [255, 256, 300, 511, 640, 5000]:
        elements = rng.integers(-(2**63), 2**63, union_size)
        num_differences = int(union_size * (1 - threshold))
        offset = rng.choice([0, rng.integers(num_differences + 1)])
        left = elements[offset:]
        right = elements[: union_size - (num_differences - offset)]
        shared = np.intersect1d(scheme.signatures(left), scheme.signatures(right))
        assert len(shared) >= max(
            scheme.matches_needed(len(left)), scheme.matches_needed(len(right))
        )


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(0)
    scheme = PartEnum(Fraction(4, 5))
    signatures = np.concatenate(
        [
            scheme.signatures(rng.integers(-(2**63), 2**63, size))
            for size in range(20, 900)
        ]
    )
    assert len(np.unique(signatures)) == len(signatures)


def test_components_match_brute_force_when_groups_span_many_tiles(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 16)
    sets = dict(enumerate(map(shingles, texts)))
    component_ids = min_id_per_component(
        sets, [(a, b) for a, b, _ in similar_pairs(sets)]
    )
    assert_rows(
        jaccard_components(documents(spark, texts)),
        [(i, len(sets[i]), component_ids[i]) for i in sets],
    )


def test_links_match_brute_force_with_custom_threshold_and_shingle_size(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 64)
    sets = [shingles(text, 3) for text in texts]
    set_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    links, members = jaccard_links(
        documents(spark, texts), threshold=0.75, shingle_words=3
    )
    assert_rows(
        members,
        [(i, len(shingle_set), set_ids[i]) for i, shingle_set in enumerate(sets)],
    )
    assert_rows(links, similar_pairs({i: sets[i] for i in sorted(set(set_ids))}, 75))


def test_deduplication_handles_duplicate_rows_null_ids_and_column_name_collisions(
    spark,
):
    text = " ".join(f"w{i}" for i in range(60))
    expected = [(1, text, "a", None), (3, None, "c", 1), (4, None, None, 2)]
    rows = [
        *expected,
        expected[0],
        (2, f"{text} more", "b", 7),
        (None, "no id", "d", 3),
    ]
    docs = table(spark, "doc_id long, text string, row string, component_id int", rows)
    result = drop_near_duplicates(docs.select(F.lit("first").alias("id"), "*"))
    assert_rows(result, [("first", *row) for row in expected])


def test_empty_table_has_no_components(spark):
    result = jaccard_components(documents(spark, []))
    assert (
        result.columns == ["doc_id", "n_shingles", "component_id"]
        and not result.collect()
    )


def test_skewed_group_with_one_probe_is_split_without_row_explosion(spark):
    members = spark.range(20_000).withColumn("group", F.lit(0))
    tiles = (
        assign_tiles(members, F.lit(1 / 100), F.col("id") == 0)
        .groupBy("left_block", "right_block")
        .count()
    )
    sizes = [row["count"] for row in tiles.collect()]
    assert max(sizes) < 150 and sum(sizes) < 20_300


def test_id_tables_are_not_auto_broadcast_based_on_file_size(spark, monkeypatch):
    plans = []

    def capture_write_plan(writer, df, original_init=DataFrameWriter.__init__):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write_plan)
    text = " ".join(f"w{i}" for i in range(60))
    deduplicated = drop_near_duplicates(
        documents(spark, [text, f"{text} more", "another"])
    ).select("doc_id")
    assert "Broadcast" not in get_executed_plan(deduplicated)
    assert [
        "_words" in line
        for line in "".join(plans).splitlines()
        if "BroadcastHashJoin" in line
    ] == [True]
    assert_rows(deduplicated, [(0,), (2,)])


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered = bloom_prefilter(
        spark.range(-100_000, 100_000), spark.range(-100_000, 100_000, 2)
    )
    assert (
        filtered.where("id % 2 = 0").count() == 100_000 and filtered.count() < 100_500
    )
