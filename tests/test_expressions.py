"""Test that n-gram counts are exact and task sizes stay bounded. All posts are synthetic."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from feedlens.operators import expressions
from feedlens.operators.expressions import ngram_frequencies
from feedlens.operators.tweets import find_author_conflicts, find_skewed_authors
from feedlens.plans import sizing
from tests.support import assert_rows, count_shuffled_rows, table

POSTS_SCHEMA = "id bigint, user_id bigint, text string"


def test_author_count_parallelism_scales_with_text_volume(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 2_000)
    tweets_df = spark.range(6_000).selectExpr(
        "id", "id % 7 AS user_id", "concat('palavra', id % 200) AS text"
    )
    single_partition_conf = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with sizing.session_settings(spark, single_partition_conf):
        counts_df = ngram_frequencies(tweets_df)
        assert_rows(counts_df, [(f"palavra{i}", 1, 30, 7) for i in range(200)])
        assert counts_df.select(F.input_file_name()).distinct().count() > 10


def test_ngram_author_pairs_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(expressions, "materialize", lambda df: df)
    text = " ".join(f"palavra{i}" for i in range(20))
    tweets_df = table(spark, POSTS_SCHEMA, [(id, id, text) for id in range(1_000)])
    # Each of these authors has 39 n-grams.
    assert count_shuffled_rows(ngram_frequencies(tweets_df)) < 4 * 1_000


@pytest.mark.parametrize(
    "rows_per_task",
    [2_500, 50_000, 2_000_000],
    ids=["most prolific", "one prolific", "none"],
)
def test_handles_duplicate_ids_and_nulls_regardless_of_author_partitioning(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", rows_per_task)
    rng = random.Random(1)
    vocabulary = ["de", *(f"palavra{i}" for i in range(8))]
    texts = [None, "", *(" ".join(rng.choices(vocabulary, k=4)) for _ in range(40))]
    ids = [None] * 20 + [*range(300)]
    user_ids = [None, 7] * 10 + [*range(50)]
    posts = [
        (rng.choice(ids), rng.choice(user_ids), rng.choice(texts)) for _ in range(400)
    ]
    posts += posts[::5] + [
        (id, user_id, rng.choice(texts)) for id, user_id, _ in posts[::7]
    ]

    post_ids_by_ngram = defaultdict(set)
    authors_by_ngram = defaultdict(set)
    for id, user_id, text in posts:
        words = text.split() if text and id is not None else []
        for ngram in [*words, *map(" ".join, pairwise(words))]:
            post_ids_by_ngram[ngram].add(id)
            authors_by_ngram[ngram].add(user_id)
    expected = [
        (
            ngram,
            len(ngram.split()),
            len(post_ids),
            len(authors_by_ngram[ngram] - {None}),
        )
        for ngram, post_ids in post_ids_by_ngram.items()
        if len(ngram) > 6 and len(post_ids) > 20
    ]
    assert len(expected) > 8
    assert_rows(ngram_frequencies(table(spark, POSTS_SCHEMA, posts)), expected)


def test_detects_skewed_authors_by_text_volume(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 2_000)
    posts = [
        (1, 7, "mar " * 100),
        *[(2, 8, "mar ")] * 100,
        (3, 9, "mar"),
        (4, 10, None),
    ]
    assert_rows(find_skewed_authors(table(spark, POSTS_SCHEMA, posts)), [(7,), (8,)])


def test_reports_conflict_only_when_same_tweet_has_different_authors(spark):
    authors_by_post = {
        1: [7, 7],
        2: [7, 8],
        3: [7, None],
        4: [None, None],
        5: [7],
        None: [7, 8],
    }
    posts = [
        (id, user_id, "oi")
        for id, user_ids in authors_by_post.items()
        for user_id in user_ids
    ]
    assert_rows(
        find_author_conflicts(table(spark, POSTS_SCHEMA, posts), 2), [(2,), (3,)]
    )
