"""Test the models on held-out data and on synthetic posts with known ground truth."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions.lexicon import Lexicon
from feedlens.jobs import models
from feedlens.models import hostility, lda, links, segments, themes, vocabulary
from feedlens.queries import learning, network
from feedlens.queries.sql_parts import TIMESTAMPED_POSTS, edges_sql
from tests import brute_force
from tests.support import assert_rows, run_sql, table


def test_hostility_model_meets_auc_threshold_and_saved_model_reproduces_scores(
    spark, sample_dir, tmp_path
):
    scores = {
        row.id: row
        for row in models.train_hostility(spark, sample_dir, str(tmp_path)).collect()
    }
    sql = "SELECT id, hostile FROM tweets LEFT JOIN tweet_labels ON id = tweet_id"
    labels = dict(run_sql(sample_dir, sql).fetchall())
    splits = {
        id: "unlabeled" if label is None else "train" if id % 5 else "test"
        for id, label in labels.items()
    }
    assert {id: row.split for id, row in scores.items()} == splits

    neg_scores, pos_scores = (
        [scores[id].score for id in labels if (splits[id], labels[id]) == ("test", n)]
        for n in (0, 1)
    )
    auc = (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2
    assert auc >= 0.75
    assert spark.read.parquet(
        f"{tmp_path}/quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.01)
    rescored_df = models.score_hostility(spark, sample_dir, f"{tmp_path}/model")
    assert all(score == scores[id].score for id, score in rescored_df.collect())


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    texts = {i: [None, "", "bom dia", "some daqui"][i % 4] for i in range(60)}
    tweets_df = table(spark, "id bigint, text string", texts.items())

    def train_and_score(test_label):
        labels = [(i, int(i % 4 == 3) if i % 5 else test_label) for i in range(10, 99)]
        examples_df = hostility.labelled_texts(
            tweets_df, table(spark, schemas.TWEET_LABELS, labels)
        )
        return hostility.score(
            hostility.train(examples_df, f"{tmp_path}/{test_label}"), examples_df
        ).select("text", "score")

    score_by_text = dict(train_and_score(0).distinct().collect())
    assert score_by_text["bom dia"] < score_by_text[""] < score_by_text["some daqui"]
    assert_rows(train_and_score(1).distinct(), score_by_text.items())


def test_hostility_score_defaults_to_half_without_labels(spark, tmp_path):
    tweets_df = table(spark, "id bigint, text string", [(1, "oi")])
    examples_df = hostility.labelled_texts(
        tweets_df, table(spark, schemas.TWEET_LABELS, [])
    )
    assert_rows(
        hostility.score(
            hostility.train(examples_df, f"{tmp_path}/model"), examples_df
        ).select("score"),
        [(0.5,)],
    )


def test_segments_have_low_variance_and_report_distance_to_centroid(
    spark, sample_dir, tmp_path
):
    log_exprs = ", ".join(
        f"ln(1 + greatest(max({name}), 0))" for name in segments.COUNTERS
    )
    log_counts = np.array(
        run_sql(
            sample_dir, f"SELECT {log_exprs} FROM users GROUP BY id ORDER BY id"
        ).fetchall()
    )
    features = (log_counts - log_counts.mean(axis=0)) / log_counts.std(axis=0)
    accounts = sorted(
        models.segment_authors(spark, sample_dir, str(tmp_path)).collect()
    )
    _, segment_ids, distances = map(np.array, zip(*accounts))

    centroids = np.array([features[segment_ids == i].mean(axis=0) for i in range(6)])
    assert distances == pytest.approx(
        np.linalg.norm(features - centroids[segment_ids], axis=1)
    )
    assert (distances**2).mean() <= 2.75
    expected = [
        (i, int((segment_ids == i).sum()), *map(float, centroids[i])) for i in range(6)
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/segments"), expected)


def test_accounts_with_identical_features_form_one_segment(spark):
    users_df = table(
        spark,
        schemas.USERS,
        [{"id": id, "friends_count": 6, "listed_count": -id} for id in range(7)],
    )
    assert_rows(
        segments.segment_accounts(users_df).accounts,
        [(user_id, 0, 0.0) for user_id in range(7)],
    )


def test_link_prediction_beats_popularity_baseline_on_held_out_week(
    spark, sample_dir, tmp_path
):
    sql = f"SELECT src, dst, epoch(posted_at) FROM {edges_sql(TIMESTAMPED_POSTS)} WHERE src <> dst"
    edges = run_sql(sample_dir, sql).fetchall()
    cutoff = max(timestamp for *_, timestamp in edges) - 7 * 86_400
    train_edges = {(src, dst) for src, dst, timestamp in edges if timestamp <= cutoff}
    test_edges = {(src, dst) for src, dst, _ in edges} - train_edges
    in_degrees = Counter(dst for _, dst in train_edges)
    popular = sorted(in_degrees, key=lambda dst: (-in_degrees[dst], dst))
    baseline = {
        (src, dst)
        for src, _ in train_edges
        for dst in [d for d in popular if d != src and (src, d) not in train_edges][:10]
    }

    predicted = {
        (row.src, row.dst)
        for row in models.predict_mentions(spark, sample_dir, str(tmp_path)).collect()
    }
    assert len(predicted) == len(baseline) and not predicted & train_edges
    assert len(predicted & test_edges) > 1.5 * len(baseline & test_edges)
    expected = [
        ("model", len(predicted), len(predicted & test_edges)),
        ("popularity", len(baseline), len(baseline & test_edges)),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/hits"), expected)


def test_link_prediction_matches_brute_force_top_k(spark):
    rng = random.Random(2)
    edges = (
        {tuple(rng.sample(range(40), 2)) for _ in range(70)}
        | {(0, dst) for dst in range(3, 40)}
        | {(50, 51)}
    )
    neighbours = brute_force.neighbours(list(edges))
    in_degrees = Counter(dst for _, dst in edges)

    def transition_prob(src, dst):
        return (dst in neighbours[src]) / len(neighbours[src])

    def score(src, dst):
        max_two_hop_prob = max(
            transition_prob(src, via) * transition_prob(via, dst)
            for via in neighbours[src]
        )
        return round(
            (
                max(transition_prob(src, dst), max_two_hop_prob)
                + in_degrees[dst] / len(edges)
            )
            / 3,
            14,
        )

    expected = []
    for src in {src for src, _ in edges}:
        candidates = [
            dst for dst in in_degrees if dst != src and (src, dst) not in edges
        ]
        top_candidates = sorted(
            candidates, key=lambda dst: (-score(src, dst), -in_degrees[dst], dst)
        )[:4]
        expected += [
            (src, rank, dst, score(src, dst))
            for rank, dst in enumerate(top_candidates, 1)
        ]
    forecast = links.forecast(table(spark, "src bigint, dst bigint", edges), length=4)
    assert_rows(forecast.predictions, expected)


def test_link_prediction_avoids_join_explosion_on_hub(spark):
    # Enumerating all two-hop paths through the hub would produce 900 million pairs.
    edges_df = spark.range(1, 30_001).selectExpr(
        "inline(array((id AS src, 0L AS dst), (0L AS src, id AS dst)))"
    )
    predictions_df = links.forecast(edges_df, length=2).predictions
    assert_rows(
        predictions_df.groupBy("dst").count(), [(1, 29_999), (2, 29_999), (3, 2)]
    )


def generate_topic_texts(topics: list[list[str]], count: int) -> list[tuple[int, str]]:
    rng = random.Random(4)
    return [
        (i, " ".join(rng.choices(topics[i % len(topics)], k=8))) for i in range(count)
    ]


def test_discover_themes_recovers_synthetic_topics(spark):
    topics = [
        [f"{stem}{letter}" for letter in "abcdefghij"] for stem in ("mar", "sol", "rio")
    ]
    posts = [
        *generate_topic_texts(topics, 600),
        (0, None),
        (-1, None),
        (-2, "@ana https://x.example"),
    ]
    result = themes.discover_themes(
        table(spark, "id bigint, text string", posts), themes=3
    )
    assert sorted(
        sorted(row.leading_words) for row in result.themes.collect()
    ) == sorted(topics)
    distributions = result.mixes.collect()
    assert len(distributions) == 602
    for row in distributions:
        assert (
            row.theme is None
            if row.id < 0
            else sorted(row.leading_words) == topics[row.id % 3]
        )


def test_discover_themes_finds_topic_outside_20k_most_frequent_words(spark):
    def make_texts(stem, vocab_size, count):
        return [
            " ".join(
                f"{stem}{n}" for n in range(vocab_size) if (n + i) % count < count // 2
            )
            for i in range(count)
        ]

    posts = enumerate(
        [
            *make_texts("mar", 10_500, 16),
            *make_texts("sol", 10_500, 16),
            *make_texts("rio", 9_000, 14),
        ]
    )
    result = themes.discover_themes(
        table(spark, "id bigint, text string", posts),
        themes=6,
        width=2**16,
        iterations=8,
    )
    assert {"rio"} in [
        {word[:3] for word in row.leading_words} for row in result.themes.collect()
    ]


@pytest.mark.parametrize(("count", "seed"), [(200, 0), (1, 3)])
def test_batched_lda_inference_matches_mllib_topic_distributions(
    spark, monkeypatch, count, seed
):
    monkeypatch.setattr(lda, "_WORDS_PER_SLICE", 300)
    rng = random.Random(2)
    texts = [
        (n, [f"w{rng.randrange(30) + 20 * (n % 3)}" for _ in range((n + 5) % 25)])
        for n in range(count)
    ]
    documents_df = table(spark, "id bigint, words array<string>", texts)
    tf_df = HashingTF(numFeatures=64, inputCol="words", outputCol="features").transform(
        documents_df
    )
    mllib_lda = LDA(
        k=3,
        maxIter=5,
        seed=seed,
        subsamplingRate=1.0,
        learningOffset=1.0,
        optimizeDocConcentration=False,
    )
    expected = {
        row.id: list(row.topicDistribution)
        for row in mllib_lda.fit(tf_df).transform(tf_df).collect()
    }
    actual = {
        row.id: row.mix
        for row in lda.with_topic_distributions(documents_df, 3, 64, 5, seed).collect()
    }
    assert actual == {
        doc_id: pytest.approx(distribution, abs=1e-7)
        for doc_id, distribution in expected.items()
    }


def test_topic_distribution_sums_to_one_per_tweet(spark, data_dir):
    rows = learning.discussion_themes(spark, data_dir).collect()
    assert (
        len(rows)
        == run_sql(data_dir, "SELECT count(DISTINCT id) FROM tweets").fetchone()[0]
    )
    assert all(
        sum(row.mix) == pytest.approx(1) and row.mix[row.theme] == row.weight
        for row in rows
        if row.mix
    )


def test_propose_terms_ranks_synthetic_slang_first(spark):
    topics = [
        [f"{stem}{letter}" for letter in "abcdef"]
        for stem in ("mar", "sol", "rio", "luz")
    ]
    terms = [
        "assédio",
        "rede de amparo",
        "bolo",
        "chá",
        "giria",
        "abrigo",
        "pão",
        "café",
    ]
    contexts = [text.split() for _, text in generate_topic_texts(topics, 1600)]
    posts = [
        (" ".join([*words[:2], terms[i % 8], *words[2:4]]),)
        for i, words in enumerate(contexts)
    ]
    lexicon = Lexicon(
        {"assédio": "harassment", "rede de amparo": "help", "nunca": "unused"}
    )
    proposals_df = vocabulary.propose_terms(
        table(spark, "text string", [*posts, (None,), ("",)]), lexicon
    )
    top_df = proposals_df.where("rank = 1").select(
        "term", "topic", "candidate", F.col("texts") == F.col("missed_texts")
    )
    assert_rows(
        top_df,
        [
            ("assédio", "harassment", "giria", True),
            ("rede de amparo", "help", "abrigo", True),
        ],
    )


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (learning.hostile_tweet_classifier, ["id"]),
        (learning.author_segments, ["user_id"]),
        (learning.mention_link_prediction, ["src", "dst"]),
        (learning.lexicon_expansion, ["term", "candidate"]),
        (network.community_evolution, ["week", "community", "event"]),
    ],
)
def test_query_keys_are_unique_and_non_null_on_edge_case_data(
    spark, odd_dir, query, key
):
    keys = query(spark, odd_dir).select(*key).collect()
    assert keys and len(set(keys)) == len(keys) and all(None not in row for row in keys)
