"""Test that approximate queries match the exact results within their error bounds."""

import bisect

from pyspark.sql import functions as F

from feedlens.operators import hashtags
from feedlens.queries import content, streams
from feedlens.queries.sql_parts import (
    HAS_TERM,
    TIMESTAMPED_POSTS,
    UNICODE_WORDS,
    hashtags_sql,
    ngrams_sql,
)
from tests.support import run_sql

EXACT_REACH_SQL = f"""
WITH uses AS (SELECT DISTINCT hashtag, day, user_id FROM {hashtags_sql(TIMESTAMPED_POSTS)} WHERE user_id NOTNULL)
SELECT days.hashtag, days.day, count(*) FILTER (uses.day = days.day), count(DISTINCT user_id)
FROM (SELECT DISTINCT hashtag, day FROM uses) days
JOIN uses ON uses.hashtag = days.hashtag AND uses.day BETWEEN days.day - 6 AND days.day GROUP BY ALL
"""

FOLLOWERS_BY_TOPIC_SQL = f"""
SELECT topic, list(followers ORDER BY followers)
FROM (SELECT author.followers_count AS followers,
          unnest((SELECT list(DISTINCT topic) FROM lexicon WHERE {HAS_TERM})) AS topic FROM statuses)
WHERE followers NOTNULL GROUP BY topic
"""


def test_hashtag_reach(spark, data_dir):
    exact = {row[:2]: row[2:] for row in run_sql(data_dir, EXACT_REACH_SQL).fetchall()}
    estimates = content.approx_hashtag_reach(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        assert all(
            abs(estimate - count) <= max(1, 0.05 * count)
            for estimate, count in zip(row[2:], exact[row[:2]])
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    day = F.col("id") % 2 + 8
    tweets_df = spark.range(300_000).select(
        F.lit("#big").alias("text"),
        (F.col("id") % 200_001).alias("user_id"),
        F.format_string("Fri Mar %02d 10:00:00 +0000 2024", day).alias("created_at"),
    )
    sketches_df = hashtags.daily_author_sketches(tweets_df)
    assert all(len(row.sketch) < 5_000 for row in sketches_df.collect())
    latest = hashtags.hashtag_reach(sketches_df).orderBy(F.desc("day")).first()
    assert (
        abs(latest.authors_day / 150_000 - 1) < 0.05
        and abs(latest.authors_week / 200_001 - 1) < 0.05
    )


def test_follower_quantiles(spark, data_dir):
    exact = dict(run_sql(data_dir, FOLLOWERS_BY_TOPIC_SQL).fetchall())
    estimates = content.approx_follower_quantiles(spark, data_dir).collect()
    assert {row.topic: row.n for row in estimates} == {
        topic: len(values) for topic, values in exact.items()
    }
    for topic, count, *quantiles in estimates:
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            assert value in exact[topic]
            assert (
                bisect.bisect_left(exact[topic], value) <= (probability + 0.005) * count
            )
            assert (
                bisect.bisect_right(exact[topic], value)
                >= (probability - 0.005) * count
            )


def test_frequent_expressions(spark, data_dir):
    sql = f"SELECT ngram, count(*) FROM {ngrams_sql('statuses', UNICODE_WORDS)} GROUP BY ngram"
    exact = dict(run_sql(data_dir, sql).fetchall())
    total = sum(exact.values())
    estimates = dict(streams.approx_frequent_expressions(spark, data_dir).collect())
    assert {
        ngram for ngram, count in exact.items() if count >= total / 1000
    } <= estimates.keys()
    assert all(
        exact[ngram] >= total / 2000
        and 0 <= exact[ngram] - estimates[ngram] <= total / 4000
        for ngram in estimates
    )
