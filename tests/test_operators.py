"""Test batch operator rules and boundary cases against hand-derived results. All posts are synthetic."""

import itertools
from collections import Counter
from datetime import UTC

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedlens import schemas
from feedlens.operators import (
    accounts,
    conversations,
    expressions,
    mentions,
    reports,
    statuses,
    targeting,
    windows,
)
from feedlens.operators.archive import merge_tweets
from tests.support import START_TIME, assert_rows, at, date_text, status, table


def tweets(spark, *rows):
    return table(
        spark,
        schemas.TWEETS,
        ({"id": tweet_id, **row} for tweet_id, row in enumerate(rows, 1)),
    )


def users(spark, *id_name_pairs):
    return table(
        spark,
        schemas.USERS,
        ({"id": id, "screen_name": name} for id, name in id_name_pairs),
    )


def test_status_without_author_or_place_flattens_to_tweet_only(spark):
    statuses_df = table(spark, schemas.STATUSES, [status(1, 0, quoted_status_id=5)])
    flat_df = statuses.flatten_tweets(statuses_df)
    assert flat_df.schema.simpleString() == schemas.TWEETS.simpleString()
    assert_rows(
        flat_df.select("user_id", "place_id", "quoted_status_id", "is_quote_status"),
        [(None, None, 5, False)],
    )
    assert (
        statuses.flatten_users(statuses_df).isEmpty()
        and statuses.flatten_places(statuses_df).isEmpty()
    )


def test_invalid_timestamps_group_into_null_hour_with_zero_count(spark):
    tweets_df = tweets(spark, {"created_at": date_text(0)}, {"created_at": "soon"}, {})
    assert_rows(reports.tweets_per_hour(tweets_df), [(22, 1), (None, 0)])


def test_tweets_per_name_counts_every_author_name_and_sums_shared_names(spark):
    users_df = users(spark, (1, "a"), (1, "a"), (1, "b"), (2, "b"), (3, "silent"))
    tweets_df = tweets(spark, *[{"user_id": 1}] * 3, {"user_id": 2}, {"user_id": 9}, {})
    assert_rows(reports.tweets_per_name(users_df, tweets_df), [("a", 3), ("b", 4)])


def test_expressions_must_exceed_length_and_frequency_thresholds(spark):
    df = tweets(
        spark,
        *[{"text": "sevenxx"}] * 21,
        *[{"text": "sixxxx"}] * 21,
        *[{"text": "twentyx twentyx"}] * 20,
    )
    assert_rows(expressions.common_expressions(df.union(df)), [("sevenxx", 21)])


def test_unknown_author_counts_toward_degrees_but_is_not_ranked(spark):
    users_df = users(spark, (1, "Ana"), (2, "ana"))
    edges_df = mentions.mention_edges(
        tweets(spark, {"user_id": 9, "text": "@ana RT @ANA: @ana, @nobody"}), users_df
    )
    assert_rows(edges_df, [(9, 2), (9, 2)])
    assert_rows(
        mentions.influence_ranking(edges_df, users_df), [("influencers", 1, "ana", 2)]
    )
    vertices_df = mentions.graph_vertices(edges_df, users_df).select(
        "id", "name", "verified", "is_default"
    )
    assert_rows(
        vertices_df,
        [(1, None, None, False), (2, None, None, False), (9, "John Doe", False, True)],
    )


def test_merge_keeps_highest_counters_and_prefers_archive_on_ties(spark):
    archive_df = tweets(
        spark,
        {"retweet_count": 1, "text": "old"},
        {"text": "old"},
        {"retweet_count": 5, "text": "old"},
    )
    incoming_df = tweets(spark, *[{"retweet_count": 1, "text": "young"}] * 4)
    assert_rows(
        merge_tweets(archive_df, incoming_df).select("id", "text", "outcome"),
        [
            (1, "old", "unchanged"),
            (2, "young", "updated"),
            (3, "old", "unchanged"),
            (4, "young", "inserted"),
        ],
    )


@given(
    st.dictionaries(
        st.integers(-8, 30), st.sampled_from(["a", "a", "A", "b"]), min_size=10
    )
)
def test_screen_name_history_is_independent_of_block_boundaries(spark, names):
    starts = [next(run) for _, run in itertools.groupby(sorted(names), names.get)]
    intervals = itertools.zip_longest(starts, starts[1:])
    expected = [
        (1, version, names[start], start, end)
        for version, (start, end) in enumerate(intervals, 1)
    ]
    snapshots_df = table(
        spark,
        "id bigint, statuses_count int, screen_name string",
        [(1, *row) for row in names.items()],
    )
    assert_rows(accounts.screen_name_history(snapshots_df, block_size=3), expected)


@given(
    st.lists(
        st.tuples(st.integers(0, 7), st.integers(0, 2), st.integers(0, 45)),
        min_size=30,
        max_size=60,
    )
)
def test_pile_on_peaks_match_brute_force(spark, edges):
    expected = []
    for target in {dst for _, dst, _ in edges}:
        inbound = [(src, second) for src, dst, second in edges if dst == target]
        sender_counts = {
            start: len({src for src, second in inbound if start <= second < start + 10})
            for _, start in inbound
        }
        peak_start = min(
            sender_counts, key=lambda second: (-sender_counts[second], second)
        )
        if sender_counts[peak_start] >= 2:
            expected.append(
                (
                    target,
                    sender_counts[peak_start],
                    at(peak_start),
                    len({src for src, _ in inbound}),
                )
            )
    edges_df = table(
        spark,
        "src bigint, dst bigint, posted_at timestamp",
        [(src, dst, at(t)) for src, dst, t in edges],
    )
    assert_rows(
        targeting.pile_on_targets(edges_df, min_senders=2, window_seconds=10), expected
    )


def test_deep_reply_thread_resolves_to_root(spark):
    replies = [
        {"id": tweet_id, "in_reply_to_status_id_str": str(tweet_id - 1)}
        for tweet_id in range(2, 1_100)
    ]
    expected = [
        (tweet_id, 1, tweet_id - 1, False, len(replies)) for tweet_id in range(2, 1_100)
    ]
    assert_rows(conversations.reply_threads(tweets(spark, *replies)), expected)


def test_cascade_median_time_ignores_null_timestamps(spark):
    dated_retweets = [
        {"retweeted_status_id": 70, "created_at": date_text(second)}
        for second in (9, 1, 5, 3)
    ]
    tweets_df = tweets(
        spark, *dated_retweets, {"retweeted_status_id": 70}, {"retweeted_status_id": 80}
    )
    cascades_df = conversations.retweet_cascades(tweets_df, users(spark))
    assert_rows(
        cascades_df,
        [
            (70, None, 5, 0, 0, at(1), at(3), at(9)),
            (80, None, 1, 0, 0, None, None, None),
        ],
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 150), st.sampled_from("aaaabbbccdefg")),
        min_size=40,
        max_size=120,
    )
)
def test_pane_aggregation_matches_brute_force_window_counts(spark, events):
    window = windows.SlidingWindow(seconds=40, slide=2)
    counts = {
        end: Counter(f"#{tag}" for second, tag in events if end - 40 <= second < end)
        for end in range(0, 200, 2)
    }
    statuses_df = table(
        spark,
        schemas.STATUSES,
        [status(1, second, f"#{tag}") for second, tag in events],
    )
    panes_df = windows.aggregate_panes(
        windows.extract_hashtag_uses(statuses_df, window)
    )

    top_tags = {
        end: sorted(tag_counts.items(), key=lambda item: (-item[1], item[0]))[:2]
        for end, tag_counts in counts.items()
    }
    expected_ranks = [
        (at(end), *item, rank)
        for end, items in top_tags.items()
        for rank, item in enumerate(items, 1)
    ]
    assert_rows(windows.top_hashtags(panes_df, window, length=2), expected_ranks)
    base_pane = int(START_TIME.replace(tzinfo=UTC).timestamp()) // 2
    for first, last in [(30, 32), (13, 58)]:
        expected_in_range = [
            row for row in expected_ranks if at(2 * first) <= row[0] <= at(2 * last)
        ]
        assert_rows(
            windows.top_hashtags(
                panes_df, window, 2, base_pane + first, base_pane + last
            ),
            expected_in_range,
        )

    expected_changes = [
        (tag, at(end), current[tag], current[tag] - previous[tag])
        for (_, previous), (end, current) in itertools.pairwise(counts.items())
        for tag in previous | current
        if current[tag] != previous[tag]
    ]
    assert_rows(windows.count_changes(panes_df, window), expected_changes)


def test_window_duration_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="multiple"):
        windows.SlidingWindow(300, 7)
