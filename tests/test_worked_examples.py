"""Small test cases with hand-computed results, covering both sides of every threshold. All posts are synthetic.

Times are offsets in seconds from 22:00 UTC on Friday, 15 March 2024.
"""

import itertools
from datetime import date

import pytest

from feedlens.queries import (
    activity,
    archive,
    behaviour,
    captures,
    content,
    mentions,
    network,
)
from tests.odd_tables import write_tables
from tests.support import assert_rows, at, date_text, status

HOUR, DAY = 3_600, 86_400
FRIDAY = date(2024, 3, 15)
SATURDAY = date(2024, 3, 16)
MONDAY = date(2024, 3, 18)
LEXICON = [
    {"term": "abuso", "topic": "abuse"},
    {"term": "rede de apoio", "topic": "help"},
]
USERS = [{"id": user_id, "screen_name": f"U{user_id}"} for user_id in range(30)]


def tweet(id, user_id=None, text=None, second=0, **fields):
    return {
        "id": id,
        "user_id": user_id,
        "text": text,
        "created_at": date_text(second),
        **fields,
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, {"lexicon": LEXICON, "users": USERS, **tables})
    )


def test_hourly_timeline_fills_gaps_and_computes_24_hour_moving_average(run):
    tweets = [
        tweet(1, 7),
        tweet(1, 7),
        tweet(2, None, second=HOUR - 1, retweeted_status_id=5),
    ]
    tweets += [
        tweet(3, 7, second=24 * HOUR, retweeted_status_id=0),
        tweet(4, created_at="soon"),
    ]
    empty_hours = [(at(hour * HOUR), 0, 0, 0, 2 / (hour + 1)) for hour in range(1, 24)]
    expected = [(at(0), 2, 1, 1, 2.0), *empty_hours, (at(24 * HOUR), 1, 1, 0, 1 / 24)]
    assert_rows(run(activity.hourly_timeline, tweets=tweets), expected)


def test_local_time_uses_latest_known_utc_offset(run):
    snapshots = [
        (7, 1, 0),
        (7, 2, 2 * HOUR),
        (7, 3, -1),
        (8, None, -3 * HOUR),
        (9, 1, None),
    ]
    users = [
        {"id": id, "statuses_count": count, "utc_offset": offset}
        for id, count, offset in snapshots
    ]
    result = run(
        activity.local_time_activity,
        tweets=[tweet(1, 7), tweet(2, 7), tweet(3, 8), tweet(4, 9)],
        users=users,
    )
    assert_rows(result, [(6, 0, 2, 1), (5, 19, 1, 1)])


def test_geo_rollup_counts_distinct_authors_per_country(run):
    places = [
        {"id": id, "country_code": code}
        for id, code in [("a", ""), ("a", "PT"), ("a", "BR"), ("b", "BR")]
    ]
    tweets = [
        tweet(id, 7, place_id=place)
        for id, place in enumerate(["a", "b", "c", "", None])
    ]
    expected = [
        ("place", "BR", "a", 1, 1),
        ("place", "BR", "b", 1, 1),
        ("place", "unknown", "c", 1, 1),
    ]
    expected += [
        ("country", "BR", None, 2, 1),
        ("country", "unknown", None, 1, 1),
        ("all", None, None, 3, 1),
    ]
    assert_rows(run(activity.geo_rollup, tweets=tweets, places=places), expected)


def test_author_profile_uses_name_from_latest_snapshot(run):
    tweets = [tweet(1, 7, retweeted_status_id=9, in_reply_to_status_id_str="-1")] * 2
    tweets += [
        tweet(2, 7, second=2 * HOUR, in_reply_to_status_id_str="1"),
        tweet(3, 8, created_at=None),
        tweet(4),
    ]
    snapshots = [("old", 1, 900), ("new", 2, 5), ("tied", 2, 4)]
    users = [
        {"id": 7, "screen_name": name, "statuses_count": n, "followers_count": k}
        for name, n, k in snapshots
    ]
    expected = [
        (7, "new", 5, 2, 1, 1, at(0), at(2 * HOUR), 2),
        (8, None, None, 1, 0, 0, None, None, 0),
    ]
    assert_rows(run(activity.author_profiles, tweets=tweets, users=users), expected)


def test_author_concentration_rounds_author_count_up(run):
    tweets = [
        tweet(id, user) for id, user in enumerate([1, 1, 1, 1, 1, 2, 2, 2, 3, 4, None])
    ]
    quartiles = [(1, 5, 5, 0.5), (2, 8, 3, 0.8), (3, 9, 1, 0.9), (4, 10, 1, 1.0)]
    expected = [(percent, *quartiles[(percent - 1) // 25]) for percent in range(1, 101)]
    assert_rows(run(activity.author_concentration, tweets=tweets * 2), expected)


def test_account_age_buckets_have_exclusive_upper_bounds(run):
    ages = [
        -1,
        0,
        *(days * DAY + offset for days in (7, 30, 365) for offset in (-1, 0)),
    ]
    tweets = [tweet(id, 7, second=age) for id, age in enumerate(ages)] + [tweet(99)]
    users = [
        {"id": 7, "created_at": created_at}
        for created_at in (date_text(0), date_text(DAY), "soon")
    ]
    expected = [
        ("unknown", 2, 1),
        ("week", 2, 1),
        ("month", 2, 1),
        ("year", 2, 1),
        ("older", 1, 1),
    ]
    assert_rows(
        run(activity.volume_by_account_age, tweets=tweets, users=users), expected
    )


def test_place_dimension_uses_most_frequent_value_per_column(run):
    spellings = [("Rio", "Brazil"), ("Rio", "Brasil"), ("RIO", ""), (None, "")]
    places = [
        {"id": "p", "name": name, "country": country} for name, country in spellings
    ]
    assert_rows(
        run(archive.place_dimension, places=places),
        [("p", "Rio", None, "Brasil", None, None, 4, 2)],
    )


def test_feed_outage_requires_gap_longer_than_one_minute(run):
    statuses = [
        status(1, 0),
        status(2, 60),
        status(3, 121),
        status(4, 122, created=90),
        status(4, 123, created=90),
    ]
    assert_rows(
        run(activity.feed_outages, statuses=statuses), [(at(60), at(121), 61.0, 1)]
    )


def test_hashtag_index_preserves_raw_tokens(run):
    tweets = [
        tweet(1, text="#A #a #a, # x#y"),
        tweet(1, text="#a #a"),
        tweet(2, text="#a\t#b"),
        tweet(3),
    ]
    expected = [
        ("#A", 1, 1),
        ("#a", 1, 2),
        ("#a,", 1, 1),
        ("#", 1, 1),
        ("#a\t#b", 2, 1),
    ]
    assert_rows(run(content.hashtag_index, tweets=tweets), expected)


def test_hashtag_burst_requires_five_tweets_and_five_times_prior_mean(run):
    hourly_counts = [
        ("#a", 0, 24),
        ("#a", 24, 5),
        ("#b", 0, 25),
        ("#b", 24, 5),
        ("#b", 25, 5),
        ("#c", 0, 4),
    ]
    posts = [
        (tag, hour * HOUR) for tag, hour, count in hourly_counts for _ in range(count)
    ]
    expected = [
        ("#a", at(0), 24, 0),
        ("#a", at(24 * HOUR), 5, 24),
        ("#b", at(0), 25, 0),
        ("#b", at(25 * HOUR), 5, 5),
    ]
    assert_rows(
        run(
            content.hashtag_bursts,
            tweets=[tweet(id, 7, *post) for id, post in enumerate(posts)],
        ),
        expected,
    )


def test_hashtag_cooccurrence_requires_three_tweets(run):
    texts = [
        (1, "#a #b #c"),
        (2, "#b #a #c #a"),
        (3, "#a"),
        (3, "#b"),
        (4, "#a"),
        (5, "#d"),
        (6, "none"),
    ]
    result = run(
        content.hashtag_cooccurrence, tweets=[tweet(id, 7, text) for id, text in texts]
    )
    assert_rows(result, [("#a", "#b", 3, 4, 3, 3 * 5 / 12)])


def test_ngrams_require_seven_characters_and_twenty_one_tweets(run):
    tweets = [
        tweet(id, id % 2, "Justiça, Brasil" + " palavra" * (id > 0)) for id in range(21)
    ]
    tweets.append(tweet(0, 5, "JUSTIÇA"))
    assert_rows(
        run(content.ngram_doc_frequency, tweets=tweets),
        [("justiça", 1, 21, 3), ("justiça brasil", 2, 21, 2)],
    )


def test_lexicon_coverage_distinguishes_token_phrase_and_substring_matches(run):
    texts = ["ABUSO abuso", "abuso!", "a rede de apoio", "abuso rede de apoios", None]
    result = run(
        content.lexicon_coverage, statuses=[status(1, 0, text) for text in texts]
    )
    assert_rows(result, [("abuso", 2, 2, 3, 1), ("rede de apoio", 0, 1, 2, 1)])


def test_topic_change_is_relative_to_previous_calendar_day(run):
    posts = [
        ("abuso", 0),
        ("Abuso rede de apoio", 0),
        ("abuso!", 0),
        (None, 0),
        ("abuso", DAY),
        ("abuso", 3 * DAY),
    ]
    expected = [(FRIDAY, "abuse", 2, 1, 0.5, 2), (FRIDAY, "help", 1, 1, 0.25, 1)]
    expected += [(SATURDAY, "abuse", 1, 1, 1.0, -1), (MONDAY, "abuse", 1, 1, 1.0, 1)]
    assert_rows(
        run(
            content.topic_daily_share,
            tweets=[tweet(id, 7, *post) for id, post in enumerate(posts)],
        ),
        expected,
    )


def test_distinctive_word_requires_twenty_one_tweets_in_topic(run):
    tweets = [tweet(id, 7, "abuso medo raro") for id in range(20)]
    tweets += [
        tweet(20, 7, "abuso"),
        tweet(20, 7, "MEDO"),
        tweet(21, 7, "medo"),
        tweet(22),
    ]
    expected = [
        ("abuse", "abuso", 21, 0, 21.5 * 2.5 / 0.25),
        ("abuse", "medo", 21, 1, 21.5 * 1.5 / 0.75),
    ]
    assert_rows(run(content.topic_distinctive_words, tweets=tweets), expected)


def test_recovers_only_lines_with_extra_fields_and_valid_id_and_date(run):
    def make_line(id, text, user="7", created_at=date_text(0)):
        return {
            "source_file": "a",
            "line": f"{id},{text},{created_at},,,,{user},,,false,,0,0,pt",
        }

    lines = [
        make_line(1, '"a, ""b"""'),
        make_line(2, "a,,b", user="-7"),
        make_line(3, "whole"),
        make_line(2**63, "a,b"),
    ]
    result = run(
        captures.recover_shifted_tweets,
        tweet_lines=[*lines, make_line(4, "a,b", created_at="soon")],
    )
    assert_rows(
        result,
        [(1, 'a, "b"', date_text(0), 7, "pt"), (2, "a,,b", date_text(0), None, "pt")],
    )


def make_clique_tweets(*groups):
    return [
        tweet(100 + user, user, " ".join(f"@u{member}" for member in group))
        for group in groups
        for user in group
    ]


def test_community_topic_profile_requires_five_members(run):
    tweets = make_clique_tweets(range(5), range(10, 15), range(20, 24))
    tweets += [tweet(id, user, "abuso") for id, user in enumerate([0, 0, 1, 10, 20])]
    expected = [
        (0, "abuse", 5, 3, 2, 3 / 8, 3 / 8 / (4 / 14)),
        (10, "abuse", 5, 1, 1, 1 / 6, 1 / 6 / (4 / 14)),
    ]
    assert_rows(run(network.community_topic_profile, tweets=tweets), expected)


def test_community_hostility_requires_ten_labels(run):
    tweets = [tweet(id, 0, "@u0 @u1" + " @u10" * (id == 1)) for id in range(10)]
    tweets += [tweet(id, 10) for id in range(10, 19)] + make_clique_tweets(
        range(5), range(10, 15)
    )
    labels = [{"tweet_id": id, "hostile": id % 2} for id in range(19)]
    [row] = run(
        network.community_hostility, tweets=tweets, tweet_labels=labels
    ).collect()
    assert row == pytest.approx((0, 5, 10, 5, 0.5, 0.2366, 1, 1), abs=1e-4)


def test_repeated_targeting_requires_five_tweets_on_three_distinct_days(run):
    days_by_user = {2: [0, 0, 0, 1, 2], 3: [0, 1, 2, 3], 4: [0, 0, 0, 1, 1]}
    ids = itertools.count()
    tweets = [
        tweet(next(ids), user, "@u1 @U1:", day * DAY)
        for user, days in days_by_user.items()
        for day in days
    ]
    tweets += [tweet(50, 3, "@u1", retweeted_status_id=9), tweet(51, 1, "@u2 @u2")]
    assert_rows(
        run(behaviour.repeated_targeting, tweets=tweets),
        [(2, 1, 5, 3, at(0), at(2 * DAY), 1)],
    )


def test_copy_paste_campaign_requires_five_tokens_and_five_authors(run):
    tweets = [
        tweet(10 + user, user, f"@u{user} A  b\tc d e! https://x.example/{user}")
        for user in range(5)
    ]
    tweets += [tweet(20 + user, user, "a b c d") for user in range(5)]
    tweets += [
        tweet(30 + user, user, "v w x y z", retweeted_status_id=user // 4)
        for user in range(5)
    ]
    tweets += [tweet(9, 0, "a b c d e!"), tweet(8, None, "a b c d e!")]
    assert_rows(
        run(behaviour.copy_paste_campaigns, tweets=tweets), [("a b c d e!", 5, 6, 9)]
    )


def test_previous_rank_comes_from_previous_day_top_ten(run):
    tweets = [
        tweet(1, 0, " ".join(f"@u{user}" for user in range(11))),
        tweet(2, 0, "@u10 @u10 @u9", DAY),
    ]
    expected = [(FRIDAY, user + 1, user, 1, None) for user in range(10)]
    expected += [
        (SATURDAY, 1, 10, 2, None),
        (SATURDAY, 2, 9, 1, 10),
        (MONDAY, 1, 9, 1, None),
    ]
    assert_rows(
        run(
            mentions.daily_top_influencers,
            tweets=[*tweets, tweet(3, 0, "@u9", 3 * DAY)],
        ),
        expected,
    )


def test_mutual_mentions_require_both_directions(run):
    tweets = [tweet(1, 2, "@u1 @U1: @u2 @u3")] * 2 + [tweet(2, 1, "@u2")]
    assert_rows(run(mentions.mutual_mentions, tweets=tweets), [(1, 2, 1, 4, 0.25)])


def test_punctuation_leaves_mention_unresolved(run):
    tweets = [tweet(1, 7, "@U1: @u1, @u1, @")] * 2 + [tweet(2, None, "@U1,")]
    assert_rows(
        run(mentions.unresolved_mentions, tweets=tweets),
        [("@u1,", 5, 2, 1), ("@", 2, 1, 1)],
    )


def test_handle_resolves_to_largest_user_id(run):
    names = [(1, "Ana"), (1, "ana"), (2, "ANA"), (1, " ana"), (3, None)]
    users = [{"id": id, "screen_name": name} for id, name in names]
    assert_rows(
        run(mentions.handle_lookup, users=users), [("@ana", 2, 2), ("@ ana", 1, 1)]
    )


def test_tweet_with_reply_and_quote_counts_as_one_interaction(run):
    reply = tweet(3, 7, "@u2 sim", in_reply_to_user_id_str="002", quoted_status_id=1)
    tweets = [
        tweet(1, 5),
        tweet(1, 2),
        tweet(2, None),
        reply,
        reply,
        tweet(4, 7, "RT @u5: oi", retweeted_status_id=1),
    ]
    tweets += [
        tweet(
            5,
            7,
            retweeted_status_id=2,
            quoted_status_id=99,
            in_reply_to_user_id_str="+2",
        )
    ]
    tweets += [
        tweet(6, 80, in_reply_to_user_id_str="80"),
        tweet(7, None, in_reply_to_user_id_str="2"),
    ]
    tweets += [tweet(8, 7, "@u2", in_reply_to_user_id_str="0")]
    assert_rows(
        run(behaviour.interaction_graph, tweets=tweets),
        [(7, 2, 1, 1, 1, 2, 1), (80, 80, 1, 0, 0, 1, 1)],
    )


def test_hashtag_diffusion_source_is_latest_prior_adopter_already_mentioned(run):
    tweets = [
        tweet(1, 1, "#a #b #c"),
        tweet(2, 2, "#a @u1"),
        tweet(3, 3, "#a @u2 @u1 @u1", second=10),
    ]
    tweets += [
        tweet(4, 4, "@u3 @u1", second=5),
        tweet(5, 4, "#a", second=20),
        tweet(6, 4, "#a", second=99),
    ]
    tweets += [
        tweet(7, 5, "#a", second=30),
        tweet(8, 5, "@u4", second=31),
        tweet(9, 5, "@u4", created_at="soon"),
    ]
    seeds = [(tag, 1, at(0), 0, None, 1, 0) for tag in ("#a", "#b", "#c")]
    seeds += [("#a", 2, at(0), 0, None, 2, 0), ("#a", 5, at(30), 0, None, 5, 0)]
    descendants = [("#a", 3, at(10), 2, 1, 1, 1), ("#a", 4, at(20), 2, 3, 1, 2)]
    assert_rows(run(behaviour.hashtag_diffusion, tweets=tweets), seeds + descendants)


def test_author_place_prefers_geotags_then_profile_then_neighbours(run):
    places = [
        {"id": "a", "name": "Porto", "full_name": "Porto, Sul"},
        {"id": "b", "name": "porto"},
    ]
    locations = {1: "porto, sul", 2: "PORTO, SUL", 3: "Porto", 4: " Porto, Sul"}
    users = [
        {"id": id, "screen_name": f"U{id}", "location": location}
        for id, location in locations.items()
    ]
    tweets = [
        *[tweet(1, 1, place_id="a")] * 3,
        tweet(2, 1, place_id="b"),
        tweet(3, 1, "@u3 @u3", place_id="b"),
    ]
    tweets += [tweet(4, 3, "@u1 @u2 @u4", place_id="missing"), tweet(5, 9, "@u1")]
    expected = [
        (1, "b", "geotag"),
        (2, "a", "profile"),
        (3, "a", "neighbours"),
        (9, "b", "neighbours"),
    ]
    result = run(activity.author_places, tweets=tweets, users=users, places=places)
    assert_rows(result, [*expected, (4, None, "unknown")])
