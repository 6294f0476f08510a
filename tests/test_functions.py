"""Test text, lexicon and date column expressions on handwritten cases. All posts are synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions import lexicon as lexicons
from feedlens.functions import text, times
from feedlens.functions.lexicon import Lexicon
from tests.support import table


def apply(spark, column_fn, *values, kind="string"):
    df = table(spark, f"position int, value {kind}", enumerate(values))
    return [
        value
        for _, value in sorted(
            df.select("position", column_fn(F.col("value"))).collect()
        )
    ]


def test_hashtags_preserve_case_punctuation_and_duplicates(spark):
    actual = apply(
        spark, text.hashtags, "#A #a #a, # x#y", "##a #a #a", "a\n#b #c\t#d", "", None
    )
    assert actual == [
        ["#A", "#a", "#a,", "#"],
        ["##a", "#a", "#a"],
        ["#c\t#d"],
        [],
        None,
    ]


def test_mention_normalization_only_lowercases_and_removes_colons(spark):
    post = "RT @Ana: @a:na @ana, x@ana :@ana"
    actual = apply(
        spark,
        lambda value: F.transform(text.mentions(value), text.mentioned_handle),
        post,
    )
    assert actual == [["@ana", "@ana", "@ana,"]]


@given(st.lists(st.text("#@ab \n😀", max_size=12), min_size=20, max_size=40))
def test_hashtags_are_tokens_with_hash_prefix(spark, posts):
    expected = [
        [token for token in post.split(" ") if token.startswith("#")] for post in posts
    ]
    assert apply(spark, text.hashtags, *posts) == expected


def test_ngrams_overlap_and_are_deduplicated(spark):
    actual = apply(
        spark,
        lambda post: text.ngrams(text.words(post)),
        "a b, A\nb",
        "one",
        "",
        "?!",
        None,
    )
    assert actual == [["a", "b", "a b", "b a"], ["one"], [], [], None]
    assert apply(spark, lambda post: text.ngrams(text.words(post), 3), "a bb c d")[0][
        -2:
    ] == ["a bb c", "bb c d"]


def test_ngrams_do_not_truncate_long_text(spark):
    post = " ".join(f"w{i}" for i in range(20_000))
    assert apply(spark, lambda value: F.size(text.ngrams(text.words(value))), post) == [
        39_999
    ]


def test_only_ascii_tokenization_splits_on_accented_characters(spark):
    assert apply(
        spark, lambda post: text.words(post, text.ASCII_WORD), "VIOLÊNCIA_2"
    ) == [["viol", "ncia_2"]]
    assert apply(spark, text.words, "VIOLÊNCIA_2 ねこ😀x") == [
        ["violência_2", "ねこ", "x"]
    ]


def test_message_tokens_and_content_words_exclude_handles_and_urls(spark):
    post = "RT @ana: Vem\tJÁ!  https://x.example/a a@b"
    assert apply(spark, text.message_tokens, post) == [["rt", "vem", "já!", "a@b"]]
    assert apply(spark, text.content_words, post) == [["vem", "já", "a"]]


def test_lexicon_matching_modes(spark):
    lexicon = Lexicon.default()
    posts = [
        "contra o ASSÉDIO hoje",
        "assédio! #estupro",
        "lei Maria da Penha",
        "maria  da penha",
        None,
    ]
    assert apply(spark, lexicon.matches, *posts) == [True, False, False, False, False]
    assert apply(spark, lexicon.phrase_terms, *posts) == [
        ["assédio"],
        [],
        ["maria da penha"],
        [],
        [],
    ]
    assert apply(spark, lexicon.substring_terms, posts[1]) == [["assédio", "estupro"]]
    assert apply(spark, lexicon.topics, "assedio assédio estupro") == [
        ["harassment", "rape"]
    ]


def test_empty_lexicon_matches_nothing(spark):
    assert apply(spark, Lexicon({}).matches, "a") == [False]
    assert apply(spark, Lexicon({}).topics, "a") == [[]]


def test_oversized_lexicon_raises_instead_of_truncating(spark):
    terms_df = spark.range(lexicons.MAX_TERMS + 1).selectExpr(
        "string(id) AS term", "'all' AS topic"
    )
    with pytest.raises(ValueError, match="at most"):
        Lexicon.from_table(terms_df)
    assert (
        len(Lexicon.from_table(terms_df, max_terms=20_000).terms)
        == lexicons.MAX_TERMS + 1
    )


def test_parse_date_text_applies_offset_and_ignores_weekday(spark):
    actual = apply(
        spark,
        times.parse_date_text,
        "Fri Mar 08 22:04:09 -0300 2024",
        "Mon Feb 29 00:10:00 +0530 2024",
    )
    assert actual == [datetime(2024, 3, 9, 1, 4, 9), datetime(2024, 2, 28, 18, 40)]


def test_parse_date_text_returns_null_for_invalid_dates(spark):
    invalid_dates = [
        "Fri Mar 08 22:04:09 BRT 2024",
        "Fri Feb 30 22:04:09 +0000 2024",
        "Fri Mar 08 24:00:00 +0000 2024",
        "Fri Mar 8 22:04:09 +0000 2024",
        "Fri Mar 08 22:04:09 +0000 2024\n",
        "2024-03-08 22:04:09",
        "",
        None,
    ]
    assert apply(spark, times.parse_date_text, *invalid_dates) == [None] * len(
        invalid_dates
    )


def test_written_hour_ignores_utc_offset(spark):
    dates = [
        "x Wed Mar 08 14:03:22 -0300 2017",
        "Wed Mar 08 14:03:22 BRT 2017",
        "Wed Mar 08 1x:03:22 +0000 2017",
        None,
    ]
    assert apply(spark, times.written_hour, *dates) == [14, None, None, None]


@given(
    st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
        min_size=10,
        max_size=30,
    )
)
def test_timestamps_are_formatted_in_utc(spark, timestamps):
    # The last value falls in a daylight saving time gap in the session time zone.
    timestamps = [
        *timestamps,
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2024, 3, 10, 2, 30),
    ]
    expected = [
        timestamp.strftime("%a %b %d %H:%M:%S +0000 %Y") for timestamp in timestamps
    ]
    assert apply(
        spark, times.format_date_text, *timestamps, None, kind="timestamp"
    ) == [*expected, None]


def test_day_and_week_boundaries_use_utc(spark):
    timestamps = [datetime(2024, 3, 10, 23, 59, 59), datetime(2024, 3, 11)]
    assert apply(spark, times.utc_day, *timestamps, kind="timestamp") == [
        date(2024, 3, 10),
        date(2024, 3, 11),
    ]
    assert apply(spark, times.utc_week, *timestamps, kind="timestamp") == [
        date(2024, 3, 4),
        date(2024, 3, 11),
    ]
