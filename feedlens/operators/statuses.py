"""Filter nested statuses by the lexicon and flatten them into tables.

All functions except :func:`lexicon_coverage` also support streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.lexicon import Lexicon
from feedlens.functions.times import format_date_text
from feedlens.plans.rows import with_columns_no_pushdown
from feedlens.schemas import TWEETS


def filter_by_lexicon(
    statuses: DataFrame, lexicon: Lexicon, match_phrases: bool = False
) -> DataFrame:
    """Keep statuses with a token that matches a lexicon term. With ``match_phrases``, multi-word terms also match."""
    return statuses.where(
        F.size(lexicon.phrase_terms("text")) > 0
        if match_phrases
        else lexicon.matches("text")
    )


def flatten_tweets(statuses: DataFrame) -> DataFrame:
    """Flatten each status into a ``tweets`` row. A missing author, place or retweeted status yields a null id."""
    return statuses.withColumns(
        {
            "created_at": format_date_text("created_at"),
            "in_reply_to_status_id_str": F.col("in_reply_to_status_id").cast("string"),
            "in_reply_to_user_id_str": F.col("in_reply_to_user_id").cast("string"),
            "user_id": F.col("author.id"),
            "place_id": F.col("place.id"),
            "is_quote_status": F.isnotnull("quoted_status"),
            "retweeted_status_id": F.col("retweeted_status.id"),
        }
    ).select(*TWEETS.names)


def flatten_users(statuses: DataFrame) -> DataFrame:
    """Return one ``users`` row per status that has an author, as a point-in-time profile snapshot."""
    authors = statuses.where(F.isnotnull("author")).select("author.*")
    return authors.withColumn("created_at", format_date_text("created_at"))


def flatten_places(statuses: DataFrame) -> DataFrame:
    """Return one ``places`` row per status that has a place."""
    return statuses.where(F.isnotnull("place")).select("place.*")


def find_phrase_matches(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return statuses with a phrase match, their ``matched_terms`` and whether token matching also finds a term."""
    matches = with_columns_no_pushdown(
        statuses.select("id", "text"), matched_terms=lexicon.phrase_terms("text")
    )
    token_match = F.exists("matched_terms", lambda term: ~term.contains(" "))
    return matches.where(F.size("matched_terms") > 0).withColumn(
        "token_match", token_match
    )


def lexicon_coverage(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the statuses that match each term as a token, a phrase or a substring.

    ``missed`` counts the substring matches in statuses that have no token match for any term.
    """
    matches = with_columns_no_pushdown(
        statuses.select("text"), anywhere=lexicon.substring_terms("text")
    )
    matches = matches.where(F.size("anywhere") > 0).select(
        "anywhere",
        lexicon.token_terms("text").alias("as_token"),
        lexicon.phrase_terms("text").alias("as_phrase"),
    )
    conditions = {
        "token_hits": F.array_contains("as_token", F.col("term")),
        "phrase_hits": F.array_contains("as_phrase", F.col("term")),
        "substring_hits": F.isnotnull("anywhere"),
        "missed": F.size("as_token") == 0,
    }
    all_terms = statuses.sparkSession.tvf.explode(lexicon.term_array()).toDF("term")
    return (
        matches.withColumn("term", F.explode("anywhere"))
        .unionByName(all_terms, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
