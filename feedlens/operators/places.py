"""Geographic analytics: the place dimension, rollups and author location inference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.fields import empty_as_null
from feedlens.graph.edges import symmetrize_edges
from feedlens.operators.mentions import mention_edges
from feedlens.operators.tweets import tweet_and_author_counts
from feedlens.plans.joins import join_lookup
from feedlens.plans.workspace import materialize

_ATTRIBUTE_COLUMNS = ["name", "place_type", "country", "country_code", "full_name"]

# Sources for inferring an account's primary place, from most to least reliable.
_BASIS_PRIORITY = ["geotag", "profile", "neighbours", "unknown"]


def place_dimension(places: DataFrame) -> DataFrame:
    """Build one record per place from each column's most frequent non-empty value, taking the smallest on a tie."""
    value_counts = (
        places.unpivot("id", _ATTRIBUTE_COLUMNS, "column", "value")
        .groupBy("id", "column", empty_as_null("value").alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    column = F.col("column")
    has_value = F.isnotnull("value")
    sort_key = F.struct(-F.col("rows"), "value")
    return value_counts.groupBy("id").agg(
        *(
            F.min(F.when((column == name) & has_value, sort_key))["value"].alias(name)
            for name in _ATTRIBUTE_COLUMNS
        ),
        F.sum(F.when(column == "country", F.col("rows"))).alias("sightings"),
        F.count_if((column == "country") & has_value).alias("country_spellings"),
    )


def geo_rollup(tweets: DataFrame, places: DataFrame) -> DataFrame:
    """Count geotagged tweets and their authors at each ``level``: ``place``, ``country`` and ``all``."""
    geotagged = tweets.where(F.col("place_id") != "").select(
        "id", "user_id", "place_id"
    )
    countries = places.groupBy(F.col("id").alias("place_id")).agg(
        F.min(empty_as_null("country_code")).alias("country_code")
    )
    level = F.when(F.isnull("place_id"), "country").otherwise("place")
    subtotals = (
        join_lookup(geotagged, countries, "place_id", "left")
        .fillna({"country_code": "unknown"})
        .groupingSets(
            [["country_code", "place_id"], ["country_code"]], "country_code", "place_id"
        )
        .agg(*tweet_and_author_counts())
        .select(level.alias("level"), "*")
    )
    # Unlike an empty grouping set, a global aggregate returns a row even when no tweet is geotagged.
    total = geotagged.agg(F.lit("all").alias("level"), *tweet_and_author_counts())
    return subtotals.unionByName(total, allowMissingColumns=True)


def author_places(tweets: DataFrame, users: DataFrame, places: DataFrame) -> DataFrame:
    """Infer the primary ``place_id`` of every known account and tweet author from the first matching ``basis``.

    ``geotag`` uses the known place the account tweets from most often. ``profile`` matches its profile locations to
    place names case-insensitively, skipping ambiguous names. ``neighbours`` uses the most common place that those
    two rules assign to the accounts it mentions or is mentioned by. All other accounts are ``unknown``. Ties are
    broken by the smallest place id.
    """
    known_places = places.where(F.col("id") != "").withColumnRenamed("id", "place_id")
    geotag_groups = tweets.where(
        F.isnotnull("user_id") & (F.col("place_id") != "")
    ).groupBy("user_id", "place_id")
    geotag_counts = geotag_groups.agg(F.count_distinct("id").alias("votes"))
    geotags = join_lookup(
        geotag_counts,
        known_places.select("place_id").distinct(),
        "place_id",
        "left_semi",
    )
    direct_matches = materialize(
        _select_best_candidate(
            _build_place_candidates(geotags, "geotag").union(
                _build_place_candidates(
                    _match_profile_locations(users, known_places), "profile"
                )
            )
        )
    )

    edges = symmetrize_edges(mention_edges(tweets, users)).toDF("neighbour", "user_id")
    neighbour_places = join_lookup(
        edges,
        direct_matches.select(F.col("user_id").alias("neighbour"), "claim.place_id"),
        "neighbour",
    )
    votes = neighbour_places.groupBy("user_id", "place_id").agg(
        F.count("*").alias("votes")
    )
    accounts = (
        tweets.select("user_id").union(users.select("id")).where(F.isnotnull("user_id"))
    )
    fallbacks = accounts.withColumns(
        {"place_id": F.lit(None).cast("string"), "votes": F.lit(0)}
    )
    resolved = _select_best_candidate(
        direct_matches.union(_build_place_candidates(votes, "neighbours")).union(
            _build_place_candidates(fallbacks, "unknown")
        )
    )
    return resolved.select(
        "user_id",
        "claim.place_id",
        F.get(F.lit(_BASIS_PRIORITY), F.col("claim.basis")).alias("basis"),
    )


def _match_profile_locations(users: DataFrame, places: DataFrame) -> DataFrame:
    names = places.select(
        "place_id",
        F.explode(F.array(F.lower("name"), F.lower("full_name"))).alias("location"),
    )
    id_ranges = names.groupBy("location").agg(
        F.min("place_id").alias("place_id"), F.max("place_id").alias("last")
    )
    unambiguous = id_ranges.where(F.col("place_id") == F.col("last"))
    user_locations = (
        users.where(F.col("location") != "")
        .select("id", F.lower("location"))
        .toDF("user_id", "location")
    )
    return join_lookup(user_locations.distinct(), unambiguous, "location").withColumn(
        "votes", F.lit(1)
    )


def _build_place_candidates(votes: DataFrame, basis: str) -> DataFrame:
    """Return ``user_id`` and a sortable ``claim`` struct per candidate place; the best candidate sorts first."""
    negated_votes = (-F.col("votes")).cast("long").alias("weakness")
    candidate = F.struct(
        F.lit(_BASIS_PRIORITY.index(basis)).alias("basis"), negated_votes, "place_id"
    )
    return votes.select("user_id", candidate.alias("claim"))


def _select_best_candidate(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("user_id").agg(F.min("claim").alias("claim"))
