"""Tweet archive maintenance: upsert new captures and run data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.times import parse_date_text, utc_day
from feedlens.operators.mentions import handle_lookup, mention_edges
from feedlens.plans.joins import join_lookup
from feedlens.plans.rows import explode_variants
from feedlens.plans.workspace import materialize
from feedlens.schemas import TWEETS


def merge_tweets(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert tweets into the archive, keeping the row with the highest counters per id, and add the ``outcome``.

    Counters only increase, so the highest values are the latest regardless of arrival order. Ties keep the archived
    row, which makes the merge idempotent.
    """
    precedence = ["retweet_count", "favorite_count", "is_archived"]
    fields = [
        *precedence,
        *(name for name in TWEETS.names if name not in ("id", *precedence)),
    ]
    combined = archive.select(
        *TWEETS.names, F.lit(True).alias("is_archived")
    ).unionByName(updates.select(*TWEETS.names, F.lit(False).alias("is_archived")))
    merged = combined.groupBy("id").agg(
        F.max(F.struct(*fields)).alias("winner"),
        F.max("is_archived").alias("was_known"),
    )
    outcome = (
        F.when(F.col("is_archived"), "unchanged")
        .when(F.col("was_known"), "updated")
        .otherwise("inserted")
    )
    return merged.select("id", "was_known", "winner.*").select(
        *TWEETS.names, outcome.alias("outcome")
    )


def update_merged(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply :func:`merge_tweets` incrementally to an archive that is already deduplicated by id.

    Only the ids in ``updates`` are merged. If they are few enough to broadcast, the archive is not shuffled.
    """
    updates = materialize(updates)
    ids = materialize(updates.select("id").distinct())
    matched, unmatched = (
        join_lookup(archive, ids, "id", how) for how in ("left_semi", "left_anti")
    )
    return merge_tweets(matched, updates).union(
        unmatched.select(*TWEETS.names, F.lit("unchanged"))
    )


def with_day(tweets: DataFrame) -> DataFrame:
    """Add the UTC posting date as ``day``, which is null if the timestamp cannot be parsed."""
    return tweets.withColumn("day", utc_day(parse_date_text("created_at")))


def deduplicate_tweets(tweets: DataFrame) -> DataFrame:
    """Keep the row with the highest counters per id. ``is_added`` is true only if it is true for all the id's rows."""
    precedence = ["retweet_count", "favorite_count", "user_id", "text", "created_at"]
    fields = [
        *precedence,
        *(name for name in TWEETS.names if name not in ("id", *precedence)),
    ]
    merged = tweets.groupBy("id").agg(
        F.max(F.struct(*fields)).alias("winner"), F.min("is_added").alias("is_added")
    )
    return merged.select("id", "winner.*", "is_added")


def daily_report(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize a merged archive by ``day``: tweets, added tweets, authors, mentions and the most mentioned user."""
    volumes = tweets.groupBy("day").agg(
        F.count("*").alias("tweets"),
        F.count_if("is_added").alias("added"),
        F.count_distinct("user_id").alias("authors"),
    )
    mention_counts = (
        mention_edges(tweets, users, ["day"])
        .groupBy(F.col("day").alias("mentioned_on"), "dst")
        .count()
    )
    daily_mentions = mention_counts.groupBy("mentioned_on").agg(
        F.sum("count").alias("mentions"),
        F.min(F.struct(-F.col("count"), "dst"))["dst"].alias("top_user_id"),
    )
    report = volumes.join(
        daily_mentions, F.col("day").eqNullSafe(F.col("mentioned_on")), "left"
    )
    return report.drop("mentioned_on").fillna(0, "mentions")


def _run_checks(
    df: DataFrame, checked_count: Column, **violations: Column
) -> DataFrame:
    """Evaluate the named checks in a single aggregation and return one row per check, even for empty input."""
    counts = {"n": checked_count, **violations}
    totals = df.agg(
        *(F.coalesce(count, F.lit(0)).alias(name) for name, count in counts.items())
    )
    variants = (
        {"check_name": F.lit(name), "violations": F.col(name), "checked": F.col("n")}
        for name in violations
    )
    return totals.select(explode_variants(*variants))


def _count_references(
    tweets: DataFrame, foreign_key: str, dimension: DataFrame
) -> DataFrame:
    """Count the ``rows`` referencing each ``id`` and flag ids absent from ``dimension`` as ``is_missing``."""
    reference_counts = tweets.groupBy(F.col(foreign_key).alias("id")).agg(
        F.count("*").alias("rows")
    )
    existing_ids = (
        dimension.select("id").distinct().withColumn("is_missing", F.lit(False))
    )
    return reference_counts.join(existing_ids, "id", "left").fillna(
        {"is_missing": True}
    )


def audit(tweets: DataFrame, users: DataFrame, places: DataFrame) -> DataFrame:
    """Count data quality issues that distort reports: duplicates, orphaned ids, invalid dates and name changes."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")))

    counts_per_id = tweets.groupBy("id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull(parse_date_text("created_at"))).alias("undated"),
    )
    names_per_id = users.groupBy("id").agg(
        F.count_distinct("screen_name").alias("names")
    )
    is_orphaned = F.col("is_missing") & F.isnotnull("id")
    total_rows = F.sum("rows")
    return (
        _run_checks(
            counts_per_id,
            total_rows,
            repeated_id=F.sum(F.col("rows") - 1),
            bad_date=F.sum("undated"),
        )
        .union(
            _run_checks(
                _count_references(tweets, "user_id", users),
                total_rows,
                no_author=count_rows_where(F.isnull("id")),
                unknown_author=count_rows_where(is_orphaned),
            )
        )
        .union(
            _run_checks(
                _count_references(tweets, "place_id", places),
                total_rows,
                unknown_place=count_rows_where(is_orphaned & (F.col("id") != "")),
            )
        )
        .union(
            _run_checks(
                names_per_id, F.count("*"), renamed_user=F.count_if(F.col("names") > 1)
            )
        )
        .union(
            _run_checks(
                handle_lookup(users),
                F.count("*"),
                shared_handle=F.count_if(F.col("claimants") > 1),
            )
        )
    )
