"""Tweet volume reports by hour and author. Ids may be numeric, or strings when read by a lenient scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.times import written_hour


def tweets_per_hour(tweets: DataFrame) -> DataFrame:
    """Count rows by ``hour`` of day in the raw timestamp, across all dates. Unparseable hours yield ``(null, 0)``."""
    return (
        tweets.select(written_hour("created_at").alias("hour"))
        .groupBy("hour")
        .agg(F.count("hour").alias("cnt"))
    )


def count_rows_per_author(tweets: DataFrame) -> DataFrame:
    """Count rows per author ``id`` as ``qty``."""
    return (
        tweets.where(F.isnotnull("user_id"))
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.count("*").alias("qty"))
    )


def distinct_screen_names(users: DataFrame) -> DataFrame:
    """Return the distinct ``id`` and ``screen_name`` pairs, excluding null ids."""
    return users.where(F.isnotnull("id")).select("id", "screen_name").distinct()


def active_authors(users: DataFrame, tweets: DataFrame) -> DataFrame:
    """Return the distinct ``id``, ``name`` and ``screen_name`` of users with at least one tweet."""
    identities = users.select("id", "name", "screen_name").distinct()
    return identities.join(
        tweets.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi"
    )


def sum_volume_by_screen_name(screen_names: DataFrame, volumes: DataFrame) -> DataFrame:
    """Sum the per-id ``qty`` by screen name. A renamed account counts in full under each of its names."""
    return (
        screen_names.join(volumes, "id")
        .groupBy("screen_name")
        .agg(F.sum("qty").alias("qty"))
    )


def tweets_per_name(users: DataFrame, tweets: DataFrame) -> DataFrame:
    """Count tweet rows per ``screen_name``. Both sides are pre-aggregated per account to avoid join skew."""
    return sum_volume_by_screen_name(
        distinct_screen_names(users), count_rows_per_author(tweets)
    )
