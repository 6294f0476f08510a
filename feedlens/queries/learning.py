"""Queries that run the machine learning models on the dataset."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs import models
from feedlens.models.vocabulary import propose_terms
from feedlens.plans.workspace import scratch_path
from feedlens.sources.dataset import Dataset


def hostile_tweet_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled training tweets and predict each tweet's probability of being hostile."""
    return models.train_hostility(spark, data_dir, scratch_path(spark, "hostility"))


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into six segments and return each account's segment and distance to its centroid."""
    return models.segment_authors(spark, data_dir, scratch_path(spark, "segments"))


def mention_link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 10 accounts that each sender is most likely to start mentioning in the archive's last week."""
    return models.predict_mentions(spark, data_dir, scratch_path(spark, "links"))


def discussion_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's theme distribution, with its dominant theme and that theme's top words."""
    return models.discover_themes(spark, data_dir, scratch_path(spark, "themes"))


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each term, return the 10 most contextually similar non-lexicon words in the unfiltered feed."""
    dataset = Dataset(spark, data_dir)
    return propose_terms(dataset.statuses, dataset.lexicon())
