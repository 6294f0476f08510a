"""Train and apply the models. Each job reads a dataset directory and writes new tables under ``output``."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from feedlens.models import hostility, links, segments, themes
from feedlens.operators.mentions import mention_edges
from feedlens.operators.tweets import filter_valid_timestamps
from feedlens.plans.workspace import materialize
from feedlens.sources.dataset import Dataset
from feedlens.sources.sinks import write_table

_log = logging.getLogger(__name__)


def train_hostility(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Train a hostility classifier on manual labels; write the ``model``, tweet ``scores`` and ``quality`` metrics."""
    data = Dataset(spark, data_dir)
    examples = materialize(hostility.labelled_texts(data.tweets, data.tweet_labels))
    model = hostility.train(examples, f"{output}/model")
    scores = write_table(
        hostility.score(model, examples).drop("text"), f"{output}/scores"
    )
    metrics = write_table(hostility.quality(scores), f"{output}/quality")
    _log.info("on the test tweets: %s", metrics.first().asDict())
    return scores.select("id", "split", "score")


def score_hostility(
    spark: SparkSession, data_dir: str, model: str, output: str | None = None
) -> DataFrame:
    """Score every tweet row with a saved model."""
    tweets = Dataset(spark, data_dir).tweets.select("id", "text")
    return write_table(
        hostility.score(PipelineModel.load(model), tweets).drop("text"), output
    )


def segment_authors(
    spark: SparkSession, data_dir: str, output: str, kinds: int = 6
) -> DataFrame:
    """Cluster accounts by profile counters; write assignments to ``accounts`` and cluster means to ``segments``."""
    result = segments.segment_accounts(Dataset(spark, data_dir).users, kinds)
    write_table(result.segments, f"{output}/segments")
    return write_table(result.accounts, f"{output}/accounts")


def predict_mentions(
    spark: SparkSession,
    data_dir: str,
    output: str,
    held_out_days: int = 7,
    length: int = 10,
) -> DataFrame:
    """Predict new mentions using a time-based split; write the ``predictions`` and their ``hits`` in the holdout set.

    The last ``held_out_days`` days are held out. With no holdout, the result is a forecast of future mentions.
    """
    data = Dataset(spark, data_dir)
    train_edges, test_pairs = links.split_by_time(
        mention_edges(filter_valid_timestamps(data.tweets), data.users, ["posted_at"]),
        held_out_days,
    )
    forecast = links.forecast(train_edges, length)
    predictions = write_table(forecast.predictions, f"{output}/predictions")
    hits = write_table(
        links.hits(links.Forecast(predictions, forecast.baseline), test_pairs),
        f"{output}/hits",
    )
    _log.info(
        "hits in the held-out days: %s", dict(hits.select("method", "hits").take(2))
    )
    return predictions


def discover_themes(
    spark: SparkSession, data_dir: str, output: str, number: int = 8, width: int = 2**15
) -> DataFrame:
    """Fit an unsupervised topic model; write topics to ``themes`` and per-tweet topic distributions to ``mixes``."""
    result = themes.discover_themes(
        Dataset(spark, data_dir).tweets, number, width=width
    )
    write_table(result.themes, f"{output}/themes")
    return write_table(result.mixes, f"{output}/mixes")
