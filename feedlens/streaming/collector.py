"""Filter statuses by lexicon terms and write them to the tweets, users and places tables."""

from pyspark.sql import DataFrame, SparkSession

from feedlens import schemas
from feedlens.functions.lexicon import Lexicon
from feedlens.operators.statuses import (
    flatten_places,
    flatten_tweets,
    flatten_users,
    filter_by_lexicon,
)
from feedlens.sources.sinks import BatchTable, DelimitedBatchTable
from feedlens.streaming.base import StreamJob


class Collector(StreamJob):
    """Writes the :attr:`tweets`, :attr:`users` and :attr:`places` tables, with one directory per table and batch.

    Rows are not deduplicated. If the job stops between the three writes, the retry writes only the missing output.
    With ``delimited``, the output is comma-separated text for the raw-file reports instead of Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: Lexicon,
        phrases: bool = False,
        delimited: bool = False,
    ):
        super().__init__(spark, output)
        self.lexicon = lexicon
        self.phrases = phrases
        table_cls = DelimitedBatchTable if delimited else BatchTable
        self.tweets = table_cls(spark, f"{output}/tweets", schemas.TWEETS)
        self.users = table_cls(spark, f"{output}/users", schemas.USERS)
        self.places = table_cls(spark, f"{output}/places", schemas.PLACES)

    def result(self) -> DataFrame:
        return self.tweets.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_by_lexicon(stream_df, self.lexicon, self.phrases)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.tweets.write(flatten_tweets(batch_df), batch_id)
            self.users.write(flatten_users(batch_df), batch_id)
            self.places.write(flatten_places(batch_df), batch_id)
        finally:
            batch_df.unpersist()
