"""Track the most frequent n-grams in the feed using bounded state, regardless of vocabulary size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.expressions import explode_ngrams
from feedlens.plans.ranking import top
from feedlens.plans.workspace import ScratchTable
from feedlens.sources.sinks import BatchTable
from feedlens.streaming.base import StreamJob


class FrequentExpressions(StreamJob):
    """Tracks the n-grams that make up at least ``min_share`` of all n-grams seen.

    The state is a mergeable Misra-Gries summary (Agarwal et al., 2012). Exact counts for each batch are computed across
    the cluster and merged into it. All counts are then decremented until at most :attr:`capacity` remain positive.
    The cumulative decrement of any count is less than ``seen / capacity``, a quarter of the threshold.
    """

    reads = ("text",)

    def __init__(self, spark: SparkSession, output: str, min_share: float = 0.001):
        super().__init__(spark, output)
        self.min_share = min_share
        self.capacity = math.ceil(4 / min_share)
        self.summary = BatchTable(
            spark, f"{output}/summary", "ngram string, est_count bigint"
        )
        self._totals = BatchTable(spark, f"{output}/totals", "seen bigint, cut bigint")

    def result(self) -> DataFrame:
        """Return all n-grams at or above ``min_share`` and none below 75% of it. Counts are lower bounds."""
        batch_ids = self._totals.batches()[-1:]
        seen, max_error = self._totals.read_batches(batch_ids).first() or (0, 0)
        return self.summary.read_batches(batch_ids).where(
            (F.col("est_count") + max_error) / seen >= self.min_share
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("text")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        seen, max_error = self._totals.read_latest(before=batch_id).first() or (0, 0)
        ngrams = explode_ngrams(batch_df, []).select("ngram", F.lit(1), F.lit(1))
        state = self.summary.read_latest(before=batch_id).withColumn("fresh", F.lit(0))
        sums = (F.sum(name).alias(name) for name in ("est_count", "fresh"))
        counts = ScratchTable(
            state.union(ngrams).groupBy("ngram").agg(*sums),
            fresh=F.sum("fresh"),
            size=F.count("*"),
        )

        cutoff = 0
        if counts.measured["size"] > self.capacity:
            cutoff = (
                top(counts.rows, [F.desc("est_count")], self.capacity + 1)
                .agg(F.min("est_count"))
                .first()[0]
            )
        pruned = counts.rows.where(F.col("est_count") > cutoff).withColumn(
            "est_count", F.col("est_count") - cutoff
        )
        self.summary.write(pruned.hint("rebalance"), batch_id)

        totals = {
            "seen": seen + (counts.measured["fresh"] or 0),
            "cut": max_error + cutoff,
        }
        row = self.spark.range(0, 1, 1, 1).withColumns(
            {name: F.lit(n).cast("bigint") for name, n in totals.items()}
        )
        self._totals.write(row, batch_id)
        counts.discard()
        self.summary.forget_before(batch_id - 1)
        self._totals.forget_before(batch_id - 1)
