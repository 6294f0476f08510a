"""Top-N queries and running totals that avoid moving a whole table or group into a single task."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.plans.workspace import materialize


def ranking_order(metric_col: str, tiebreak_col: str) -> list[Column]:
    """Return the sort order for all reports: ``metric_col`` descending, then ``tiebreak_col`` ascending, nulls last."""
    return [F.desc(metric_col), F.asc_nulls_last(tiebreak_col)]


def top(
    df: DataFrame, order_by: Sequence[Column | str], limit: int | None
) -> DataFrame:
    """Return the top ``limit`` rows without a full sort, or all rows sorted if ``limit`` is None."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if limit is None else sorted_df.limit(limit)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``rank`` column.

    For limits of up to 1,000, Spark also applies the limit before the shuffle, so each task sends at most
    ``limit`` rows per group regardless of the group's size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= limit)


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add an inclusive cumulative sum for each named integer expression. ``order_by`` must define a total order.

    Returns the DataFrame and the grand totals. Rows are range-partitioned evenly, and each partition is summed
    independently and offset by the totals of the preceding ones. Only one row of totals per partition is collected.
    """
    # Range bounds are sampled, so materialize the partition ids to keep them consistent across both reads.
    ranged_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sums_df = ranged_df.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    range_sums = {row["_range"]: row for row in sums_df.collect()}

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_cols, totals = {}, {}
    for name, value in values.items():
        subtotals = (
            range_sums[idx][name] if idx in range_sums else 0
            for idx in range(max(range_sums, default=0) + 1)
        )
        *offsets, totals[name] = itertools.accumulate(subtotals, initial=0)
        cumulative_cols[name] = F.get(F.lit(offsets), "_range") + F.sum(value).over(
            window
        )
    return ranged_df.withColumns(cumulative_cols).drop("_range"), totals
