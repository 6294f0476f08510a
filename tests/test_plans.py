"""Tests for the shared query plan helpers, covering correctness and skew handling."""

import itertools
import random
from fractions import Fraction
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from feedlens.functions.lexicon import Lexicon
from feedlens.operators import expressions, reports, topics
from feedlens.operators.tweets import repartition_by_tweet_id
from feedlens.plans import overlap, sizing, workspace
from feedlens.plans.joins import join_lookup
from feedlens.plans.ranking import ranking_order, running_totals, top, top_per_group
from feedlens.plans.rows import explode_range
from feedlens.plans.sizing import MAX_ROWS_PER_TASK, partitions_for, session_settings
from feedlens.queries import activity, mentions
from feedlens.sources.dataset import Dataset
from tests.support import assert_rows, get_executed_plan, table

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_splits_skewed_key_between_aggregations_on_join_key(spark, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000).alias("key")
    df = spark.range(0, 200_000, 1, 16).select(
        key, F.sha1(F.col("id").cast("string")).alias("payload")
    )
    lookup = (
        spark.range(8_000)
        .groupBy((F.col("id") % 4_000).alias("key"))
        .agg(F.max("id").alias("value"))
    )

    def agg_by_key(joined):
        return joined.groupBy("key").agg(F.count("*"), *map(F.max, joined.columns[1:]))

    with session_settings(spark, LARGE_DATA_CONF):
        baseline = agg_by_key(df.join(lookup, "key", how))
        result = agg_by_key(join_lookup(df, lookup, "key", how))
        assert "skew=true" not in get_executed_plan(baseline)
        assert "skew=true" in get_executed_plan(result)
        assert_rows(result, baseline.collect())


def test_top_n_avoids_full_sort(spark):
    df = spark.range(1_000).withColumn("group", F.col("id") % 2)
    assert "TakeOrderedAndProject" in get_executed_plan(
        top(df, ranking_order("group", "id"), 3)
    )
    grouped = top_per_group(df, ["group"], [F.desc("id")], 1)
    assert "row_number(), 1, Partial" in get_executed_plan(grouped)
    assert_rows(grouped, [(998, 0, 1), (999, 1, 1)])


def test_ranking_breaks_ties_by_ascending_key_with_nulls_last(spark):
    df = table(
        spark,
        "name string, n int",
        [(None, 2), ("😀", 2), ("ｚ", 2), ("B", 2), ("a", 1)],
    )
    assert [
        row.name for row in top(df, ranking_order("n", "name"), None).collect()
    ] == ["B", "ｚ", "😀", None, "a"]


def test_running_totals_accumulate_across_range_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result, totals = running_totals(
            spark.range(500), [F.desc("id")], place=F.lit(1), so_far=F.col("id") * 10**8
        )
    assert len(result.inputFiles()) > 1
    assert totals == {"place": 500, "so_far": sum(range(500)) * 10**8}
    assert_rows(result, [(n, 500 - n, sum(range(n, 500)) * 10**8) for n in range(500)])


def test_explode_range_handles_ranges_of_any_length(spark):
    ranges = table(
        spark, "first bigint, last bigint", [(1, 25_000), (7, 7), (3, 2), (None, None)]
    )
    exploded = explode_range(ranges, F.col("first"), F.col("last"), "n")
    assert_rows(
        exploded.select("first", "n"), [(7, 7), *((1, n) for n in range(1, 25_001))]
    )


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard", "max_gap"),
    [(1, Fraction(0), None), (3, Fraction(1, 5), None), (3, Fraction(0), 5)],
)
def test_overlapping_pairs_match_brute_force(
    spark, monkeypatch, min_shared, min_jaccard, max_gap
):
    monkeypatch.setattr(overlap, "OWNERS_PER_SALT", 7)
    rng = random.Random(min_shared)
    items_by_owner = {
        owner: {
            int(rng.paretovariate(0.4)): rng.randint(-9, 9)
            for _ in range(rng.randint(1, 25))
        }
        for owner in range(70)
    }
    expected = []
    for (a, left), (b, right) in itertools.combinations(items_by_owner.items(), 2):
        shared = sum(
            max_gap is None or abs(left[item] - right[item]) <= max_gap
            for item in left.keys() & right.keys()
        )
        if shared >= min_shared and shared >= min_jaccard * (
            len(left) + len(right) - shared
        ):
            expected.append((a, b, shared, len(left), len(right)))
    members = [
        (owner, item, ts)
        for owner, items in items_by_owner.items()
        for item, ts in items.items()
    ]
    assert expected
    df = table(spark, "owner int, item bigint, at int", members)
    assert_rows(
        overlap.find_overlapping_pairs(df, min_shared, min_jaccard, max_gap), expected
    )


def test_items_shared_by_all_owners_do_not_cause_join_explosion(spark):
    # A self-join on the two common items would produce ten billion rows.
    members = spark.range(100_000).selectExpr(
        "id AS owner", "explode(array(-1, -2, if(id = 1, 0, id))) AS item"
    )
    assert_rows(overlap.find_overlapping_pairs(members, 3), [(0, 1, 3, 3, 3)])


def test_scratch_table_uses_checkpoint_dir_and_keeps_only_latest_state(spark):
    state = workspace.ScratchTable(spark.range(3))
    initial_file = Path(urlparse(state.rows.inputFiles()[0]).path)
    assert initial_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    state.save(state.rows.select((F.col("id") * 2).alias("id")), total=F.sum("id"))
    assert state.measured == {"total": 6}
    assert not initial_file.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session)


def test_partition_count_scales_with_row_count(spark):
    assert partitions_for(spark, 0) == 2
    assert partitions_for(spark, 50_000 * MAX_ROWS_PER_TASK) == 50_000


@pytest.mark.parametrize("count", [1_000, 4_000])
def test_words_per_partition_stay_bounded_as_input_grows(spark, monkeypatch, count):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 5_000)
    tweets = spark.range(count).withColumn("text", F.lit("mar sol " * 10))
    partition_counts = (
        repartition_by_tweet_id(tweets)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == count
    assert max(row["count"] for row in partition_counts) * 20 <= 5_000


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        degrees_plan = get_executed_plan(mentions.vertex_degrees(spark, sample_dir))
        rollup_plan = get_executed_plan(activity.geo_rollup(spark, sample_dir))
    assert "ReadSchema: struct<text:string,user_id:bigint>" in degrees_plan
    assert "ReadSchema: struct<id:bigint,screen_name:string>" in degrees_plan
    assert (
        "PushedFilters: [IsNotNull(place_id), Not(EqualTo(place_id,))]" in rollup_plan
    )


def test_reports_avoid_unnecessary_shuffles(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for result, max_shuffles in [
            (expressions.common_expressions(data.tweets), 2),
            (reports.active_authors(data.users, data.tweets), 3),
            (reports.tweets_per_name(data.users, data.tweets), 4),
        ]:
            assert get_executed_plan(result).count("Exchange ") <= max_shuffles


def test_single_file_text_is_aggregated_in_scan_stage(spark, sample_dir):
    plan = get_executed_plan(
        topics.topic_daily_share(Dataset(spark, sample_dir).tweets, Lexicon.default())
    )
    first_stage = plan.rpartition("Exchange ")[2]
    assert "HashAggregate" in first_stage and "FileScan" in first_stage


def test_large_scratch_log_lookup_avoids_shuffle(spark):
    log = workspace.ScratchLog(spark.range(100_000))
    log.append(spark.range(99_999, 100_002))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        matched = log.earlier.join(log.latest, "id", "left_semi")
        assert "hashpartitioning" not in get_executed_plan(matched)
    assert (log.added, log.rows.count(), matched.count()) == (3, 100_003, 1)
