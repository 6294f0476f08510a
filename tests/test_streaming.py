"""Tests for streaming jobs, covering restarts, failures and late data. All posts are synthetic."""

import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions.lexicon import Lexicon
from feedlens.operators.windows import SlidingWindow
from feedlens.plans.sizing import session_settings
from feedlens.queries import collection, streams
from feedlens.sources import filesystem
from feedlens.sources.dataset import Dataset
from feedlens.sources.feed import stream_statuses
from feedlens.sources.lines import BATCH_BYTES_SETTING
from feedlens.streaming.authors import ProfileUpsert
from feedlens.streaming.collector import Collector
from feedlens.streaming.expressions import FrequentExpressions
from feedlens.streaming.ingest import FirstDeliveries
from feedlens.streaming.interactions import MentionDegrees, ReplyJoin, TargetAlerts
from feedlens.streaming.monitoring import ArrivalCounts, TopicCounts
from feedlens.streaming.sessions import AuthorSessions
from feedlens.streaming.tables import CounterTable, UpsertTable
from feedlens.streaming.trending import SlidingCounts, TrendingHashtags, TrendingLists
from tests.support import assert_rows, at, run_sql, status, table

LEXICON = Lexicon.default()
SECONDS_PER_YEAR = 365 * 86_400


class StreamHarness:
    """Write statuses to an input directory and process each write with a new job instance."""

    def __init__(self, spark, base_dir: Path, job_class, *job_args, **options):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()
        self.output = base_dir / "output"
        self.new_job = lambda: job_class(spark, str(self.output), *job_args, **options)

    def stream(self):
        return stream_statuses(self.spark, str(self.inbox))

    def land(self, *statuses):
        table(self.spark, schemas.STATUSES, statuses).coalesce(1).write.mode(
            "append"
        ).parquet(str(self.inbox))

    def process(self, *statuses):
        self.land(*statuses)
        return self.new_job().run(self.stream())

    def fail_after_writing(self):
        """Run a job that fails after writing its batch but before committing it to the checkpoint."""
        job = self.new_job()
        write_batch = job.write_batch

        def write_and_fail(batch, batch_id):
            write_batch(batch, batch_id)
            raise RuntimeError("power cut")

        job.write_batch = write_and_fail
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.run(self.stream())


JOBS = [
    (Collector, Dataset.lexicon, collection.COLLECT_MATCHING_SQL),
    (TrendingHashtags, None, streams.TRENDING_HASHTAGS_SQL),
    (TrendingLists, None, streams.TRENDING_BY_THE_CLOCK_SQL),
    (SlidingCounts, None, streams.STREAM_SLIDING_COUNTS_SQL),
    (ArrivalCounts, Dataset.lexicon, streams.STREAM_BATCH_COUNTS_SQL),
    (TopicCounts, Dataset.lexicon, streams.STREAM_EVENT_TIME_TOPICS_SQL),
    (FirstDeliveries, None, streams.STREAM_FIRST_DELIVERIES_SQL),
    (AuthorSessions, Dataset.lexicon, streams.STREAM_AUTHOR_SESSIONS_SQL),
    (ReplyJoin, Dataset.lexicon, streams.STREAM_REPLY_JOIN_SQL),
    (TargetAlerts, None, streams.STREAM_TARGET_ALERTS_SQL),
    (MentionDegrees, lambda data: data.users, streams.STREAM_MENTION_DEGREES_SQL),
]


@pytest.mark.parametrize(
    ("job_class", "argument", "sql"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_results_are_unaffected_by_batch_boundaries_and_failures(
    spark, tmp_path, odd_dir, job_class, argument, sql
):
    data = Dataset(spark, odd_dir)
    harness = StreamHarness(
        spark, tmp_path, job_class, *([argument(data)] if argument else [])
    )
    rows = data.statuses.orderBy("arrival_ts", F.hash("text")).collect()
    tie_indices = [
        i for i in range(1, len(rows)) if rows[i - 1].arrival_ts == rows[i].arrival_ts
    ]
    first_split = tie_indices[len(tie_indices) // 3]
    second_split = tie_indices[2 * len(tie_indices) // 3]

    harness.process(*rows[:first_split])
    harness.process()
    harness.land(*rows[first_split:second_split])
    harness.fail_after_writing()
    assert_rows(
        harness.process(*rows[second_split:]).result(), run_sql(odd_dir, sql).fetchall()
    )


def test_collector_recovers_from_failure_between_table_writes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, Collector, LEXICON)
    harness.land(
        status(1, 0, "estupro", user=7, place={"id": "p"}), status(2, 1, "nada")
    )
    job = harness.new_job()
    job.users = None
    with pytest.raises(StreamingQueryException):
        job.run(harness.stream())
    assert job.tweets.batches() == [0] and job.places.batches() == []

    job = harness.process(status(3, 2, "ASSÉDIO"))
    assert_rows(job.tweets.read().select("id"), [(1,), (3,)])
    assert_rows(job.users.read().select("id"), [(7,)])
    assert_rows(job.places.read().select("id"), [("p",)])
    assert job.tweets.batches() == job.users.batches() == job.places.batches() == [0, 1]


def test_collector_keeps_running_with_processing_time_trigger(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, Collector, LEXICON, phrases=True)
    job = harness.new_job()
    query = job.start(harness.stream(), "1 second")
    try:
        for batch_number in (1, 2):
            harness.land(status(batch_number, batch_number, "lei maria da penha"))
            deadline = time.monotonic() + 60
            while (
                len(job.places.batches()) < batch_number and time.monotonic() < deadline
            ):
                time.sleep(0.2)
            assert job.tweets.read().count() == batch_number
    finally:
        query.stop()


def test_failure_terminates_job_with_processing_time_trigger(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, Collector, LEXICON)
    harness.land(status(1, 0, "estupro"))
    job = harness.new_job()
    job.users = None
    with pytest.raises(StreamingQueryException):
        job.run(harness.stream(), "1 second")


def test_windows_are_published_on_close_and_old_hashtags_expire(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TrendingHashtags)
    job = harness.process(status(1, 0, "#a"), status(2, 10.5))
    assert_rows(job.published.read(), [(at(end), "#a", 1, 1) for end in range(1, 11)])
    assert_rows(job.result(), [(at(end), "#a", 1, 1) for end in range(1, 301)])

    harness.process(status(3, 400))
    job = harness.process(status(4, 401))
    assert job.published.read().count() == 300
    assert not any(
        "panes/changes/batch=0" in path for path in job.result().inputFiles()
    )


def test_late_status_counts_at_its_own_timestamp_and_can_retract_a_change(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, SlidingCounts, SlidingWindow(30))
    harness.process(status(1, 45, "#a"), status(2, 100))
    job = harness.process(status(3, 15, "#a #late"))
    expected = [
        ("#a", at(16), 1, 1),
        ("#a", at(76), 0, -1),
        ("#late", at(16), 1, 1),
        ("#late", at(46), 0, -1),
    ]
    assert_rows(job.result(), expected)


def test_trending_lists_advance_by_wall_clock_and_become_empty_when_idle(
    spark, tmp_path, capsys
):
    harness = StreamHarness(
        spark, tmp_path, TrendingLists, SlidingWindow(3), show=1_000
    )
    harness.land(status(1, 0, "#a #a") | {"arrival_ts": datetime.now()})
    job = harness.new_job()
    query = job.start(harness.stream(), "1 second")
    try:
        deadline = time.monotonic() + 120
        while (
            job.published.batch_count() < 4
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        query.stop()
    windows = sorted(job.published.read().collect())
    assert [row[1:] for row in windows] == [(1, ["#a"], [2])] * 3 + [(0, [], [])] * (
        len(windows) - 3
    )
    assert (
        (windows[-1].window_end - windows[0].window_end).total_seconds()
        == len(windows) - 1
        > 2
    )
    assert f"{windows[0].window_end}  1 received  #a 2" in capsys.readouterr().out


def test_redelivery_is_deduplicated_regardless_of_delay(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, FirstDeliveries)
    harness.process(status(1, 0, "b"), status(2, 0, "b"))
    job = harness.process(
        status(1, SECONDS_PER_YEAR, "b"),
        status(2, 0, "a"),
        status(3, SECONDS_PER_YEAR, "b"),
    )
    assert_rows(job.statuses.changes(1).select("id"), [(2,), (3,)])
    deduplicated = job.result().select("id", "arrival_ts", "text")
    assert_rows(
        deduplicated, [(1, at(0), "b"), (2, at(0), "a"), (3, at(SECONDS_PER_YEAR), "b")]
    )


def test_late_statuses_are_counted_separately_and_stored(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TopicCounts, LEXICON)
    harness.process(status(1, 600, "estupro", created=0))
    job = harness.process(
        status(2, 600.001, "estupro", created=0),
        status(3, SECONDS_PER_YEAR, "nada", created=0),
    )
    assert_rows(job.counts.read(), [(at(0), "rape", 1, 1)])
    assert_rows(job.late.read().select("id"), [(2,), (3,)])


def test_late_status_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, AuthorSessions, LEXICON)
    job = harness.process(
        status(1, 0, "estupro", user=7),
        status(1, 3600, user=7),
        status(2, 5401, user=7),
    )
    assert job.result().count() == 3
    job = harness.process(status(3, SECONDS_PER_YEAR, user=7, created=1800))
    assert_rows(
        job.result(), [(7, at(0), at(3600), 2, 1), (7, at(5401), at(5401), 1, 0)]
    )


@pytest.mark.parametrize(
    ("job_class", "argument", "sql"),
    JOBS[1:-1],
    ids=[job[0].__name__ for job in JOBS[1:-1]],
)
def test_out_of_order_multi_batch_backlog_matches_reference_sql(
    spark, tmp_path, odd_dir, job_class, argument, sql
):
    data = Dataset(spark, odd_dir)
    harness = StreamHarness(
        spark, tmp_path, job_class, *([argument(data)] if argument else [])
    )
    data.statuses.repartition(3).write.mode("append").parquet(str(harness.inbox))
    with session_settings(spark, {BATCH_BYTES_SETTING: 1}):
        job = harness.new_job().run(harness.stream())
    assert (harness.output / "_checkpoint" / "commits" / "2").exists()
    assert_rows(job.result(), run_sql(odd_dir, sql).fetchall())


def test_sessions_are_independent_of_ingestion_order(spark, tmp_path, odd_dir):
    data = Dataset(spark, odd_dir)
    harness = StreamHarness(spark, tmp_path, AuthorSessions, data.lexicon())
    rows = data.statuses.collect()
    for offset in range(4):
        job = harness.process(*rows[offset::4], *rows[:50])
    assert_rows(
        job.result(), run_sql(odd_dir, streams.STREAM_AUTHOR_SESSIONS_SQL).fetchall()
    )


def test_reply_joins_late_parent_across_restarts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ReplyJoin, LEXICON)
    harness.process(
        status(2, 3600, user=8, in_reply_to_status_id=1),
        status(3, 3600.5, in_reply_to_status_id=1),
    )
    harness.process(status(1, SECONDS_PER_YEAR, "estupro", user=7, created=0))
    job = harness.process(status(1, 2 * SECONDS_PER_YEAR, "estupro", user=7, created=0))
    assert_rows(job.pairs.unmerged().drop("at"), [(2, 1, 8, 7, 3600, False)])


def test_duplicate_parents_and_replies_do_not_cause_join_explosion(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ReplyJoin, LEXICON)
    pair = table(
        spark,
        schemas.STATUSES,
        [status(1, 0, "estupro"), status(2, 5, in_reply_to_status_id=1)],
    )
    duplicates = pair.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    ).drop("copy")
    duplicates.write.mode("append").parquet(str(harness.inbox))
    assert_rows(harness.process().result(), [(2, 1, None, None, 5, False)])


def test_alert_is_emitted_immediately_and_exactly_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TargetAlerts)
    ignored = [
        status(0, 0, "@ana"),
        status(0, 0, "@ana", user=9, retweeted_status={"id": 1}),
    ]
    assert (
        harness.process(
            *ignored, *(status(n, n, "@Ana: @", user=n % 4) for n in range(8))
        )
        .alerts.read()
        .isEmpty()
    )

    harness.land(status(8, 20, "@ana", user=4))
    harness.fail_after_writing()
    assert_rows(harness.new_job().alerts.read(), [("@ana", at(0), at(20))])
    job = harness.process(
        status(9, 599, "@ana", user=5), status(10, 600, "@ana", user=6)
    )
    assert_rows(job.alerts.read(), [("@ana", at(0), at(20))])
    assert_rows(job.targets.read(), [("@ana", at(0), at(20), 6)])


def test_late_sender_counts_in_original_window_without_false_alert(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TargetAlerts)
    harness.process(
        *(
            status(n, *post, user=n)
            for n in range(4)
            for post in [(5, "@bia"), (605, "@ana")]
        )
    )
    job = harness.process(status(9, 599, "@ana @bia", user=9))
    assert_rows(job.alerts.read(), [("@bia", at(0), at(599))])


def test_older_status_does_not_overwrite_profile(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ProfileUpsert)
    harness.process(status(2, 100, author={"id": 7, "name": "Newer"}))
    harness.land(
        status(
            1,
            200,
            created=0,
            author={"id": 7, "name": "Older", "url": "https://x.example"},
        )
    )
    harness.fail_after_writing()
    profiles = harness.process().profiles.read()
    assert profiles.columns[:18] == schemas.USERS.names
    current = profiles.select("name", "url", "status_id", "first_seen", "last_seen")
    assert_rows(current, [("Newer", None, 2, at(0), at(100))])


def test_frequent_expressions_have_bounded_state_and_error(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, FrequentExpressions, min_share=0.1)

    def make_batch(batch_id):
        texts = (
            ["constante"] * 30
            + [f"passageira{batch_id}"] * 40
            + [f"palavra_{batch_id}_{n}" for n in range(230)]
        )
        return [status(1, batch_id, text) for text in texts]

    harness.process(*make_batch(0))
    harness.land(*make_batch(1))
    harness.fail_after_writing()
    job = harness.process(*make_batch(2))
    assert job.summary.read_latest().count() <= job.capacity == 40
    [(ngram, estimate)] = job.result().collect()
    assert ngram == "constante" and 90 - 900 / 40 <= estimate < 90


@pytest.mark.parametrize(
    ("kind", "expected"),
    [(CounterTable, [(0, 12), (1, 16)]), (UpsertTable, [(0, 6), (1, 7)])],
)
def test_rollups_compact_table_without_changing_contents(
    spark, tmp_path, kind, expected
):
    keyed_table = kind(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], rollup_every=3
    )
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6, 7, 7]:
        keyed_table.write(
            table(spark, "key bigint, value bigint", [(batch_id % 2, batch_id)]),
            batch_id,
        )
    assert_rows(keyed_table.read(), expected)
    assert not (tmp_path / "changes" / "batch=2").exists()


def test_batch_avoids_directory_listing_and_prunes_by_key_range(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return CounterTable(
            spark,
            str(tmp_path),
            "key bigint, value bigint",
            ["key"],
            ranged=["key"],
            rollup_every=2,
        )

    monkeypatch.delattr(filesystem, "finished_subfolders")
    for batch_id in range(11):
        if batch_id % 4 == 0:
            keyed_table = open_table()
        keyed_table.write(
            spark.range(batch_id, batch_id + 1, 1, 1).selectExpr(
                "id AS key", "1L AS value"
            ),
            batch_id,
        )
    (tmp_path / "rollups-1" / "batch=9" / "_ranges.json").unlink()

    recent = open_table().read(11, key=(9, 20))
    assert_rows(recent, [(9, 1), (10, 1)])
    assert {Path(path).parent.name for path in recent.inputFiles()} == {
        "batch=9",
        "batch=10",
    }
    assert_rows(open_table().read(11), [(key, 1) for key in range(11)])

    # Simulate a crash between writing a batch's changes and committing its rollup.
    (tmp_path / "rollups-1" / "batch=9" / "_SUCCESS").unlink()
    assert_rows(open_table().read(10), [(key, 1) for key in range(10)])


def test_next_rollup_removes_retracted_rows_from_files(spark, tmp_path):
    keyed_table = CounterTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], rollup_every=2
    )
    for batch_id, rows in enumerate([[(1, 5)], [(1, -5), (2, 6)]]):
        keyed_table.write(table(spark, "key bigint, value bigint", rows), batch_id)
    assert_rows(keyed_table.unmerged(), [(2, 6)])
