"""File-based tests for the job entry points and CLI. All posts and profiles are synthetic."""

import json
import os
from datetime import date
from pathlib import Path

import pytest

from feedlens import cli, schemas
from feedlens.catalog import all_jobs, all_queries
from feedlens.jobs import archive, ingest, live, reports
from feedlens.queries import mentions
from feedlens.sources import quoted
from feedlens.sources.dataset import Dataset
from feedlens.sources.lines import read_lines, write_lines
from tests.odd_tables import write_tables
from tests.support import assert_rows, date_text, status, table, write_file

SECONDS_PER_DAY = 86_400


def make_tweet_line(tweet_id, user_id, text="oi", second=0, retweets=0):
    return (
        f"{tweet_id},{text},{date_text(second)},,,,{user_id},,,false,,{retweets},0,pt"
    )


def make_user_line(user_id, screen_name):
    return f"{user_id},Nome,{screen_name},,,,false,1,1,1,1,1,{date_text(0)},0,,false,pt,https://x.example/p.jpg"


def read_part_files(directory: Path) -> str:
    return "".join(part.read_text() for part in sorted(directory.glob("part-*")))


def test_report_returns_top_rows_and_writes_full_sorted_output(spark, tmp_path):
    offsets = [0, 0, 0, 3600, 7200, 7200]
    path = write_file(
        tmp_path / "tweets.csv",
        "broken",
        *(make_tweet_line(1, 1, second=second) for second in offsets),
    )
    assert_rows(
        reports.busiest_hours(spark, path, length=1, output=f"{tmp_path}/hours"),
        [(22, 3)],
    )
    assert read_part_files(tmp_path / "hours") == "22\t3\n0\t2\n23\t1\n\t0\n"


def test_influence_report_prints_rankings_and_malformed_lines(spark, tmp_path, capsys):
    malformed_line = make_tweet_line("x", 1)
    tweets_path = write_file(
        tmp_path / "tweets.csv",
        make_tweet_line(1, 2, "RT @ANA: @ana"),
        malformed_line,
        "short",
    )
    users_path = write_file(
        tmp_path / "users.csv", make_user_line(1, "Ana"), make_user_line(2, "bia")
    )
    reports.influence_ranking(spark, f"file://{tweets_path}", users_path)
    assert capsys.readouterr().out.splitlines() == [
        "Tweet lines with values that do not parse: 1",
        f"  id: {malformed_line}",
        "",
        "Top 10 influencers:",
        "Ana influences 2",
        "",
        "Top 10 influenced:",
        "bia is influenced by 2",
    ]


@pytest.mark.parametrize(
    ("job", "lines"),
    [
        (ingest.ingest_tweets, "tweet_lines"),
        (ingest.ingest_users, "user_lines"),
        (ingest.ingest_places, "place_lines"),
    ],
)
def test_accepted_and_rejected_counts_sum_to_input_count(
    spark, odd_dir, tmp_path, job, lines
):
    dataset = Dataset(spark, odd_dir)
    accepted_count = job(spark, dataset.unpack(lines), str(tmp_path)).count()
    rejected_count = spark.read.parquet(f"{tmp_path}/rejected").count()
    assert (
        accepted_count
        and rejected_count
        and accepted_count + rejected_count == dataset.packed_lines(lines).count()
    )


def test_interrupted_merge_leaves_archive_readable_and_retry_is_idempotent(
    spark, tmp_path
):
    table(spark, schemas.TWEETS, [{"id": 1, "retweet_count": 1}] * 2).write.parquet(
        f"{tmp_path}/initial"
    )
    first_path = write_file(
        tmp_path / "first.csv", make_tweet_line(2, 7), make_tweet_line("", 7), "short"
    )
    second_path = write_file(tmp_path / "second.csv", make_tweet_line(1, 7, retweets=5))

    def merge(input_path):
        merged_df = archive.merge_archive(
            spark, input_path, f"{tmp_path}/archive", f"{tmp_path}/initial"
        )
        assert merged_df.columns == [*schemas.TWEETS.names, "outcome"]
        return merged_df.select("id", "retweet_count", "outcome")

    assert_rows(merge(first_path), [(1, 1, "unchanged"), (2, 0, "inserted")])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/archive/rejected").select("bad_column"),
        [("id",), (None,)],
    )
    write_file(
        tmp_path / "archive" / "tweets" / "version=1" / "id_range=0" / "part-0.parquet",
        "half a file",
    )
    assert_rows(
        archive.read_archive(spark, f"{tmp_path}/archive").select("id"), [(1,), (2,)]
    )
    assert_rows(merge(second_path), [(1, 5, "updated"), (2, 0, "unchanged")])
    assert_rows(merge(second_path), [(1, 5, "unchanged"), (2, 0, "unchanged")])


def test_compacting_one_day_leaves_other_partitions_unchanged(spark, tmp_path):
    def append_tweets(*rows):
        posts = [{"id": id, "created_at": created_at} for id, created_at in rows]
        table(spark, schemas.TWEETS, posts).write.mode("append").parquet(
            f"{tmp_path}/small"
        )

    def list_part_files():
        return {
            path.relative_to(tmp_path / "out" / "tweets")
            for path in (tmp_path / "out").rglob("part-*")
        }

    append_tweets(
        (1, date_text(0)),
        (1, date_text(0)),
        (2, date_text(SECONDS_PER_DAY)),
        (3, "soon"),
    )
    first_day = date(2024, 3, 15)
    second_day = date(2024, 3, 16)
    counts_df = archive.compact_archive(spark, f"{tmp_path}/small", f"{tmp_path}/out")
    assert_rows(
        counts_df, [(first_day, 2, 1, 1), (second_day, 1, 1, 1), (None, 1, 1, 1)]
    )
    files_before = list_part_files()
    assert len(files_before) == 3

    append_tweets((4, date_text(0)), (5, date_text(SECONDS_PER_DAY)))
    counts_df = archive.compact_archive(
        spark, f"{tmp_path}/small", f"{tmp_path}/out", "2024-03-16"
    )
    assert_rows(counts_df, [(second_day, 2, 2, 2)])
    assert {path.parent.name for path in files_before ^ list_part_files()} == {
        "day=2024-03-16"
    }


def test_compaction_merges_late_records_into_existing_partitions(spark, tmp_path):
    def compact(dir_name, ids):
        posts = [
            {"id": id, "created_at": created_at}
            for id in ids
            for created_at in (date_text(0), "soon")
        ]
        table(spark, schemas.TWEETS, posts).write.parquet(f"{tmp_path}/{dir_name}")
        return archive.compact_archive(
            spark, f"{tmp_path}/{dir_name}", f"{tmp_path}/out"
        )

    compact("first", range(100))
    assert_rows(
        compact("second", [99, 100]),
        [(date(2024, 3, 15), 2, 101, 101), (None, 2, 101, 101)],
    )
    assert Dataset(spark, f"{tmp_path}/out").tweets.count() == 202


def test_merge_rewrites_only_affected_id_range_partitions(spark, tmp_path):
    old_id, new_id = 1 << 50, 1 << 60
    first_path = write_file(
        tmp_path / "first.csv", make_tweet_line(old_id, 7), make_tweet_line(new_id, 7)
    )
    files_before = set(
        archive.merge_archive(spark, first_path, f"{tmp_path}/archive").inputFiles()
    )
    second_path = write_file(tmp_path / "second.csv", make_tweet_line(new_id + 1, 7))
    merged_df = archive.merge_archive(spark, second_path, f"{tmp_path}/archive")
    assert_rows(
        merged_df.select("id", "outcome"),
        [(old_id, "unchanged"), (new_id, "unchanged"), (new_id + 1, "inserted")],
    )
    assert [
        Path(path).parent.name for path in files_before & set(merged_df.inputFiles())
    ] == ["id_range=4"]
    assert Dataset(spark, f"{tmp_path}/archive").tweets.count() == 3


def test_later_capture_preserves_existing_data_and_can_move_tweet_between_days(
    spark, tmp_path
):
    posts = [
        {"id": id, "created_at": day}
        for id, day in [(1, date_text(0)), (2, date_text(SECONDS_PER_DAY)), (3, "soon")]
    ]
    dataset_dir = write_tables(
        tmp_path, {"tweets": posts, "users": [{"id": 8, "screen_name": "bia"}]}
    )
    users_path = write_file(tmp_path / "users.csv", make_user_line(7, "ana"), "short")

    def run_report(filename, *lines):
        return archive.report_captures(
            spark,
            dataset_dir,
            write_file(tmp_path / filename, *lines),
            users_path,
            f"{tmp_path}/out",
        )

    assert run_report("first.csv", make_tweet_line(4, 7, "@bia @ana")).count() == 3
    expected = [(date(2024, 3, 15), 3, 1, 2, 3, 8), (None, 1, 0, 0, 0, None)]
    assert_rows(
        run_report("second.csv", make_tweet_line(2, 9, "@bia", retweets=3)), expected
    )
    output_dataset = Dataset(spark, f"{tmp_path}/out")
    assert (output_dataset.tweets.count(), output_dataset.users.count()) == (4, 2)


def test_downstream_jobs_read_completed_batches_from_collector_output(
    spark, tmp_path, capsys
):
    for i in (1, 2, 3):
        posts = [status(i, 0, "estupro @user1", user=i)]
        table(spark, schemas.STATUSES, posts).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        live.collect(spark, f"{tmp_path}/feed", f"{tmp_path}/out", once=True)
    # Simulate the collector being partway through writing the third batch.
    (tmp_path / "out" / "places" / "batch=2" / "_SUCCESS").unlink()

    assert_rows(
        mentions.top_influencers(spark, f"{tmp_path}/out").select(
            "screen_name", "degree"
        ),
        [("user1", 2)],
    )
    reports.rank_influence(spark, f"{tmp_path}/out")
    assert "user1 influences 2" in capsys.readouterr().out
    archive.export_delimited(spark, f"{tmp_path}/out", f"{tmp_path}/export")
    assert_rows(reports.busiest_hours(spark, f"{tmp_path}/export/tweets"), [(22, 2)])

    live.collect(
        spark, f"{tmp_path}/feed", f"{tmp_path}/raw", once=True, delimited=True
    )
    assert_rows(reports.busiest_hours(spark, f"{tmp_path}/raw/tweets"), [(22, 3)])


def test_active_authors_prints_ten_rows_and_ingested_files_load_as_dataset(
    spark, tmp_path, capsys
):
    tweets_path = write_file(
        tmp_path / "tweets.csv", *(make_tweet_line(i, i) for i in range(12))
    )
    users_path = write_file(
        tmp_path / "users.csv", *(make_user_line(i, "ana") for i in range(20))
    )
    assert reports.active_authors(spark, tweets_path, users_path).count() == 12
    assert capsys.readouterr().out.count("|ana") == 10

    ingest.ingest_tweets(spark, tweets_path, f"{tmp_path}/study/tweets")
    assert Dataset(spark, f"{tmp_path}/study").tweets.count() == 12


def test_second_export_replaces_first(spark, odd_dir, tmp_path):
    archive.export_delimited(spark, odd_dir, f"{tmp_path}/export")
    first_export = read_part_files(tmp_path / "export" / "places")
    small_dataset_dir = write_tables(
        tmp_path, {"places": [{"id": "p", "name": "", "full_name": 'São "A", B'}]}
    )
    archive.export_delimited(spark, small_dataset_dir, f"{tmp_path}/export")
    assert (
        read_part_files(tmp_path / "export" / "places")
        == 'p,,null,null,null,null,São "A", B\n'
    )
    assert read_lines(spark, f"{tmp_path}/export").count() == 1
    assert [
        read_part_files(backup_dir)
        for backup_dir in (tmp_path / "export" / "_superseded").glob("places-*")
    ] == [first_export]


def test_jobs_refuse_to_overwrite_unrelated_data(spark, odd_dir, tmp_path):
    existing_file = Path(
        write_file(tmp_path / "tweets" / "batch=0" / "part-0", "precious")
    )
    with pytest.raises(FileExistsError):
        archive.export_delimited(spark, odd_dir, str(tmp_path))
    with pytest.raises(FileExistsError):
        archive.compact_archive(spark, f"{odd_dir}/tweets.parquet", str(tmp_path))
    assert existing_file.exists()


def test_collect_reads_recorded_feed_from_directory(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    table(
        spark, schemas.STATUSES, [status(n, n, "estupro") for n in range(9)]
    ).write.parquet(dataset.path("statuses"))
    assert (
        live.collect(spark, dataset.feed_source, f"{tmp_path}/out", once=True)
        .result()
        .count()
        == 9
    )


def test_quoted_export_fails_when_nulls_are_lost(spark, odd_dir, tmp_path, monkeypatch):
    original_serialize = quoted.serialize
    monkeypatch.setattr(
        quoted, "serialize", lambda df: original_serialize(df.fillna(""))
    )
    with pytest.raises(RuntimeError, match="does not read back"):
        archive.export_quoted(spark, odd_dir, str(tmp_path))


def test_quoted_export_fails_when_duplicate_rows_are_lost(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        archive,
        "write_lines",
        lambda df, output_dir: write_lines(df.distinct(), output_dir),
    )
    with pytest.raises(RuntimeError, match="does not read back"):
        archive.export_quoted(spark, odd_dir, str(tmp_path))


def test_quoted_export_does_not_reread_source_after_write(spark, tmp_path, monkeypatch):
    posts = [
        {"id": id, "text": text}
        for id in (1, 1, None)
        for text in (None, "", "null", ' "a",\r\nb')
    ]
    dataset_dir = write_tables(
        tmp_path, {"tweets": posts, "users": [{"id": 7}], "places": [{"id": "p"}]}
    )

    def write_and_delete_source(df, output_dir):
        write_lines(df, output_dir)
        (tmp_path / f"{Path(output_dir).name}.parquet").unlink()

    monkeypatch.setattr(archive, "write_lines", write_and_delete_source)
    expected = [tuple(map(post.get, schemas.TWEETS.names)) for post in posts]
    assert_rows(
        archive.export_quoted(spark, dataset_dir, f"{tmp_path}/export"), expected
    )


def test_export_is_empty_without_completed_batches(spark, tmp_path):
    (tmp_path / "collected" / "_checkpoint").mkdir(parents=True)
    assert_rows(
        archive.export_quoted(spark, f"{tmp_path}/collected", f"{tmp_path}/export"), []
    )


def test_refresh_reads_only_new_files_and_handles_late_arriving_names(spark, tmp_path):
    def refresh():
        return live.refresh_author_volume(
            spark, f"{tmp_path}/tweets", f"{tmp_path}/users", f"{tmp_path}/out"
        )

    write_file(
        tmp_path / "tweets" / "1.csv",
        make_tweet_line(1, 7),
        make_tweet_line(2, 7),
        make_tweet_line(3, 8),
    )
    write_file(
        tmp_path / "users" / "1.csv", make_user_line(7, "ana"), make_user_line(7, "")
    )
    assert_rows(refresh(), [("ana", 2), (None, 2)])

    write_file(tmp_path / "tweets" / "1.csv", *[make_tweet_line(1, 7)] * 50)
    old_file_times = (SECONDS_PER_DAY, SECONDS_PER_DAY)
    os.utime(
        write_file(tmp_path / "tweets" / "2.csv", make_tweet_line(4, 7)), old_file_times
    )
    write_file(
        tmp_path / "users" / "2.csv",
        make_user_line(7, ""),
        make_user_line(7, "nova"),
        make_user_line(8, "ana"),
    )
    expected = [("ana", 4), (None, 3), ("nova", 3)]
    assert_rows(refresh(), expected)
    assert_rows(refresh(), expected)


def test_landed_json_is_ingested_once_and_feeds_reports(spark, tmp_path):
    def write_feed_file(i):
        post = {"id": i, "text": "Estupro,\n estupro @ana", "created_at": date_text(0)}
        post["author"] = {
            "id": 7,
            "screen_name": "Ana",
            "created_at": date_text(-SECONDS_PER_DAY),
        }
        write_file(tmp_path / "feed" / f"{i}.json", json.dumps(post), '{"limit":1}')

    for i in (1, 2):
        write_feed_file(i)
        job = live.ingest_feed(
            spark, f"{tmp_path}/feed", f"{tmp_path}/typed", once=True
        )
        assert job.statuses.read().count() == job.quarantine.read().count() == i
        expected = [
            ("hours", 1, "22", i),
            ("authors", 1, "Ana", i),
            ("mentioned", 1, "@ana", i),
        ]
        assert_rows(
            live.collect_and_report(
                spark, f"{tmp_path}/typed/statuses", f"{tmp_path}/a"
            ),
            expected,
        )
    assert_rows(
        live.collect_and_report(
            spark, f"{tmp_path}/feed", f"{tmp_path}/b", source_format="json"
        ),
        expected,
    )


def test_cli_exposes_all_jobs_and_lists_all_queries(capsys):
    for name in all_jobs():
        with pytest.raises(SystemExit, match="0"):
            cli.main([name.replace("_", "-"), "--help"])
    capsys.readouterr()
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_cli_runs_query_and_writes_output(spark, odd_dir, tmp_path, capsys):
    cli.main(["query", "archive_audit", odd_dir, "--output", f"{tmp_path}/audit"])
    assert "repeated_id" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/audit").count() == 7
    with pytest.raises(SystemExit, match="2"):
        cli.main(["query", "nothing", odd_dir])


def test_cli_runs_streaming_jobs(spark, tmp_path, capsys):
    posts = [
        status(1, 0, "#old #old #old"),
        status(2, 31, "#b #a #a", user=7),
        status(3, 45),
    ]
    table(spark, schemas.STATUSES, posts).write.parquet(f"{tmp_path}/feed")
    cli.main(
        [
            "trend",
            f"{tmp_path}/feed",
            f"{tmp_path}/top",
            *"--window 20 --slide 10 --length 1 --once".split(),
        ]
    )
    stdout = capsys.readouterr().out
    assert "#a" in stdout and "#b" not in stdout and "#old" not in stdout

    cli.main(
        ["watch", "profiles", f"{tmp_path}/feed", f"{tmp_path}/profiles", "--once"]
    )
    assert "user7" in capsys.readouterr().out
