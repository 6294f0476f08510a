"""Test that compaction preserves every distinct row and shuffles it only once. All posts are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from feedlens import schemas
from feedlens.jobs.archive import compact_archive
from feedlens.plans.sizing import session_settings
from feedlens.sources.dataset import Dataset
from tests.odd_tables import write_tables
from tests.support import assert_rows, date_text, count_shuffled_rows

SECONDS_PER_DAY = 86_400
FIRST = date(2024, 3, 15)
SECOND = date(2024, 3, 16)


@pytest.fixture
def compact(spark, tmp_path):
    def run_compaction(posts, file_size="64m"):
        input_dir = write_tables(tmp_path, {"tweets": posts})
        with session_settings(
            spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": file_size}
        ):
            return compact_archive(
                spark, f"{input_dir}/tweets.parquet", f"{tmp_path}/out"
            )

    return run_compaction


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the number of shuffled rows for each write of full tweet records."""
    counts = []

    def init_and_count(writer, df, original_init=DataFrameWriter.__init__):
        if "text" in df.columns:
            counts.append(count_shuffled_rows(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_and_count)
    return counts


def count_rows_per_file(tmp_path, day):
    return sorted(
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob(f"out/tweets/day={day}/part-*")
    )


def test_rows_in_new_partitions_are_shuffled_once(compact, shuffled, tmp_path):
    posts = [
        {"id": id, "created_at": date_text(id % 2 * SECONDS_PER_DAY)}
        for id in range(1_000)
    ]
    assert_rows(
        compact(posts + posts[:10]), [(FIRST, 505, 500, 500), (SECOND, 505, 500, 500)]
    )
    assert 1_000 <= sum(shuffled) < 1_100
    assert (
        count_rows_per_file(tmp_path, FIRST)
        == count_rows_per_file(tmp_path, SECOND)
        == [500]
    )


@pytest.mark.parametrize("file_size", ["64m", "16k", "1k"])
def test_drops_only_exact_duplicates_using_null_safe_equality(
    spark, compact, tmp_path, file_size
):
    posts = [
        {"id": id, "created_at": created_at, "text": text, "lang": lang}
        for id in [None, *range(29)]
        for created_at in (date_text(0), "soon", None)
        for text, lang in [(None, None), ("", None), ("pt", None), (None, "pt")]
    ]
    assert_rows(
        compact(posts * 2, file_size), [(FIRST, 240, 120, 29), (None, 480, 240, 29)]
    )
    expected = [tuple(map(post.get, schemas.TWEETS.names)) for post in posts]
    assert_rows(Dataset(spark, f"{tmp_path}/out").tweets, expected)


def test_large_partition_splits_evenly_despite_id_skew_and_late_rows_add_one_file(
    compact, tmp_path
):
    posts = [
        {"id": 1, "created_at": date_text(0), "retweet_count": count}
        for count in range(4_020)
    ]
    assert_rows(
        compact(posts[:4_000] + posts[:100], "100k"), [(FIRST, 4_100, 4_000, 1)]
    )
    row_counts = count_rows_per_file(tmp_path, FIRST)
    assert len(row_counts) == 4 and max(row_counts) < 1_200
    assert_rows(compact(posts, "100k"), [(FIRST, 4_020, 4_020, 1)])
    assert count_rows_per_file(tmp_path, FIRST) == [20, *row_counts]


def test_heavily_repeated_rows_are_deduplicated_before_shuffle(compact, shuffled):
    posts = [
        {"id": id, "created_at": date_text(id % 2 * SECONDS_PER_DAY)}
        for id in range(100)
    ]
    assert_rows(
        compact(posts + posts[:1] * 5_000, "100k"),
        [(FIRST, 5_050, 50, 50), (SECOND, 50, 50, 50)],
    )
    assert sum(shuffled) <= 200


def test_single_run_appends_to_existing_partition_and_creates_new_ones(compact):
    posts = [
        {"id": id, "created_at": created_at}
        for id, created_at in enumerate([date_text(0), date_text(1)])
    ]
    assert_rows(compact([]), [])
    assert_rows(compact(posts[:1]), [(FIRST, 1, 1, 1)])
    posts += [{"id": 2, "created_at": date_text(SECONDS_PER_DAY)}, {"id": 3}]
    for _ in range(2):
        assert_rows(
            compact(posts * 2), [(FIRST, 4, 2, 2), (SECOND, 2, 1, 1), (None, 2, 1, 1)]
        )
