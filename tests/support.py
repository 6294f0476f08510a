"""Helpers for building small test DataFrames and asserting on results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLES = "statuses feed_lines tweet_lines user_lines place_lines tweets users places tweet_labels lexicon".split()
START_TIME = datetime(2024, 3, 15, 22, 0)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def date_text(seconds: float) -> str:
    return at(seconds).strftime("%a %b %d %H:%M:%S +0000 %Y")


def table(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def lines(spark: SparkSession, *texts: str) -> DataFrame:
    return table(spark, "line string", [(text,) for text in texts])


def status(
    id: int, arrival: float, text: str | None = None, user: int | None = None, **fields
) -> dict:
    """Build a status record. ``created`` defaults to ``arrival``; both are seconds since ``START_TIME``."""
    created = fields.pop("created", arrival)
    author = None if user is None else {"id": user, "screen_name": f"user{user}"}
    return {
        "id": id,
        "arrival_ts": at(arrival),
        "created_at": at(created),
        "text": text,
        "author": author,
        **fields,
    }


def write_file(path: Path, *texts: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in texts), encoding="utf-8")
    return str(path)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.execute(sql)


def _sort_key(row: Sequence) -> tuple:
    return tuple(repr(value) for value in row if not isinstance(value, float))


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, int | float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-13)
    return one == other


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    assert_same_rows(actual.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a relative tolerance of 1e-9."""
    actual_rows = sorted(map(tuple, actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"found {left}, wanted {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
