"""Compare each query with its reference SQL, where defined, on sample, edge-case and empty tables."""

import re
import threading
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter, Row

from feedlens.catalog import all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|CollectLimit"
)


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[Row]
    plan: str


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run the selected queries concurrently in separate sessions, since one small query leaves most cores idle.

    Each result's plan includes the plans of all intermediate tables written by that query's own thread.
    """
    thread_state = threading.local()

    def get_physical_plan(df):
        return df._jdf.queryExecution().sparkPlan().toString()

    def run_query(name, tables):
        thread_state.written = []
        df = QUERIES[name].run(spark.newSession(), folders[tables])
        return QueryResult(
            df.columns,
            df.collect(),
            "".join([*thread_state.written, get_physical_plan(df)]),
        )

    def capture_write_plan(writer, df, original_init=DataFrameWriter.__init__):
        if hasattr(thread_state, "written"):
            thread_state.written.append(get_physical_plan(df))
        original_init(writer, df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", capture_write_plan)
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(outcomes, folders, name, tables):
    result = outcomes[name, tables].result()
    sql_result = run_sql(folders[tables], QUERIES[name].sql)
    assert result.columns == [column[0] for column in sql_result.description]
    expected = sql_result.fetchall()
    assert expected or tables == "empty", "a comparison of empty results shows nothing"
    assert_same_rows(result.rows, expected)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(result.plan)


@pytest.mark.parametrize("name", WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_returns_no_rows_for_empty_tables(outcomes, name, tables):
    assert outcomes[name, tables].result().rows == []
