"""Tests that each query with a SQL equivalent matches its result and has a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from martwork.queries import all_queries, equivalent_sql
from tests.support import (
    query_duckdb,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)

QUERIES = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def assert_scalable_plan(plan):
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since planning dominates runtime on small tables."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return (
            result_df.columns,
            get_physical_plan(result_df),
            collect_sorted_rows(result_df),
        )

    def check_plan_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        assert_scalable_plan(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_names = dict.fromkeys(
        item.callspec.params["name"] for item in module_tests
    )
    pool = ThreadPoolExecutor(6)
    with patch.object(DataFrameWriter, "parquet", check_plan_and_write):
        yield {name: pool.submit(run_query, name) for name in selected_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(results, data_dir, name):
    columns, plan, rows = results[name].result()
    expected_columns, expected_rows = query_duckdb(
        data_dir, equivalent_sql(QUERIES[name])
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert_scalable_plan(plan)
