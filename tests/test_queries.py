"""Compare every catalog query that has a SQL equivalent against DuckDB on regular, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from tallymill.plans.catalog import QUERIES, duckdb_sql
from tests.comparison import assert_matches_sql
from tests.conditions import LARGE_DATA_SETTINGS, session_settings

WITH_SQL = [name for name in QUERIES if duckdb_sql(name)]


def validate_plan(df):
    """Assert that the physical plan has no Python UDFs or unpartitioned windows over unbounded input; return ``df``."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("EvalPython|InPandas|InArrow", plan), plan
    for window in re.finditer(r"Window \[.*\]\n", plan):
        is_unpartitioned = re.search(
            r"windowspecdefinition\((\S+ (ASC|DESC) |specifiedwindowframe)", window[0]
        )
        assert (
            not is_unpartitioned
            or "TakeOrderedAndProject" in plan[window.end() :].split("\n")[0]
        ), plan
    return df


def validate_plans_on_write(spark):
    """Patch ``DataFrame.write`` to call :func:`validate_plan`, so a job's intermediate steps are validated too."""
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    return mock.patch.object(
        dataframe_cls, "write", property(lambda df: get_writer(validate_plan(df)))
    )


@pytest.fixture(scope="module", params=["medium_data", "odd_data", "empty_data"])
def comparisons(spark, request):
    """Return a comparison future per selected query. They run concurrently as small queries mostly wait on stages."""
    data_dir = request.getfixturevalue(request.param)
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare_with_duckdb(name):
        assert_matches_sql(
            validate_plan(QUERIES[name](spark, data_dir)), data_dir, duckdb_sql(name)
        )

    settings = session_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "odd_data" else {}
    )
    with settings, validate_plans_on_write(spark), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare_with_duckdb, name)
            for name in sorted(selected_queries)
        }


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_duckdb(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITH_SQL])
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
