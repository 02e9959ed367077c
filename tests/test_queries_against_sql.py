"""Tests that compare each named query with its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from platescore.plans.catalog import discover_queries, get_reference_sql
from tests.support import assert_matches_sql, data_dir, connect_duckdb

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def table_dirs(odd_dir, empty_dir) -> dict[str, str]:
    return {"sample": data_dir("sf0.001"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, table_dirs) -> dict[tuple[str, str], Future]:
    """Run the selected cases concurrently, since per-job overhead dominates on tables this small."""

    def run_query(name: str, dataset: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), table_dirs[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], case["tables"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, table_dirs, name, tables):
    actual = results[name, tables].result()
    assert actual.num_rows > 0 or tables == "empty"
    assert_matches_sql(
        actual, connect_duckdb(table_dirs[tables]), get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITH_SQL])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, tables
):
    assert results[name, tables].result().num_rows == 0
