"""Tests for each built-in query against its reference SQL on the sample tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from graphsets.queries.catalog import discover_queries
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_executed_plan,
    recorded_plans,
    collect_rows,
)

WITH_SQL = {name: query for name, query in discover_queries().items() if query.sql}


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(name):
        with recorded_plans() as plans:
            result_df = WITH_SQL[name].run(spark, str(data_root / "sf0.001"))
        return (
            result_df.columns,
            collect_rows(result_df),
            "".join([*plans, get_executed_plan(result_df)]),
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(outcomes, data_root, name):
    columns, rows, plan = outcomes[name].result()
    expected = connect_duckdb(data_root / "sf0.001").execute(WITH_SQL[name].sql)

    assert columns == [column[0] for column in expected.description]
    assert_rows_equal(rows, expected.fetchall())
    assert not [
        operator
        for operator in ("Python", "CartesianProduct", "NestedLoopJoin")
        if operator in plan
    ]
