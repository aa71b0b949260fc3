"""Run queries on sample, edge-case and empty tables, comparing with equivalent SQL where defined.

The edge-case tables use a large-scale session to cover the materialization and shuffle code paths.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.plans.scratch import temporary_scratch
from ledgerloom.queries.catalog import EQUIVALENT_SQL, QUERIES
from tests.comparison import assert_matches_sql
from tests.ledgers import configure_large_scale_session

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

CASES = [
    (name, tables)
    for name in QUERIES
    for tables in ("sample_dir", "odd_dir", "empty_dir")
    if name in EQUIVALENT_SQL or tables != "sample_dir"
]


def check_query(spark, name, data_dir, expect_rows):
    with temporary_scratch(spark):
        result_df = QUERIES[name](spark, data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert result_df.collect() or not expect_rows
        if name in EQUIVALENT_SQL:
            assert_matches_sql(result_df, EQUIVALENT_SQL[name], data_dir)


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since a query on small tables uses only one core."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    sessions = {
        "sample_dir": spark,
        "odd_dir": configure_large_scale_session(spark),
        "empty_dir": spark,
    }
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check_query,
            sessions[case["tables"]],
            case["name"],
            request.getfixturevalue(case["tables"]),
            expect_rows=case["tables"] != "empty_dir",
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query(checks, name, tables):
    checks[name, tables].result()
