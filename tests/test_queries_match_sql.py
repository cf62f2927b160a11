"""Every query with a reference SQL statement matches it on shared and hand-built tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from brimline.queries import sql
from brimline.queries.catalog import all_queries
from tests.support import assert_same_table, data_dir, run_sql

QUERY_NAMES = [name for name in all_queries() if name in sql.names()]


@pytest.fixture(scope="module")
def answers(request, spark, odd_dir):
    """Yield a future of (actual, expected) for each selected test case.

    Cases run concurrently because a single query leaves cores idle.
    """

    def run_case(name, tables):
        input_dir = odd_dir if tables == "odd" else data_dir(tables)
        return all_queries()[name](spark, input_dir).toArrow(), run_sql(
            sql.build_statement(name), input_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(answers, name, tables):
    assert_same_table(*answers[name, tables].result())
