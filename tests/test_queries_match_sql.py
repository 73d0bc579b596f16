"""Check that each query with a ``_SQL`` reference exactly matches that SQL's result in DuckDB."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from operator import itemgetter

import pytest

from quotemill import queries
from tests.plan_checks import only_scalable_plans
from tests.support import assert_same_table, run_sql


def _collect_query_sql_pairs() -> list:
    modules = [
        importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
    ]
    return [
        pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
        for module in modules
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and hasattr(module, f"{name.upper()}_SQL")
    ]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple, Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(query, data_dir: str):
        return query(spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with only_scalable_plans(), ThreadPoolExecutor(4) as pool:
        yield {
            (query, data): pool.submit(run_query, query, request.getfixturevalue(data))
            for query, data in map(itemgetter("query", "data"), cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
@pytest.mark.parametrize(("query", "sql"), _collect_query_sql_pairs())
def test_query_matches_reference_sql_and_uses_scalable_plans(
    results, request, query, sql, data
):
    expected = run_sql(sql, request.getfixturevalue(data))
    assert_same_table(results[query, data].result(), expected)
