"""Test every registered query against its reference SQL on sample, dirty and empty tables."""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from duetlens import plain_sql
from duetlens.registry import QUERIES
from tests.comparison import assert_same_table, run_sql
from tests.support import NO_AUTO_BROADCAST, session_settings

QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_statement(name)]


def run_queries_concurrently(request, spark, data_dir) -> dict[str, Future]:
    """Run the queries for a class's selected tests concurrently, since one query on tiny tables leaves cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(lambda n=name: QUERIES[n](spark, str(data_dir)).toArrow())
            for name in names[::-1]
        }


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_root):
        return run_queries_concurrently(request, spark, data_root / "sf0.001")

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, results, data_root, name):
        assert_same_table(
            results[name].result(),
            run_sql(plain_sql.build_statement(name), data_root / "sf0.001"),
        )


class TestOddRowsUnderThePlansForLargeInput:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, odd_dir):
        with session_settings(spark, NO_AUTO_BROADCAST):
            return run_queries_concurrently(request, spark, odd_dir)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, results, odd_dir, name):
        expected = run_sql(plain_sql.build_statement(name), odd_dir)
        assert expected.num_rows > 0
        assert_same_table(results[name].result(), expected)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, empty_dir):
        return run_queries_concurrently(request, spark, empty_dir)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, results, empty_dir, name):
        assert_same_table(
            results[name].result(), run_sql(plain_sql.build_statement(name), empty_dir)
        )

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
    )
    def test_query_without_sql_returns_at_most_a_grand_total(self, results, name):
        actual = results[name].result()
        if name == "dashboard_refresh":
            nonzero_row_counts = {
                row["table_name"]: row["row_count"]
                for row in actual.to_pylist()
                if row["row_count"]
            }
            assert len(actual) == 13 and nonzero_row_counts == {"overview_rollup": 1}
        else:
            grand_total = (
                [(None, None, 0, 0)] if name == "approx_tracked_videos" else []
            )
            assert [tuple(row.values()) for row in actual.to_pylist()] == grand_total


def test_every_query_has_a_docstring():
    assert all(inspect.getdoc(query) for query in QUERIES.values())


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
