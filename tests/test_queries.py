"""Test queries on sample, edge-case and empty inputs. Those with SQL must match DuckDB."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from nightreel.queries import duckdb_sql
from nightreel.queries.index import QUERIES
from tests import awkward
from tests.support import assert_matches_sql, collect_rows, write_inputs

QUERIES_WITH_SQL = [name for name in QUERIES if duckdb_sql.has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def runs(request, spark, partitioned, samples, tmp_path_factory):
    """Run the selected test cases concurrently, since a small job leaves most cores idle."""
    input_dirs = {
        "sample": str(samples / "sf0.01"),
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), parts=3, **awkward.TABLES
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }

    def run_query(name: str, data: str):
        return QUERIES[name](
            partitioned if data == "awkward" else spark, input_dirs[data]
        )

    def assert_matches_duckdb(name: str, data: str) -> None:
        assert_matches_sql(run_query(name, data), name, input_dirs[data])

    def assert_valid_output(name: str) -> None:
        edge_case_df, empty_input_df = (
            run_query(name, data) for data in ("awkward", "empty")
        )
        assert edge_case_df.dtypes == empty_input_df.dtypes
        values = [
            value
            for df in (edge_case_df, empty_input_df)
            for row in collect_rows(df)
            for value in row
        ]
        assert all(math.isfinite(value) for value in values if isinstance(value, float))

    params_by_test = {
        item.name: item.callspec.params
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(5)
    yield {
        test_name: pool.submit(
            (
                assert_matches_duckdb
                if params["name"] in QUERIES_WITH_SQL
                else assert_valid_output
            ),
            **params
        )
        for test_name, params in params_by_test.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_edge_case_and_empty_inputs(runs, request, name):
    runs[request.node.name].result()
