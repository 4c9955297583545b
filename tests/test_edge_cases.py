"""Tests job output against the hand-computed expected rows in `edge_cases`."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.edge_cases import EDGE_CASES
from tests.hospital import write_tables


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since they mostly wait on query planning."""
    cases_dir = tmp_path_factory.mktemp("cases")

    def run_case(name):
        job, tables, _ = EDGE_CASES[name]
        return collect_rows(job(spark, write_tables(cases_dir / name, **tables)))

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    case_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_case, name) for name in case_names}


@pytest.mark.parametrize("name", EDGE_CASES)
def test_edge_case_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EDGE_CASES[name].expected)
