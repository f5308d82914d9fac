"""Check that each query with a reference SQL definition matches it in rows, columns and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from personmonth.queries.catalog import QUERIES
from personmonth.queries.definitions import build_query_sql, statements
from personmonth.schemas import INPUT_TABLES
from tests.builders import append_input_file
from tests.comparing import assert_matches_reference_sql

CASES = [
    (name, dataset)
    for dataset in ("sample", "odd")
    for name in QUERIES
    if name in statements()
]
CASES += [
    (name, "empty")
    for name, query in QUERIES.items()
    if "steps" not in query.__module__
]


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, odd_dir, tmp_path_factory):
    """Run the selected cases concurrently, since query planning dominates on small tables."""
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        append_input_file(empty_dir, table, [])
    input_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": str(empty_dir)}

    def check_query(name: str, tables: str) -> None:
        result_df = QUERIES[name](spark, input_dirs[tables])
        if name in statements():
            assert_matches_reference_sql(result_df, name, input_dirs[tables])
        elif name == "landed_file_audit":
            assert [row.status for row in result_df.collect()] == ["missing", "missing"]
        else:
            assert not any(value for row in result_df.collect() for value in row)

    selected_tests = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            item.name: pool.submit(check_query, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(request, checks, name, tables):
    checks[request.node.name].result()


def test_build_query_sql_raises_for_unknown_query():
    with pytest.raises(KeyError):
        build_query_sql("survey_rows")
