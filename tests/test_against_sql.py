"""Every query that has reference SQL matches its results on sample, edge-case and empty tables.

The edge-case ("awkward") runs lower the hot key threshold to a few rows to exercise skew handling as well.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tellerwatch.operators.skew import HOT_ROWS_SETTING
from tellerwatch.plans.catalog import named_queries
from tellerwatch.plans.statements import load_statements
from tests.support import SMALL_COUNT, assert_same_rows, get_query_plan, run_sql

QUERIES = named_queries()
STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected cases concurrently in separate sessions, since one small query leaves most cores idle."""

    def run_query(name, dataset):
        session = spark.newSession()
        if dataset == "awkward":
            session.conf.set(HOT_ROWS_SETTING, SMALL_COUNT)
        result_df = QUERIES[name](session, folders[dataset])
        return result_df, result_df.toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, tables, runs, folders):
    expected = run_sql(STATEMENTS[name], folders[tables])
    result_df, actual = runs[name, tables].result()
    assert expected.num_rows > 0 or tables == "empty"
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    plan = get_query_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
