"""Test that every query expressible in plain SQL returns the same rows as its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from barmill.queries import get_query_catalog
from barmill.queries.sql import list_sql_queries, get_query_sql
from tests.builders import get_physical_plan
from tests.comparison import assert_same_rows, run_sql


def assert_efficient_plan(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )


def compare(spark, name, data_dir):
    result_df = get_query_catalog()[name](spark, data_dir)
    assert_same_rows(result_df, run_sql(data_dir, get_query_sql(name)))
    assert_efficient_plan(result_df)


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check the plan of each Parquet write, since a job's final plan only reads its output back."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_efficient_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            compare, spark, case["name"], request.getfixturevalue(case["dataset"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()
