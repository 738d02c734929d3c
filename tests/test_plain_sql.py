"""Test that every job with an exact result matches its standalone SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from loanloom import jobs
from loanloom.plain_sql import load_standalone_sql
from tests.comparing import assert_matches_sql
from tests.conditions import simulate_large_tables

STATEMENTS = load_standalone_sql()
# The exact values of these columns do not matter. They are tested separately.
EXCLUDED_COLUMNS = {
    "term_deposits_refresh": ["loaded_at"],
    "sheet_change_detection": ["digest"],
}


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def tables(request, spark, datasets):
    with simulate_large_tables(spark) if request.param == "awkward" else nullcontext():
        yield str(datasets[request.param])


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Run the selected comparisons concurrently, as small jobs mostly spend time planning or idle."""

    def compare_job_to_sql(name: str) -> None:
        result_df = getattr(jobs, name)(spark, tables).drop(
            *EXCLUDED_COLUMNS.get(name, [])
        )
        assert_matches_sql(result_df, tables, STATEMENTS[name])

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(compare_job_to_sql, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_standalone_sql(comparisons, name):
    comparisons[name].result()
