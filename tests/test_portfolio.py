from bisect import bisect_left, bisect_right
from dataclasses import replace
from datetime import date

import pytest

from loanloom import jobs
from loanloom.plain_sql import inline_shared_views
from loanloom.plans.portfolio.composition import BORROWER_SKETCHES
from loanloom.sources.store import Store
from loanloom.sources.tables import open_tables
from tests.comparing import run_sql, values

_LABELLED_ROWS = """(SELECT r.*, coalesce(s.branch, 'Otra Agencia') AS branch
    FROM month_row r LEFT JOIN staff s USING (officer_id) WHERE balance > 0)"""


@pytest.mark.parametrize("dataset", ["sf0.1", "awkward"])
def test_borrower_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, datasets, dataset, out
):
    dataset_dir = datasets[dataset]
    _, exact_counts = run_sql(
        dataset_dir,
        inline_shared_views(
            f"""SELECT coalesce(period, 'ALL'), coalesce(branch, 'ALL'), count(*),
            count(DISTINCT account_id) FROM {_LABELLED_ROWS} GROUP BY CUBE (period, branch)"""
        ),
    )
    estimates = values(jobs.distinct_borrowers_approx(spark, dataset_dir, out))
    for estimate, expected in zip(estimates, sorted(exact_counts), strict=True):
        assert estimate[:3] == expected[:3]
        assert abs(estimate[3] - expected[3]) <= max(0.05 * expected[3], 2)
    sketches = values(Store(spark, out).table(BORROWER_SKETCHES).read(), "accounts")
    assert max(map(len, sketches)) < 17_000

    tables = open_tables(spark, dataset_dir)
    duplicated_df = tables["loan_months"].union(tables["loan_months"]).repartition(7)
    rerun_estimates = values(
        jobs.distinct_borrowers_approx(
            spark, tables.replacing(loan_months=duplicated_df)
        )
    )
    assert [row[3] for row in rerun_estimates] == [row[3] for row in estimates]


@pytest.mark.parametrize("dataset", ["sf0.1", "awkward"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, datasets, dataset
):
    dataset_dir = datasets[dataset]
    _, groups = run_sql(
        dataset_dir,
        inline_shared_views(f"""SELECT period, branch, list(dpd::DOUBLE ORDER BY dpd),
            list(balance::DOUBLE ORDER BY balance)
            FROM {_LABELLED_ROWS} WHERE dpd > 0 GROUP BY ALL"""),
    )
    values_by_group = {
        tuple(group[:2]): dict(dpd=group[2], balance=group[3]) for group in groups
    }
    quantiles = jobs.arrears_quantiles_approx(spark, dataset_dir).collect()
    assert len(quantiles) == 6 * len(groups)
    for row in quantiles:
        sorted_values = values_by_group[row.period, row.branch][row.measure]
        min_rank = bisect_left(sorted_values, row.value) + 1
        max_rank = bisect_right(sorted_values, row.value)
        target_rank = len(sorted_values) * row.percentile / 100
        tolerance = 0.01 * len(sorted_values) + 1
        assert row.loan_rows == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance
