"""Test that incremental runs with late data match a full recompute. All rows are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from loanloom import jobs
from loanloom.plain_sql import load_standalone_sql
from tests.awkward import generate_edge_case_tables
from tests.bank import Bank
from tests.comparing import assert_matches_sql, values

# Maps each job to the source table whose rows arrive out of order. This also splits individual
# sheet reads and polls across runs.
OUT_OF_ORDER_SOURCES = {
    "alert_history_merge": "loan_months",
    "risk_snapshot": "sheet_rows",
    "load_daily_goals": "sheet_rows",
    "load_monthly_goals": "sheet_rows",
    "load_managers": "sheet_rows",
    "monthly_goal_history": "sheet_rows",
    "sheet_load_stream": "sheet_rows",
    "promise_changes_stream": "sheet_rows",
    "payment_stream": "arrears_polls",
    "worklist_stay_stream": "arrears_polls",
    "live_board_stream": "loan_months",
    "board_changes_stream": "loan_months",
}


@pytest.fixture(scope="module")
def scrambled_runs(spark, tmp_path_factory):
    tables = generate_edge_case_tables(seed=3)

    def run_and_verify(job_name: str, work_dir: Path) -> None:
        bank = Bank(work_dir / "tables")
        late_table = OUT_OF_ORDER_SOURCES[job_name]
        for table in tables.keys() - {late_table}:
            bank.add(table, *tables[table])
        for batch_index in range(2):
            bank.add(late_table, *tables[late_table][batch_index::2])
            result_df = getattr(jobs, job_name)(spark, str(bank), str(work_dir / "out"))
        assert_matches_sql(result_df, bank, load_standalone_sql()[job_name])

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_and_verify, name, tmp_path_factory.mktemp(name))
            for name in OUT_OF_ORDER_SOURCES
        }


def test_purged_source_history_fails_only_when_late_data_requires_it(
    spark, bank, out, tmp_path
):
    jobs.load_managers(
        spark, bank.read("managers", "2026-09-01 08:00", ["202609", "01"]), out
    )
    purged_bank = Bank(tmp_path / "trimmed").read(
        "managers", "2026-11-01 08:00", ["202611", "01"]
    )
    assert values(jobs.load_managers(spark, purged_bank, out), "period") == [
        "202609",
        "202611",
    ]
    with pytest.raises(
        LookupError, match="2026-10-01 came late, but those of 2026-09-01"
    ):
        jobs.load_managers(
            spark, purged_bank.read("managers", "2026-10-01 08:00", ["202610"]), out
        )
