"""Test the daily refresh and the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from loanloom import Settings, jobs
from loanloom.__main__ import main
from loanloom.plans.collections.cycle import ALERT_SHEETS
from loanloom.plans.collections.feed import PAYMENT_FEEDS
from loanloom.plans.collections.tabs import COLLECTION_SHEETS
from loanloom.settings import DEFAULTS
from loanloom.sources.branch_sheets import BranchSheets
from loanloom.sources.store import Store, TableSpec
from tests.comparing import values


def read_stored_tables(spark, out: str) -> dict[str, list]:
    store = Store(spark, out)
    tables = {
        path.name: store.table(TableSpec(path.name, "")) for path in Path(out).iterdir()
    }
    for spec in (ALERT_SHEETS, COLLECTION_SHEETS, PAYMENT_FEEDS):
        tables[spec.name] = BranchSheets(store, spec, DEFAULTS)
    committed_dfs = {
        name: table.read() for name, table in tables.items() if table.exists
    }
    return {name: values(df.drop("loaded_at")) for name, df in committed_dfs.items()}


def test_collections_and_snapshot_still_run_after_scoring_failure(spark, bank, out):
    bank.staffed().lend(
        dict(note_id="late", overdue=2, dpd=60), dict(note_id="healthy")
    )
    # Deliberately corrupt the input so that the scoring job fails.
    (bank.folder / "applications.parquet/broken.parquet").write_text(
        "not a Parquet file"
    )
    row_counts = {
        job: count
        for _, job, _, count in values(jobs.refresh_all_jobs(spark, bank, out))
    }
    assert [job for job, count in row_counts.items() if count is None] == [
        "early_warning_alerts"
    ]
    assert (row_counts["collections_cycle"], row_counts["risk_snapshot"]) == (1, 2)


def test_outputs_include_branch_names_and_summary_reflects_latest_cycle(
    spark, bank, out
):
    def get_first_branch_names(*tables: tuple[str, str]) -> set:
        partition_filters = {"leaderboard": [DEFAULTS.as_of]}
        branch_dfs = (
            Store(spark, out)
            .read(name, partition_filters.get(name))
            .filter(f"{branch_col} = '01'")
            for name, branch_col in tables
        )
        return {tuple(set(values(df, "branch_name"))) for df in branch_dfs}

    def run_summary(**options) -> list:
        summary_df = jobs.branch_daily_summary(spark, bank, out, **options)
        return values(
            summary_df.filter("branch = '01'"), "branch_name", "worklist_rows"
        )

    bank.staffed().lend(dict(note_id="A", overdue=2, dpd=60))
    bank.add("officer_months", dict(user_id="U"))
    bank.add("officer_facts", dict(user_id="U", operations=1))
    bank.read("monthly_goals", "2026-11-01 08:00", ["202611", "01", "Centro"])
    daily_tables = ("disbursement_board", "branch"), ("leaderboard", "branch_id")
    jobs.refresh_all_jobs(spark, bank, out)
    assert get_first_branch_names(*daily_tables) == {("Centro",)} and run_summary() == [
        ("Centro", 1)
    ]

    jobs.collections_cycle(spark, bank.lend(dict(note_id="B", overdue=2, dpd=60)), out)
    assert run_summary(settings=Settings(branch_names={"01": "Norte"})) == [
        ("Norte", 2)
    ]
    assert get_first_branch_names(*daily_tables, ("arrears_worklist", "branch")) == {
        ("Norte",)
    }


def test_cli_options_override_settings_file(spark, bank, tmp_path):
    bank.staffed().lend(dict(note_id="A", period="202603"))
    settings_path = tmp_path / "rules.toml"
    settings_path.write_text(
        'branches = ["01", "20"]\nexcluded_users = ["ANA1"]\nbranch_by_login = [["01", "1", "20"]]'
    )
    command = f"disbursement_board --source {bank} --as-of 2026-03-10 --settings {settings_path}"
    assert (
        main(
            [
                *command.split(),
                "--excluded-users",
                "X",
                "--save",
                str(tmp_path / "board"),
            ]
        )
        == 0
    )
    board_df = spark.read.parquet(str(tmp_path / "board"))
    assert values(board_df, "branch", "loan_count") == [
        ("01", 0),
        ("20", 1),
        ("TOTAL GENERAL", 1),
    ]


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs.__all__)


def test_campaign_defaults_to_last_three_months():
    assert Settings(as_of=date(2027, 1, 5)).campaign == ("202611", "202612", "202701")
