"""Test loading and resetting the manually maintained workbooks. All data is synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from loanloom import jobs
from loanloom.plans.sheets.books import DAILY_GOALS, MONTHLY_GOALS
from loanloom.plans.sheets.loads import GOAL_HISTORY, rejects_table_spec
from loanloom.settings import DEFAULTS
from loanloom.sources.store import Store
from tests.bank import Bank
from tests.comparing import get_file_mtimes, values


def make_daily_goal_row(day: str, goal: int) -> list[str]:
    return [day, "01", str(goal), "1", "S/ 1,000", "900"]


def make_monthly_goal_row(period: str, goal: int) -> list[str]:
    return [period, "01", "Centro", str(goal)]


def test_daily_goals_skip_unchanged_and_early_reads_unless_forced(spark, bank, out):
    table = Store(spark, out).table(DAILY_GOALS.table)

    def load_goals(**options) -> list:
        goals_df = jobs.load_daily_goals(spark, bank, out, **options)
        return [
            (goal_date.day, goal)
            for goal_date, goal in values(goals_df, "goal_date", "count_goal")
        ]

    bank.read("daily_goals", "2026-11-16 10:00", make_daily_goal_row("16/11/2026", 3))
    assert load_goals() == [(16, 3)]
    initial_paths = table.paths()

    bank.read(
        "daily_goals",
        "2026-11-16 11:00",
        make_daily_goal_row("15/11/2026", 9),
        make_daily_goal_row("16/11/2026", 3),
    )
    bank.read("daily_goals", "2026-11-17 09:00", make_daily_goal_row("17/11/2026", 4))
    assert load_goals() == [(16, 3)] and table.paths() == initial_paths

    assert load_goals(force=True) == [(16, 3), (17, 4)] and not set(
        table.paths()
    ) & set(initial_paths)
    rejects_df = Store(spark, out).table(rejects_table_spec(DAILY_GOALS)).read()
    assert values(rejects_df, "verdict", "cells") == [
        ("off_date", make_daily_goal_row("15/11/2026", 9))
    ]


def test_retrying_failed_monthly_load_is_idempotent(
    spark, bank, out, stop_before_commit
):
    store = Store(spark, out)
    bank.read("monthly_goals", "2026-10-01 10:00", make_monthly_goal_row("202610", 1))
    bank.read("monthly_goals", "2026-11-01 10:00", make_monthly_goal_row("202611", 2))
    jobs.load_monthly_goals(spark, bank, out)

    bank.read("monthly_goals", "2026-11-02 10:00", make_monthly_goal_row("202611", 2))
    bank.read(
        "monthly_goals",
        "2026-11-03 10:00",
        make_monthly_goal_row("202611", 3),
        make_monthly_goal_row("202610", 9),
    )
    with stop_before_commit(MONTHLY_GOALS.name), pytest.raises(OSError):
        jobs.load_monthly_goals(spark, bank, out)
    goals_df = jobs.load_monthly_goals(spark, bank, out)

    assert values(goals_df, "period", "count_goal") == [("202610", 1), ("202611", 3)]
    history_df = store.table(GOAL_HISTORY).read()
    assert values(history_df, "version", "line") == [(1, 1), (2, 1), (3, 1), (3, 2)]
    assert values(store.table(rejects_table_spec(MONTHLY_GOALS)).read(), "verdict") == [
        "off_period"
    ]

    mtimes_before = get_file_mtimes(out)
    jobs.load_monthly_goals(spark, bank, out)
    jobs.monthly_goal_history(spark, bank, out)
    assert get_file_mtimes(out) == mtimes_before


def test_rollover_runs_once_per_month_and_preserves_current_sheet_only_on_first_run(
    spark, bank, out
):
    bank.read("monthly_goals", "2026-11-01 08:00", make_monthly_goal_row("202611", 5))
    bank.read("monthly_goals", "2026-11-02 08:00", make_monthly_goal_row("202612", 6))

    def run_rollover(as_of: date) -> list:
        rollover_df = jobs.roll_month(
            spark, bank, out, settings=replace(DEFAULTS, as_of=as_of)
        )
        return [
            (cells[0], cells[3]) for _, cells in values(rollover_df, "read_at", "cells")
        ]

    assert run_rollover(date(2026, 11, 2)) == [("202611", "5"), ("202611", "")]
    mtimes_before = get_file_mtimes(out)
    run_rollover(date(2026, 11, 30))
    assert get_file_mtimes(out) == mtimes_before
    assert run_rollover(date(2026, 12, 1)) == [("202612", ""), ("202612", "")]


def test_projections_reset_once_per_day_unless_inputs_are_kept(
    spark, bank, out, stop_before_commit
):
    bank.read(
        "projections",
        "2026-11-16 06:00",
        ["Centro", "1"],
        ["Total", "2"],
        ["Nota", "3"],
    )

    def run_reset(day: int, **options) -> list:
        settings = replace(DEFAULTS, as_of=date(2026, 11, day))
        return values(
            jobs.reset_projections(spark, bank, out, settings=settings, **options),
            "input1",
        )

    assert run_reset(16, keep_inputs=True) == run_reset(16) == ["1", "2", "3"]
    with stop_before_commit("reset_projections"), pytest.raises(OSError):
        run_reset(17)
    assert run_reset(17) == ["", "2", "3"]


def test_change_detection_persists_state_per_tab_between_runs(
    spark, bank, out, tmp_path
):
    updated_bank = Bank(tmp_path / "later")
    for tab, before, after in [("a", "x", "x"), ("b", "x", "X")]:
        bank.read("notes", "2026-11-16 10:00", [before], tab=tab)
        updated_bank.read("notes", "2026-11-17 10:00", [after], tab=tab)
    first_run = values(
        jobs.sheet_change_detection(spark, bank, out), "tab", "changed", "digest"
    )
    second_run = values(
        jobs.sheet_change_detection(spark, updated_bank, out),
        "tab",
        "changed",
        "digest",
    )
    assert [changed for _, changed, _ in first_run + second_run] == [
        True,
        True,
        False,
        True,
    ]
    assert first_run[0][2] == first_run[1][2] == second_run[0][2] != second_run[1][2]
