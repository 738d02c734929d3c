"""Tests for collections runs and their persisted state. Promises and names are synthetic."""

import logging
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loanloom import jobs
from loanloom.plans.collections.cycle import (
    ALERT_SHEETS,
    PAST_WORKLISTS,
    run_collections,
)
from loanloom.plans.collections.feed import PAYMENT_FEEDS
from loanloom.plans.collections.payment_log import PAYMENT_LOG
from loanloom.plans.collections.tabs import COLLECTION_SHEETS
from loanloom.settings import DEFAULTS
from loanloom.sources.branch_sheets import BranchSheets
from loanloom.sources.store import Store
from tests.bank import Bank, promise_cells
from tests.comparing import get_file_mtimes, values


def make_overdue_row(note_id: str, balance: int) -> dict:
    return dict(note_id=note_id, balance=balance, overdue=2, dpd=60)


def test_cycle_publishes_all_outputs_after_failed_commit(
    spark, bank, out, stop_before_commit, caplog
):
    bank.staffed().lend(
        make_overdue_row("B", 30),
        make_overdue_row("C", 70),
        dict(note_id="risky", rate=90),
    )
    bank.add("loan_months", dict(note_id="C", period="202609", overdue=2, dpd=20))
    bank.poll("2026-11-17 10:00", A=100, B=50, C=70)
    bank.read(
        "collections",
        "2026-11-17 11:00",
        promise_cells("A", "hoy", "17/11/26"),
        tab="01",
    )
    store = Store(spark, out)

    with stop_before_commit(PAST_WORKLISTS.name), pytest.raises(OSError):
        jobs.collections_cycle(spark, bank, out)
    with caplog.at_level(logging.INFO, "loanloom"):
        summary = run_collections(spark, bank, out)

    assert "found 2 payments, 0 of them new" in caplog.text
    assert values(
        summary, "section", "note_id", "balance", "paid", "promise", "warned"
    ) == [
        ("full", "A", None, None, "hoy", False),
        ("partial", "B", 30, 20, "", False),
        ("worklist", "B", 30, None, "", False),
        ("worklist", "C", 70, None, "", True),
    ]
    assert values(store.table(PAYMENT_LOG).read(), "note_id") == ["A", "B"]

    def read_sheet_values(spec, *columns):
        return values(BranchSheets(store, spec, DEFAULTS).read(["01"]), *columns)

    assert read_sheet_values(COLLECTION_SHEETS, "line", "note_id", "member") == [
        (1, "C", "Rojas Vega, Ana Luz [early warning]"),
        (2, "B", "Rojas Vega, Ana Luz"),
    ]
    assert read_sheet_values(ALERT_SHEETS, "note_id") == ["risky"]
    assert [
        text for _, text in read_sheet_values(PAYMENT_FEEDS, "line_no", "text")
    ] == [
        "Payments today (17/11)",
        "Rojas Luz cleared the arrears (promise: hoy)",
        "Rojas Luz paid S/ 20.00 and still owes S/ 30.00 (no promise)",
        "",
        "Payments yesterday (16/11)",
        "No payments.",
    ]


def test_next_day_retry_does_not_duplicate_payments(
    spark, bank, out, stop_before_commit
):
    bank.staffed().lend(make_overdue_row("B", 30)).poll("2026-11-16 10:00", A=100, B=50)
    with stop_before_commit(PAST_WORKLISTS.name), pytest.raises(OSError):
        run_collections(
            spark, bank, out, settings=replace(DEFAULTS, as_of=DEFAULTS.yesterday)
        )
    run_collections(spark, bank, out)
    assert (
        values(Store(spark, out).read("payment_log"), "detected")
        == [DEFAULTS.yesterday] * 2
    )


@pytest.mark.parametrize("first_run_stops", [False, True])
def test_same_day_runs_are_distinguished_by_worklist(
    spark, out, tmp_path, stop_before_commit, first_run_stops
):
    morning_bank, noon_bank = (
        Bank(tmp_path / name).staffed().poll("2026-11-17 08:00", B=100, N=5)
        for name in "ab"
    )
    failing_table = PAST_WORKLISTS.name if first_run_stops else "no table"
    with stop_before_commit(failing_table), suppress(OSError):
        run_collections(
            spark,
            morning_bank.lend(make_overdue_row("B", 80), make_overdue_row("N", 5)),
            out,
        )
    summary = values(
        run_collections(spark, noon_bank.lend(make_overdue_row("B", 50)), out)
    )

    assert values(run_collections(spark, noon_bank, out)) == summary
    assert values(Store(spark, out).read("payment_log"), "note_id", "kind", "paid") == [
        ("B", "partial", 20),
        ("B", "partial", 30),
        ("N", "full", None),
    ]


def test_run_diffs_against_previous_run_and_skips_empty_worklist_by_default(
    spark, bank, out, tmp_path
):
    def run_and_get_payments(tables: Bank, hour: int, **options) -> list:
        summary = run_collections(
            spark, tables, out, run_at=datetime(2026, 11, 17, hour), **options
        )
        return values(summary.filter("section <> 'worklist'"), "section", "note_id")

    assert (
        run_and_get_payments(
            bank.staffed().lend(make_overdue_row("A", 100), make_overdue_row("B", 50)),
            10,
        )
        == []
    )
    noon_bank = Bank(tmp_path / "noon").staffed().lend(make_overdue_row("B", 40))
    assert run_and_get_payments(noon_bank, 12) == [("full", "A"), ("partial", "B")]

    empty_bank = Bank(tmp_path / "nobody")
    mtimes_before = get_file_mtimes(out)
    assert (
        run_and_get_payments(empty_bank, 14) == []
        and get_file_mtimes(out) == mtimes_before
    )
    assert run_and_get_payments(empty_bank, 14, trust_empty=True) == [("full", "B")]
    assert values(
        Store(spark, out).read(PAST_WORKLISTS.name), "note_id", "balance"
    ) == [("B", 40)]


def test_payment_log_is_deduplicated_and_append_only(spark, bank, out):
    bank.staffed().poll("2026-11-17 08:00", A=100, B=100, Z=1).poll(
        "2026-11-17 10:00", A=80, B=80, Z=1
    )
    jobs.payment_log_append(spark, bank, out)
    mtimes_before = get_file_mtimes(out)

    # A drops off the worklist after its partial payment. B repeats a payment, then makes a new one.
    for hour, balance in [(12, 100), (14, 80), (16, 70)]:
        bank.poll(f"2026-11-17 {hour}:00", B=balance, Z=1)
    bank.poll("2026-11-18 08:00", Z=1)
    log_df = jobs.payment_log_append(spark, bank, out).withColumn(
        "hour", F.hour("polled_at")
    )

    assert values(log_df, "note_id", "kind", "hour") == [
        ("A", "partial", 10),
        ("B", "full", 8),
        ("B", "partial", 10),
        ("B", "partial", 16),
    ]
    assert mtimes_before.items() <= get_file_mtimes(out).items()

    mtimes_before = get_file_mtimes(out)
    jobs.payment_log_append(spark, bank, out)
    assert get_file_mtimes(out) == mtimes_before
