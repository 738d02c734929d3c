"""Test recovery of payment promises entered manually in published tabs. All data is synthetic."""

import csv
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from loanloom import Settings, jobs
from loanloom.plans.collections import cycle
from loanloom.plans.collections.cycle import run_collections
from loanloom.plans.collections.rescue import RESCUED_PROMISES, rescue_promises
from loanloom.plans.collections.tabs import CollectionTabs
from loanloom.settings import DEFAULTS
from loanloom.sources.store import Store
from tests.bank import promise_cells
from tests.comparing import values
from tests.test_collections import make_overdue_row
from tests.test_workbooks import parse_csv_records


@pytest.fixture
def store(spark, out) -> Store:
    return Store(spark, out)


def list_tab_files(store: Store, branch: str = "01") -> list[Path]:
    return sorted(Path(*CollectionTabs(store, DEFAULTS).paths([branch])).glob("*.csv"))


def edit_tab_rows(store: Store, **edits: tuple[str, str] | None) -> None:
    """Simulate a spreadsheet save that edits each given note's first row, or deletes it if None."""
    for path in list_tab_files(store):
        rows = []
        for row in parse_csv_records(path.read_bytes().decode()):
            if (cells := edits.pop(row[1], row[14:16])) is not None:
                rows.append([*row[:14], *cells, *row[16:]])
        with path.open("w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file).writerows(rows)


def resave_tab(
    store: Store, transform: Callable[[list], list], encoding="utf-8", delimiter=","
) -> None:
    """Rewrite the tab in another CSV dialect, applying `transform` to the header and every row."""
    for path in list_tab_files(store):
        rows = parse_csv_records(path.read_bytes().decode("utf-8-sig"))
        with path.open("w", newline="", encoding=encoding, errors="replace") as file:
            csv.writer(file, delimiter=delimiter).writerows(map(transform, rows))


def read_tab_promises(store: Store) -> list:
    rows = (
        row
        for path in list_tab_files(store)
        for row in parse_csv_records(path.read_bytes().decode())[1:]
    )
    return sorted((row[1], row[14]) for row in rows)


def read(bank, read_at: str, **promises: str):
    cells = (promise_cells(*entry) for entry in promises.items())
    return bank.read("collections", f"2026-11-{read_at}", *cells, tab="01")


def test_recovers_only_edited_cells_and_ignores_deletions(spark, bank, store):
    edge_case_text = 'dice "ya",\r\n\\n\tmañana\r😀 \ufeff#'
    promises = dict.fromkeys(
        "same newer typed both agreed blanked removed".split(), edge_case_text
    )
    bank.staffed().add("officers", dict(officer_id="A2", raw_branch="02"))
    bank.poll("2026-11-17 08:00", **dict.fromkeys([*promises, "fresh"], 9))
    other_branch_poll = dict(
        polled_at="2026-11-17 08:00", note_id="tabless", officer_id="A2"
    )
    bank.add("arrears_polls", other_branch_poll)
    jobs.promise_rescue(
        spark, read(bank, "16 09:00", tabless="old", **promises), store.path
    )

    manual_edits = dict.fromkeys(["typed", "both", "fresh"], (" mine\t", "18/11/26"))
    edit_tab_rows(
        store, agreed=("theirs", ""), blanked=(" ", ""), removed=None, **manual_edits
    )
    for path in list_tab_files(store, "02"):
        path.unlink()
    read(bank, "17 09:00", newer="theirs", both="theirs", agreed="theirs")

    for _ in range(2):
        report_df = jobs.promise_rescue(spark, bank, store.path)
        assert values(report_df, "note_id", "promise", "rescued", "conflict") == [
            ("agreed", "theirs", True, False),
            ("blanked", edge_case_text, False, False),
            ("both", "mine", True, True),
            ("fresh", "mine", True, False),
            ("newer", "theirs", False, False),
            ("removed", edge_case_text, False, False),
            ("same", edge_case_text, False, False),
            ("tabless", "old", False, False),
            ("typed", "mine", True, False),
        ]
        assert read_tab_promises(store) == values(
            report_df.filter("branch = '01'"), "note_id", "promise"
        )
    assert values(store.read(RESCUED_PROMISES.name), "note_id", "replaced_promise") == [
        ("agreed", "theirs"),
        ("both", "theirs"),
        ("fresh", None),
        ("typed", edge_case_text),
    ]


def test_recovers_only_manual_edits_after_dialect_and_layout_change(spark, bank, store):
    bank.staffed().poll("2026-11-17 08:00", typed=9, same=8, newer=7)
    published_promises = dict.fromkeys(["typed", "same", "newer"], "mañana 👍")
    jobs.promise_rescue(spark, read(bank, "16 09:00", **published_promises), store.path)
    edit_tab_rows(store, typed=("sí; 20 €, el lunes", ""))
    resave_tab(store, lambda row: ["visto", *row], "cp1252", ";")

    report_df = jobs.promise_rescue(
        spark, read(bank, "17 09:00", newer="theirs"), store.path
    )
    assert values(report_df, "promise", "rescued") == [
        ("mañana 👍", False),
        ("sí; 20 €, el lunes", True),
        ("theirs", False),
    ]

    resave_tab(
        store,
        lambda row: ["visto", *("pago" if cell == "promise" else cell for cell in row)],
    )
    unreadable_files = list_tab_files(store)
    with pytest.raises(
        SparkRuntimeException, match="branch=01.* restore the heading promise"
    ):
        jobs.promise_rescue(spark, bank, store.path)
    assert list_tab_files(store) == unreadable_files


def test_manual_edit_survives_failure_before_each_commit(
    spark, bank, store, stop_before_commit
):
    run_collections(
        spark,
        bank.staffed().lend(make_overdue_row("A", 9), make_overdue_row("B", 5)),
        store.path,
    )
    edit_tab_rows(store, A=("lunes", "23/11/26"))
    table_names = (
        "rescued_promises",
        "promises_by_read",
        "promises",
        "published_promises",
    )
    for table_name in (*table_names, "collection_sheets"):
        with stop_before_commit(table_name), pytest.raises(OSError):
            run_collections(spark, bank, store.path)

    assert set(values(jobs.refresh_all_jobs(spark, bank, store.path), "status")) == {
        "ok"
    }
    assert read_tab_promises(store) == [("A", "lunes"), ("B", "")]
    assert values(store.read("risk_snapshot"), "promise_date") == [
        None,
        date(2026, 11, 23),
    ]
    assert store.read(RESCUED_PROMISES.name).count() == 1


def test_concurrent_edits_are_recovered_by_next_run(spark, bank, store, monkeypatch):
    def rescue_then_edit(*args) -> None:
        rescue_promises(*args)
        edit_tab_rows(store, A=("meanwhile", ""), B=("meanwhile", ""))

    run_collections(
        spark,
        bank.staffed().lend(make_overdue_row("A", 9), make_overdue_row("B", 5)),
        store.path,
    )
    with monkeypatch.context() as patch:
        patch.setattr(cycle, "rescue_promises", rescue_then_edit)
        run_collections(spark, bank, store.path)
    edit_tab_rows(store, B=("afterwards", ""))
    jobs.collections_cycle(spark, bank, store.path)
    assert read_tab_promises(store) == [("A", "meanwhile"), ("B", "afterwards")]


def test_collect_promises_updates_timestamps_and_next_publish_does_not_reprocess_them(
    spark, bank, store
):
    bank.staffed().poll("2026-11-17 08:00", A=9, B=5)
    jobs.promise_rescue(
        spark, read(bank, "16 09:00", A="kept", unlisted="old"), store.path
    )
    edit_tab_rows(store, B=("typed", ""))
    collected_at = datetime(2026, 11, 17, 12)
    jobs.collect_promises(spark, store.path, read_at=collected_at)
    jobs.promise_rescue(spark, bank, store.path)
    assert values(store.read("promises"), "promise", "updated_at") == [
        ("kept", collected_at),
        ("old", datetime(2026, 11, 16, 9)),
        ("typed", collected_at),
    ]


def test_backfill_saves_manual_edits_without_backdating_them(spark, bank, store):
    run_collections(spark, bank.staffed().lend(make_overdue_row("A", 9)), store.path)
    edit_tab_rows(store, A=("hoy", ""))
    backfill_df = run_collections(
        spark, bank, store.path, settings=Settings(DEFAULTS.yesterday)
    )
    assert values(backfill_df, "promise") == [""]
    assert values(store.read("promises"), "promise", "updated_at") == [
        ("hoy", datetime(2026, 11, 17))
    ]
