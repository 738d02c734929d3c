"""Test that streaming results are independent of micro-batch boundaries, restarts and replays."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from threading import current_thread, main_thread

import pytest
from pyspark.errors import StreamingQueryException

from loanloom import Settings, jobs
from loanloom.models import Input, LinearModel
from loanloom.plain_sql import load_standalone_sql
from loanloom.plans.sheets.books import MANAGERS
from loanloom.sources.store import Store, Table
from loanloom.streaming.runner import StreamOptions
from loanloom.streaming.worklists import LAST_WORKLIST, OPEN_PARTITION, WORKLIST_STAYS
from tests.awkward import generate_edge_case_tables
from tests.bank import Bank, promise_cells
from tests.comparing import assert_matches_sql, values

# Streaming source tables for each job, mapped to the column that determines arrival order.
STREAMS = {
    "live_board_stream": {"loans": "posted_at"},
    "board_changes_stream": {"loans": "posted_at"},
    "inclusive_loans_stream": {"loans": "note_id", "loan_months": "account_id"},
    "payment_stream": {"arrears_polls": "polled_at"},
    "worklist_stay_stream": {"arrears_polls": "polled_at"},
    "promise_changes_stream": {"sheet_rows": "read_at"},
    "sheet_load_stream": {"sheet_rows": "read_at"},
    "warning_score_stream": {"loan_months": "balance"},
}


def split_into_thirds(rows: list[dict], column: str) -> list[list[dict]]:
    keys = sorted({str(row[column]) for row in rows})
    chunk_by_key = {key: 3 * index // len(keys) for index, key in enumerate(keys)}
    return [
        [row for row in rows if chunk_by_key[str(row[column])] == n] for n in range(3)
    ]


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash just before the last micro-batch was committed to the checkpoint."""
    last_commit = max(
        output_dir.glob("_checkpoints/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Run all streams concurrently, since each spends most of its time on query planning."""
    tables = generate_edge_case_tables(seed=2)

    def run_and_verify(name: str, base_dir: Path) -> None:
        bank = Bank(base_dir / "tables")
        out = base_dir / "out"
        for table in tables.keys() - STREAMS[name].keys():
            bank.add(table, *tables[table])
        for chunk_index in range(3):
            for table, column in STREAMS[name].items():
                bank.add(table, *split_into_thirds(tables[table], column)[chunk_index])
            result_df = getattr(jobs, name)(spark, str(bank), str(out))
            if chunk_index == 1:
                remove_last_checkpoint_commit(out)
        assert_matches_sql(result_df, bank, load_standalone_sql()[name])

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {
            name: pool.submit(run_and_verify, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_restarts_and_replay(interrupted_runs, name):
    interrupted_runs[name].result()


def test_live_board_handles_late_snapshot_rows_and_out_of_order_loans(spark, bank, out):
    def make_loan(note_id: str, day: int) -> dict:
        return dict(
            note_id=note_id, granted_at=f"2026-11-{day}", posted_at=f"2026-11-{day}"
        )

    bank.staffed().lend(make_loan("ahead", 20)).add("loans", make_loan("early", 17))
    jobs.live_board_stream(spark, str(bank), out)
    bank.lend(make_loan("on time", 17)).add("loan_months", make_loan("early", 17))
    boards_df = jobs.live_board_stream(spark, str(bank), out).filter("branch = '01'")
    assert values(boards_df, "board_date", "loan_count") == [
        (date(2026, 11, 17), 2),
        (date(2026, 11, 20), 1),
    ]


@pytest.mark.parametrize(
    "name", ["live_board_stream", "inclusive_loans_stream", "promise_changes_stream"]
)
def test_micro_batch_skips_old_partitions_and_uses_no_state_store(
    spark, bank, out, monkeypatch, name
):
    original_scan = Table._scan
    scanned_partitions = []

    def spy_scan(table: Table, paths: list[str], schema: str):
        if current_thread() is not main_thread():
            scanned_partitions.extend(path.rpartition("=")[2] for path in paths)
        return original_scan(table, paths, schema)

    monkeypatch.setattr(Table, "_scan", spy_scan)
    bank.staffed()
    for day in ("2026-10-05", "2026-11-05", "2026-11-06"):
        bank.lend(dict(note_id=day, granted_at=day, posted_at=day, product_code="42"))
        bank.read("collections", day, promise_cells("A", day), tab="01")
    getattr(jobs, name)(spark, str(bank), out, options=StreamOptions(files_per_batch=1))
    assert set(scanned_partitions) in ({"202611"}, {OPEN_PARTITION})
    assert not list(Path(out).glob("_checkpoints/*/state"))


def test_time_window_split_across_batches_produces_one_row(spark, bank, out):
    bank.staffed()
    for note_id, posted_time in enumerate(["08:00:00", "09:00:01", "09:02:00"]):
        bank.lend(
            dict(
                note_id=note_id,
                granted_at="2026-11-17 08:00",
                posted_at=f"2026-11-17 {posted_time}",
            )
        )
    changes_df = jobs.board_changes_stream(
        spark, str(bank), out, options=StreamOptions(files_per_batch=1)
    )
    assert values(changes_df, "loan_count", "delta_count") == [(1, 0), (3, 2)]


def test_future_dated_inclusive_loan_is_counted_from_its_grant_date(spark, bank, out):
    bank.staffed().lend(
        dict(note_id="A", product_code="42", granted_at="2026-11-19 08:00")
    )
    assert jobs.inclusive_loans_stream(spark, str(bank), out).isEmpty()
    grant_date_settings = Settings(as_of=date(2026, 11, 19))
    counts_df = jobs.inclusive_loans_stream(
        spark, str(bank), out, settings=grant_date_settings
    )
    assert values(counts_df.filter("inclusive_count > 0")) == [("202611", "01", 1)]


def test_incomplete_poll_does_not_produce_payments(spark, bank, out):
    def run_payment_stream() -> list:
        options = StreamOptions(split_snapshots=True)
        return values(
            jobs.payment_stream(spark, str(bank), out, options=options), "note_id"
        )

    bank.staffed().poll("2026-11-17 10:00", A=9, B=9, C=9).poll("2026-11-17 12:00", A=9)
    assert run_payment_stream() == []
    bank.poll("2026-11-17 12:00", B=9).poll("2026-11-17 14:00", A=9)
    assert run_payment_stream() == ["C"]
    (bank.folder / "arrears_polls.complete").write_text("2026-11-17 14:00")
    assert run_payment_stream() == ["B", "C"]


def test_crash_before_worklist_commit_does_not_duplicate_payments(
    spark, bank, out, stop_before_commit
):
    bank.staffed().poll("2026-11-17 10:00", A=9, B=9).poll("2026-11-17 12:00", A=5)
    with stop_before_commit(LAST_WORKLIST.name), pytest.raises(StreamingQueryException):
        jobs.payment_stream(spark, str(bank), out)
    assert values(jobs.payment_stream(spark, str(bank), out), "kind") == [
        "full",
        "partial",
    ]


def test_open_partition_contains_only_open_stays(spark, bank, out):
    bank.staffed().poll("2026-11-17 10:00", A=9, B=9).poll("2026-11-17 12:00", A=5)
    assert jobs.worklist_stay_stream(spark, str(bank), out).count() == 2
    assert values(
        Store(spark, out).table(WORKLIST_STAYS).read([OPEN_PARTITION]), "note_id"
    ) == ["A"]


def test_failed_sheet_load_is_retried_after_restart(
    spark, bank, out, stop_before_commit
):
    bank.read("managers", "2026-11-17 03:00", ["202611", "01", "", "Eva"])
    with stop_before_commit(MANAGERS.name), pytest.raises(StreamingQueryException):
        jobs.sheet_load_stream(spark, str(bank), out)
    assert values(jobs.sheet_load_stream(spark, str(bank), out), "action") == ["loaded"]
    assert values(Store(spark, out).table(MANAGERS.table).read(), "name") == ["Eva"]


def test_score_stream_uses_custom_model(spark, bank):
    bank.staffed().lend(dict(note_id="A", amount=2), dict(note_id="B", amount=1))
    model = LinearModel([Input("amount")], 0.0, [1.0], [0.0])
    alerts_df = jobs.warning_score_stream(spark, str(bank), model=model)
    assert values(alerts_df, "note_id", "probability") == [("A", 88.08)]
