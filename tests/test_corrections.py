"""Test that board totals reflect loan corrections and cancellations. All loans are synthetic."""

import os
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanloom import Settings, jobs
from loanloom.sources.store import Store
from loanloom.sources.tables import open_tables, stream_files
from loanloom.streaming.corrections import CHANGE_SCHEMA, CORRECTED_BOARDS, OPEN_CHANGES
from loanloom.streaming.grant_days import is_on_days
from loanloom.streaming.runner import StreamOptions
from tests.comparing import get_file_mtimes, values
from tests.test_streaming import remove_last_checkpoint_commit

GRANT_DATES = {"A": "11-17", "B": "11-17", "ahead": "11-20", "old": "10-30"}
POST_FEED_SETTINGS = Settings(as_of=date(2026, 11, 20))


def make_loan(note_id: str, **others) -> dict:
    granted_at = f"2026-{GRANT_DATES[note_id]} 08:00"
    period = "2026" + GRANT_DATES[note_id][:2]
    return (
        dict(
            note_id=note_id, granted_at=granted_at, posted_at=granted_at, period=period
        )
        | others
    )


def write_change_file(feed_dir: Path, *changes: tuple, year: int = 2026) -> Path:
    """Write one Parquet file of (time, note ID, change type, amount, product) change events."""
    times, note_ids, change_types, amounts, products = zip(*changes)
    columns = {
        "note_id": [f" {note_id}" for note_id in note_ids],
        "account_id": ["M1"] * len(note_ids),
        "granted_at": [
            datetime.fromisoformat(make_loan(note_id)["granted_at"])
            for note_id in note_ids
        ],
        "changed_at": [datetime.fromisoformat(f"{year}-{time}") for time in times],
        "change": change_types,
        "amount": pa.array([a and Decimal(a) for a in amounts], pa.decimal128(18, 2)),
        "product_code": pa.array(products, pa.string()),
    }
    feed_dir.mkdir(exist_ok=True)
    file_index = len(get_file_mtimes(feed_dir))
    pq.write_table(pa.table(columns), feed_dir / f"{file_index}.parquet")
    os.utime(feed_dir / f"{file_index}.parquet", (1_700_000_000 + file_index,) * 2)
    return feed_dir


def collect_daily_totals(boards_df) -> dict:
    rows = values(boards_df.filter("branch = 'TOTAL GENERAL'").drop("branch"))
    return {day.day: tuple(metrics) for day, *metrics in rows}


@pytest.fixture
def placed(bank):
    """Return a bank with a snapshot row for every loan and a duplicate row for loan B."""
    return bank.staffed().add("loan_months", *map(make_loan, [*GRANT_DATES, "B"]))


def test_later_batches_reduce_totals_and_evict_state_for_past_days(
    spark, placed, out, tmp_path, stop_before_commit
):
    def apply_changes(*changes: tuple) -> dict:
        feed_dir = write_change_file(tmp_path / "feed", *changes)
        return collect_daily_totals(
            jobs.board_corrections_stream(
                spark, placed, out, changes=feed_dir, settings=POST_FEED_SETTINGS
            )
        )

    store = Store(spark, out)
    assert apply_changes(
        ("10-30 09:00", "old", "entered", 70, "10"),
        *(
            ("11-17 09:00", note_id, "entered", 500, "10")
            for note_id in ("A", "B", "ahead")
        ),
    ) == {30: (1, 70, 0), 17: (3, 1500, 0), 20: (1, 500, 0)}
    assert values(store.read(OPEN_CHANGES.name), "note_id") == ["A", "B", "ahead"]
    october_paths = store.table(CORRECTED_BOARDS).paths(["202610"])

    with stop_before_commit(OPEN_CHANGES.name), pytest.raises(StreamingQueryException):
        apply_changes(("11-17 10:00", "A", "corrected", 400, None))
    assert apply_changes(("11-17 11:00", "B", "cancelled", None, None))[17] == (
        1,
        400,
        2,
    )
    remove_last_checkpoint_commit(Path(out))
    assert apply_changes(
        ("11-17 23:59", "A", "cancelled", None, None),
        ("11-18 00:00", "B", "entered", 9, "10"),
    ) == {30: (1, 70, 0), 17: (0, 0, 3), 20: (1, 500, 0)}
    assert values(store.read(OPEN_CHANGES.name), "note_id") == ["ahead"]
    assert store.table(CORRECTED_BOARDS).paths(["202610"]) == october_paths


@pytest.mark.parametrize("in_order", [True, False])
def test_directory_source_gives_same_boards_in_any_arrival_order(
    spark, placed, tmp_path, in_order
):
    changes = [
        ("10-30 09:00", "old", "entered", 70, "10"),
        ("10-30 10:00", "old", "corrected", 70, "52"),
        ("10-30 11:00", "old", "corrected", 60, None),
        ("11-17 09:00", "A", "entered", 500, "10"),
        ("11-17 09:00", "A", "corrected", None, None),
        ("11-17 10:00", "B", "entered", 100, "10"),
        ("11-17 11:00", "B", "cancelled", None, None),
        ("11-17 12:00", "B", "entered", 30, "10"),
        ("11-19 09:00", "ahead", "corrected", 5, "10"),
    ]
    if not in_order:
        random.Random(1).shuffle(changes)
    for start in range(0, len(changes), 2):
        feed_dir = write_change_file(tmp_path / "feed", *changes[start : start + 2])
    options = StreamOptions(files_per_batch=1)
    boards_df = jobs.board_corrections_stream(
        spark, placed, changes=feed_dir, options=options
    )
    assert collect_daily_totals(boards_df) == {17: (3, 60, 0)}


def test_non_replayable_stream_quarantines_late_and_malformed_changes(
    spark, placed, out, tmp_path
):
    feed_dir = write_change_file(
        tmp_path / "feed",
        ("10-30 09:00", "old", "entered", 70, "10"),
        ("11-17 09:00", "A", "entered", 500, "10"),
        ("11-18 09:00", "ahead", "entered", 5, "10"),
    )
    late_changes = [("10-30 10:00", "old"), ("11-17 10:00", "A")]
    malformed_change = "11-18 10:00", "ahead", "doubled", 10, None
    write_change_file(
        feed_dir,
        *((*change, "cancelled", None, None) for change in late_changes),
        malformed_change,
    )
    stream_df = stream_files(spark, str(feed_dir), CHANGE_SCHEMA, files_per_batch=1)
    boards_df = jobs.board_corrections_stream(
        spark, placed, out, changes=stream_df, settings=POST_FEED_SETTINGS, grace_days=1
    )
    assert collect_daily_totals(boards_df) == {
        30: (1, 70, 0),
        17: (0, 0, 1),
        20: (1, 5, 0),
    }
    assert values(
        Store(spark, out).read("unapplied_loan_changes"), "note_id", "reason"
    ) == [
        ("ahead", "malformed"),
        ("old", "late"),
    ]


def test_far_future_timestamp_does_not_block_later_changes(
    spark, placed, out, tmp_path
):
    feed_dir = write_change_file(
        tmp_path / "feed", ("11-17 09:00", "A", "entered", 500, "10")
    )
    write_change_file(
        feed_dir, ("11-17 09:30", "B", "cancelled", None, None), year=2206
    )
    write_change_file(feed_dir, ("11-17 10:00", "A", "corrected", 400, None))
    stream_df = stream_files(spark, str(feed_dir), CHANGE_SCHEMA, files_per_batch=1)
    boards_df = jobs.board_corrections_stream(spark, placed, out, changes=stream_df)
    assert collect_daily_totals(boards_df) == {17: (1, 400, 0)}


def test_live_board_reflects_corrections_and_deletes_without_copying_loans(
    spark, placed, out
):
    def refresh_totals() -> dict:
        return collect_daily_totals(jobs.live_board_stream(spark, str(placed), out))

    placed.add("loans", make_loan("old"), make_loan("A")).add("loans", make_loan("B"))
    file_to_delete = max((placed.folder / "loans.parquet").iterdir())
    assert refresh_totals() == {30: (1, 1000), 17: (3, 3000)}

    repost_times = {"A": "2026-11-17 10:00", "old": "2026-10-31 10:00"}
    placed.add(
        "loans",
        *(
            make_loan(note_id, posted_at=ts, amount=400)
            for note_id, ts in repost_times.items()
        ),
    )
    assert refresh_totals() == {30: (1, 1000), 17: (3, 2400)}
    file_to_delete.unlink()
    assert refresh_totals() == {30: (1, 1000), 17: (1, 400)}

    mtimes = get_file_mtimes(f"{out}/daily_boards")
    assert refresh_totals() and get_file_mtimes(f"{out}/daily_boards") == mtimes
    assert sorted(path.name for path in Path(out).iterdir()) == [
        "_checkpoints",
        "daily_boards",
    ]


def test_batch_date_filter_is_pushed_down_to_scan(spark, bank, capsys):
    days = [date(2026, 10, 30), date(2026, 11, 16), date(2026, 11, 20)]
    loans_df = open_tables(spark, bank.add("loans", *map(make_loan, GRANT_DATES)))[
        "loans"
    ]
    filtered_df = loans_df.filter(is_on_days("granted_at", days))
    filtered_df.explain("formatted")
    (pushed_filters,) = (
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    )
    assert "GreaterThanOrEqual(granted_at,2026-11-16" in pushed_filters
    assert "LessThan(granted_at,2026-10-31" in pushed_filters
    assert values(filtered_df, "note_id") == ["ahead", "old"]
