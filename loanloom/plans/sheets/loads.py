"""Idempotent loads of the goal and manager workbooks into tables.

Each read overwrites one date or period partition. Rows for any other date or period go to a
rejects table, because inserting them would duplicate data in that other partition.
"""

import logging
from dataclasses import asdict, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, floor, hour, lit

from loanloom.functions.dates import is_after_bookmark
from loanloom.operators.grids import with_running_over_reads
from loanloom.operators.ordering import sum_before
from loanloom.plans.sheets.books import (
    DAILY_GOALS,
    MANAGERS,
    MONTHLY_GOALS,
    REJECTED_VERDICTS,
    BookSpec,
)
from loanloom.plans.sheets.changes import (
    Bookmark,
    ReadComparison,
    compare_new_reads,
    compare_reads,
    number_new_rows,
    resume_bookmark,
)
from loanloom.session import run_concurrently, get_shuffle_partitions
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.store import Store, Table, TableSpec
from loanloom.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

GOAL_HISTORY = TableSpec(
    "monthly_goal_history",
    "version bigint, line int, changed_at timestamp_ntz, cells array<string>",
)

_SUNDAY = 1
_LINES_PER_FILE = 100_000


def rejects_table_spec(book: BookSpec) -> TableSpec:
    """Return the table spec for a workbook's rows whose date or period differs from their read's."""
    return TableSpec(
        f"{book.name}_rejects",
        "tab string, read_at timestamp_ntz, row_no bigint, verdict string, cells array<string>",
    )


def load_daily_goals(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    force: bool = False,
) -> DataFrame:
    """Load each day's goals and projections per branch, and return the table.

    Reads taken on Sundays, or in the morning while branches are still entering data, are skipped.
    ``force`` bypasses this time filter and change detection, and reprocesses the last seen read.
    """
    store = Store(spark, out)
    sheet_rows = open_tables(spark, source)["sheet_rows"]
    bookmark = resume_bookmark(DAILY_GOALS, sheet_rows, store.table(DAILY_GOALS.table))
    if not force:
        sheet_rows = sheet_rows.filter(
            (dayofweek("read_at") != _SUNDAY)
            & (hour("read_at") >= settings.goals_ready_hour)
        )
    elif bookmark.last_read:
        before_last_read = (
            datetime.fromisoformat(bookmark.last_read) - timedelta.resolution
        )
        bookmark = replace(bookmark, last_read=before_last_read.isoformat())
    new_rows = number_new_rows(DAILY_GOALS, sheet_rows, bookmark)
    return load_changes(
        DAILY_GOALS, compare_reads(new_rows, bookmark, by="line", force=force), store
    )


def load_monthly_goals(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Load each period's goals per branch, keep every changed version, and return the table."""
    return _load_book(
        MONTHLY_GOALS, open_tables(spark, source)["sheet_rows"], Store(spark, out)
    )


def load_managers(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Load each period's branch managers and their contact details, and return the table."""
    return _load_book(
        MANAGERS, open_tables(spark, source)["sheet_rows"], Store(spark, out)
    )


def monthly_goal_history(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Append the raw cells of each changed version of the monthly goals, and return the history."""
    history_table = Store(spark, out).table(GOAL_HISTORY)
    sheet_rows = open_tables(spark, source)["sheet_rows"]
    _append_versions(
        compare_new_reads(MONTHLY_GOALS, sheet_rows, history_table), history_table
    )
    return history_table.read()


def load_changes(book: BookSpec, comparison: ReadComparison, store: Store) -> DataFrame:
    """Load the changed reads of a comparison into the workbook's table, and return the table.

    The fingerprint and the rows are committed atomically, after the side outputs. A retry after
    a failure compares the same reads again and appends no duplicates.
    """
    table = store.table(book.table)
    side_outputs = [
        lambda: _append_rejects(comparison, store.table(rejects_table_spec(book)))
    ]
    if book is MONTHLY_GOALS:
        side_outputs.append(
            lambda: _append_versions(comparison, store.table(GOAL_HISTORY))
        )
    run_concurrently(store.spark, *side_outputs)

    loaded_count = 0
    bookmark = asdict(comparison.after)
    if comparison.starts_over:
        loaded_count = table.replace(_get_effective_rows(book, comparison), **bookmark)
    elif comparison.has_changes:
        loaded_count = table.replace_partitions(
            _get_effective_rows(book, comparison), **bookmark
        )
    else:
        table.record(**bookmark)
    log.info(
        "%s: loaded %d rows and rejected %d",
        book.name,
        loaded_count,
        comparison.rejects,
    )
    return table.read()


def _load_book(book: BookSpec, sheet_rows: DataFrame, store: Store) -> DataFrame:
    return load_changes(
        book, compare_new_reads(book, sheet_rows, store.table(book.table)), store
    )


def _get_effective_rows(book: BookSpec, comparison: ReadComparison) -> DataFrame:
    """Return the accepted rows of the latest changed read for each date or period."""
    valid_reads_df = comparison.changed_reads.filter(col("target") != "")
    latest_reads_df = valid_reads_df.groupBy("target").agg(
        F.max("read_at").alias("read_at")
    )
    accepted_df = comparison.rows.hashed.dropna(subset="line").join(
        latest_reads_df, "read_at", "left_semi"
    )
    accepted_df = comparison.rows.with_cells(accepted_df, comparison.changed_rows)
    # Avoid small files: write one file per date or period (split if large), not one per task.
    file_number = floor(col("line") / _LINES_PER_FILE)
    repartitioned_df = accepted_df.repartition(
        get_shuffle_partitions(accepted_df.sparkSession), "target", file_number
    )
    return repartitioned_df.withColumns({book.target: col("target"), **book.columns()})


def _append_rejects(comparison: ReadComparison, rejects_table: Table) -> None:
    rejected_df = comparison.rows.hashed.filter(col("verdict").isin(*REJECTED_VERDICTS))
    rejected_df = comparison.rows.with_cells(rejected_df, comparison.rejects)
    if comparison.starts_over and rejects_table.exists:
        rejects_table.replace(rejected_df, last_read=comparison.after.last_read)
    elif comparison.rejects:
        is_new = is_after_bookmark("read_at", rejects_table.notes.get("last_read"))
        rejects_table.append(
            rejected_df.filter(is_new), last_read=comparison.after.last_read
        )


def _append_versions(comparison: ReadComparison, history_table: Table) -> None:
    # If a load failed after appending to the history, the history's bookmark is ahead of the load's.
    history_bookmark = replace(
        Bookmark.of(history_table), ledger=comparison.before.ledger
    )
    if history_bookmark != comparison.before and not comparison.starts_over:
        comparison = compare_reads(comparison.rows, history_bookmark)
    if not comparison.has_changes and not comparison.starts_over:
        history_table.record(**asdict(comparison.after))
        return
    changes_df = comparison.changed_reads.select("book", "read_at")
    versions_df = with_running_over_reads(
        changes_df, ["book"], earlier=sum_before(lit(1))
    )
    lines_df = comparison.rows.hashed.dropna(subset="data_line").join(
        versions_df, "read_at"
    )
    lines_df = comparison.rows.with_cells(lines_df, comparison.changed_rows).select(
        (comparison.before.loads + col("earlier") + 1).alias("version"),
        col("data_line").alias("line"),
        col("read_at").alias("changed_at"),
        "cells",
    )
    write = history_table.replace if comparison.starts_over else history_table.append
    write(lines_df, **asdict(comparison.after))
