"""Streaming ingestion of goal and manager workbook snapshots."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from loanloom.functions.dates import is_after_bookmark
from loanloom.operators.grids import with_running_over_reads
from loanloom.operators.ordering import max_before
from loanloom.plans.sheets.books import BOOKS
from loanloom.plans.sheets.changes import ReadComparison, compare_new_reads
from loanloom.plans.sheets.loads import load_changes
from loanloom.session import run_concurrently
from loanloom.sources.store import Store, Table, TableSpec
from loanloom.streaming.runner import (
    UNTIL_IDLE,
    SnapshotSource,
    StreamOptions,
    run_snapshot_stream,
)

SHEET_READS = TableSpec(
    "sheet_reads",
    "book string, read_at timestamp_ntz, data_rows bigint, action string, in_force timestamp_ntz",
    partition_by="book",
)


def sheet_load_stream(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    options: StreamOptions = UNTIL_IDLE,
) -> DataFrame:
    """Load each incoming snapshot whose data changed, and return the log of actions per read."""
    store = Store(spark, out)
    read_log = store.table(SHEET_READS)

    def process_batch(batch_df: DataFrame, _: date | None) -> None:
        compare_tasks = (
            partial(compare_new_reads, book, batch_df, store.table(book.table))
            for book in BOOKS
        )
        comparisons = dict(
            zip((book.name for book in BOOKS), run_concurrently(spark, *compare_tasks))
        )
        # Write the log first: once a workbook is loaded, a replay no longer detects its reads as new.
        _append_read_log(comparisons, read_log)
        load_tasks = (
            partial(load_changes, book, comparisons[book.name], store) for book in BOOKS
        )
        run_concurrently(spark, *load_tasks)

    book_filter = col("book").isin([book.name for book in BOOKS])
    snapshot_source = SnapshotSource(source, "sheet_rows", "read_at", book_filter)
    run_snapshot_stream(
        snapshot_source, process_batch, store, SHEET_READS.name, options
    )
    return read_log.read()


def _append_read_log(
    comparisons: Mapping[str, ReadComparison], read_log: Table
) -> None:
    """Append each workbook's reads after its bookmark, resetting its log first on a full reload."""
    if reset_books := [
        book
        for book, comparison in comparisons.items()
        if comparison.starts_over and read_log.exists
    ]:
        read_log.replace_partitions(
            read_log.read([]), reset_books, **dict.fromkeys(reset_books)
        )
    unlogged_filters = (
        (col("book") == book) & is_after_bookmark("read_at", read_log.notes.get(book))
        for book in comparisons
    )
    entries_df = _build_log_entries(comparisons.values()).filter(
        reduce(or_, unlogged_filters)
    )
    read_log.append(
        entries_df,
        **{
            book: comparison.after.last_read for book, comparison in comparisons.items()
        },
    )
    read_log.compact()


def _build_log_entries(comparisons: Iterable[ReadComparison]) -> DataFrame:
    """Union the compared reads and add the timestamp of the latest loaded read as of each one."""
    read_dfs = (
        comparison.reads.withColumn(
            "carried_over", lit(comparison.before.last_load).cast("timestamp_ntz")
        )
        for comparison in comparisons
    )
    loaded_at = when(col("action") == "loaded", col("read_at"))
    entries_df = with_running_over_reads(
        reduce(DataFrame.unionByName, read_dfs), ["book"], last=max_before(loaded_at)
    )
    return entries_df.withColumn(
        "in_force", coalesce(loaded_at, "last", "carried_over")
    )
