"""Change detection across reads (timestamped snapshots) of a sheet.

Sheets are polled repeatedly and are usually unchanged. One job compares any number of reads, with
the same result as processing them sequentially. Normally only reads after the bookmark are
compared. Late-arriving rows trigger a full comparison, since each read depends on the previous one.
"""

import logging
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from loanloom.functions.cells import resize_row
from loanloom.functions.dates import is_after_bookmark
from loanloom.operators.fingerprint import ordered_fingerprint
from loanloom.operators.grids import with_running_over_reads, row_block
from loanloom.operators.keyed import upsert
from loanloom.operators.ordering import (
    max_before,
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from loanloom.plans.sheets.books import ACCEPTED, BookSpec, is_data_row
from loanloom.session import materialize, materialize_with_metrics
from loanloom.sources.arrivals import detect_arrivals
from loanloom.sources.store import Store, Table, TableSpec
from loanloom.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

SHEET_FINGERPRINTS = TableSpec(
    "sheet_fingerprints",
    "book string, tab string, read_at timestamp_ntz, digest string",
)

_MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class Bookmark:
    """A workbook's incremental load state, stored in the target table's ``notes`` metadata."""

    last_read: str | None = None
    # Timestamp and fingerprint of the last loaded read, and the number of reads loaded so far.
    last_load: str | None = None
    digest: str | None = None
    loads: int = 0
    # Summary of the rows seen so far, used to detect late-arriving rows.
    ledger: dict | None = None

    @classmethod
    def of(cls, table: Table) -> Self:
        return cls(**table.notes)


@dataclass(frozen=True)
class NumberedRows:
    """Classified rows with a ``content`` hash; the cells are read from the source on demand.

    Within a read, ``data_line`` numbers the data rows and ``line`` numbers the accepted rows.
    """

    hashed: DataFrame
    cells: DataFrame

    def with_cells(self, selected_df: DataFrame, max_rows: int) -> DataFrame:
        """Join the fixed-width cells onto ``selected_df``, which has at most ``max_rows`` rows."""
        selected_df = (
            broadcast(selected_df) if max_rows <= _MAX_BROADCAST_ROWS else selected_df
        )
        return self.cells.join(selected_df, ["read_at", "tab", "row_no"])


@dataclass(frozen=True)
class ReadComparison:
    """The result of comparing a workbook's reads between two bookmarks.

    ``reads`` has one row per read, with ``data_rows``, its ``target`` if it has accepted rows,
    and an ``action``: 'empty', 'unchanged' or 'loaded'.
    """

    rows: NumberedRows
    reads: DataFrame
    before: Bookmark
    after: Bookmark
    rejects: int = 0
    changed_rows: int = 0

    @property
    def starts_over(self) -> bool:
        """Whether this is a full refresh, which covers all reads and overwrites the stored data."""
        return self.before.last_read is None and self.after.last_read is not None

    @property
    def has_changes(self) -> bool:
        return self.after.loads > self.before.loads

    @property
    def changed_reads(self) -> DataFrame:
        return self.reads.filter(col("action") == "loaded")


def resume_bookmark(book: BookSpec, sheet_rows: DataFrame, table: Table) -> Bookmark:
    """Return the table's bookmark with an updated ledger, resetting it if rows arrived late."""
    stored_bookmark = Bookmark.of(table)
    book_df = sheet_rows.filter(col("book") == book.name)
    ledger, late_from = detect_arrivals(book_df, "read_at", stored_bookmark.ledger)
    if late_from:
        log.warning(
            "%s: rows of %s arrived late; comparing all reads again",
            book.name,
            late_from,
        )
    return replace(Bookmark() if late_from else stored_bookmark, ledger=ledger)


def number_new_rows(
    book: BookSpec, sheet_rows: DataFrame, bookmark: Bookmark
) -> NumberedRows:
    """Classify, hash and number the rows of the workbook's reads after the bookmark."""
    conditions = {"data_line": is_data_row(), "line": col("verdict") == ACCEPTED}
    is_new = (col("book") == book.name) & is_after_bookmark(
        "read_at", bookmark.last_read
    )
    new_df = sheet_rows.filter(is_new)
    cells = resize_row(book.width)
    classified_df = book.classify(
        new_df.withColumn("content", md5(to_json(cells)))
    ).drop("cells")
    prior_counts = {
        name: sum_before(condition.cast("int"))
        for name, condition in conditions.items()
    }
    line_numbers = {
        name: when(condition, col(name) + 1) for name, condition in conditions.items()
    }
    numbered_df = with_running_aggregates(
        classified_df, ["read_at"], ["row_no", "tab"], prior_counts, row_block()
    )
    return NumberedRows(
        materialize(numbered_df.withColumns(line_numbers)),
        new_df.select("read_at", "tab", "row_no", cells.alias("cells")),
    )


def compare_reads(
    rows: NumberedRows,
    bookmark: Bookmark,
    *,
    by: str = "data_line",
    force: bool = False,
) -> ReadComparison:
    """Compare each read after the bookmark with the last loaded read.

    Only rows with a line number in the ``by`` column are fingerprinted. With ``force``, every
    read that has such rows is treated as changed.
    """
    new_df = rows.hashed.filter(is_after_bookmark("read_at", bookmark.last_read))
    reads_df = new_df.groupBy("book", "read_at").agg(
        count("data_line").alias("data_rows"),
        count("line").alias("accepted_rows"),
        F.max(when(col("line").isNotNull(), col("target"))).alias("target"),
        when(count(by) > 0, ordered_fingerprint(col(by), array("content"))).alias(
            "digest"
        ),
    )
    # Unchanged reads match the last loaded one, so comparing with the previous non-empty read works.
    read_digest = when(col("digest").isNotNull(), struct("read_at", "digest"))
    compared_df = with_running_over_reads(
        reads_df, ["book"], previous=max_before(read_digest)
    )
    is_unchanged = col("digest") == coalesce("previous.digest", lit(bookmark.digest))
    action = (
        when(col("digest").isNull(), "empty")
        .when(is_unchanged & lit(not force), "unchanged")
        .otherwise("loaded")
    )
    is_loaded = col("action") == "loaded"
    reads_df, (last_read, last_load, change_count, reject_count, changed_row_count) = (
        materialize_with_metrics(
            compared_df.withColumn("action", action).drop("previous"),
            F.max("read_at"),
            F.max(when(is_loaded, read_digest)),
            count_if(is_loaded),
            F.sum(col("data_rows") - col("accepted_rows")),
            F.sum(when(is_loaded, col("data_rows")).otherwise(0)),
        )
    )
    if last_read is None:
        return ReadComparison(rows, reads_df, bookmark, bookmark)
    next_bookmark = replace(
        bookmark, last_read=last_read.isoformat(), loads=bookmark.loads + change_count
    )
    if last_load:
        next_bookmark = replace(
            next_bookmark,
            last_load=last_load.read_at.isoformat(),
            digest=last_load.digest,
        )
    return ReadComparison(
        rows, reads_df, bookmark, next_bookmark, reject_count, changed_row_count
    )


def compare_new_reads(
    book: BookSpec, sheet_rows: DataFrame, table: Table
) -> ReadComparison:
    """Compare the data rows of the workbook's reads after the table's bookmark."""
    bookmark = resume_bookmark(book, sheet_rows, table)
    return compare_reads(number_new_rows(book, sheet_rows, bookmark), bookmark)


def sheet_change_detection(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Fingerprint every read of every tab, and flag those that differ from the previous read.

    Each tab's latest fingerprint is stored, so a later run needs only the new reads.
    """
    tab_keys = ["book", "tab"]
    read_keys = ["book", "tab", "read_at"]
    fingerprint_table = Store(spark, out).table(SHEET_FINGERPRINTS)
    # Cells can be long, so hash each row before the shuffle that assigns row numbers.
    hashed_df = open_tables(spark, source)["sheet_rows"].withColumn(
        "cells", md5(to_json("cells"))
    )
    fingerprints_df = materialize(
        with_row_number(hashed_df, read_keys, ["row_no"], "line", row_block())
        .groupBy(read_keys)
        .agg(
            count("*").alias("row_count"),
            ordered_fingerprint(col("line"), array("cells")).alias("digest"),
        )
    )
    stored_df = fingerprint_table.read()
    fingerprint_table.replace(upsert(stored_df, fingerprints_df, tab_keys, ["read_at"]))

    history_df = fingerprints_df.unionByName(
        stored_df.join(fingerprints_df, read_keys, "left_anti"), True
    )
    is_changed = ~col("digest").eqNullSafe(col("previous.digest"))
    return (
        with_running_over_reads(
            history_df, tab_keys, previous=max_before(struct("read_at", "digest"))
        )
        .dropna(subset="row_count")
        .select(*read_keys, "row_count", is_changed.alias("changed"), "digest")
    )
