"""Ingest workbooks saved as CSV, deriving tabs from file names and row numbers from line order."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, lit, regexp_extract, when

from loanloom.functions.dates import timestamp_ntz_lit
from loanloom.operators.ordering import sum_before, with_running_aggregates
from loanloom.sources.csv_files import read_csv_files, parse_csv_files_distributed
from loanloom.sources.schemas import SOURCE_SCHEMAS
from loanloom.sources.store import Store, TableSpec
from loanloom.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

WORKBOOK_ROWS = TableSpec(
    "workbook_rows",
    "file_id bigint, folder string, tab string, row_no bigint, cells array<string>",
)
WORKBOOK_READS = TableSpec(
    "workbook_reads",
    f"read string, {SOURCE_SCHEMAS['sheet_rows']}",
    partition_by="read",
)

_PUBLISHED_TAB_PATTERN = r"/branch=([^/]+)/[^/]+\z"
_NAMED_TAB_PATTERN = r"(?i)/([^/]+)\.csv(/[^/]+)?\z"


def filter_csv_tabs(files_df: DataFrame) -> DataFrame:
    """Keep files whose ``name`` ends in .csv (case-insensitive), using the stem as ``tab``."""
    csv_files_df = files_df.filter(col("name").rlike(r"(?i)\.csv\z"))
    return csv_files_df.withColumn(
        "tab", left("name", length("name") - len(".csv"))
    ).drop("name")


def workbook_ingest(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Store every line and cell of the CSV files in ``workbook_files``, and return them."""
    rows_df = parse_csv_files_distributed(
        filter_csv_tabs(open_tables(spark, source)["workbook_files"])
    )
    table = Store(spark, out).table(WORKBOOK_ROWS)
    log.info("stored %d workbook rows", table.replace(rows_df))
    return table.read()


def extract_tab_name(path_col: str) -> Column:
    """Extract the tab name from a file path column, or '' if the path matches no tab pattern."""
    branch_tab, named_tab = (
        regexp_extract(path_col, pattern, 1)
        for pattern in (_PUBLISHED_TAB_PATTERN, _NAMED_TAB_PATTERN)
    )
    return when(branch_tab != "", branch_tab).otherwise(named_tab)


def read_tab_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read every ``file`` that holds all or part of a ``tab``, numbering rows within each file."""
    return read_csv_files(
        spark, folders, f"{_PUBLISHED_TAB_PATTERN}|{_NAMED_TAB_PATTERN}"
    ).select(
        extract_tab_name("path").alias("tab"),
        col("path").rlike(_PUBLISHED_TAB_PATTERN).alias("published"),
        col("path").alias("file"),
        "row_no",
        "cells",
    )


def read_workbook(
    spark: SparkSession, folders: Sequence[str], book: str, read_at: datetime
) -> DataFrame:
    """Load the files in ``folders`` as a single read of a book, in the ``sheet_rows`` schema.

    A tab is a ``<tab>.csv`` file, a folder of that name whose files are concatenated in name
    order, or a published ``branch=<tab>`` folder whose files each start with a header row.
    """
    is_header = col("published") & (col("row_no") == 1)
    preceding_counts = {
        "rows": sum_before((~is_header).cast("int")),
        "lines": sum_before(lit(1)),
    }
    with_counts_df = with_running_aggregates(
        read_tab_files(spark, folders), ["tab"], ["file", "row_no"], preceding_counts
    )
    header_offset = (col("lines") > col("rows")).cast("int")
    return with_counts_df.filter(~is_header | (col("lines") == 0)).select(
        lit(book).alias("book"),
        "tab",
        timestamp_ntz_lit(read_at).alias("read_at"),
        (col("rows") + header_offset + 1).alias("row_no"),
        "cells",
    )


def ingest_workbook(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    book: str,
    read_at: datetime,
    skip_tabs: Sequence[str] = (),
) -> DataFrame:
    """Store a folder of CSV tabs as one read of a book and return that partition.

    All cells and lines are preserved; an empty line becomes a row with no cells.
    """
    partition = f"{book} {read_at}"
    table = Store(spark, out).table(WORKBOOK_READS)
    rows_df = read_workbook(spark, [source], book, read_at).filter(
        ~col("tab").isin(*skip_tabs)
    )
    row_count = table.replace_partitions(
        rows_df.withColumn("read", lit(partition)), [partition]
    )
    log.info("stored %d rows of %s", row_count, partition)
    return table.read([partition]).drop("read")
