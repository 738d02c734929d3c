"""Insurance sales, entered by seller name and attributed to officers through a name directory."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from loanloom.functions.cells import trimmed_cell, raw_cell
from loanloom.functions.dates import to_day, timestamp_ntz_lit
from loanloom.functions.text import normalize_name, null_to_empty
from loanloom.operators.spelling import find_closest_matches
from loanloom.plans.ingest.workbooks import filter_csv_tabs, workbook_ingest
from loanloom.session import materialize
from loanloom.sources.csv_files import parse_csv_files_distributed
from loanloom.sources.store import Store, TableSpec
from loanloom.sources.tables import Source, Tables, open_tables

# Lookup tab: each row has a user ID in cell 0 and one spelling of the user's name in cell 1.
DIRECTORY_TAB = "ASESORES"

WORKBOOK_SALES = TableSpec(
    "workbook_insurance_sales",
    "folder string, user_id string, insurance_sales bigint, names_used bigint",
)


def get_insurance_book(tables: Tables) -> DataFrame:
    """Return the rows from all reads of the insurance workbook."""
    return tables["sheet_rows"].filter(col("book") == "insurance")


def get_last_read_per_day(book_df: DataFrame) -> dict[date, datetime]:
    """Map each day the workbook was read to that day's latest read timestamp."""
    return dict(book_df.groupBy(to_day("read_at")).agg(F.max("read_at")).collect())


def filter_reads(book_df: DataFrame, read_times: Sequence[datetime]) -> DataFrame:
    """Return the rows read at the given timestamps."""
    return book_df.filter(col("read_at").isin(*map(timestamp_ntz_lit, read_times)))


def aggregate_sales_by_name(
    book_df: DataFrame,
    group_col: str = "read_at",
    order_cols: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Count ``sales`` and resolve ``user_id`` per ``group_col`` and normalized ``name``.

    The last directory row for a name takes precedence. Sales and directory rows are combined in
    one aggregation rather than a join, so a skewed name is pre-aggregated before the shuffle.
    """
    is_directory_row = col("tab") == DIRECTORY_TAB
    name = normalize_name(when(is_directory_row, raw_cell(1)).otherwise(raw_cell(0)))
    user_id = max_by(trimmed_cell(0), when(is_directory_row, struct(*order_cols)))
    return (
        book_df.filter(col("row_no") > 1)
        .groupBy(group_col, name.alias("name"))
        .agg(
            count_if(~is_directory_row).alias("sales"),
            nullif(user_id, lit("")).alias("user_id"),
        )
        .filter(col("name") != "")
    )


def aggregate_sales_by_officer(book_df: DataFrame) -> DataFrame:
    """Sum sales and count the name variants used, per read and user ID."""
    return (
        aggregate_sales_by_name(book_df)
        .filter(col("user_id").isNotNull() & (col("sales") > 0))
        .groupBy("read_at", "user_id")
        .agg(F.sum("sales").alias("insurance_sales"), count("*").alias("names_used"))
    )


def insurance_sales_by_officer(spark: SparkSession, source: Source) -> DataFrame:
    """Return insurance sales per officer for every read of the workbook."""
    return aggregate_sales_by_officer(get_insurance_book(open_tables(spark, source)))


def workbook_insurance_sales(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Ingest the CSV workbooks, then store and return insurance sales per workbook and officer.

    An insurance workbook is a folder with a directory tab, even an empty one. Unattributed sales
    are counted under the ``user_id`` ''. A workbook's stored counts are overwritten whenever its
    folder is in the source, and retained after the folder is removed.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out)
    files_df = filter_csv_tabs(tables["workbook_files"])
    sales_table = store.table(WORKBOOK_SALES)
    counts_df = _aggregate_sales_by_folder(workbook_ingest(spark, tables, store.path))
    updates_df = counts_df.join(
        files_df.filter(col("tab") == DIRECTORY_TAB), "folder", "left_semi"
    )
    sales_table.replace(
        sales_table.read().join(files_df, "folder", "left_anti").unionByName(updates_df)
    )
    return sales_table.read()


def load_workbook_sales(tables: Tables, store: Store, folder: str) -> DataFrame:
    """Load one workbook's sales per user ID from its files, falling back to its stored counts.

    Raises LookupError for an unknown workbook, which would otherwise report no sales for anyone.
    """
    matches_folder = col("folder") == folder
    files_df = filter_csv_tabs(tables["workbook_files"]).filter(matches_folder)
    if not files_df.filter(col("tab") == DIRECTORY_TAB).isEmpty():
        counts_df = _aggregate_sales_by_folder(parse_csv_files_distributed(files_df))
    elif (
        counts_df := store.table(WORKBOOK_SALES).read().filter(matches_folder)
    ).isEmpty():
        raise LookupError(f"there is no insurance workbook {folder!r}")
    return counts_df.filter(col("user_id") != "")


def _aggregate_sales_by_folder(rows_df: DataFrame) -> DataFrame:
    return (
        aggregate_sales_by_name(rows_df, "folder", ["file_id", "row_no"])
        .filter(col("sales") > 0)
        .groupBy("folder", null_to_empty("user_id").alias("user_id"))
        .agg(F.sum("sales").alias("insurance_sales"), count("*").alias("names_used"))
    )


def unmatched_insurance_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest read's unmatched seller names, with the closest directory match."""
    book_df = get_insurance_book(open_tables(spark, source))
    latest_read = sorted(get_last_read_per_day(book_df).values())[-1:]
    names_df = materialize(aggregate_sales_by_name(filter_reads(book_df, latest_read)))
    unmatched_df = names_df.filter(col("user_id").isNull() & (col("sales") > 0)).select(
        col("name").alias("typed"), "sales"
    )
    candidates_df = names_df.dropna(subset="user_id").select(
        col("name").alias("candidate"), "user_id"
    )
    suggestions_df = find_closest_matches(unmatched_df, candidates_df).join(
        candidates_df, "candidate"
    )
    return unmatched_df.join(suggestions_df, "typed", "left").select(
        col("typed").alias("typed_name"),
        col("sales").alias("sales_lost"),
        col("candidate").alias("suggested_name"),
        col("user_id").alias("suggested_user_id"),
        "distance",
    )
