"""Ingest CSV exports of the sheet rows and the loan table."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    regexp_extract,
    replace,
    size,
    struct,
    to_json,
    trim,
    try_url_decode,
    when,
)

from loanloom.functions.cells import raw_cell
from loanloom.functions.money import null_to_zero, parse_double, parse_money
from loanloom.functions.text import null_to_empty
from loanloom.plans.loanbook import LOAN_KEY
from loanloom.sources.csv_files import read_csv_files
from loanloom.sources.delimited import EXTRACT_OPTIONS
from loanloom.sources.schemas import SOURCE_SCHEMAS, column_types
from loanloom.sources.store import Store, TableSpec

log = logging.getLogger(__name__)

SHEET_GRID = TableSpec("sheet_grid", SOURCE_SCHEMAS["sheet_rows"])
# ``record`` preserves a rejected row's raw field values so that it can be repaired.
LOAN_EXTRACT = TableSpec(
    "loan_extract",
    f"{SOURCE_SCHEMAS['loans']}, bad_numbers int, status string, record string",
    partition_by="status",
)

_BOOK_FOLDER_PATTERN = r"(?s).*/book=([^/]+)/"
_RECORD_KEYS = ("tab", "read_at", "row_no")
_VALIDATED_NUMERIC_COLUMNS = ("amount", "rate", "term")


def ingest_sheet_export(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    width: int = 16,
    books_with_header: Sequence[str] = ("collections", "insurance"),
) -> DataFrame:
    """Store exported sheets as a table with exactly ``width`` cells per row and return it.

    ``source`` has one ``book=<name>`` folder per book. Each record has a tab, a read time, a row
    number and any number of cells, which may contain commas, quotes and line breaks. Large files
    are split across tasks.
    """
    keys = [raw_cell(index).alias(name) for index, name in enumerate(_RECORD_KEYS)]
    cells = array(*(raw_cell(len(keys) + index) for index in range(width)))
    # Spark percent-encodes special characters in partition directory names.
    encoded_book = replace(
        regexp_extract("path", _BOOK_FOLDER_PATTERN, 1), lit("+"), lit("%2B")
    )
    records_df = read_csv_files(spark, [source], _BOOK_FOLDER_PATTERN).filter(
        size("cells") > 0
    )
    records_df = records_df.select(
        coalesce(try_url_decode(encoded_book), encoded_book).alias("book"),
        *keys,
        cells.alias("cells"),
    )
    is_header = col("book").isin(*books_with_header) & (
        col("row_no").cast("bigint") == 1
    )
    table = Store(spark, out).table(SHEET_GRID)
    log.info("stored %d sheet rows", table.replace(records_df.filter(~is_header)))
    return table.read()


def ingest_loan_extract(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Store a CSV loan extract, partitioned into loaded and rejected rows, and return both.

    Each file has a header with the loan table's columns and one loan per line. Malformed data does
    not fail the job: unparseable numbers become null and rows with unparseable keys are rejected.
    """
    types = column_types(SOURCE_SCHEMAS["loans"])
    reader = spark.read.schema(_string_schema(list(types))).options(**EXTRACT_OPTIONS)
    raw_df = reader.csv(str(source))

    parsed_columns = {
        name: _parse(col(name), sql_type) for name, sql_type in types.items()
    }
    parse_errors = (
        (null_to_empty(name) != "") & parsed_columns[name].isNull()
        for name in _VALIDATED_NUMERIC_COLUMNS
    )
    is_rejected = greatest(*(parsed_columns[name].isNull() for name in LOAN_KEY))
    parsed_df = raw_df.withColumns(
        {
            **parsed_columns,
            "note_id": trim("note_id"),
            "instalment": null_to_zero(parsed_columns["instalment"]),
            "bad_numbers": sum(error.cast("int") for error in parse_errors),
            "status": when(is_rejected, "rejected").otherwise("loaded"),
            "record": when(is_rejected, to_json(struct(*types))),
        }
    )

    reject_metrics = Observation()
    table = Store(spark, out).table(LOAN_EXTRACT)
    row_count = table.replace(
        parsed_df.observe(reject_metrics, count("record").alias("rows"))
    )
    log.info(
        "loaded %d loans and rejected %d",
        row_count - reject_metrics.get["rows"],
        reject_metrics.get["rows"],
    )
    return table.read().select(
        *LOAN_KEY,
        "amount",
        "balance",
        "instalment",
        "term",
        "rate",
        "bad_numbers",
        "status",
    )


def _string_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


def _parse(text: Column, sql_type: str) -> Column:
    if sql_type.startswith("decimal"):
        return parse_money(trim(text))
    if sql_type == "double":
        return parse_double(trim(text))
    if sql_type == "timestamp_ntz":
        # Require a full date: a plain cast would parse '2026' as January 1.
        return when(text.rlike(r"\d{4}-\d\d-\d\d"), text.try_cast(sql_type))
    return text.try_cast(sql_type)
