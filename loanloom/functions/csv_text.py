"""Column expressions that parse and format CSV while preserving every line and cell.

Spark's CSV source requires a fixed column count and skips empty lines. These functions preserve
row widths and empty lines, and are as lenient as spreadsheet programs: any line ending and a
byte-order mark are accepted, a quote inside an unquoted cell is literal, and an unclosed quote
extends to the end of the file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?!\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r\n?|\n|\z)"


def strip_bom(content: Column) -> Column:
    """Remove the leading byte-order mark from a file's content, if present."""
    return regexp_replace(content, r"\A\uFEFF", "")


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records without line endings. A trailing newline adds no record."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 1)


def parse_csv_record(record: Column) -> Column:
    """Parse a record into an array of unquoted cells. An empty line yields an empty array."""

    def unquote(cell: Column) -> Column:
        content, suffix = (
            regexp_extract(cell, f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)', n)
            for n in (1, 2)
        )
        unescaped = concat(replace(content, lit('""'), lit('"')), suffix)
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    comma_prefixed = when(record != "", concat(lit(","), record)).otherwise("")
    return transform(
        regexp_extract_all(comma_prefixed, lit(f",({_CELL_PATTERN})"), 1), unquote
    )


def format_csv_record(cells: Column) -> Column:
    """Format cells as a CSV record with minimal quoting; the inverse of ``parse_csv_record``."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(r'[",\r\n\uFEFF]'), quoted).otherwise(cell)

    return array_join(transform(cells, quote_if_needed), ",")
