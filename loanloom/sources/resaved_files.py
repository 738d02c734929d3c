"""Read published CSV files after users have edited them in a spreadsheet application.

Spreadsheet applications save with a locale-specific delimiter and encoding, and users add, reorder
and sort columns and rows. Reading by position could lose input or mistake a phone number for a
payment promise, so columns are resolved from each file's header and returned in published order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    decode,
    format_string,
    get,
    is_valid_utf8,
    lit,
    posexplode,
    raise_error,
    regexp_count,
    regexp_extract,
    regexp_replace,
    transform,
    translate,
    when,
)

from loanloom.functions.csv_text import parse_csv_record, split_csv_records, strip_bom
from loanloom.functions.text import strip
from loanloom.sources.csv_files import file_path
from loanloom.sources.delimited import EDITED_FILE_OPTIONS

_ALTERNATE_DELIMITERS = ";\t"
# The upper half of Windows-1252, which Spark cannot decode, and the same bytes read as Latin-1.
_CP1252_HIGH_CHARS = bytes(range(128, 256)).decode("cp1252", "replace")
_LATIN1_HIGH_CHARS = bytes(range(128, 256)).decode("latin-1")


def read_resaved_files(
    spark: SparkSession, folder: str, columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Read CSV rows as ``path``, ``row_no`` (starting at 2) and ``cells`` in ``columns`` order.

    The header is the first line containing a ``required`` column name. If there is none, the first
    row is skipped and the rest are read by position. If columns were reordered and a required one
    is missing, the read fails with an error naming the file. ``narrowed`` flags Windows-1252 files.

    Each file is read by a single task, so use this only for files with a bounded row count.
    """
    reader = spark.read.options(
        recursiveFileLookup="true", wholetext="true", **EDITED_FILE_OPTIONS
    )
    name_pattern = "|".join(rf"\Q{name}\E" for name in required)
    header_pattern = (
        rf'(?m)^(?:[^\r\n]*?[,;\t])?[ "]*(?:{name_pattern})[ "]*(?:[,;\t][^\r\n]*)?$'
    )
    text, header = col("text"), col("header")
    files = (
        reader.load(folder, "text")
        .select(file_path().alias("path"), *_decode_content(col("value")))
        .withColumn("header", regexp_extract(text, header_pattern, 0))
        .withColumn("separator", _detect_delimiter(header))
        .withColumns({"text": _swap_delimiter(text), "header": _swap_delimiter(header)})
        .withColumn(
            "found", transform(parse_csv_record(header), lambda name: strip(name))
        )
        .withColumn(
            "places", _resolve_column_positions(col("found"), columns, required)
        )
        .withColumn("first_row", when(text.startswith(header), 1).otherwise(2))
    )
    records = files.select(
        "*", posexplode(split_csv_records(text)).alias("index", "record")
    )
    row_no = (col("first_row") + col("index")).cast("bigint").alias("row_no")
    data_rows = records.filter((col("record") != header) & (row_no > 1))
    cells = array(*(get("saved", col("places")[i]) for i in range(len(columns))))
    return data_rows.withColumn("saved", parse_csv_record(col("record"))).select(
        "path", "narrowed", row_no, transform(cells, _swap_delimiter).alias("cells")
    )


def normalize_lossy_text(text: Column) -> Column:
    """Normalize text to match its Windows-1252 copy, where unsupported characters become ``?``."""
    return strip(regexp_replace(text, rf"[?�]|[^\x00-\x7F{_CP1252_HIGH_CHARS}]", ""))


def _decode_content(content: Column) -> tuple[Column, Column]:
    raw = content.cast("binary")
    is_utf16 = F.hex(raw.substr(1, 2)).isin("FFFE", "FEFF")
    is_cp1252 = ~is_utf16 & ~is_valid_utf8(content)
    text = (
        when(is_utf16, decode(raw, "UTF-16"))
        .when(
            is_cp1252,
            translate(
                decode(raw, "ISO-8859-1"), _LATIN1_HIGH_CHARS, _CP1252_HIGH_CHARS
            ),
        )
        .otherwise(strip_bom(content))
    )
    return text.alias("text"), is_cp1252.alias("narrowed")


def _detect_delimiter(header: Column) -> Column:
    """Return the alternate delimiter that outnumbers commas in the header, or null if none does."""
    comma_count = regexp_count(header, lit(","))
    return coalesce(
        *(
            when(regexp_count(header, lit(sep)) > comma_count, sep)
            for sep in _ALTERNATE_DELIMITERS
        )
    )


def _swap_delimiter(text: Column) -> Column:
    """Swap the file's delimiter and commas to get standard CSV. A second call reverses the swap."""
    swaps = (
        when(col("separator") == sep, translate(text, f",{sep}", f"{sep},"))
        for sep in _ALTERNATE_DELIMITERS
    )
    return coalesce(*swaps, text)


def _resolve_column_positions(
    actual: Column, columns: Sequence[str], required: Sequence[str]
) -> Column:
    """Return each column's zero-based position. Renames are allowed if no column has moved."""
    expected = lit(list(columns))
    in_place = transform(
        actual, lambda name, i: array_position(expected, name).isin(0, i + 1)
    )
    positions = transform(
        expected, lambda name: array_position(actual, name).cast("int") - 1
    )
    missing = array_join(array_except(lit(list(required)), actual), ", ")
    message = format_string(
        "columns of %s have moved; restore the heading %s", "path", missing
    )
    return (
        when(~array_contains(in_place, False), lit(list(range(len(columns)))))
        .when(missing == "", positions)
        .otherwise(raise_error(message))
    )
