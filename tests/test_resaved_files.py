"""Test reading published CSV files re-saved from spreadsheet programs. All data is synthetic."""

import csv
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from loanloom.sources.resaved_files import read_resaved_files

HEADINGS = ["line", "note", "phone", "promise"]
NEEDED = ["note", "promise"]
ROWS = [["1", "A", "9,9", 'sí; “20 €”, "ya"\r\n\tmañana'], ["2", "B", "", ";"]]
SHEET = [HEADINGS, *ROWS]


def write_csv(path: Path, rows: list, encoding: str = "utf-8", **dialect) -> None:
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows(rows)


def read_rows_by_file(spark, directory: Path) -> dict[str, list]:
    rows_by_file = {}
    for row in sorted(
        read_resaved_files(spark, str(directory), HEADINGS, NEEDED).collect()
    ):
        assert row.row_no > 1 and row.narrowed == ("cp1252" in row.path)
        rows_by_file.setdefault(Path(row.path).stem, []).append(row.cells)
    return rows_by_file


def test_all_csv_dialects_parse_to_same_cells(spark, tmp_path):
    encodings = "utf-8", "utf-8-sig", "utf-16", "cp1252"
    dialects = list(product(encodings, ",;\t", (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)))
    for n, (encoding, delimiter, quoting) in enumerate(dialects):
        write_csv(
            tmp_path / f"{encoding} {n}.csv",
            SHEET,
            encoding,
            delimiter=delimiter,
            quoting=quoting,
        )
    assert list(read_rows_by_file(spark, tmp_path).values()) == [ROWS] * len(dialects)


def test_columns_are_resolved_by_header_regardless_of_position(spark, tmp_path):
    edited_sheets = {
        "column added": [["a, b", *row] for row in SHEET],
        "columns reversed": [row[::-1] for row in SHEET],
        "header sorted in": [ROWS[0], HEADINGS, ROWS[1]],
        "last heading retyped": [["line", "note", "phone", "compromiso"], *ROWS],
        "key heading retyped": [["line", "pagaré", "phone", "promise"], *ROWS],
    }
    for name, rows in edited_sheets.items():
        write_csv(tmp_path / f"{name}.csv", rows, delimiter=";")
    write_csv(tmp_path / "column removed.csv", [row[1:] for row in SHEET])
    write_csv(tmp_path / "all headings retyped.csv", [list("abcd"), *ROWS])
    write_csv(tmp_path / "emptied.csv", [])
    assert read_rows_by_file(spark, tmp_path) == {
        **dict.fromkeys([*edited_sheets, "all headings retyped"], ROWS),
        "column removed": [[None, *row[1:]] for row in ROWS],
    }


def test_missing_required_column_raises_error(spark, tmp_path):
    write_csv(
        tmp_path / "broken.csv", [["note", "phone", "compromiso"], ["A", "99", "lunes"]]
    )
    with pytest.raises(
        SparkRuntimeException, match="broken.csv have moved; .* heading promise"
    ):
        read_rows_by_file(spark, tmp_path)
