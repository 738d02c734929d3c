"""Tests for CSV workbook ingestion and export, using synthetic and intentionally malformed data."""

import csv
import io
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanloom import Settings, jobs
from loanloom.plans.collections.cycle import run_collections
from loanloom.plans.ingest.workbooks import WORKBOOK_READS
from loanloom.plans.sheets.exports import CLEARED_FILES
from loanloom.sources import branch_sheets, csv_files
from loanloom.sources.named_files import write_named_files
from loanloom.sources.store import Store
from tests.comparing import get_file_mtimes, values
from tests.test_ingest import write


def parse_csv_records(content: str | None) -> list[list[str]]:
    return list(
        csv.reader(io.StringIO((content or "").removeprefix("\ufeff"), newline=""))
    )


def test_parsing_matches_python_csv_module(spark, bank, sample_data):
    rng = random.Random(1)
    fuzz_inputs = [
        "".join(rng.choices('aé ,,""\r\n\\', k=size % 30)) for size in range(600)
    ]
    contents = [None, "\ufeff", '\ufeff"a"', '"' + 'x""' * 30_000, *fuzz_inputs]
    files = [
        dict(file_id=-n, folder="f", name="t.csv", content=c)
        for n, c in enumerate(contents, 1)
    ]
    files += pq.read_table(sample_data / "sf0.001/workbook_files.parquet").to_pylist()
    assert values(
        jobs.workbook_ingest(spark, bank.add("workbook_files", *files))
    ) == sorted(
        (file["file_id"], file["folder"], file["name"][:-4], row_no, cells)
        for file in files
        if file["name"].lower().endswith(".csv")
        for row_no, cells in enumerate(parse_csv_records(file["content"]), 1)
    )


def test_ingest_preserves_cells_and_rows_and_derives_tabs_from_file_names(
    spark, tmp_path, out
):
    wide_row = list(map(str, range(20)))
    write(
        tmp_path / "book/Sur 1+2.csv",
        f'z,"two\nlines\r"\r\n\r\n{",".join(wide_row)}\r\n',
    )
    write(tmp_path / "book/02.csv/part-2.csv", "third\n")
    write(tmp_path / "book/02.csv/part-1.csv", "first\nsecond\n")
    write(tmp_path / "book/Notes.csv", "skipped\n")
    for _ in range(2):
        ingested_df = jobs.ingest_workbook(
            spark,
            tmp_path / "book",
            out,
            book="insurance",
            read_at=datetime(2026, 11, 17),
            skip_tabs=["Notes"],
        )
    assert values(ingested_df, "tab", "row_no", "cells") == [
        ("02", 1, ["first"]),
        ("02", 2, ["second"]),
        ("02", 3, ["third"]),
        ("Sur 1+2", 1, ["z", "two\nlines\r"]),
        ("Sur 1+2", 2, []),
        ("Sur 1+2", 3, wide_row),
    ]
    assert Store(spark, out).table(WORKBOOK_READS).read().count() == 6


def generate_malformed_csvs(count: int) -> list[str]:
    """Generate CSV text with multiline or unclosed quotes, stray BOMs and mixed line endings."""
    rng = random.Random(2)
    tokens = ['"', '""', ',"', '",', "\r", "\r\n", "\ufeff", *"aé,\n\n\n"]
    suffixes = ["", "\n", ',"open', ',"open\n']
    return [
        "\ufeff" * (n % 3 == 0)
        + "x"
        + "".join(rng.choices(tokens, k=900))
        + suffixes[n % 4]
        for n in range(count)
    ] + ['a,"' + "one cell\n" * 200 + '",b\nc']


def test_large_file_split_across_partitions_yields_same_rows(
    spark, tmp_path, configure, many_partitions, monkeypatch
):
    contents = {
        f"{n}.csv": text
        for n, text in enumerate([*generate_malformed_csvs(24), "small,file"])
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    monkeypatch.setattr(csv_files, "_BLOCK_LINES", 3)

    rows_df = csv_files.read_csv_files(spark, [tmp_path])
    actual = values(rows_df.selectExpr("*", "spark_partition_id()"))
    assert [row[:3] for row in actual] == sorted(
        (f"file:{tmp_path}/{name}", row_no, cells)
        for name, text in contents.items()
        for row_no, cells in enumerate(parse_csv_records(text), 1)
    )
    assert len({row[3] for row in actual if row[0].endswith("/0.csv")}) > 4


def test_large_content_parsed_in_blocks_yields_same_rows(spark, bank, monkeypatch):
    monkeypatch.setattr(csv_files, "_MOST_BYTES_AT_ONCE", 100)
    monkeypatch.setattr(csv_files, "_BLOCK_CHARS", 7)
    contents = dict(enumerate([*generate_malformed_csvs(24), "small,file", None]))
    files = (
        dict(file_id=n, folder="f", name="t.csv", content=c)
        for n, c in contents.items()
    )
    rows_df = jobs.workbook_ingest(spark, bank.add("workbook_files", *files))
    assert values(rows_df, "file_id", "row_no", "cells") == [
        (n, *row)
        for n, text in contents.items()
        for row in enumerate(parse_csv_records(text), 1)
    ]


def test_named_files_are_written_in_full_and_never_overwritten(spark, tmp_path):
    def write_lines(*lines: tuple) -> int:
        lines_df = spark.createDataFrame(lines, "path string, line_no int, line string")
        return write_named_files(lines_df.coalesce(1), str(tmp_path / "50% más"))

    assert (
        write_lines(("a/b.csv", 2, "é"), ("a/b.csv", 1, ""), ("empty.csv", None, None))
        == 2
    )
    assert write_lines(("a/b.csv", 1, "again"), ("c.gz", 1, "plain")) == 1
    contents = {
        path.name: path.read_text() for path in get_file_mtimes(tmp_path / "50% más")
    }
    assert contents == {"b.csv": "\né\n", "empty.csv": "", "c.gz": "plain\n"}
    with pytest.raises(Exception, match="names no file below"):
        write_lines(("../outside", 1, "x"))


def test_files_are_exported_on_arrival_day_and_can_be_reingested(
    spark, bank, out, stop_before_commit
):
    def add_file(
        file_id: int, folder: str, file_name: str, content: str | None
    ) -> None:
        bank.add(
            "workbook_files",
            dict(file_id=file_id, folder=folder, name=file_name, content=content),
        )

    add_file(1, "Sur", "monthly_goals.CSV", "202610,01,Sur,5\n")
    add_file(2, "../_x.csv", "projections.csv", None)
    add_file(3, "é" * 300, "managers.csv", "")
    with stop_before_commit(CLEARED_FILES.name), pytest.raises(OSError):
        jobs.cleared_sheets_export(spark, bank, out)
    workbook_dir = Path(out) / "cleared_sheets/202611/Sur"
    (workbook_dir / "1/monthly_goals.csv").write_text("202611,01,Sur,typed\n")
    jobs.cleared_sheets_export(spark, bank, out)

    add_file(4, "Sur", "managers.csv", "202610,01,,Eva\n202610,02")
    assert jobs.cleared_sheets_export(spark, bank, out).count() == 3
    assert sorted(path.name for path in get_file_mtimes(f"{out}/cleared_sheets")) == [
        "managers.csv",
        "managers.csv",
        "monthly_goals.csv",
        "projections.csv",
    ]
    ingested_df = jobs.ingest_workbook(
        spark, workbook_dir, book="goals", read_at=datetime(2026, 11, 17)
    )
    assert values(ingested_df, "tab", "row_no", "cells") == [
        ("managers", 1, ["202611", "01", "", "Eva"]),
        ("managers", 2, ["202610", "02"]),
        ("monthly_goals", 1, ["202611", "01", "Sur", "typed"]),
    ]


def test_sheets_are_cleared_once_and_other_cells_are_preserved(spark, bank, out):
    files = [
        ("a/50%", "projections.CSV", ' Sur ,1,2,"x,""y"""\nNorte\n\nEste,3,4\n'),
        (
            "a/50%",
            "monthly_goals.csv",
            "202610,01,Sur,1,2,3,4,5,6,7,8,nota\n,Subtotal,,9\n\n",
        ),
        ("a/50%", "monthly_goals.csv", "202610,01\n202610,02\n"),
        ("a/50%", "managers.csv", "202610,01,Eva\n202610,02,Jo"),
        ("b", "monthly_goals.csv", " 202611,01,Sur,5"),
        ("b", "managers.csv", "202610,01"),
        ("", "managers.csv", "202609"),
        ("b", "daily_goals.csv", "ignored"),
    ]
    rows = (
        dict(file_id=n, folder=f, name=name, content=c)
        for n, (f, name, c) in enumerate(files)
    )
    bank.add("workbook_files", *rows)

    def run_export(day: int) -> list:
        cleared_df = jobs.cleared_sheets_export(
            spark, bank, out, settings=Settings(date(2026, 11, day))
        )
        return values(cleared_df, "file_id", "row_no", "cells")

    expected = [
        (0, 1, [" Sur ", "", "", 'x,"y"']),
        (0, 2, ["Norte"]),
        (0, 3, []),
        (0, 4, ["Este", "3", "4"]),
        (1, 1, ["202611", "01", "Sur", *[""] * 8, "nota"]),
        (1, 2, ["", "Subtotal", "", "9"]),
        (1, 3, []),
        (2, 1, ["202611", "01"]),
        (2, 2, ["202611", "02"]),
        (3, 1, ["202611", "01", "Eva"]),
        (3, 2, ["202610", "02", "Jo"]),
        (4, 1, [" 202611", "01", "Sur", "5"]),
        (5, 1, ["202610", "01"]),
        (6, 1, ["202609"]),
    ]
    assert run_export(17) == expected
    (projections_path,) = Path(out).glob("**/projections.csv")
    projections_path.write_text("Sur,7,8\n")
    assert run_export(17) == [(0, 1, ["Sur", "7", "8"]), *expected[4:]]
    assert run_export(18) == expected


def test_promise_entered_in_sheet_file_appears_in_next_cycle(
    spark, bank, out, monkeypatch
):
    monkeypatch.setattr(branch_sheets, "_ROWS_PER_FILE", 1)
    bank.staffed().lend(*(dict(note_id=note_id, overdue=2, dpd=60) for note_id in "AB"))
    run_collections(spark, bank, out, settings=Settings(branch_names={"01": "Centro"}))

    _, second_file = sorted(Path(out).glob("collection_sheets/*/branch=01/*.csv"))
    header, row = parse_csv_records(second_file.read_text())
    assert (row[1], row[16]) == ("B", "Centro")
    promise_fields = ['paga "ya",\nmañana 😀', "18/11/26"]
    with second_file.open("w", newline="") as file:
        csv.writer(file).writerows([header, row[:14] + promise_fields])

    jobs.collect_promises(spark, out, read_at=datetime(2026, 11, 17, 12))
    worklist = values(
        run_collections(spark, bank, out), "note_id", "promise", "promise_date"
    )
    assert worklist == [("A", "", ""), ("B", *promise_fields)]
