"""Tests for insurance sales from CSV workbooks. The hand-written names and logins are fictional."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from loanloom import jobs
from tests.bank import Bank
from tests.comparing import values
from tests.test_workbooks import parse_csv_records


def add_workbook_files(bank: Bank, *files: tuple) -> Bank:
    columns = "file_id", "folder", "name", "content"
    return bank.add(
        "workbook_files", *(dict(zip(columns, (n, *f))) for n, f in enumerate(files))
    )


def test_sample_workbook_sales_match_python_reference(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    logins_by_workbook = {}
    sales_by_workbook = defaultdict(Counter)
    for file in (
        pq.read_table(data_dir / "workbook_files.parquet")
        .sort_by("file_id")
        .to_pylist()
    ):
        if file["name"].lower().endswith(".csv"):
            rows = [[*row, "", ""] for row in parse_csv_records(file["content"])[1:]]
            if file["name"][:-4] == "ASESORES":
                entries = {
                    " ".join(row[1].split()).upper(): row[0].strip() for row in rows
                }
                logins_by_workbook.setdefault(file["folder"], {}).update(entries)
            else:
                sales_by_workbook[file["folder"]].update(
                    " ".join(row[0].split()).upper() for row in rows
                )

    expected = defaultdict(list)
    for workbook, logins in logins_by_workbook.items():
        for name in filter(None, sales_by_workbook[workbook]):
            expected[workbook, logins.get(name, "")].append(
                sales_by_workbook[workbook][name]
            )
    actual = values(jobs.workbook_insurance_sales(spark, data_dir))
    assert (
        actual
        == sorted((*key, sum(counts), len(counts)) for key, counts in expected.items())
        != []
    )


def test_corrupt_file_fails_job_even_with_ignore_corrupt_files(spark, bank, configure):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    # Write an intentionally corrupt Parquet file.
    (bank.folder / "workbook_files.parquet/broken.parquet").write_text(
        "not a Parquet file"
    )
    with pytest.raises(Exception, match="broken.parquet"):
        jobs.workbook_insurance_sales(spark, bank)
