"""Test ingestion of synthetic CSV exports, including deliberately malformed records."""

import logging
from datetime import datetime
from decimal import Decimal

from loanloom import jobs
from loanloom.plans.ingest.text_files import LOAN_EXTRACT
from loanloom.sources.schemas import SOURCE_SCHEMAS, column_types
from loanloom.sources.store import Store
from tests.comparing import values


def write(path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_ragged_records_are_padded_or_truncated_to_fixed_width(spark, tmp_path):
    timestamp = "2026-11-17 10:00:00.5"
    cells = ' 007 ,"a,""b""\r\nc",ñ,cut'
    write(
        tmp_path / "book=insurance/a.csv",
        f"01,{timestamp},1,Header\n01,{timestamp},2,{cells}\n",
    )
    write(tmp_path / "book=managers/a.csv", f"main,{timestamp},1\n")
    sheet_rows_df = jobs.ingest_sheet_export(spark, tmp_path, width=3)
    assert values(sheet_rows_df) == [
        (
            "insurance",
            "01",
            datetime.fromisoformat(timestamp),
            2,
            [" 007 ", 'a,"b"\r\nc', "ñ"],
        ),
        ("managers", "main", datetime.fromisoformat(timestamp), 1, ["", "", ""]),
    ]


def test_invalid_numbers_become_null_and_invalid_keys_are_rejected(
    spark, tmp_path, out, caplog
):
    header = ",".join(column_types(SOURCE_SCHEMAS["loans"]))
    records = [
        " 007 ,0001,2026-11-17 10:00:00.000001,,10.05,1,10,,12,1.5",
        "008,0002,2026-11-17 10:00:00,,n/a,1,10,x,12d,NaN",
        "009,0003,2026,,,,,,,1d",
        ",0004,2026-11-17 10:00:00",
    ]
    write(tmp_path / "extract/loans.csv", "\r\n".join([header, *records]))
    with caplog.at_level(logging.INFO, "loanloom"):
        loans_df = jobs.ingest_loan_extract(spark, tmp_path / "extract", out)

    numeric_columns = ("amount", "instalment", "term", "rate", "bad_numbers")
    assert values(loans_df, "account_id", "note_id", *numeric_columns) == [
        ("0001", "007", Decimal("10.05"), 0, 12, 1.5, 0),
        ("0002", "008", None, 0, None, None, 3),
        ("0003", "009", None, 0, None, None, 1),
        ("0004", None, None, 0, None, None, 0),
    ]
    rejected_df = Store(spark, out).table(LOAN_EXTRACT).read(["rejected"])
    assert values(rejected_df, "account_id") == ["0003", "0004"]
    assert any(
        '"granted_at":"2026"' in record for record in values(rejected_df, "record")
    )
    assert "loaded 2 loans and rejected 2" in caplog.text
