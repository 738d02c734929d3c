"""Builder for small source tables in tests. All names, phone numbers and amounts are synthetic."""

import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.sources.schemas import SOURCE_SCHEMAS

DEFAULT_GRANTED_AT = "2026-03-10 10:00"

# Maps each SQL type to its Arrow type and a converter for test literals.
_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "double": (pa.float64(), float),
    "decimal(18,2)": (pa.decimal128(18, 2), lambda value: Decimal(str(value))),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "array<string>": (pa.list_(pa.string()), list),
}

# Defaults that pass every report's filters, so a test only sets the columns it cares about.
_DEFAULTS = {
    "officers": dict(
        officer_id="A1",
        user_id="ANA1",
        raw_branch="01",
        flag="A",
        group_name="CREDITOS",
        name="Quispe Luna, Eva",
        title="ANALISTA DE CREDITOS",
    ),
    "members": dict(
        account_id="M1", surname1="Rojas", surname2="Vega", given="Ana Luz"
    ),
    "loans": dict(
        account_id="M1",
        granted_at=DEFAULT_GRANTED_AT,
        posted_at=DEFAULT_GRANTED_AT,
        amount=1000,
        balance=500,
        product_code="10",
        rate=20,
    ),
    "loan_months": dict(
        account_id="M1",
        granted_at=DEFAULT_GRANTED_AT,
        period="202611",
        officer_id="A1",
        product_code="10",
        balance=500,
        overdue=0,
        dpd=0,
    ),
    "arrears_polls": dict(
        account_id="M1", officer_id="A1", balance=100, overdue=2, dpd=60
    ),
    "deposits": dict(
        account_id="M1",
        branch_id="01",
        balance=1000,
        term_days=180,
        opened="2026-10-01",
        type="03",
        subtype="102",
        status=1,
    ),
    "officer_facts": dict(period="202611", fact="flow", loaded_on="2026-11-01"),
    "officer_months": dict(period="202611", branch_id="01", title="ANALISTA"),
}


class Bank(os.PathLike):
    """A directory of all source tables. Each append to a table writes a new Parquet file."""

    def __init__(self, folder: Path):
        self.folder = folder
        self._files = 0
        for table in SOURCE_SCHEMAS:
            (folder / f"{table}.parquet").mkdir(parents=True)
            self.add(table)

    def __fspath__(self) -> str:
        return str(self.folder)

    __str__ = __fspath__

    def add(self, table: str, *rows: dict) -> "Bank":
        columns = {}
        for column_ddl in " ".join(SOURCE_SCHEMAS[table].split()).split(", "):
            name, sql_type = column_ddl.split()
            arrow_type, convert = _TYPES[sql_type]
            values = ((_DEFAULTS.get(table, {}) | row).get(name) for row in rows)
            columns[name] = pa.array(
                [v if v is None else convert(v) for v in values], arrow_type
            )
        self._files += 1
        path = self.folder / f"{table}.parquet" / f"{self._files:05d}.parquet"
        pq.write_table(pa.table(columns), path)
        # File streams process files in order of modification time.
        os.utime(path, (1_700_000_000 + self._files,) * 2)
        return self

    def staffed(self) -> "Bank":
        """Add the default officer and member."""
        return self.add("officers", {}).add("members", {})

    def lend(self, *loans: dict) -> "Bank":
        """Add loans, each with a matching monthly snapshot row."""
        return self.add("loans", *loans).add("loan_months", *loans)

    def poll(self, polled_at: str, **balances: float) -> "Bank":
        """Add an arrears poll with the given balance for each note ID."""
        rows = (
            dict(polled_at=polled_at, note_id=n, balance=b) for n, b in balances.items()
        )
        return self.add("arrears_polls", *rows)

    def read(self, book: str, read_at: str, *rows: list, tab: str = "main") -> "Bank":
        """Add one snapshot of a sheet tab. Row numbers start below the header and have gaps."""
        return self.add(
            "sheet_rows",
            *(
                dict(
                    book=book,
                    tab=tab,
                    read_at=read_at,
                    row_no=2 + 3 * index,
                    cells=cells,
                )
                for index, cells in enumerate(rows)
            ),
        )


def promise_cells(note_id: str, promise: str, promise_date: str = "") -> list[str]:
    """Build the cells for one row of a collections tab."""
    return ["", note_id, *[""] * 12, promise, promise_date]
