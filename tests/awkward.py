"""Random source tables sampled from small pools of edge-case values.

The pools are small so that ties, duplicates, reused keys and orphaned foreign keys are common.
All text is synthetic, and much of it is deliberately malformed.
"""

import random
from datetime import datetime, timedelta

NBSP, EM_SPACE = chr(0xA0), chr(0x2003)

_PERIODS = ["202512", *(f"2026{month:02d}" for month in range(1, 12))]
_OFFICERS = [f"A{number}" for number in range(30)]
_ACCOUNTS = [f"{number:03d}" for number in range(60)]
_NOTES = [f"{number:04d}" for number in range(160)]
_CONTRACTS = [f"C{number}" for number in range(120)]
_LOGINS = ["X10 ", " X16", "X7", "X19", "X2", "X11", "X5", "U3", "U41 "]
_PRODUCTS = ["10", "42", "44", "42", "52", "99", "none", None]
# Skew a third of the loans to the one officer guaranteed to pass every report's filters.
_SKEWED_OFFICERS = _OFFICERS + ["desk"] * 15

_AMOUNTS = [
    None,
    "-5",
    "0",
    "0.01",
    "100",
    "100",
    "250.50",
    "499.99",
    "1000",
    "1234567.89",
]
_NAMES = [
    None,
    "",
    "  ",
    "Rojas",
    " de la  Cruz ",
    "ÑAHUI",
    'O"Neil, Jr',
    f"A{NBSP}B",
    "a\\b\nc",
]
_PHONES = [None] * 14 + [
    "",
    "  ",
    "NaN",
    "none",
    "000",
    "5.0.05",
    "9 1.0",
    f"91{NBSP}",
    "\t77",
]
_NUMBERS = [
    "3",
    " 12 ",
    "S/ 1,250.50",
    "S/. 1,200",
    "12,5",
    "-0.005",
    "2.675",
    "1e3",
    "+.5",
    "7.",
    "1e20",
    "12d",
    "NaN",
    "0x1F",
    "1_0",
    "#REF!",
    "9999999999999999.99",
    "9999999999999999.995",
    "100",
    "",
]
_DATES = [
    "17/11/2026",
    "5/3/26",
    "05-03-2026",
    "2026-11-10",
    "16/11/26",
    "1/12/99",
    "31/02/2026",
    "5-3-26",
    "2026-3-5",
    "5/3-2026",
    "lunes",
    "",
    f" 20/11/2026{NBSP}",
]
_TEXTS = [
    "",
    None,
    "Paga, mañana",
    ' dijo "sí"\r\ny colgó ',
    "NaN",
    "\\",
    '""',
    f"{EM_SPACE}😀",
    "x" * 5000,
]
_LONG_NAME = "Maria de los Angeles Fernandez de Cordova y Alvarez de Toledo"
_SELLERS = [
    "Eva Luna",
    f"eva{NBSP} LUNA ",
    "Eva Lunas",
    "Éva Luna",
    "Evo Luno",
    "Jo",
    "J",
    "",
    "Pía 😀 Sol",
    _LONG_NAME,
    _LONG_NAME[1:],
    _LONG_NAME.replace("z", "s"),
]


class _RowGenerator(random.Random):
    def rows(self, count: int, **pools: list) -> list[dict]:
        return [
            {name: self.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    def keyed(self, key_column: str, keys: list[str], **pools: list) -> list[dict]:
        return [
            row | {key_column: key}
            for key, row in zip(keys, self.rows(len(keys), **pools))
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, enforcing only the keys the sources guarantee."""
    rng = _RowGenerator(seed)
    tables = (
        _generate_people_tables(rng)
        | _generate_lending_tables(rng)
        | _generate_savings_tables(rng)
        | _generate_warehouse_tables(rng)
    )
    return tables | {
        "arrears_polls": _generate_polls(rng),
        "sheet_rows": _generate_sheet_rows(rng),
    }


def _generate_people_tables(rng: _RowGenerator) -> dict[str, list[dict]]:
    officers = rng.keyed(
        "officer_id",
        _OFFICERS,
        user_id=[*_LOGINS, None],
        flag=["A"] * 9 + ["a", None],
        raw_branch=["01", "01", "02", "98", "98", "14", None],
        name=_NAMES,
        group_name=["CREDITOS"] * 6 + [" creditos ", "CRÉDITOS", None],
        title=["ANALISTA DE CREDITOS"] * 6
        + ["jefe y analista de creditos", "CAJERO", None],
    )
    members = rng.keyed(
        "account_id",
        _ACCOUNTS[3:],
        company=[None] * 5 + ["", " Acme  S.A. "],
        **dict.fromkeys(("surname1", "surname2", "given"), _NAMES),
        **dict.fromkeys(("mobile1", "mobile2", "phone1"), _PHONES),
        phone2=[str(number) for number in range(100, 190)],
        activity=["G1", "g1", "", None],
        joined=[None, "2020-01-01", "2026-01-31", "2026-10-01", "2027-01-01"],
    )
    return {"officers": [*officers, {"officer_id": "desk"}], "members": members}


def _generate_lending_tables(rng: _RowGenerator) -> dict[str, list[dict]]:
    loans = rng.rows(
        220,
        note_id=_NOTES,
        account_id=_ACCOUNTS + ["007"] * 30,
        amount=_AMOUNTS,
        balance=_AMOUNTS + ["80"] * 9,
        product_code=_PRODUCTS,
        instalment=_AMOUNTS,
        term=[None, 6, 12],
        rate=[None, 0.0, 30.5, 45.0, 80.0],
        frequency=["M", "S", None],
        kind=["A", "R", "P", "", None],
        n_rescheduled=[None, 0, 0, 1],
        refinanced=[None, "0", "1"],
    )
    days = [
        "2025-11-30",
        "2025-12-01",
        "2026-02-28",
        "2026-09-06",
        "2026-11-01",
        "2026-11-19",
    ]
    for index, loan in enumerate(loans):
        day = datetime.fromisoformat(rng.choice(days + ["2026-11-17"] * 3))
        granted_at = day + timedelta(
            hours=rng.choice([0, 7, 9, 21]), seconds=index * 10
        )
        posting_delay = timedelta(
            seconds=rng.choice([0, 0, 1e-6, 120, 3000, 90_000, -90_000])
        )
        loan.update(granted_at=granted_at, posted_at=granted_at + posting_delay)
    applications = rng.keyed(
        "application_id",
        [str(number) for number in range(200)],
        status=["3", "3", "1", None],
        note_id=[None, *(f" {note}" for note in _NOTES)],
        income=_AMOUNTS,
        surplus=_AMOUNTS,
    )
    return {
        "loans": loans,
        "loan_months": [
            row for loan in loans for row in _generate_loan_snapshots(rng, loan)
        ],
        "applications": applications,
        "products": rng.keyed(
            "product_code", ["10", "42", "44"], name=["Micro", "Ágil", None]
        ),
    }


def _generate_loan_snapshots(rng: _RowGenerator, loan: dict) -> list[dict]:
    granted_at, rows = loan["granted_at"], []
    officer_ids = [rng.choice(_SKEWED_OFFICERS)] * 6 + [
        rng.choice(_OFFICERS),
        "gone",
        None,
    ]
    for period in _PERIODS:
        if period >= f"{granted_at:%Y%m}" or rng.random() < 0.05:
            rows += rng.choice([1, 1, 1, 2]) * rng.rows(
                rng.choice([0, 1, 1, 1, 1, 2, 3]),
                period=[period],
                note_id=[loan["note_id"], f"{loan['note_id']}  "],
                account_id=[loan["account_id"]],
                granted_at=[granted_at] * 9 + [granted_at.date()],
                officer_id=officer_ids,
                product_code=_PRODUCTS,
                balance=_AMOUNTS,
                overdue=[None, 0, 0, 1, 1, 3],
                dpd=[None, -2, 0, 0, 0, 1, 16, 17, 30, 31, 151],
            )
    return rows


def _generate_polls(rng: _RowGenerator) -> list[dict]:
    poll_times = ["2026-10-31 18:00", "2026-11-02 18:00"]
    poll_times += [
        f"2026-11-{day} {hour}:00" for day in (16, 17) for hour in (10, 12, 14, 16, 18)
    ]
    poll_rows = rng.rows(
        700,
        note_id=[*_NOTES[:25], " 0001"],
        polled_at=poll_times,
        account_id=_ACCOUNTS[:9],
        officer_id=[*_SKEWED_OFFICERS, None],
        balance=_AMOUNTS,
        overdue=[None, 0] + [2] * 9,
        dpd=[None, 16] + [45] * 9,
    )
    failed_poll_times = ["2026-11-16 13:00", "2026-11-17 19:00"]
    return poll_rows + rng.rows(
        9, note_id=_NOTES[:25], polled_at=failed_poll_times, overdue=[0]
    )


def _generate_savings_tables(rng: _RowGenerator) -> dict[str, list[dict]]:
    deposits = rng.keyed(
        "contract_id",
        _CONTRACTS,
        account_id=[None, *_ACCOUNTS[:9]],
        balance=_AMOUNTS,
        branch_id=["01", "01", "02", "14", "98", None],
        rate=[None, 0.0, 0.0, 4.5, 10.25, -150.0, 1e30],
        term_days=[None, 0, 180, 360, 720],
        opened=[None, "2026-05-21", "2026-11-17"],
        renewed=[None, None, "2026-11-17"],
        type=["03"] * 9 + [None],
        subtype=["102", "103"] * 4 + ["101"],
        status=[1] * 9 + [None],
    )
    due_dates = [
        "2026-01-31",
        "2026-11-16",
        "2026-11-17",
        "2026-11-18",
        "2027-05-16",
        "2029-01-01",
    ]
    schedule = rng.rows(
        400,
        contract_id=[*_CONTRACTS[10:], "lost"],
        interest=_AMOUNTS[:-2],
        due=due_dates,
    )
    return {"deposits": deposits, "deposit_schedule": schedule}


def _generate_warehouse_tables(rng: _RowGenerator) -> dict[str, list[dict]]:
    key_pools = dict(user_id=_LOGINS, period=_PERIODS[-4:])
    facts = rng.rows(
        90,
        **key_pools,
        fact=["flow", "flow", "stock"],
        loaded_on=[
            "2026-10-01",
            "2026-11-13",
            "2026-11-16",
            "2026-11-17",
            "2026-11-18",
        ],
        operations=[None, -1, 0, 1, 2],
        **dict.fromkeys(("disbursed", "repaid", "arrears_150"), _AMOUNTS),
    )
    titles = ["ANALISTA", "ANALISTA", "Recuperador II", None]
    officer_months = rng.rows(
        40, **key_pools, name=_NAMES, branch_id=["01", "98", None, None], title=titles
    )
    return {"officer_facts": facts, "officer_months": officer_months}


def _generate_sheet_rows(rng: _RowGenerator) -> list[dict]:
    branches = ["01", "01", " 02", "06", "09", "10", "77", ""]
    days = [
        "17/11/2026",
        "17-11-2026",
        "16/11/26",
        "2026-11-16",
        "2026-11-15",
        "Total",
        "",
    ]
    periods = ["202610"] * 4 + [
        "202611",
        " 202611",
        "202609",
        "202613",
        "nov/ñ 😀" * 50,
        "",
    ]
    note_ids = [*_NOTES[:25], "None", "", "\t0001"]
    names = ["Sur"] * 12 + [" ", "Subtotal"]
    layouts = {
        "daily_goals": [days, branches, *[_NUMBERS] * 5],
        "monthly_goals": [periods, [*branches, "total"], names, *[_NUMBERS] * 9],
        "managers": [[*periods, "Jefe zonal"], branches, *[_TEXTS] * 14],
        "projections": [names, _NUMBERS, _TEXTS],
        "collections": [[""], note_ids, *[[""]] * 12, _TEXTS, _DATES, _TEXTS],
        "insurance": [[*_SELLERS, *_LOGINS], _SELLERS],
    }
    tabs = {
        "collections": ["01", "02", "Varios"],
        "insurance": ["ASESORES", "Pólizas 01", "B"],
    }
    return [
        dict(book=book, tab=tab, **row)
        for book, pools in layouts.items()
        for tab in tabs.get(book, ["main"])
        for row in _generate_tab_reads(rng, pools)
    ]


def _generate_tab_reads(rng: _RowGenerator, pools: list[list]) -> list[dict]:
    """Generate snapshots with ragged rows, often repeating the previous one with new row numbers."""
    grid, rows = [], []
    for day in (13, 15, 16, 17):
        for read_at in (
            f"2026-11-{day} {time_of_day}"
            for time_of_day in ("09:59", "10:00", "16:00")
        ):
            if not grid or rng.random() < 0.7:
                slice_ends = rng.choices(
                    [0, 2, -2, -1] + [None] * 9, k=rng.choice([1, 9, 25])
                )
                grid = [
                    [rng.choice(pool) for pool in pools[:end]] for end in slice_ends
                ]
            row_numbers = sorted(
                rng.sample([*range(1, 30), *range(9_990, 10_010)], len(grid))
            )
            rows += [
                dict(read_at=read_at, row_no=n, cells=row)
                for n, row in zip(row_numbers, grid)
            ]
    return rows
