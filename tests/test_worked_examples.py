"""Tests with hand-computed results for nulls, ties and boundary values. All data is synthetic."""

from datetime import datetime

from loanloom import Settings, jobs
from loanloom.sources.store import Store
from tests.bank import Bank
from tests.comparing import values

OVERDUE_FIELDS = dict(overdue=1, dpd=17)


def make_monthly_snapshots(note_id: str, **fields_by_month: dict) -> list[dict]:
    """Build 2026 snapshot rows for one note from keyword arguments such as ``m09=dict(...)``."""
    return [
        dict(note_id=note_id, period=f"2026{month_key[1:]}", **fields)
        for month_key, fields in fields_by_month.items()
    ]


def test_arrears_worklist(spark, bank):
    other_officers = dict(officer_id="X", user_id="U41"), dict(
        officer_id="Y", raw_branch="98"
    )
    bank.add("officers", {}, *other_officers).add("members", dict(mobile1=" 9 1 "))
    bank.lend(
        dict(note_id=" B", balance=70, **OVERDUE_FIELDS),
        dict(note_id="A", balance=70, officer_id="Y", **OVERDUE_FIELDS),
        dict(note_id="C", balance=10, **OVERDUE_FIELDS),
        dict(note_id="a day short", overdue=1, dpd=16),
        dict(note_id="no instalment", overdue=0, dpd=90),
        dict(note_id="unknown delay", overdue=1, dpd=None),
        dict(note_id="repaid", balance=0, **OVERDUE_FIELDS),
        dict(note_id="no analyst", officer_id="X", **OVERDUE_FIELDS),
        dict(note_id="no member", account_id="?", **OVERDUE_FIELDS),
    ).add("loan_months", dict(note_id="B ", balance=70, **OVERDUE_FIELDS))
    columns = ("position", "branch", "note_id", "product", "mobile1", "mobile2")
    assert values(jobs.arrears_worklist(spark, bank), *columns) == [
        (1, "Otra Agencia", "A", None, "9 1", ""),
        (2, "01", "B", None, "9 1", ""),
        (2, "01", "B", None, "9 1", ""),
        (4, "01", "C", None, "9 1", ""),
    ]


def test_warning_features(spark, bank):
    bank.add("officers", {}).add("members", dict(joined="2026-01-31")).lend(
        dict(
            note_id="A",
            granted_at="2026-02-28",
            dpd=16,
            overdue=2,
            instalment=30,
            kind="A",
            term=6,
        ),
        dict(
            note_id="B", granted_at="2026-03-01", overdue=None, refinanced="1", kind="x"
        ),
        dict(note_id="too late", dpd=17),
        dict(note_id="unknown delay", dpd=None),
    ).add(
        "applications",
        dict(application_id=1, note_id="A", status="3", income=900, surplus=-5),
        dict(application_id=2, note_id="A ", status="3"),
        dict(application_id=3, note_id="B", status="2", income=1),
    )
    columns = (
        "member_type",
        "term",
        "overdue_amount",
        "income",
        "surplus",
        "loan_type",
        "restructured",
    )
    assert values(jobs.warning_features(spark, bank), "note_id", *columns) == [
        ("A", "NUEVO", 6, 60, 0, 0, "AMPLIACION", "NO"),
        ("A", "NUEVO", 6, 60, 900, -5, "AMPLIACION", "NO"),
        ("B", "RECURRENTE", 0, None, 0, 0, "NUEVO", "SI"),
    ]


def test_load_managers(spark, bank):
    bank.read("managers", "2026-11-01 08:00", ["202611", "09", "", "Replaced"])
    bank.read(
        "managers",
        "2026-11-02 08:00",
        ["jefe zonal", "00"],
        [],
        ["\xa0202611", "01", "", " Eva\t", *[""] * 4, "999", "e@x"],
        ["202610", "02"],
        ["202611"],
    )
    bank.read("managers", "2026-11-03 08:00", ["", "01"])
    assert values(jobs.load_managers(spark, bank)) == [
        ("202611", 1, "01", "Eva", "999", "e@x", ""),
        ("202611", 2, "", "", "", "", ""),
    ]


def test_payment_detection_skips_empty_polls_and_deduplicates_notes(spark, bank):
    bank.staffed().poll("2026-11-16 08:00", A=100, B=50, C=50, D=50).poll(
        "2026-11-16 08:00", A=90
    )
    bank.poll("2026-11-16 12:00", A=0).poll("2026-11-17 08:00", A=95, C=50, D=60)
    columns = ("polled_at", "note_id", "kind", "paid", "remaining")
    assert values(jobs.payment_detection(spark, bank), *columns) == [
        (datetime(2026, 11, 17, 8), "A", "partial", 5, 95),
        (datetime(2026, 11, 17, 8), "B", "full", None, None),
    ]
    feed_df = jobs.payment_feed(spark, bank).filter("branch = '01'")
    assert values(feed_df, "line_no", "line_type", "note_id") == [
        (1, "heading", None),
        (2, "payment", "A"),
        (3, "payment", "B"),
        (4, "blank", None),
        (5, "heading", None),
        (6, "placeholder", None),
    ]


def test_worklist_export_fully_overwrites_previous_export(spark, bank, out):
    bank.staffed().add("officers", dict(officer_id="A2", raw_branch="02"))
    bank.add(
        "arrears_polls", dict(note_id="old", polled_at="2026-11-16", officer_id="A2")
    )
    assert values(jobs.branch_worklist_export(spark, bank, out), "branch") == ["02"]
    bank.poll("2026-11-17", B=5, A=5)
    bank.add(
        "arrears_polls", dict(note_id="007", polled_at="2026-11-17", account_id="?")
    )
    exported_df = jobs.branch_worklist_export(spark, bank, out)
    assert values(exported_df, "branch", "line", "note_id", "member") == [
        ("01", 1, "007", ""),
        ("01", 2, "A", "Rojas Vega, Ana Luz"),
        ("01", 3, "B", "Rojas Vega, Ana Luz"),
    ]


def test_branch_balance_bridge(spark, bank):
    bank.add(
        "officers", {}, dict(officer_id="A2", raw_branch="02"), dict(officer_id="A3")
    ).add(
        "loan_months",
        *make_monthly_snapshots(
            "moves", m10=dict(balance=100), m11=dict(balance=80, officer_id="A2")
        ),
        *make_monthly_snapshots(
            "stays", m10=dict(balance=10), m11=dict(balance=15, officer_id="A3")
        ),
        *make_monthly_snapshots("ends", m10=dict(balance=7), m11=dict(balance=0)),
        *make_monthly_snapshots("new", m11=dict(balance=3, officer_id=None)),
    )
    assert values(
        jobs.branch_balance_bridge(spark, bank).filter("period = '202611'")
    ) == [
        ("202611", "01", 117, 0, 7, 0, 100, 5, 0, 15),
        ("202611", "02", 0, 0, 0, 100, 0, 0, 20, 80),
        ("202611", "Otra Agencia", 0, 3, 0, 0, 0, 0, 0, 3),
    ]


def test_arrears_spells_and_officer_assignment_history(spark, bank):
    overdue = dict(overdue=1, dpd=5)
    reassigned = dict(overdue=1, dpd=40, officer_id="A2")
    rows = make_monthly_snapshots(
        "A",
        m05=overdue,
        m06=reassigned,
        m07=dict(officer_id=None),
        m09=reassigned,
        m11=overdue,
    )
    bank.add("loan_months", *rows)
    spells_df = jobs.arrears_spells(spark, bank)
    assert values(spells_df, "first_period", "months", "max_dpd", "outcome") == [
        ("202605", 2, 40, "cured"),
        ("202609", 1, 40, "missing"),
        ("202611", 1, 5, "open"),
    ]
    assignments_df = jobs.officer_assignment_history(spark, bank)
    assert values(
        assignments_df, "from_period", "officer_id", "last_period", "until_period"
    ) == [
        ("202605", "A1", "202605", "202606"),
        ("202606", "A2", "202609", "202611"),
        ("202611", "A1", "202611", None),
    ]


def test_feature_encoding_uses_previous_month_categories(spark, bank):
    bank.staffed().lend(
        *(
            dict(note_id=f"old {code}", period="202610", frequency=code)
            for code in "DMQ"
        ),
        *(dict(note_id=str(code), frequency=code) for code in ("D", "Q", "S", None)),
    )
    numeric_features = [500, 0, 0, 1000, 0, 20, 0, 0, None, None]
    indicators = {"D": [0, 0, 0], "None": [0, 0, 1], "Q": [0, 1, 0], "S": [0, 0, 0]}
    # Branch, product, member type, trade and the last two features only have a null indicator.
    assert values(
        jobs.warning_feature_encoding(spark, bank), "note_id", "features"
    ) == [
        (note_id, [*numeric_features, 0, 1, 0, 1, *frequency, 0, 0])
        for note_id, frequency in indicators.items()
    ]


def test_unwatched_loans_report_first_matching_exclusion_rule(spark, bank):
    bank.staffed().add("officers", dict(officer_id="A2", group_name="CAJA")).lend(
        dict(note_id="scored", dpd=16),
        dict(note_id="listed", **OVERDUE_FIELDS),
        dict(note_id="1", officer_id=None, account_id="?"),
        dict(note_id="2", account_id="?"),
        dict(note_id="4", dpd=None),
        dict(note_id="5", dpd=17),
        dict(note_id="6", officer_id="A2", **OVERDUE_FIELDS),
    ).add("loan_months", dict(note_id="3"))
    assert [
        reason
        for _, reason in values(jobs.unwatched_loans(spark, bank), "note_id", "reason")
    ] == [
        "no_analyst",
        "no_member",
        "no_open_loan",
        "delay_unknown",
        "late_without_instalment",
        "no_credit_officer",
    ]


def test_daily_summary_reuses_stored_outputs_and_resolves_branch_names(
    spark, bank, out, tmp_path
):
    granted_today = dict(granted_at="2026-11-17 09:00", product_code="42", rate=100)
    bank.staffed().lend(
        dict(note_id="A", **granted_today),
        dict(note_id="B", balance=70, **OVERDUE_FIELDS),
    )
    bank.add("deposits", dict(contract_id=1), dict(contract_id=2))
    bank.add("officer_months", dict(user_id="Y"), dict(user_id="X"))
    bank.add(
        "officer_facts",
        dict(user_id="Y", operations=1),
        dict(user_id="X", operations=1),
    )
    goals = (
        ["202611", "01", "Viejo"],
        ["202610", "01", " Centro "],
        ["202611", "01", ""],
    )
    bank.read("monthly_goals", "2026-11-01", *goals, ["202611", "02", "Sur"])
    bank.read(
        "managers",
        "2026-11-01",
        ["202611", "01", "", "Jo"],
        ["202611", "01", "", "Eva"],
    )
    settings = Settings(branch_names={"02": "Puerto"})
    store = Store(spark, out)

    summary = values(jobs.branch_daily_summary(spark, bank, out, settings=settings))
    assert len(summary) == 13 and summary[:3] == [
        ("01", "Centro", "Eva", 1, 1000, 1, 1, 70, 1, 570, 2000, "X", 1),
        ("02", "Puerto", None, *[0] * 8, None, None),
        ("03", "03", None, *[0] * 8, None, None),
    ]
    for name in ("disbursement_board", "arrears_worklist", "leaderboard"):
        assert "Centro" in values(store.read(name), "branch_name")
    rerun_summary = values(
        jobs.branch_daily_summary(spark, Bank(tmp_path / "empty"), out)
    )
    assert rerun_summary[0][2:] == summary[0][2:]
