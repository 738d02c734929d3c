"""Hand-computed report tests for nulls, ties and boundary values. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

from loanloom import jobs
from tests.comparing import values
from tests.test_worked_examples import OVERDUE_FIELDS, make_monthly_snapshots


def november(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 11, day, hour)


def make_loan(note_id: str, day: int, **overrides) -> dict:
    return (
        dict(note_id=note_id, granted_at=november(day), posted_at=november(day))
        | overrides
    )


def test_roll_rates(spark, bank):
    bank.add(
        "loan_months",
        *make_monthly_snapshots(
            "worse", m10=dict(overdue=1, dpd=30), m11=OVERDUE_FIELDS
        ),
        *make_monthly_snapshots("same", m10={}, m11={}) * 2,
        *make_monthly_snapshots("closed", m10={}, m11=dict(balance=None)),
        *make_monthly_snapshots("gap", m09=dict(overdue=1, dpd=30), m11={}),
    )
    assert values(jobs.roll_rates(spark, bank)) == [
        ("202609", "3. Mora Potencial", "missing", 1, 500, 1),
        ("202610", "1. Al Día", "1. Al Día", 1, 500, 0.5),
        ("202610", "1. Al Día", "closed", 1, 500, 0.5),
        ("202610", "2. Mora Temprana", "3. Mora Potencial", 1, 500, 1),
    ]


def test_vintage_curves(spark, bank):
    origination = dict(granted_at="2026-09-01")
    bank.add(
        "loans", dict(note_id="A", **origination), dict(note_id="B", **origination)
    )
    bank.add("loans", dict(note_id="too old", granted_at="2025-11-30"))
    cured_snapshots = make_monthly_snapshots(
        "A", m10=dict(dpd=31, **origination), m11=origination
    )
    bank.add(
        "loan_months",
        *cured_snapshots,
        *make_monthly_snapshots("B", m09=dict(dpd=30, **origination), m10=dict(dpd=99)),
    )
    assert values(jobs.vintage_curves(spark, bank)) == [
        ("202609", 0, 2, 0, 0, 0),
        ("202609", 1, 2, 1, 1000, 0.5),
        ("202609", 2, 2, 1, 1000, 0.5),
    ]


def test_portfolio_at_risk_and_concentration(spark, bank):
    bank.staffed().add(
        "loan_months",
        dict(note_id="A", account_id="2", balance=40, overdue=1, dpd=150),
        dict(note_id="B", account_id="1", balance=40, dpd=151, product_code=None),
        dict(note_id="C", balance=20, overdue=1, dpd=16, officer_id=None),
    )
    assert values(jobs.portfolio_at_risk(spark, bank).drop("period")) == [
        ("branch", "01", "ALL", 2, 80, 0, 40, 40, 0.5),
        ("branch", "Otra Agencia", "ALL", 1, 20, 20, 0, 0, 0),
        ("product", "01", "10", 1, 40, 0, 40, 0, 1),
        ("product", "01", "none", 1, 40, 0, 0, 40, 0),
        ("product", "Otra Agencia", "10", 1, 20, 20, 0, 0, 0),
        ("total", "ALL", "ALL", 3, 100, 20, 40, 40, 0.4),
    ]
    assert values(jobs.borrower_concentration(spark, bank)) == [
        ("202611", "A1", 2, 80, "1", 1, 1, 40)
    ]
    top_debtors_df = jobs.top_debtors_per_officer(spark, bank)
    assert values(top_debtors_df) == [("A1", 1, "A", "2", None, 40, 150, 0, None)]


def test_member_contacts_shared_phones_and_exposure(spark, bank):
    bank.add(
        "members",
        dict(mobile1="9 1.0", mobile2="91", phone1="NaN", phone2="000"),
        dict(account_id="M2", company=" Sol ", mobile1="92", phone2="91"),
        dict(account_id="M3", given=None, mobile1="000"),
    )
    bank.add(
        "loans", dict(note_id="A"), dict(note_id="B"), dict(note_id="C", balance=-5)
    )
    due_today = dict(renewed="2026-11-17", term_days=0)
    matured = dict(term_days=46)
    bank.add("deposits", {}, due_today, matured, dict(account_id="?", **due_today))
    assert values(jobs.member_contacts(spark, bank)) == [
        ("M1", "Rojas Vega, Ana Luz", "Rojas Luz", "91 - 000", 2),
        ("M2", " Sol ", "Sol", "92 - 91", 2),
        ("M3", None, "", "000", 1),
    ]
    assert values(jobs.shared_phone_groups(spark, bank)) == [
        ("M1", "M1", 2, 1000),
        ("M2", "M1", 2, 1000),
        ("M3", "M3", 1, 0),
    ]
    assert values(jobs.member_exposure(spark, bank).drop("member")) == [
        ("?", 0, 0, 1, 1000, -1000, date(2026, 11, 17), None),
        ("M1", 2, 1000, 2, 2000, -1000, date(2026, 11, 17), None),
    ]


def test_loans_missing_from_board_and_warehouse_reconciliation(spark, bank):
    other_branch_officer = dict(officer_id="A3", raw_branch="98")
    bank.add(
        "officers", {}, dict(officer_id="A2", user_id="U3"), other_branch_officer
    ).lend(
        make_loan("1", 5, product_code=None, officer_id="A2"),
        make_loan("3", 5, officer_id="A2"),
        make_loan("4", 5, officer_id="A3"),
        make_loan("5", 5, posted_at=november(6)),
        make_loan("in time", 17, posted_at=november(17, 23), amount=None),
        make_loan("ahead", 18, product_code="52"),
    ).add(
        "loans", make_loan("2", 5)
    )
    facts = [("ANA1", 3, 1999), ("U3", 1, 2000), ("X", 1, None)]
    bank.add(
        "officer_facts",
        *(dict(user_id=u, operations=n, disbursed=d) for u, n, d in facts),
    )

    reasons = ["product", "no_snapshot", "officer", "branch", "late"]
    missing = values(jobs.loans_missing_from_board(spark, bank), "note_id", "reason")
    assert missing == list(zip("12345", reasons))
    assert values(jobs.warehouse_reconciliation(spark, bank).drop("period")) == [
        ("ANA1", 3, 3, 2000, 1999, "amount"),
        ("U3", 2, 1, 2000, 2000, "warehouse_short"),
        ("X", 0, 1, 0, 0, "warehouse_over"),
    ]
    assert values(
        jobs.officer_eligibility(spark, bank).drop("user_id", "branch_id")
    ) == [
        ("A1", "01", True, True, True, 3, 1500),
        ("A2", "01", True, False, False, 2, 1000),
        ("A3", "Otra Agencia", True, True, True, 1, 500),
    ]


def test_goal_attainment_and_sheet_validation(spark, bank):
    bank.staffed().lend(make_loan("A", 2), make_loan("B", 3), make_loan("ahead", 18))
    daily_rows = (
        ["2/11/26", "01", "x", "1", "S/ 2,000", "0"],
        ["3/11/26", *"11111"],
        ["Total"],
        ["2"],
    )
    monthly_rows = (
        ["202611", "01", "", "12,5", "2", "S/. 1,200", "2000"],
        ["", "", "total"],
        ["", "02"],
    )
    bank.read("daily_goals", "2026-11-02", *daily_rows).read(
        "monthly_goals", "2026-11-02", *monthly_rows
    )

    assert values(jobs.daily_goal_attainment(spark, bank)) == [
        (date(2026, 11, 2), "01", 0, 2000, 0, 1, 1000, 0.5, None)
    ]
    assert values(jobs.monthly_goal_attainment(spark, bank)) == [
        ("202611", "01", None, 2, 2000, 2, 2000, 1, date(2026, 11, 3))
    ]
    assert [row[-1] for row in values(jobs.sheet_row_validation(spark, bank))] == [
        "ok",
        "off_date",
        "total",
        "incomplete",
        "ok",
        "total",
        "below_total",
    ]
    assert values(
        jobs.misread_goal_numbers(spark, bank), "typed", "loaded_as", "doubt"
    ) == [
        ("12,5", 125, "decimal_comma"),
        ("S/. 1,200", Decimal("0.12"), "currency_dot"),
        ("x", 0, "unreadable"),
    ]


def test_warning_coverage_and_stale_alerts(spark, bank):
    alert_fields = dict(overdue=3, dpd=4)
    bank.staffed().lend(
        dict(note_id="A", **OVERDUE_FIELDS),
        dict(note_id="B", **OVERDUE_FIELDS),
        dict(note_id="C"),
    )
    bank.add(
        "loan_months",
        *make_monthly_snapshots("A", m09=alert_fields, m10=alert_fields),
        *make_monthly_snapshots("C", m10=alert_fields),
    )
    assert values(jobs.warning_coverage(spark, bank)) == [
        ("01", 2, 1000, 1, 500, 0.5, 48)
    ]
    assert values(jobs.stale_alerts(spark, bank)) == [
        ("C", date(2026, 10, 31), 95.26, 3.23, "BAJO")
    ]


def test_source_integrity_audit(spark, bank):
    bank.staffed().lend(dict(note_id="A")).add(
        "loans", dict(note_id="A ", account_id="M2")
    )
    bank.add("loan_months", dict(note_id=" A", account_id="?", officer_id=None))
    bank.add("deposits", dict(contract_id="C"))
    bank.add("deposit_schedule", dict(contract_id="C", due="2026-11-17", interest=0))
    assert values(jobs.source_integrity_audit(spark, bank)) == [
        ("no_deposit", 1, 0),
        ("no_member", 2, 1),
        ("no_officer", 2, 1),
        ("no_own_loan", 2, 1),
        ("no_product", 2, 2),
        ("no_schedule", 1, 1),
        ("repeated_month", 2, 2),
        ("reused_note", 2, 2),
        ("several_applications", 2, 0),
    ]
