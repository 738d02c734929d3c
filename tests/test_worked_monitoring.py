"""Hand-computed tests for forecasts, rankings and model monitoring. All data is synthetic."""

from datetime import date, datetime

import pytest

from loanloom import jobs
from tests.comparing import values


def test_arrears_forecast_compounds_monthly_transition_rates(spark, bank):
    overdue_fields = dict(overdue=1, dpd=5)
    bank.staffed().add(
        "loan_months",
        *(dict(note_id=note_id, period="202609", **overdue_fields) for note_id in "AB"),
        dict(note_id="A", period="202610", **overdue_fields),
        dict(note_id="B", period="202610", balance=0),
        dict(note_id="C", period="202610"),
    )
    third_month_df = jobs.arrears_forecast(spark, bank).filter("months_ahead = 3")
    assert values(third_month_df, "state", "expected_notes") == [
        ("1. Al Día", 1),
        ("2. Mora Temprana", 0.125),
        ("3. Mora Potencial", 0),
        ("closed", 0.875),
    ]


def test_frequent_phones_deduplicates_phones_per_member(spark, bank):
    phones = [
        ("55 5", "555.0"),
        ("555", "nan"),
        ("777", "555"),
        ("nan", "nan"),
        ("nan", None),
    ]
    members = (
        dict(account_id=n, mobile1=a, phone2=b) for n, (a, b) in enumerate(phones)
    )
    assert values(
        jobs.frequent_phones_approx(spark, bank.add("members", *members))
    ) == [("555", 3)]


def test_sales_use_last_directory_row_and_unmatched_names_get_suggestions(spark, bank):
    read_at = datetime(2026, 11, 17, 8)
    directory = (
        ["U0", "Eva Luna"],
        ["U1", "EVA  LUNA"],
        ["U1", "Eva L"],
        ["U2", "Al"],
        ["", "Al"],
    )
    sellers = "eva luna", "Eva Luna", " eva l", "Eva Lunas", "Eva Lunas", "Al", ""
    bank.read("insurance", read_at, *directory, tab="ASESORES")
    bank.read("insurance", read_at, *([name] for name in sellers), tab="Sur")
    assert values(jobs.insurance_sales_by_officer(spark, bank)) == [
        (read_at, "U1", 3, 2)
    ]
    assert values(jobs.unmatched_insurance_names(spark, bank)) == [
        ("AL", 1, None, None, None),
        ("EVA LUNAS", 2, "EVA LUNA", "U1", 1),
    ]


def test_feature_drift_is_ks_statistic_between_consecutive_months(spark, bank):
    terms_by_period = {"202512": [6, 12, 18, 24], "202601": [18, 24, 36, None]}
    rows = (
        (period, term) for period, terms in terms_by_period.items() for term in terms
    )
    bank.lend(
        *(
            dict(note_id=n, period=period, term=term)
            for n, (period, term) in enumerate(rows)
        )
    )
    drift_df = jobs.warning_feature_drift(spark, bank).filter(
        "feature IN ('rate', 'term')"
    )
    assert values(drift_df) == [
        ("202601", "rate", 4, 0, 0),
        ("202601", "term", 3, 0.25, 0.5),
    ]


def test_backtest_auc_counts_tied_scores_as_half(spark, bank):
    for note_id, (rate, overdue) in enumerate(
        [(100, 1), (100, 0), (10, 1), (0, 0), (0, 0)]
    ):
        bank.lend(dict(note_id=note_id, period="202608", rate=rate))
        bank.add("loan_months", dict(note_id=note_id, period="202609", overdue=overdue))
    assert values(jobs.warning_score_backtest(spark, bank)) == [
        ("202608", 5, 2, 2, 1, 0.5, 0.5, pytest.approx(4.5 / 6))
    ]
