"""Test column expressions against hand-computed values. Names and phone numbers are synthetic."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql.functions import array, col, lit, struct

from loanloom.functions import (
    branches,
    cells,
    dates,
    loans,
    members,
    messages,
    money,
    text,
)
from loanloom.settings import DEFAULTS
from loanloom.sources.schemas import create_literal_df
from tests.awkward import EM_SPACE, NBSP


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against (*inputs, expected) tuples."""

    def assert_column_values(column, schema: str, *cases: tuple) -> None:
        df = create_literal_df(spark, [case[:-1] for case in cases], schema)
        assert [row[0] for row in df.select(column).collect()] == [
            case[-1] for case in cases
        ]

    return assert_column_values


def test_resolves_officer_branch_from_login_suffix(check):
    check(
        branches.resolve_branch_code(col("a"), col("b"), DEFAULTS),
        "a string, b string",
        ("98", "X10", "10"),
        ("98", "X16", "06"),
        ("98", "X9", "98"),
        ("01", "X19", "09"),
        ("05", "X6", "05"),
        ("98", None, "98"),
        (None, "X10", None),
    )


def test_branch_labels_and_names(check):
    label_with_code = branches.branch_label(col("a"), DEFAULTS, show_code=True)
    branch_name = branches.branch_name(
        col("a"), replace(DEFAULTS, branch_names={"01": "Centro"})
    )
    check(
        array(branches.branch_label(col("a"), DEFAULTS), label_with_code, branch_name),
        "a string",
        ("01", ["01", "01", "Centro"]),
        ("98", ["Otra Agencia", "Otra Agencia (98)", "98"]),
        (None, ["Otra Agencia", None, None]),
    )


def test_null_name_part_propagates_to_borrower_name_but_not_depositor_name(check):
    check(
        array(members.borrower_name(), members.depositor_name()),
        "company string, surname1 string, surname2 string, given string",
        (None, " Rojas ", "Vega", " Ana", ["Rojas Vega, Ana", "Rojas  Vega, Ana"]),
        (None, "Rojas", None, "Ana", [None, "Rojas, Ana"]),
        ("", None, None, None, ["", ", "]),
    )


def test_short_and_normalized_names(check):
    check(
        array(text.short_name(col("a")), text.normalize_name(col("a"))),
        "a string",
        (
            f"\tRojas{NBSP} Vega, Ána Luz{EM_SPACE}",
            ["Rojas Luz", "ROJAS VEGA, ÁNA LUZ"],
        ),
        ("Acme", ["Acme", "ACME"]),
        ("  ", ["", ""]),
        (None, ["", None]),
    )


def test_phones_are_cleaned_and_deduplicated_in_order(check):
    check(
        members.format_phone_list(members.phone_list()),
        "mobile1 string, mobile2 string, phone1 string, phone2 string",
        ("900 111", "900111.0", None, "222", "900111 - 222"),
        ("nan", " ", None, "None", None),
        ("9.05", f"1{NBSP}", "NULL.0", "nano", "95 - 1 - nano"),
    )


def test_parses_manually_entered_amounts(check):
    invalid_amounts = [
        "",
        None,
        "abc",
        "12d",
        "nan",
        "1e16",
        "1e-999999999",
        "1e999999999",
    ]
    check(
        money.parse_entered_amount(col("a")),
        "a string",
        ("S/ 1,250.50", D("1250.50")),
        ("S/. 1,200", D("0.12")),
        ("12,5", 125),
        ("-1.5e2", -150),
        ("2.675", D("2.68")),
        ("-0.005", D("-0.01")),
        ("9999999999999999.99", D("9" * 16 + ".99")),
        *((raw, 0) for raw in invalid_amounts),
    )


def test_parses_manually_entered_dates_day_first(check):
    valid_dates = ["5/3/2026", "05-03-2026", "2026-03-05", "5/3/26"]
    invalid_dates = [
        "31/02/2026",
        "lunes",
        "5-3-26",
        "5/3-2026",
        "2026",
        "5/3/0000",
        "5/3/2026 x",
        None,
    ]
    check(
        dates.parse_date(col("a")),
        "a string",
        *((raw, date(2026, 3, 5)) for raw in valid_dates),
        *((raw, None) for raw in invalid_dates),
    )


def test_snapshot_date_and_next_period(check):
    check(
        struct(
            dates.snapshot_date(col("a"), DEFAULTS.as_of), dates.next_period(col("a"))
        ),
        "a string",
        ("202512", (date(2025, 12, 31), "202601")),
        ("202402", (date(2024, 2, 29), "202403")),
        ("202611", (date(2026, 11, 17), "202612")),
    )


def test_ceil_to_interval_ignores_dst_transitions(check):
    check(
        dates.ceil_to_interval(col("a"), 120),
        "a timestamp_ntz",
        ("2026-11-17 10:02:00", datetime(2026, 11, 17, 10, 2)),
        ("2026-11-17 10:02:00.000001", datetime(2026, 11, 17, 10, 4)),
        ("2026-09-05 23:59:00", datetime(2026, 9, 6)),
    )


def test_member_type_counts_calendar_months(check):
    check(
        loans.member_type(col("a"), col("b")),
        "a date, b date",
        ("2026-01-01", "2026-02-28", "NUEVO"),
        ("2026-01-31", "2026-03-01", "RECURRENTE"),
        ("2026-05-01", "2026-03-01", "NUEVO"),
        (None, "2026-03-01", "RECURRENTE"),
    )


def test_arrears_status_and_scoring_eligibility_on_the_17th(check):
    today = lit(DEFAULTS.as_of)
    check(
        struct(loans.arrears_status(today), loans.is_scorable(today)),
        "overdue int, dpd int",
        (1, 17, (loans.POTENTIAL_ARREARS, False)),
        (1, 16, (loans.EARLY_ARREARS, True)),
        (0, 40, (loans.UP_TO_DATE, False)),
        (1, None, (loans.UP_TO_DATE, None)),
    )


def test_risk_tiers(check):
    check(
        loans.risk_tier(col("a"), DEFAULTS),
        "a double",
        (75.0, "ALTO"),
        (74.99, "MEDIO"),
        (50.0, "MEDIO"),
        (49.99, "BAJO"),
        (None, None),
        (float("nan"), None),
    )


def test_round_two_decimals_rounds_half_to_even(check):
    check(
        money.round_two_decimals(col("a")),
        "a double",
        (0.125, 0.12),
        (0.375, 0.38),
        (1.015, 1.01),
    )


def test_delta_label(check):
    check(
        messages.delta_label(col("a"), col("b")),
        "a bigint, b decimal(28,2)",
        (2, 1500, "+2 -> 1500,00"),
        (-1, 20, "+-1 -> 20,00"),
        (1, 0, "+1 -> 0,00"),
        (0, -5, ""),
    )


def test_first_place_comment_rotates_over_three_days(check):
    check(
        messages.rank_comment(lit("Rojas Vega, Ana"), col("a")),
        "a date, trend string, movement bigint, rank bigint",
        ("2026-11-15", "held_first", 0, 1, "Rojas Vega keeps first place."),
        ("2026-11-16", "held_first", 0, 1, "Another day at the top."),
        ("2026-11-17", "held_first", 0, 1, "Still the one to beat."),
        ("2026-11-17", "down", -2, 7, "Down 2 since yesterday."),
    )


def test_ragged_rows_are_resized_to_fixed_width(check):
    check(
        cells.resize_row(3, {1: "new"}),
        "cells array<string>",
        ([], ["", "new", ""]),
        ([" a ", "b", None, "d"], [" a ", "new", ""]),
    )
