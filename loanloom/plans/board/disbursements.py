"""Disbursement totals per branch, and a reconciliation of loans missing from the board."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from loanloom.functions.branches import is_known_branch, with_branch_name
from loanloom.functions.dates import to_day, period_start_date
from loanloom.operators.branch_totals import aggregate_by_branch
from loanloom.operators.fingerprint import has_same_rows
from loanloom.plans.loanbook import (
    LOAN_KEY,
    board_aggregates,
    get_board_loans,
    get_current_snapshot,
    get_grant_month_rows,
    has_board_product,
    build_officer_roster,
    with_officer,
)
from loanloom.session import materialize
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.store import Store, Table, TableSpec
from loanloom.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

DISBURSEMENT_BOARD = TableSpec(
    "disbursement_board",
    """position int, board_date date, period string, branch string, branch_name string,
    loan_count bigint, loan_amount decimal(28,2)""",
)
INCLUSIVE_LOANS = TableSpec(
    "inclusive_loans", "position int, branch string, inclusive_count bigint"
)


def get_todays_board_loans(tables: Tables, settings: Settings) -> DataFrame:
    """Return the board loans granted on the business date. Filters push down to both scans."""
    is_granted_today = (col("period") == settings.period) & (
        to_day("granted_at") == settings.as_of
    )
    return get_board_loans(tables, settings).filter(is_granted_today)


def disbursement_board(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return today's loan count and amount per branch, plus a grand total.

    Branches with no loans are included. ``settings.as_of`` is the business date, and
    ``settings.excluded_users`` lists the logins to exclude.
    """
    loans = get_todays_board_loans(open_tables(spark, source), settings)
    return aggregate_by_branch(
        loans, board_aggregates(), settings, grand_total=True
    ).select(
        "position",
        lit(settings.as_of).alias("board_date"),
        lit(settings.period).alias("period"),
        "branch",
        "loan_count",
        "loan_amount",
    )


def store_disbursement_board(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Write today's board if it has changed, and return the stored board."""
    table = Store(spark, out).table(DISBURSEMENT_BOARD)
    board = disbursement_board(spark, source, settings=settings)
    publish_if_changed(table, with_branch_name(board, settings), settings.as_of)
    return table.read()


def is_inclusive(settings: Settings) -> Column:
    """Return a predicate matching loans with an inclusive product code."""
    return col("product_code").isin(*settings.inclusive_products)


def get_active_officer_branches(officers: DataFrame, settings: Settings) -> DataFrame:
    """Return the branch of each active officer.

    Inclusive loans count for any active officer, regardless of group, title or login.
    """
    return (
        build_officer_roster(officers, settings)
        .filter("active")
        .select("officer_id", "branch")
    )


def inclusive_loans(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Count month-to-date inclusive-product loans per branch, and publish the result if changed."""
    tables = open_tables(spark, source)
    is_month_to_date = to_day("granted_at").between(
        settings.as_of.replace(day=1), settings.as_of
    )
    loans_with_branch = (
        tables["loans"]
        .filter(is_month_to_date & is_inclusive(settings))
        .select(LOAN_KEY)
        .join(get_grant_month_rows(get_current_snapshot(tables, settings)), LOAN_KEY)
        .transform(
            with_officer, get_active_officer_branches(tables["officers"], settings)
        )
    )
    counts = aggregate_by_branch(
        loans_with_branch, {"inclusive_count": F.sum("copies")}, settings
    )
    table = Store(spark, out).table(INCLUSIVE_LOANS)
    publish_if_changed(table, counts, settings.as_of)
    return table.read()


def publish_if_changed(table: Table, df: DataFrame, as_of: date) -> bool:
    """Overwrite the table unless it already holds these rows. Return True if it was written."""
    if table.exists:
        df = materialize(df)
        if has_same_rows(df, table.read()):
            log.info("%s is unchanged", table.spec.name)
            table.record(as_of=as_of.isoformat())
            return False
    table.replace(df, as_of=as_of.isoformat())
    return True


def loans_missing_from_board(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return loans missing from their grant date's live board, with the first rule each failed."""
    tables = open_tables(spark, source)
    in_date_range = to_day("granted_at").between(
        period_start_date(lit(settings.first_period)), settings.as_of
    )
    credit_officers = build_officer_roster(tables["officers"], settings).filter(
        "credit_officer"
    )
    match_counts = (
        get_grant_month_rows(tables["loan_months"])
        .transform(with_officer, credit_officers, "left")
        .groupBy(LOAN_KEY)
        .agg(
            count("credit_officer").alias("by_credit_officer"),
            count_if(is_known_branch(col("branch_id"), settings)).alias(
                "by_known_branch"
            ),
        )
    )
    reason = (
        when(~has_board_product(settings), "product")
        .when(col("by_credit_officer").isNull(), "no_snapshot")
        .when(col("by_credit_officer") == 0, "officer")
        .when(col("by_known_branch") == 0, "branch")
        .when(to_day("posted_at") > to_day("granted_at"), "late")
    )
    return (
        tables["loans"]
        .filter(in_date_range)
        .join(match_counts, LOAN_KEY, "left")
        .select(*LOAN_KEY, "posted_at", "amount", reason.alias("reason"))
        .dropna(subset="reason")
    )
