"""Update the disbursement boards from streams of loans and their snapshot rows.

Each micro-batch overwrites the affected grant dates, so a correction can also reduce board totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loanloom.functions.dates import to_day, ceil_to_interval
from loanloom.functions.money import sum_money
from loanloom.operators.branch_totals import aggregate_by_branch
from loanloom.plans.board.disbursements import get_active_officer_branches, is_inclusive
from loanloom.plans.board.publishing import delta_columns
from loanloom.plans.loanbook import (
    board_aggregates,
    get_board_officers,
    has_board_product,
)
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.store import Store, TableSpec
from loanloom.sources.tables import Tables
from loanloom.streaming.grant_days import run_day_stream
from loanloom.streaming.runner import UNTIL_IDLE, StreamOptions

DAILY_BOARDS = TableSpec(
    "daily_boards",
    "period string, board_date date, branch string, loan_count bigint, loan_amount decimal(28,2)",
    partition_by="period",
)
BOARD_CHANGES = TableSpec(
    "board_changes",
    """period string, board_date date, branch string, tick timestamp_ntz, loan_count bigint,
    loan_amount decimal(28,2), delta_count bigint, delta_amount decimal(28,2)""",
    partition_by="period",
)
INCLUSIVE_COUNTS = TableSpec(
    "inclusive_counts",
    "period string, board_date date, branch string, loan_count bigint",
    partition_by="period",
)


def live_board_stream(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    options: StreamOptions = UNTIL_IDLE,
) -> DataFrame:
    """Maintain the daily boards, excluding postings made after the loan's grant date."""
    aggregates = {
        "loan_count": F.sum("loan_count"),
        "loan_amount": sum_money("loan_amount"),
    }

    def build_boards(loans: DataFrame, tables: Tables) -> DataFrame:
        totals = _aggregate_board_totals(loans, tables, settings)
        return aggregate_by_branch(
            totals, aggregates, settings, by=["period", "board_date"], grand_total=True
        )

    store, today = Store(spark, out), settings.as_of
    table = run_day_stream(
        source, _is_posted_on_time(), build_boards, store, DAILY_BOARDS, today, options
    )
    return table.read().drop("period")


def board_changes_stream(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    options: StreamOptions = UNTIL_IDLE,
) -> DataFrame:
    """Record each branch's intraday running totals at every refresh that changes them."""
    tick = ceil_to_interval(col("posted_at"), settings.refresh_seconds).alias("tick")
    # Each window partition holds at most one row per refresh interval of a single day.
    day_window = Window.partitionBy("board_date", "branch").orderBy("tick")
    running_sums = [
        F.sum(F.sum(name)).over(day_window).alias(name) for name in board_aggregates()
    ]

    def build_changes(loans: DataFrame, tables: Tables) -> DataFrame:
        totals = _aggregate_board_totals(loans, tables, settings, tick)
        running_totals = totals.groupBy("period", "board_date", "branch", "tick").agg(
            *running_sums
        )
        return running_totals.withColumns(delta_columns(day_window))

    store, today = Store(spark, out), settings.as_of
    table = run_day_stream(
        source,
        _is_posted_on_time(),
        build_changes,
        store,
        BOARD_CHANGES,
        today,
        options,
    )
    return table.read().drop("period")


def inclusive_loans_stream(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    options: StreamOptions = UNTIL_IDLE,
) -> DataFrame:
    """Count inclusive loans per month and branch from the loan and snapshot streams.

    Counts are stored per grant date, so a future-dated loan is included once ``as_of`` reaches
    that date.
    """
    total_count = F.sum("loan_count")

    def build_daily_counts(loans: DataFrame, tables: Tables) -> DataFrame:
        officers = get_active_officer_branches(tables["officers"], settings)
        totals = _aggregate_daily_totals(loans.filter(is_inclusive(settings)), officers)
        return totals.groupBy("period", "board_date", "branch").agg(
            total_count.alias("loan_count")
        )

    store, today = Store(spark, out), settings.as_of
    table = run_day_stream(
        source, lit(True), build_daily_counts, store, INCLUSIVE_COUNTS, today, options
    )
    daily_counts = table.read().filter(col("board_date") <= settings.as_of)
    monthly_counts = aggregate_by_branch(
        daily_counts, {"inclusive_count": total_count}, settings, by=["period"]
    )
    return monthly_counts.drop("position")


def _is_posted_on_time() -> Column:
    return to_day("posted_at") <= to_day("granted_at")


def _aggregate_board_totals(
    loans: DataFrame, tables: Tables, settings: Settings, *extra_keys: Column
) -> DataFrame:
    officers = get_board_officers(tables["officers"], settings)
    return _aggregate_daily_totals(
        loans.filter(has_board_product(settings)), officers, *extra_keys
    )


def _aggregate_daily_totals(
    loans: DataFrame, officers: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Aggregate by day and officer before joining branches, to limit skew from busy officers."""
    aggregates = (expr.alias(name) for name, expr in board_aggregates().items())
    board_date = to_day("granted_at").alias("board_date")
    officer_totals = loans.groupBy("period", board_date, *extra_keys, "officer_id").agg(
        *aggregates
    )
    return officer_totals.join(officers, "officer_id").drop("officer_id")
