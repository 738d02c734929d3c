"""Goal attainment: actual disbursements compared with the goals entered by branches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from loanloom.functions.branches import is_known_branch
from loanloom.functions.cells import trimmed_cell
from loanloom.functions.dates import to_day, is_valid_period
from loanloom.functions.money import sum_money, null_to_zero, safe_divide, total
from loanloom.operators.keyed import keep_latest_per_key
from loanloom.plans.loanbook import board_aggregates, get_board_loans
from loanloom.plans.sheets.books import (
    ACCEPTED,
    DAILY_GOALS,
    MANAGERS,
    MONTHLY_GOALS,
    BookSpec,
)
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.tables import Source, Tables, open_tables


def daily_goal_attainment(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each branch's daily disbursements with that day's latest goal and projection."""
    tables = open_tables(spark, source)
    accepted_df = DAILY_GOALS.classified_rows(tables["sheet_rows"]).filter(
        col("verdict") == ACCEPTED
    )
    goals_df = _get_latest_entries(
        DAILY_GOALS, accepted_df, "day", to_day("read_at"), settings
    )
    amount = null_to_zero("loan_amount")
    return goals_df.join(
        _aggregate_daily_disbursements(tables, settings), ["day", "branch"], "left"
    ).select(
        col("day").alias("goal_date"),
        "branch",
        "count_goal",
        "amount_goal",
        "amount_projection",
        null_to_zero("loan_count").alias("loan_count"),
        amount.alias("loan_amount"),
        safe_divide(amount, col("amount_goal")).alias("goal_ratio"),
        safe_divide(amount, col("amount_projection")).alias("projection_ratio"),
    )


def monthly_goal_attainment(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each branch's monthly disbursements with its adjusted goal.

    The result includes the branch manager and the date the amount goal was reached.
    """
    tables = open_tables(spark, source)
    join_keys = ["period", "branch"]

    def get_latest_monthly_entries(book_spec: BookSpec) -> DataFrame:
        valid_period_df = book_spec.data_rows(tables["sheet_rows"]).filter(
            is_valid_period(trimmed_cell(0))
        )
        return _get_latest_entries(
            book_spec, valid_period_df, "period", trimmed_cell(0), settings
        )

    goals_df = get_latest_monthly_entries(MONTHLY_GOALS).select(
        *join_keys,
        col("count_adjusted").alias("count_goal"),
        col("amount_adjusted").alias("amount_goal"),
    )
    managers_df = get_latest_monthly_entries(MANAGERS).select(
        *join_keys, col("name").alias("manager")
    )
    month_to_date_amount = F.sum("loan_amount").over(
        Window.partitionBy(join_keys).orderBy("day")
    )
    disbursements_df = _aggregate_daily_disbursements(tables, settings).filter(
        col("day") <= settings.as_of
    )
    is_goal_reached = (col("amount_goal") > 0) & (col("so_far") >= col("amount_goal"))
    return (
        goals_df.join(managers_df, join_keys, "left")
        .join(
            disbursements_df.withColumn("so_far", month_to_date_amount),
            join_keys,
            "left",
        )
        .groupBy(*join_keys, "manager", "count_goal", "amount_goal")
        .agg(
            total("loan_count").alias("loan_count"),
            sum_money("loan_amount").alias("loan_amount"),
            safe_divide(sum_money("loan_amount"), col("amount_goal")).alias(
                "goal_ratio"
            ),
            F.min(when(is_goal_reached, col("day"))).alias("reached_on"),
        )
    )


def _get_latest_entries(
    book_spec: BookSpec,
    rows_df: DataFrame,
    time_col: str,
    time_expr: Column,
    settings: Settings,
) -> DataFrame:
    """Return the latest row per known branch and ``time_col``, with its parsed column values."""
    known_branch_df = rows_df.withColumns(
        {time_col: time_expr, "branch": trimmed_cell(1)}
    ).filter(is_known_branch(trimmed_cell(1), settings))
    latest_df = keep_latest_per_key(
        known_branch_df, [time_col, "branch"], ["read_at", "row_no", "tab"]
    )
    return latest_df.withColumns(book_spec.columns())


def _aggregate_daily_disbursements(tables: Tables, settings: Settings) -> DataFrame:
    return (
        get_board_loans(tables, settings)
        .groupBy("period", to_day("granted_at").alias("day"), "branch")
        .agg(*(agg_expr.alias(name) for name, agg_expr in board_aggregates().items()))
    )
