"""Each officer's report eligibility and the size of the portfolio it affects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from loanloom.functions.money import sum_money, null_to_zero
from loanloom.plans.loanbook import (
    get_current_snapshot,
    has_balance,
    build_officer_roster,
)
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.tables import Source, open_tables


def officer_eligibility(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each officer's resolved branch, roles, and this month's loan row count and balance."""
    tables = open_tables(spark, source)
    portfolio_df = (
        get_current_snapshot(tables, settings)
        .filter(has_balance())
        .groupBy("officer_id")
        .agg(count("*").alias("loan_rows"), sum_money("balance").alias("balance"))
    )
    return (
        build_officer_roster(tables["officers"], settings)
        .drop("officer")
        .join(portfolio_df, "officer_id", "left")
        .withColumns({name: null_to_zero(name) for name in ("loan_rows", "balance")})
    )
