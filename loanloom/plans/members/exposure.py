"""Per-member exposure across loans and savings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loanloom.functions.money import MONEY_TOTAL, sum_money
from loanloom.plans.deposits.term_deposits import active_deposits
from loanloom.plans.loanbook import (
    get_current_snapshot,
    has_balance,
    get_member_profiles,
)
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.tables import Source, open_tables


def member_exposure(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each account's open loans, active deposits, net exposure and worst current DPD."""
    tables = open_tables(spark, source)
    loans_df = tables["loans"].filter(has_balance()).select("account_id", "balance")
    deposits_df = active_deposits(tables["deposits"], settings)
    dpd_df = (
        get_current_snapshot(tables, settings)
        .filter(has_balance())
        .select("account_id", "dpd")
    )
    net_exposure = (col("loan_balance") - col("deposit_balance")).cast(MONEY_TOTAL)
    # Union the three sources instead of joining them: this needs one shuffle and avoids fan-out.
    return (
        loans_df.unionByName(
            deposits_df.select("account_id", "principal", "maturity"), True
        )
        .unionByName(dpd_df, allowMissingColumns=True)
        .dropna(subset="account_id")
        .groupBy("account_id")
        .agg(
            count("balance").alias("open_loans"),
            sum_money("balance").alias("loan_balance"),
            count("principal").alias("active_deposits"),
            sum_money("principal").alias("deposit_balance"),
            F.min("maturity").alias("next_maturity"),
            F.max("dpd").alias("worst_dpd"),
        )
        .filter(col("open_loans") + col("active_deposits") > 0)
        .join(get_member_profiles(tables["members"]), "account_id", "left")
        .select(
            "account_id",
            "member",
            "open_loans",
            "loan_balance",
            "active_deposits",
            "deposit_balance",
            net_exposure.alias("net_exposure"),
            "next_maturity",
            "worst_dpd",
        )
    )
