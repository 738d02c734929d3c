"""Campaign performance metrics for commercial officers, computed from warehouse facts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from loanloom.functions.branches import branch_label
from loanloom.functions.money import sum_money, null_to_zero, total
from loanloom.functions.text import contains_ignore_case
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.tables import Source, open_tables


def get_commercial_officers(
    officer_months_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per user ID with a non-recovery title in at least one campaign month.

    If values differ between months, the maximum name and the maximum branch code are used.
    """
    is_commercial = ~contains_ignore_case(col("title"), settings.recovery_title)
    return (
        officer_months_df.filter(col("period").isin(*settings.campaign) & is_commercial)
        .groupBy("user_id")
        .agg(F.max("name").alias("officer"), F.max("branch_id").alias("branch_id"))
    )


def aggregate_campaign_totals(
    facts_df: DataFrame, settings: Settings, *group_cols: str
) -> DataFrame:
    """Aggregate ``operations`` and ``net_growth`` per user ID and ``group_cols``.

    Net growth is disbursements minus repayments minus each month's balance over 150 days past
    due. Flow and stock facts are summed in a single pass to avoid join fan-out.
    """
    is_flow = col("fact") == "flow"
    growth = when(is_flow, null_to_zero("disbursed") - null_to_zero("repaid")).when(
        col("fact") == "stock", -col("arrears_150")
    )
    return (
        facts_df.filter(col("period").isin(*settings.campaign))
        .groupBy("user_id", *group_cols)
        .agg(
            total(when(is_flow, col("operations"))).alias("operations"),
            sum_money(growth).alias("net_growth"),
        )
    )


def has_activity() -> Column:
    """Return whether an officer has any operations or non-zero net growth."""
    return (col("operations") > 0) | (col("net_growth") != 0)


def officer_metrics(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return operations and net growth per commercial officer for ``settings.campaign_periods``."""
    tables = open_tables(spark, source)
    branch = branch_label(col("branch_id"), settings, show_code=True)
    return (
        get_commercial_officers(tables["officer_months"], settings)
        .join(
            aggregate_campaign_totals(tables["officer_facts"], settings).filter(
                has_activity()
            ),
            "user_id",
        )
        .select(
            "user_id", "officer", branch.alias("branch"), "operations", "net_growth"
        )
    )
