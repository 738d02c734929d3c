"""Per-note histories derived from monthly snapshots.

Snapshots are first deduplicated to one row per note and month, so a note's window partition is
bounded by the number of months.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from loanloom.functions.branches import OTHER_BRANCH
from loanloom.functions.dates import period_to_month_index, next_period
from loanloom.functions.loans import is_late
from loanloom.functions.money import sum_money
from loanloom.plans.loanbook import (
    has_balance,
    deduplicate_snapshots,
    adjacent_month_row,
    deduplicate_open_snapshots,
    build_officer_roster,
)
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.tables import Source, open_tables

_BRIDGE_COLUMNS = (
    "opening",
    "entered",
    "exited",
    "moved_in",
    "moved_out",
    "increased",
    "repaid",
    "closing",
)


def arrears_spells(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each note's spells of consecutive months in arrears, with each spell's outcome."""
    next_row = adjacent_month_row(["balance"], 1)
    outcome = (
        when(col("period") >= settings.period, "open")
        .when(next_row.isNull(), "missing")
        .when(next_row["balance"] > 0, "cured")
        .otherwise("closed")
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    history_window = Window.partitionBy("note_id").orderBy("period")
    spell_id = period_to_month_index(col("period")) - row_number().over(history_window)
    return (
        deduplicate_snapshots(open_tables(spark, source)["loan_months"])
        .withColumn("ending", outcome)
        .filter(has_balance() & is_late())
        .withColumn("spell", spell_id)
        .groupBy("note_id", "spell")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count("*").cast("int").alias("months"),
            F.max("dpd").alias("max_dpd"),
            min_by("balance", "period").alias("entry_balance"),
            max_by("ending", "period").alias("outcome"),
        )
        .drop("spell")
    )


def officer_assignment_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each note's officer assignment intervals (SCD type 2) and days past due at handover."""
    note_window = Window.partitionBy("note_id")
    history_window = note_window.orderBy("period")
    handovers_df = (
        deduplicate_snapshots(open_tables(spark, source)["loan_months"])
        .dropna(subset="officer_id")
        .select(
            "note_id",
            "period",
            "officer_id",
            "dpd",
            lag("officer_id").over(history_window).alias("previous_officer_id"),
            lag("period").over(history_window).alias("previous_period"),
            F.max("period").over(note_window).alias("final_period"),
        )
        .filter(~col("officer_id").eqNullSafe(col("previous_officer_id")))
    )
    return handovers_df.select(
        "note_id",
        col("period").alias("from_period"),
        "officer_id",
        coalesce(lead("previous_period").over(history_window), "final_period").alias(
            "last_period"
        ),
        lead("period").over(history_window).alias("until_period"),
        "previous_officer_id",
        col("dpd").alias("handover_dpd"),
    )


def branch_balance_bridge(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each branch's monthly balance change using note-level movements.

    closing = opening + entered - exited + moved_in - moved_out + increased - repaid
    """
    tables = open_tables(spark, source)
    prev_row, next_row = (
        adjacent_month_row(["officer_id", "balance"], offset) for offset in (-1, 1)
    )
    notes_df = deduplicate_open_snapshots(tables["loan_months"]).withColumns(
        {"was": prev_row, "next": next_row}
    )
    balance_delta = col("balance") - col("was.balance")
    # Pre-aggregate by previous, current and next officer to keep the branch joins small.
    movements_df = notes_df.groupBy(
        "period",
        col("officer_id").alias("branch"),
        col("was.officer_id").alias("branch_before"),
        col("next.officer_id").alias("branch_after"),
        col("was").isNull().alias("is_new"),
        col("next").isNull().alias("is_last"),
    ).agg(
        F.sum("balance").alias("balance"),
        F.sum("was.balance").alias("balance_before"),
        sum_money(balance_delta, balance_delta > 0).alias("rise"),
        sum_money(-balance_delta, balance_delta < 0).alias("fall"),
    )
    branch_lookup_df = build_officer_roster(tables["officers"], settings).select(
        "officer_id", "branch"
    )
    for col_name in ("branch", "branch_before", "branch_after"):
        joined_df = movements_df.join(
            branch_lookup_df.toDF(col_name, "label"), col_name, "left"
        )
        movements_df = joined_df.withColumn(
            col_name, coalesce("label", lit(OTHER_BRANCH))
        ).drop("label")

    is_moving_out = ~col("is_last") & (col("branch_after") != col("branch"))
    # Each month's rows feed that month's closing metrics and the next month's opening metrics.
    closing_aggs = {
        "closing": sum_money("balance"),
        "entered": sum_money("balance", col("is_new")),
        "moved_in": sum_money("balance_before", col("branch_before") != col("branch")),
        "increased": sum_money("rise"),
        "repaid": sum_money("fall"),
    }
    opening_aggs = {
        "opening": sum_money("balance"),
        "exited": sum_money("balance", col("is_last")),
        "moved_out": sum_money("balance", is_moving_out),
    }
    metrics_df = (
        movements_df.groupBy("period", "branch")
        .agg(
            *(
                agg_expr.alias(name)
                for name, agg_expr in (closing_aggs | opening_aggs).items()
            )
        )
        .unpivot(["period", "branch"], list(_BRIDGE_COLUMNS), "figure", "amount")
    )
    shifted_period = when(col("figure").isin(*opening_aggs), next_period(col("period")))
    return (
        metrics_df.withColumn("period", shifted_period.otherwise(col("period")))
        .filter(
            (col("period") > settings.first_period) & (col("period") <= settings.period)
        )
        .groupBy("period", "branch")
        .agg(
            *(
                sum_money("amount", col("figure") == name).alias(name)
                for name in _BRIDGE_COLUMNS
            )
        )
    )
