"""Reports on collections performance and the reliability of inferred payments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, trunc, when

from loanloom.functions.dates import to_day
from loanloom.functions.loans import in_potential_arrears
from loanloom.functions.money import MONEY_TOTAL, sum_money
from loanloom.operators.ordering import preceding_rows_window
from loanloom.plans.collections.polls import (
    materialize_worklists,
    next_poll_value,
    get_collectors,
    detect_payments,
    build_poll_calendar,
)
from loanloom.plans.loanbook import has_balance, deduplicate_snapshots, with_officer
from loanloom.session import materialize
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.tables import Source, open_tables


def recovery_by_officer(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate listed notes, detected payments and month-to-date recovery by day and officer."""
    worklists_df = materialize_worklists(open_tables(spark, source), settings)
    day = to_day("polled_at").alias("day")
    kind = col("kind")
    daily_notes_df = worklists_df.select(day, "officer_id", "note_id").distinct()
    payments_df = detect_payments(worklists_df).select(
        day, "officer_id", "kind", "previous_balance", "paid"
    )
    month_to_date_window = Window.partitionBy(
        "officer_id", trunc("day", "month")
    ).orderBy("day")
    recovered = F.sum(col("cleared") + col("paid")).over(month_to_date_window)
    return (
        daily_notes_df.unionByName(payments_df, allowMissingColumns=True)
        .groupBy("day", "officer_id")
        .agg(
            count("note_id").alias("listed_notes"),
            count_if(kind == "full").alias("full_payments"),
            count_if(kind == "partial").alias("partial_payments"),
            sum_money("previous_balance", where=kind == "full").alias("cleared"),
            sum_money("paid").alias("paid"),
        )
        .withColumn("month_to_date", recovered.cast(MONEY_TOTAL))
    )


def worklist_exit_causes(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report why each note left the worklist and when it returned. Not every exit is a payment."""
    tables = open_tables(spark, source)
    status = (
        when(~has_balance().eqNullSafe(True), "no_balance")
        .when(~in_potential_arrears(col("polled_at")).eqNullSafe(True), "caught_up")
        .when(col("branch").isNull(), "officer")
        .otherwise("listed")
    )
    notes_df = materialize(
        deduplicate_snapshots(tables["arrears_polls"], per="polled_at")
        .transform(with_officer, get_collectors(tables["officers"], settings), "left")
        .select(
            "polled_at", "note_id", "officer_id", "balance", status.alias("standing")
        )
    )
    is_listed = col("standing") == "listed"
    later_polls_window = preceding_rows_window(["note_id"], desc("polled_at"))
    return (
        notes_df.join(build_poll_calendar(notes_df.filter(is_listed)), "polled_at")
        .withColumn("cause", coalesce(next_poll_value("standing"), lit("gone")))
        .withColumn(
            "returned_at",
            F.min(when(is_listed, col("polled_at"))).over(later_polls_window),
        )
        .filter(is_listed & col("next_poll").isNotNull() & (col("cause") != "listed"))
        .select(
            col("next_poll").alias("polled_at"),
            "note_id",
            "officer_id",
            "balance",
            "cause",
            "returned_at",
        )
    )
