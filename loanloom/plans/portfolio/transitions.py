"""Arrears status transitions: roll rates, Markov chain forecasts and vintage curves."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    sequence,
    transform,
    when,
    zip_with,
)

from loanloom.functions.dates import snapshot_date, period_to_month_index, to_period
from loanloom.functions.loans import (
    EARLY_ARREARS,
    POTENTIAL_ARREARS,
    UP_TO_DATE,
    arrears_status,
)
from loanloom.functions.money import sum_money, safe_divide, total
from loanloom.plans.loanbook import (
    LOAN_KEY,
    has_balance,
    deduplicate_snapshots,
    adjacent_month_row,
    with_branch,
)
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.tables import Source, Tables, open_tables

CLOSED = "closed"
STATES = [UP_TO_DATE, EARLY_ARREARS, POTENTIAL_ARREARS, CLOSED]


def roll_rates(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute, per period and status, the share of notes in each status one month later."""
    from_status_window = Window.partitionBy("period", "from_status")
    return (
        _get_status_transitions(
            open_tables(spark, source), settings, through=settings.period
        )
        .filter(col("period") < settings.period)
        .fillna({"to_status": "missing"})
        .groupBy("period", "from_status", "to_status")
        .agg(count("*").alias("notes"), sum_money("balance").alias("balance"))
        .withColumn(
            "share", safe_divide(col("notes"), F.sum("notes").over(from_status_window))
        )
    )


def arrears_forecast(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    months: int = 12
) -> DataFrame:
    """Forecast each branch's note count per status from its historical transition rates.

    Uses one Markov chain per branch, starting from the last closed month and assuming no new loans.
    """
    tables = open_tables(spark, source)
    start_period = settings.months_back(1)
    is_start_period = (col("period") == start_period).alias("at_start")
    transitions_df = _get_status_transitions(tables, settings, through=start_period)
    officer_counts_df = transitions_df.groupBy(
        "officer_id", "from_status", "to_status", is_start_period
    ).count()
    counts_df = with_branch(officer_counts_df, tables["officers"], settings)

    def count_notes(from_state: str, condition: Column) -> Column:
        return total(when((col("from_status") == from_state) & condition, col("count")))

    def transition_probability(from_state: str, to_state: str) -> Column:
        to_status = col("to_status")
        observed_rate = safe_divide(
            count_notes(from_state, to_status == to_state),
            count_notes(from_state, to_status.isNotNull()),
        )
        return coalesce(observed_rate, lit(float(from_state == to_state)))

    markov_chains_df = counts_df.groupBy("branch").agg(
        array(
            *(count_notes(state, col("at_start")).cast("double") for state in STATES)
        ).alias("mix"),
        array(
            *(
                array(
                    *(
                        transition_probability(from_state, to_state)
                        for from_state in STATES
                    )
                )
                for to_state in STATES
            )
        ).alias("inflows"),
    )
    projected_counts = aggregate(
        sequence(lit(1), "months_ahead"),
        "mix",
        lambda state_counts, _: transform(
            "inflows", lambda inflow_probs: _dot_product(state_counts, inflow_probs)
        ),
    )
    return (
        markov_chains_df.filter(array_max("mix") > 0)
        .withColumn("months_ahead", explode(sequence(lit(1), lit(months))))
        .select(
            "branch",
            "months_ahead",
            explode(map_from_arrays(lit(STATES), projected_counts)).alias(
                "state", "expected_notes"
            ),
        )
    )


def vintage_curves(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    dpd_threshold: int = 30
) -> DataFrame:
    """Compute the share of loans ever over ``dpd_threshold`` days late, by grant month and age."""
    tables = open_tables(spark, source)
    first_bad_month_df = (
        tables["loan_months"]
        .filter(col("dpd") > dpd_threshold)
        .groupBy(LOAN_KEY)
        .agg(F.min(period_to_month_index(col("period"))).alias("bad_month"))
    )
    outcomes_df = (
        tables["loans"]
        .withColumn("cohort", to_period("granted_at"))
        .filter(col("cohort").between(settings.first_period, settings.period))
        .join(first_bad_month_df, LOAN_KEY, "left")
        .groupBy("cohort", "bad_month")
        .agg(count("*").alias("loans"), F.sum("amount").alias("amount"))
    )
    cohort_month = period_to_month_index(col("cohort"))
    ages = sequence(lit(0), period_to_month_index(lit(settings.period)) - cohort_month)
    is_bad = col("bad_month") <= cohort_month + col("age")
    return (
        outcomes_df.withColumn("age", explode(ages))
        .groupBy("cohort", "age")
        .agg(
            F.sum("loans").alias("cohort_loans"),
            total(when(is_bad, col("loans"))).alias("bad_loans"),
            sum_money("amount", is_bad).alias("bad_amount"),
        )
        .withColumn("bad_share", safe_divide(col("bad_loans"), col("cohort_loans")))
    )


def _get_status_transitions(
    tables: Tables, settings: Settings, through: str
) -> DataFrame:
    """Return deduplicated open snapshots with ``from_status`` and next month's ``to_status``.

    ``to_status`` is null if the note has no row in the next month.
    """
    status = arrears_status(snapshot_date(col("period"), settings.as_of))
    return (
        deduplicate_snapshots(tables["loan_months"].filter(col("period") <= through))
        .withColumn("from_status", when(has_balance(), status).otherwise(CLOSED))
        .withColumn("to_status", adjacent_month_row(["from_status"], 1)["from_status"])
        .filter(has_balance())
    )


def _dot_product(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
