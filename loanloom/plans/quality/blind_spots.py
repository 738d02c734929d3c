"""Checks for cases where the business rules silently produce misleading results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from loanloom.functions.branches import OTHER_BRANCH
from loanloom.functions.cells import trimmed_cell
from loanloom.functions.loans import in_potential_arrears, is_scorable, risk_tier
from loanloom.functions.money import parse_entered_amount, amount_parse_warning
from loanloom.models import Model, supplied_model
from loanloom.plans.loanbook import (
    get_current_snapshot,
    has_balance,
    deduplicate_open_snapshots,
    build_officer_roster,
    with_officer,
)
from loanloom.plans.sheets.books import ACCEPTED, DAILY_GOALS, MONTHLY_GOALS, BookSpec
from loanloom.plans.warning.alerts import scores_in
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.tables import Source, open_tables


def unwatched_loans(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current open notes excluded from both the worklist and the model, with the reason.

    Each note is evaluated on its deduplicated snapshot row. Together the worklist and the model
    should cover the whole portfolio, but their eligibility rules leave gaps.
    """
    tables = open_tables(spark, source)
    as_of = lit(settings.as_of)
    officers_df = build_officer_roster(tables["officers"], settings)
    members_df = tables["members"].select("account_id", lit(True).alias("has_member"))
    open_loan_counts_df = (
        tables["loans"].filter(has_balance()).groupBy("note_id").count()
    )
    reason = (
        when(~col("analyst").eqNullSafe(True), "no_analyst")
        .when(col("has_member").isNull(), "no_member")
        .when(col("count").isNull(), "no_open_loan")
        .when(col("dpd").isNull(), "delay_unknown")
        .when(is_scorable(as_of), None)
        .when(~in_potential_arrears(as_of).eqNullSafe(True), "late_without_instalment")
        .when(~col("credit_officer"), "no_credit_officer")
    )
    return (
        deduplicate_open_snapshots(get_current_snapshot(tables, settings))
        .transform(with_officer, officers_df, "left")
        .join(members_df, "account_id", "left")
        .join(open_loan_counts_df, "note_id", "left")
        .fillna({"branch": OTHER_BRANCH})
        .select(
            "note_id", "officer_id", "branch", "balance", "dpd", reason.alias("reason")
        )
        .dropna(subset="reason")
    )


def stale_alerts(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    model: Model | None = None,
) -> DataFrame:
    """Return notes shown as high risk in the risk snapshot but now scoring below the threshold.

    Alerts never expire, so the snapshot keeps showing the score from a note's latest alert.
    """
    tables = open_tables(spark, source)
    snapshots_df = tables["loan_months"].filter(col("period") <= settings.period)
    is_alert = col("probability") >= settings.high_risk
    is_current_period = col("period") == settings.period
    last_alert = F.max(when(is_alert, struct("scored_on", "probability")))
    current_probability = F.max(when(is_current_period, col("probability")))
    return (
        scores_in(snapshots_df, tables, model or supplied_model(), settings)
        .filter(is_alert | is_current_period)
        .groupBy("note_id")
        .agg(
            last_alert["scored_on"].alias("last_alert"),
            last_alert["probability"].alias("shown_probability"),
            current_probability.alias("current_probability"),
            risk_tier(current_probability, settings).alias("current_tier"),
        )
        .dropna(subset="last_alert")
        .filter(col("current_probability") < settings.high_risk)
    )


def misread_goal_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return goal cells that pass validation but parse to a probably unintended number."""
    sheet_rows_df = open_tables(spark, source)["sheet_rows"]

    def unpivot_numeric_cells(book_spec: BookSpec) -> DataFrame:
        accepted_df = book_spec.classified_rows(sheet_rows_df).filter(
            col("verdict") == ACCEPTED
        )
        id_cols = ["book", "read_at", "row_no", trimmed_cell(1).alias("branch_id")]
        value_cols = [
            trimmed_cell(index).alias(name)
            for name, index in book_spec.number_cells.items()
        ]
        return accepted_df.unpivot(id_cols, value_cols, "measure", "typed")

    entered_text = col("typed")
    return (
        unpivot_numeric_cells(DAILY_GOALS)
        .unionByName(unpivot_numeric_cells(MONTHLY_GOALS))
        .withColumns(
            {
                "loaded_as": parse_entered_amount(entered_text),
                "doubt": amount_parse_warning(entered_text),
            }
        )
        .dropna(subset="doubt")
    )
