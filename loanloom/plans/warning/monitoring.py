"""Monitoring of the supplied scorecard: backtesting, calibration, coverage and feature drift."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    datediff,
    explode,
    lit,
    rint,
    when,
)

from loanloom.functions.dates import snapshot_date
from loanloom.functions.loans import (
    in_potential_arrears,
    is_scorable,
    restructured_flag,
)
from loanloom.functions.money import sum_money, safe_divide, total
from loanloom.models import Model, supplied_model
from loanloom.models.quality import score_histogram, evaluate_scores
from loanloom.operators.ordering import group_sum, sum_before, with_running_aggregates
from loanloom.plans.loanbook import (
    LOAN_KEY,
    get_current_snapshot,
    get_loan_terms,
    deduplicate_open_snapshots,
    build_officer_roster,
    with_officer,
)
from loanloom.plans.warning.alerts import alerts_in
from loanloom.plans.warning.training import build_labelled_examples
from loanloom.session import materialize
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.store import Store, TableSpec
from loanloom.sources.tables import Source, Tables, open_tables

SCORE_CALIBRATION = TableSpec(
    "score_calibration",
    "score_cents int, examples bigint, positives bigint, calibrated double",
)

_MONITORED_FEATURES = ("balance", "dpd", "amount", "rate", "term")


def warning_score_backtest(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate how well the scorecard and its alert threshold predicted arrears in each month."""
    scored_df = _score_examples(open_tables(spark, source), settings)
    return evaluate_scores(scored_df, ["period"], settings.high_risk).drop("brier")


def warning_score_calibration(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and store a calibration from each score to its observed overdue rate.

    Uses isotonic regression, so the calibrated rate never decreases as the score increases.
    """
    histogram_df = materialize(
        score_histogram(_score_examples(open_tables(spark, source), settings))
        .withColumn("score_cents", rint(col("probability") * 100))
        .withColumn("rate", safe_divide(col("positives"), col("examples")))
    )
    if histogram_df.isEmpty():
        calibration_df = histogram_df.withColumnRenamed("rate", "calibrated")
    else:
        regression = IsotonicRegression(
            featuresCol="score_cents",
            labelCol="rate",
            weightCol="examples",
            predictionCol="calibrated",
        )
        calibration_df = regression.fit(histogram_df).transform(histogram_df)
    table = Store(spark, out).table(SCORE_CALIBRATION)
    table.replace(calibration_df)
    return table.read()


def warning_coverage(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    model: Model | None = None,
) -> DataFrame:
    """Return alert coverage and mean lead time for current potential arrears, per branch."""
    tables = open_tables(spark, source)
    as_of = lit(settings.as_of)
    history_df = tables["loan_months"].filter(col("period") < settings.period)
    lead_times_df = (
        alerts_in(history_df, tables, model or supplied_model(), settings)
        .groupBy("note_id")
        .agg(datediff(as_of, F.min("scored_on")).alias("lead_days"))
    )
    return (
        deduplicate_open_snapshots(get_current_snapshot(tables, settings))
        .filter(in_potential_arrears(as_of))
        .transform(
            with_officer,
            build_officer_roster(tables["officers"], settings).filter("analyst"),
        )
        .join(lead_times_df, "note_id", "left")
        .groupBy("branch")
        .agg(
            count("*").alias("notes"),
            sum_money("balance").alias("balance"),
            count("lead_days").alias("warned_notes"),
            sum_money("balance", where=col("lead_days").isNotNull()).alias(
                "warned_balance"
            ),
            safe_divide(count("lead_days"), count("*")).alias("warned_share"),
            avg("lead_days").alias("mean_lead_days"),
        )
    )


def warning_feature_drift(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each month's feature drift against the baseline, the first month with snapshots.

    ``drift`` is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference between
    the two months' cumulative distributions.
    """
    counts_df = materialize(_count_feature_values(open_tables(spark, source), settings))
    is_baseline = col("period") == settings.first_period
    comparison_df = counts_df.filter(~is_baseline)
    periods = comparison_df.agg(collect_set("period")).first()[0]

    # Replicate the baseline histogram per period, so each period is compared independently.
    baseline_df = counts_df.filter(is_baseline).withColumnRenamed(
        "count", "baseline_count"
    )
    baseline_df = baseline_df.withColumn(
        "period", explode(lit(periods).cast("array<string>"))
    )
    has_value = col("value").isNotNull()
    histograms_df = (
        comparison_df.unionByName(baseline_df, allowMissingColumns=True)
        .groupBy("period", "feature", "value")
        .agg(
            total(when(has_value, col("count"))).alias("own"),
            total(when(has_value, col("baseline_count"))).alias("base"),
            total(when(~has_value, col("count"))).alias("nulls"),
        )
    )

    aggregates, cdf = {}, {}
    for side in ("own", "base"):
        aggregates[f"{side}_below"] = sum_before(col(side))
        aggregates[f"{side}_all"] = group_sum(col(side))
        cdf[side] = safe_divide(col(f"{side}_below") + col(side), col(f"{side}_all"))
    return (
        with_running_aggregates(
            histograms_df, ["period", "feature"], ["value"], aggregates
        )
        .groupBy("period", "feature")
        .agg(
            F.sum("own").alias("value_count"),
            safe_divide(F.sum("nulls"), F.sum("nulls") + F.sum("own")).alias(
                "null_share"
            ),
            F.max(F.abs(cdf["own"] - cdf["base"])).alias("drift"),
        )
    )


def _score_examples(tables: Tables, settings: Settings) -> DataFrame:
    examples = build_labelled_examples(
        tables["loan_months"], get_loan_terms(tables), settings
    )
    return supplied_model().score(
        examples.withColumn("restructured", restructured_flag())
    )


def _count_feature_values(tables: Tables, settings: Settings) -> DataFrame:
    """Count deduplicated, scorable snapshots by period, feature and value, including nulls."""
    feature_cols = [
        col(name).cast("double").alias(name) for name in _MONITORED_FEATURES
    ]
    return (
        deduplicate_open_snapshots(tables["loan_months"])
        .filter(is_scorable(snapshot_date(col("period"), settings.as_of)))
        .join(get_loan_terms(tables), LOAN_KEY)
        .unpivot("period", feature_cols, "feature", "value")
        .groupBy("period", "feature", "value")
        .count()
    )
