"""Portfolio composition as of each period's snapshot date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from loanloom.functions.dates import snapshot_date
from loanloom.functions.loans import EARLY_ARREARS, POTENTIAL_ARREARS, arrears_status
from loanloom.functions.money import sum_money, safe_divide
from loanloom.operators.ordering import group_sum, sum_before, with_running_aggregates
from loanloom.operators.sizing import repartition_by_keys, estimate_partitions
from loanloom.plans.loanbook import has_balance, deduplicate_open_snapshots, with_branch
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.store import Store, TableSpec
from loanloom.sources.tables import Source, open_tables

BORROWER_SKETCHES = TableSpec(
    "borrower_sketches",
    "period string, branch string, loan_rows bigint, accounts binary",
)

ALL = "ALL"
PERCENTILES = (50, 90, 99)

# 2^14 HyperLogLog registers: about 16 kB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def portfolio_at_risk(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate balance and arrears by period, branch and product, with subtotals."""
    tables = open_tables(spark, source)
    status = arrears_status(snapshot_date(col("period"), settings.as_of))
    balance_filters = {
        "balance": None,
        "early_balance": status == EARLY_ARREARS,
        "potential_balance": status == POTENTIAL_ARREARS,
        "balance_150": col("dpd") > 150,
    }
    # Pre-aggregate by officer so that no officer becomes a hot key in the branch join.
    officer_totals_df = (
        deduplicate_open_snapshots(tables["loan_months"])
        .fillna({"product_code": "none"})
        .groupBy("period", "officer_id", "product_code")
        .agg(
            count("*").alias("notes"),
            *(
                sum_money("balance", condition).alias(name)
                for name, condition in balance_filters.items()
            ),
        )
    )
    group_cols = ["period", "branch", "product_code"]
    with_branch_df = with_branch(officer_totals_df, tables["officers"], settings)
    rollup_df = with_branch_df.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("notes").alias("notes"),
        *(sum_money(name).alias(name) for name in balance_filters),
    )
    level = (
        when(col("branch").isNull(), "total")
        .when(col("product_code").isNull(), "branch")
        .otherwise("product")
    )
    share = safe_divide(col("potential_balance"), col("balance"))
    return rollup_df.select(
        "period",
        level.alias("level"),
        *group_cols[1:],
        "notes",
        *balance_filters,
        share.alias("potential_share"),
    ).fillna(ALL, group_cols[1:])


def borrower_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact borrower concentration metrics per period and officer."""
    group_cols = ["period", "officer_id"]
    exposure = col("exposure")
    row_index = col("ahead")
    borrower_count = col("borrowers")
    snapshots_df = open_tables(spark, source)["loan_months"]
    num_partitions = estimate_partitions(snapshots_df)
    exposures_df = (
        deduplicate_open_snapshots(snapshots_df)
        .dropna(subset="officer_id")
        .transform(repartition_by_keys, num_partitions, *group_cols, "account_id")
        .groupBy(*group_cols, "account_id")
        .agg(F.sum("balance").alias("exposure"))
    )
    aggregates = {
        "ahead": sum_before(lit(1)),
        "exposure_ahead": sum_before(exposure),
        "borrowers": group_sum(lit(1)),
        "balance": group_sum(exposure),
    }
    is_prior_sum_below_half = col("exposure_ahead") < col("balance") - col(
        "exposure_ahead"
    )
    is_median_row = F.abs(2 * row_index + 1 - borrower_count) <= 1
    return (
        with_running_aggregates(
            exposures_df,
            group_cols,
            [exposure.desc(), "account_id"],
            aggregates,
            tasks=num_partitions,
        )
        .groupBy(group_cols)
        .agg(
            count("*").alias("borrowers"),
            sum_money(exposure).alias("balance"),
            F.max(when(row_index == 0, col("account_id"))).alias("top_account"),
            safe_divide(sum_money(exposure, row_index < 10), F.sum(exposure)).alias(
                "top_10_share"
            ),
            count_if(is_prior_sum_below_half).alias("borrowers_for_half"),
            avg(when(is_median_row, exposure)).cast("double").alias("median_exposure"),
        )
    )


def distinct_borrowers_approx(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct borrowers per period and branch, with rollups over both.

    One mergeable HyperLogLog sketch is stored per period and branch. The 'ALL' rows are unions of
    those sketches, and any other grouping can be derived later without rescanning the snapshots.
    """
    tables = open_tables(spark, source)
    sketch_table = Store(spark, out).table(BORROWER_SKETCHES)
    # Hash the IDs first because the sketch ignores empty strings.
    account_sketch = _normalize_sketch(
        hll_sketch_agg(xxhash64("account_id"), _HLL_LG_CONFIG_K)
    )
    outstanding_df = tables["loan_months"].filter(has_balance())
    sketch_table.replace(
        with_branch(outstanding_df, tables["officers"], settings, raw=True)
        .groupBy("period", "branch")
        .agg(count("*").alias("loan_rows"), account_sketch.alias("accounts"))
    )
    borrower_estimate = hll_sketch_estimate(
        _normalize_sketch(hll_union_agg("accounts"))
    )
    return (
        sketch_table.read()
        .cube("period", "branch")
        .agg(
            F.sum("loan_rows").alias("loan_rows"), borrower_estimate.alias("borrowers")
        )
        .fillna(ALL, ["period", "branch"])
    )


def arrears_quantiles_approx(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate percentiles of days past due and balance for overdue rows, by period and branch."""
    tables = open_tables(spark, source)
    overdue_df = tables["loan_months"].filter(has_balance() & (col("dpd") > 0))
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    measure_cols = ["dpd", "balance"]
    quantiles = (
        percentile_approx(
            col(name).cast("double"), probabilities, _QUANTILE_ACCURACY
        ).alias(name)
        for name in measure_cols
    )
    percentile = get(lit(list(PERCENTILES)), col("index")).alias("percentile")
    return (
        with_branch(overdue_df, tables["officers"], settings, raw=True)
        .groupBy("period", "branch")
        .agg(count("*").alias("loan_rows"), *quantiles)
        .unpivot(["period", "branch", "loan_rows"], measure_cols, "measure", "values")
        .select("*", posexplode("values").alias("index", "value"))
        .select("period", "branch", "measure", percentile, "loan_rows", "value")
    )


def _normalize_sketch(sketch: Column) -> Column:
    """Union a sketch with itself to drop its running estimate, the only order-dependent state."""
    return hll_union(sketch, sketch)
