"""Source integrity checks (orphaned and duplicate join keys) and warehouse reconciliation."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from loanloom.functions.dates import to_day
from loanloom.functions.money import sum_money, total
from loanloom.plans.loanbook import LOAN_KEY, get_grant_month_rows, with_officer
from loanloom.plans.warning.features import get_granted_applications
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.schemas import create_literal_df
from loanloom.sources.tables import Source, open_tables


class _AuditCheck(NamedTuple):
    """A key integrity check that fails the rows of ``table`` whose key satisfies ``is_bad``.

    ``is_bad`` is a SQL predicate over two per-key counts: ``rows``, the rows in ``table``, and
    ``matches``, the rows in the ``other`` table that meet ``condition``.
    """

    name: str
    table: str
    keys: list[str]
    is_bad: str
    other: str | None = None
    condition: str = "true"


_ORPHANED = "matches = 0"
_AMBIGUOUS = "matches > 1"
_REPEATED = "rows > 1"
_AUDIT_CHECKS = (
    _AuditCheck("no_own_loan", "loan_months", LOAN_KEY, _ORPHANED, "loans"),
    _AuditCheck("no_member", "loan_months", ["account_id"], _ORPHANED, "members"),
    _AuditCheck("no_officer", "loan_months", ["officer_id"], _ORPHANED, "officers"),
    _AuditCheck("no_product", "loan_months", ["product_code"], _ORPHANED, "products"),
    _AuditCheck("repeated_month", "loan_months", ["note_id", "period"], _REPEATED),
    _AuditCheck("reused_note", "loans", ["note_id"], _REPEATED),
    _AuditCheck("several_applications", "loans", ["note_id"], _AMBIGUOUS, "granted"),
    _AuditCheck(
        "no_schedule",
        "deposits",
        ["contract_id"],
        _ORPHANED,
        "schedule",
        "interest > 0",
    ),
    _AuditCheck("no_deposit", "schedule", ["contract_id"], _ORPHANED, "deposits"),
)
_KEY_COLUMNS = sorted({key for check in _AUDIT_CHECKS for key in check.keys})


def source_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the source rows that violate each key constraint assumed by the reports' joins.

    Every table is scanned once, and both sides of all checks are counted per key in a single
    aggregation, because a join would fan out on the duplicate keys being audited.
    """
    tables = open_tables(spark, source)
    raw_table_names = (
        "loan_months",
        "loans",
        "members",
        "officers",
        "products",
        "deposits",
    )
    audited_dfs = {name: tables[name] for name in raw_table_names}
    audited_dfs |= {
        "granted": get_granted_applications(tables),
        "schedule": tables["deposit_schedule"],
    }
    check_keys_df = reduce(
        DataFrame.union,
        (_explode_check_keys(name, df) for name, df in audited_dfs.items()),
    )
    key_counts_df = check_keys_df.groupBy("check", *_KEY_COLUMNS).agg(
        count_if("is_own").alias("rows"), count_if(~col("is_own")).alias("matches")
    )
    # Placeholder rows keep a check in the output even when its table is empty.
    placeholders_df = create_literal_df(
        spark,
        [(check_index,) for check_index in range(len(_AUDIT_CHECKS))],
        "check int",
    )
    check_name = lit([check.name for check in _AUDIT_CHECKS])[col("check")]
    is_bad = array(*(expr(check.is_bad) for check in _AUDIT_CHECKS))[col("check")]
    return (
        key_counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy(check_name.alias("check_name"))
        .agg(
            total("rows").alias("checked_rows"),
            total(when(is_bad, col("rows"))).alias("bad_rows"),
        )
    )


def warehouse_reconciliation(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the user IDs and periods whose warehouse disbursements differ from the core loans."""
    tables = open_tables(spark, source)
    loan_officers_df = (
        get_grant_month_rows(tables["loan_months"])
        .transform(with_officer, tables["officers"].dropna(subset="user_id"))
        .select(*LOAN_KEY, "period", "user_id")
        .distinct()
    )
    granted_df = tables["loans"].filter(to_day("granted_at") <= settings.as_of)
    core_df = granted_df.join(loan_officers_df, LOAN_KEY).select(
        "user_id", "period", "note_id", "amount"
    )
    facts_df = tables["officer_facts"].filter(col("fact") == "flow")
    issue = (
        when(col("fact_operations") < col("core_operations"), "warehouse_short")
        .when(col("fact_operations") > col("core_operations"), "warehouse_over")
        .when(col("fact_disbursed") != col("core_disbursed"), "amount")
    )
    return (
        core_df.unionByName(facts_df, allowMissingColumns=True)
        .groupBy("user_id", "period")
        .agg(
            count("note_id").alias("core_operations"),
            total("operations").alias("fact_operations"),
            sum_money("amount").alias("core_disbursed"),
            sum_money("disbursed").alias("fact_disbursed"),
        )
        .withColumn("issue", issue)
        .dropna(subset="issue")
    )


def _explode_check_keys(table_name: str, df: DataFrame) -> DataFrame:
    """Emit each row's key once per check that involves the table. Null keys never match."""

    def build_key_struct(check_index: int, check: _AuditCheck) -> Column:
        is_checked_table = check.table == table_name
        key_cols = (
            col(key) if key in check.keys else lit(None).alias(key)
            for key in _KEY_COLUMNS
        )
        key_struct = struct(
            lit(check_index).alias("check"),
            lit(is_checked_table).alias("is_own"),
            *key_cols,
        )
        match_predicate = " AND ".join(
            [check.condition, *(f"{key} IS NOT NULL" for key in check.keys)]
        )
        return (
            key_struct if is_checked_table else when(expr(match_predicate), key_struct)
        )

    key_structs = (
        build_key_struct(i, check)
        for i, check in enumerate(_AUDIT_CHECKS)
        if table_name in (check.table, check.other)
    )
    return df.select(inline(array(*key_structs))).dropna(subset="check")
