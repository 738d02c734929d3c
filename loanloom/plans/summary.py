"""Daily summary that aggregates the other jobs' outputs into one row per branch."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loanloom.functions.branches import is_known_branch, with_branch_name
from loanloom.functions.money import total
from loanloom.models import Model
from loanloom.plans.board.disbursements import (
    DISBURSEMENT_BOARD,
    INCLUSIVE_LOANS,
    inclusive_loans,
    store_disbursement_board,
)
from loanloom.plans.collections.worklist import ARREARS_WORKLIST, store_arrears_worklist
from loanloom.plans.deposits.term_deposits import TERM_DEPOSITS, term_deposits_refresh
from loanloom.plans.officers.leaderboard import LEADERBOARD, officer_leaderboard
from loanloom.plans.portfolio.snapshot import RISK_SNAPSHOT, risk_snapshot
from loanloom.plans.sheets.branch_names import (
    refresh_branch_names,
    resolve_branch_names,
)
from loanloom.plans.sheets.loads import load_managers
from loanloom.plans.warning.alerts import ALERT_LIST, early_warning_alerts
from loanloom.session import run_concurrently
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.schemas import create_literal_df
from loanloom.sources.store import Store, TableSpec
from loanloom.sources.tables import Source, open_tables

BRANCH_SUMMARY = TableSpec(
    "branch_summary",
    """summary_date date, branch string, branch_name string, manager string, loan_count bigint,
    loan_amount decimal(28,2), inclusive_count bigint, worklist_rows bigint,
    worklist_balance decimal(28,2), alert_rows bigint, portfolio_balance decimal(28,2),
    deposit_principal decimal(28,2), best_user_id string, best_rank bigint""",
    partition_by="summary_date",
)

_SUM_COLUMNS = (
    "loan_count",
    "loan_amount",
    "inclusive_count",
    "worklist_rows",
    "worklist_balance",
    "alert_rows",
    "portfolio_balance",
    "deposit_principal",
)
# Output tables that include branch names, mapped to their branch code column.
_BRANCH_COLUMN_BY_TABLE = {
    DISBURSEMENT_BOARD: "branch",
    ARREARS_WORKLIST: "branch",
    LEADERBOARD: "branch_id",
}


def branch_daily_summary(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    model: Model | None = None,
) -> DataFrame:
    """Store and return each branch's disbursements, collections, alerts, balances and top officer.

    Reads each upstream job's stored output for the date, running the job if the output is missing.
    Branch names come from the goals sheet unless overridden by ``settings.branch_names``. They are
    also updated in the stored board, worklist and leaderboard, regardless of which job wrote them.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out)
    settings, today = resolve_branch_names(tables, settings), settings.as_of.isoformat()

    def read_or_run(
        spec: TableSpec, job: Callable[..., DataFrame], **job_kwargs: object
    ) -> DataFrame:
        table = store.table(spec)
        if today in table.partitions or table.notes.get("as_of") == today:
            if spec in _BRANCH_COLUMN_BY_TABLE:
                refresh_branch_names(table, _BRANCH_COLUMN_BY_TABLE[spec], settings)
            return table.read([today] if spec.partition_by else None)
        return job(spark, tables, store.path, settings=settings, **job_kwargs)

    def get_alerts_then_risk() -> tuple[DataFrame, DataFrame]:
        alerts_df = read_or_run(ALERT_LIST, early_warning_alerts, model=model)
        return alerts_df, read_or_run(RISK_SNAPSHOT, risk_snapshot, model=model)

    (alerts, risk), board, inclusive, worklist, deposits, leaderboard, managers = (
        run_concurrently(
            spark,
            get_alerts_then_risk,
            partial(read_or_run, DISBURSEMENT_BOARD, store_disbursement_board),
            partial(read_or_run, INCLUSIVE_LOANS, inclusive_loans),
            partial(read_or_run, ARREARS_WORKLIST, store_arrears_worklist),
            partial(read_or_run, TERM_DEPOSITS, term_deposits_refresh),
            partial(read_or_run, LEADERBOARD, officer_leaderboard),
            lambda: load_managers(spark, tables, store.path).filter(
                col("period") == settings.period
            ),
        )
    )
    # Union the inputs instead of joining them to avoid row fan-out.
    input_dfs = [
        create_literal_df(
            spark, [(code,) for code in settings.branches], "branch string"
        ),
        board.select("branch", "loan_count", "loan_amount"),
        inclusive.select("branch", "inclusive_count"),
        worklist.selectExpr(
            "branch", "1 AS worklist_rows", "balance AS worklist_balance"
        ),
        alerts.selectExpr("branch", "1 AS alert_rows"),
        risk.selectExpr("branch_id AS branch", "balance AS portfolio_balance"),
        deposits.selectExpr("branch_id AS branch", "principal AS deposit_principal"),
        leaderboard.selectExpr(
            "branch_id AS branch", "struct(rank, user_id) AS officer"
        ),
        managers.selectExpr("branch_id AS branch", "struct(line, name) AS manager"),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )
    summary_df = (
        combined_df.filter(is_known_branch(col("branch"), settings))
        .groupBy("branch")
        .agg(
            *(total(name).alias(name) for name in _SUM_COLUMNS),
            F.max("manager")["name"].alias("manager"),
            F.min("officer")["user_id"].alias("best_user_id"),
            F.min("officer")["rank"].alias("best_rank"),
            lit(settings.as_of).alias("summary_date"),
        )
    )
    summary_table = store.table(BRANCH_SUMMARY)
    summary_table.replace_partitions(with_branch_name(summary_df, settings))
    return summary_table.read([today]).drop("summary_date")
