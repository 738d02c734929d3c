"""Daily refresh orchestration: run all jobs for one date and write to one output folder."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.models import Model
from loanloom.plans.board.disbursements import inclusive_loans, store_disbursement_board
from loanloom.plans.collections.cycle import run_collections
from loanloom.plans.deposits.term_deposits import term_deposits_refresh
from loanloom.plans.officers.leaderboard import officer_leaderboard
from loanloom.plans.portfolio.snapshot import load_risk_snapshot
from loanloom.plans.sheets.branch_names import resolve_branch_names
from loanloom.plans.sheets.loads import (
    load_daily_goals,
    load_managers,
    load_monthly_goals,
)
from loanloom.plans.sheets.resets import roll_month
from loanloom.plans.warning.alerts import early_warning_alerts
from loanloom.session import run_concurrently
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.schemas import create_literal_df
from loanloom.sources.store import Store
from loanloom.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

# Collections depends on the alerts; the risk snapshot depends on the alerts and the stored
# payment promises. No other job reads another job's output.
_SEQUENTIAL_JOBS = ("early_warning_alerts", "collections_cycle", "risk_snapshot")


def refresh_all_jobs(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    model: Model | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Run every daily job for ``settings.as_of`` and return each job's status and row count.

    Independent jobs run concurrently. A failed job does not block the others: downstream jobs
    use the output stored by earlier runs. Every job is idempotent, so a failed or interrupted
    refresh can simply be rerun.
    """
    tables, out = open_tables(spark, source), Store(spark, out).path
    try:
        settings = resolve_branch_names(tables, settings)
    except Exception:
        log.exception("the branch names could not be read; the outputs will show codes")
    jobs: dict[str, Callable[..., DataFrame]] = {
        "early_warning_alerts": partial(
            early_warning_alerts, settings=settings, model=model, catch_up=True
        ),
        "officer_leaderboard": partial(officer_leaderboard, settings=settings),
        "collections_cycle": partial(run_collections, settings=settings, run_at=run_at),
        "risk_snapshot": partial(load_risk_snapshot, settings=settings),
        "term_deposits_refresh": partial(term_deposits_refresh, settings=settings),
        "disbursement_board": partial(store_disbursement_board, settings=settings),
        "inclusive_loans": partial(inclusive_loans, settings=settings),
        "roll_month": partial(roll_month, settings=settings),
        "load_daily_goals": partial(load_daily_goals, settings=settings),
        "load_monthly_goals": load_monthly_goals,
        "load_managers": load_managers,
    }
    row_counts: dict[str, int] = {}

    def run_sequentially(job_names: Sequence[str]) -> None:
        for name in job_names:
            try:
                row_counts[name] = jobs[name](spark, tables, out).count()
            except Exception:
                log.exception("%s failed", name)

    job_groups = [
        _SEQUENTIAL_JOBS,
        *([name] for name in jobs if name not in _SEQUENTIAL_JOBS),
    ]
    run_concurrently(spark, *(partial(run_sequentially, group) for group in job_groups))
    status_rows = [
        (position, name, "ok" if name in row_counts else "failed", row_counts.get(name))
        for position, name in enumerate(jobs, start=1)
    ]
    return create_literal_df(
        spark, status_rows, "position int, job string, status string, row_count bigint"
    )
