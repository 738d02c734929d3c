"""Registry of job entry points. Each takes a SparkSession and a source, and returns a DataFrame."""

from loanloom.plans.board.disbursements import (
    disbursement_board,
    inclusive_loans,
    loans_missing_from_board,
)
from loanloom.plans.board.publishing import board_publish
from loanloom.plans.collections.cycle import collections_cycle
from loanloom.plans.collections.feed import payment_feed
from loanloom.plans.collections.payment_log import payment_log_append
from loanloom.plans.collections.polls import payment_detection
from loanloom.plans.collections.results import recovery_by_officer, worklist_exit_causes
from loanloom.plans.collections.sheets import collect_promises, promise_rescue
from loanloom.plans.collections.worklist import (
    arrears_worklist,
    branch_worklist_export,
    top_debtors_per_officer,
)
from loanloom.plans.ingest.text_files import ingest_loan_extract, ingest_sheet_export
from loanloom.plans.ingest.workbooks import ingest_workbook, workbook_ingest
from loanloom.plans.members.contacts import (
    frequent_phones_approx,
    member_contacts,
    shared_phone_groups,
)
from loanloom.plans.members.exposure import member_exposure
from loanloom.plans.officers.eligibility import officer_eligibility
from loanloom.plans.officers.insurance import (
    insurance_sales_by_officer,
    unmatched_insurance_names,
    workbook_insurance_sales,
)
from loanloom.plans.officers.metrics import officer_metrics
from loanloom.plans.portfolio.composition import (
    arrears_quantiles_approx,
    borrower_concentration,
    distinct_borrowers_approx,
    portfolio_at_risk,
)
from loanloom.plans.portfolio.histories import (
    arrears_spells,
    branch_balance_bridge,
    officer_assignment_history,
)
from loanloom.plans.portfolio.transitions import (
    arrears_forecast,
    roll_rates,
    vintage_curves,
)
from loanloom.plans.quality.audits import (
    source_integrity_audit,
    warehouse_reconciliation,
)
from loanloom.plans.quality.blind_spots import (
    misread_goal_numbers,
    stale_alerts,
    unwatched_loans,
)
from loanloom.plans.refresh import refresh_all_jobs
from loanloom.plans.sheets.attainment import (
    daily_goal_attainment,
    monthly_goal_attainment,
)
from loanloom.plans.sheets.books import sheet_row_validation
from loanloom.plans.sheets.changes import sheet_change_detection
from loanloom.plans.sheets.exports import cleared_sheets_export
from loanloom.plans.sheets.loads import (
    load_daily_goals,
    load_managers,
    load_monthly_goals,
    monthly_goal_history,
)
from loanloom.plans.sheets.resets import reset_projections, roll_month
from loanloom.plans.summary import branch_daily_summary
from loanloom.plans.warning.features import warning_feature_encoding, warning_features
from loanloom.plans.warning.monitoring import (
    warning_coverage,
    warning_feature_drift,
    warning_score_backtest,
    warning_score_calibration,
)
from loanloom.plans.warning.training import (
    alert_reasons,
    warning_model_training,
    warning_model_walk_forward,
)
from loanloom.streaming.boards import (
    board_changes_stream,
    inclusive_loans_stream,
    live_board_stream,
)
from loanloom.streaming.corrections import board_corrections_stream
from loanloom.streaming.scoring import warning_score_stream
from loanloom.streaming.sheets import sheet_load_stream
from loanloom.streaming.worklists import (
    payment_stream,
    promise_changes_stream,
    worklist_stay_stream,
)

__all__ = [
    "alert_reasons",
    "arrears_forecast",
    "arrears_quantiles_approx",
    "arrears_spells",
    "arrears_worklist",
    "board_changes_stream",
    "board_corrections_stream",
    "board_publish",
    "borrower_concentration",
    "branch_balance_bridge",
    "branch_daily_summary",
    "branch_worklist_export",
    "cleared_sheets_export",
    "collect_promises",
    "collections_cycle",
    "daily_goal_attainment",
    "disbursement_board",
    "distinct_borrowers_approx",
    "frequent_phones_approx",
    "inclusive_loans",
    "inclusive_loans_stream",
    "ingest_loan_extract",
    "ingest_sheet_export",
    "ingest_workbook",
    "insurance_sales_by_officer",
    "live_board_stream",
    "load_daily_goals",
    "load_managers",
    "load_monthly_goals",
    "loans_missing_from_board",
    "member_contacts",
    "member_exposure",
    "misread_goal_numbers",
    "monthly_goal_attainment",
    "monthly_goal_history",
    "officer_assignment_history",
    "officer_eligibility",
    "officer_metrics",
    "payment_detection",
    "payment_feed",
    "payment_log_append",
    "payment_stream",
    "portfolio_at_risk",
    "promise_changes_stream",
    "promise_rescue",
    "recovery_by_officer",
    "refresh_all_jobs",
    "reset_projections",
    "roll_month",
    "roll_rates",
    "shared_phone_groups",
    "sheet_change_detection",
    "sheet_load_stream",
    "sheet_row_validation",
    "source_integrity_audit",
    "stale_alerts",
    "top_debtors_per_officer",
    "unmatched_insurance_names",
    "unwatched_loans",
    "vintage_curves",
    "warehouse_reconciliation",
    "warning_coverage",
    "warning_feature_drift",
    "warning_feature_encoding",
    "warning_features",
    "warning_model_training",
    "warning_model_walk_forward",
    "warning_score_backtest",
    "warning_score_calibration",
    "warning_score_stream",
    "workbook_ingest",
    "workbook_insurance_sales",
    "worklist_exit_causes",
    "worklist_stay_stream",
]
