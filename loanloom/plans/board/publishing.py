"""Publish intraday updates to the live board when a metric changes."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lag, lit, row_number

from loanloom.functions.branches import branch_name
from loanloom.functions.dates import timestamp_ntz_lit, ceil_to_interval
from loanloom.functions.messages import delta_label
from loanloom.functions.money import MONEY_TOTAL, null_to_zero
from loanloom.operators.branch_totals import aggregate_by_branch
from loanloom.operators.keyed import refresh_columns
from loanloom.plans.board.disbursements import get_todays_board_loans
from loanloom.plans.loanbook import board_aggregates
from loanloom.session import materialize
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.store import Store, TableSpec
from loanloom.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

_METRICS_SCHEMA = """loan_count bigint, loan_amount decimal(28,2), delta_count bigint,
    delta_amount decimal(28,2), delta_label string"""

# The user-facing board. Externally added columns, such as goals, are preserved.
LIVE_BOARD = TableSpec(
    "live_board",
    f"""branch string, branch_name string, board_date date, period string, {_METRICS_SCHEMA},
    updated_at timestamp_ntz""",
    open_ended=True,
)
PUBLISHED_BOARDS = TableSpec(
    "published_boards",
    f"board_date date, published_at timestamp_ntz, branch string, {_METRICS_SCHEMA}",
    partition_by="board_date",
)


def board_publish(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    run_at: datetime | None = None,
) -> DataFrame:
    """Publish the board's changes up to ``run_at``, and return all of the day's published boards.

    The job need not run at every refresh: all refreshes since the last published board are
    computed in one batch. If ``run_at`` is omitted, the whole day is processed.
    """
    store = Store(spark, out)
    live_table = store.table(LIVE_BOARD)
    history_table = store.table(PUBLISHED_BOARDS)
    published = history_table.read([settings.as_of])
    last_published_at = _get_last_published_at(published)

    start_time = datetime.combine(settings.as_of, settings.first_refresh)
    if last_published_at:
        start_time = last_published_at + timedelta(seconds=settings.refresh_seconds)
        published = published.filter(
            col("published_at") == timestamp_ntz_lit(last_published_at)
        )
    end_time = min(
        run_at or datetime.max, datetime.combine(settings.as_of, settings.last_refresh)
    )

    loans = get_todays_board_loans(open_tables(spark, source), settings)
    changes = materialize(
        _get_changed_boards(_boards(loans, start_time, end_time, settings), published)
    )
    changes = changes.withColumn("board_date", lit(settings.as_of))

    if latest_change_at := _get_last_published_at(changes):
        latest_board = (
            changes.filter(col("published_at") == timestamp_ntz_lit(latest_change_at))
            .withColumnRenamed("published_at", "updated_at")
            .withColumn("branch_name", branch_name(col("branch"), settings))
            .withColumn("period", lit(settings.period))
        )
        live_table.replace(refresh_columns(live_table.read(), latest_board, "branch"))
        # Append to the history last, so a failed publish is retried on the next run.
        history_table.append(changes)
        log.info("published the board of %s", latest_change_at)
    return history_table.read([settings.as_of]).drop("board_date")


def delta_columns(window: WindowSpec) -> dict[str, Column]:
    """Return count and amount deltas from the previous row in ``window`` (0 for the first row)."""

    def delta(col_name: str) -> Column:
        return null_to_zero(col(col_name) - lag(col_name).over(window))

    return {
        "delta_count": delta("loan_count"),
        "delta_amount": delta("loan_amount").cast(MONEY_TOTAL),
    }


def _get_last_published_at(boards: DataFrame) -> datetime | None:
    return boards.agg(F.max("published_at")).first()[0]


def _boards(
    loans: DataFrame, start_time: datetime, end_time: datetime, settings: Settings
) -> DataFrame:
    """Build a full board snapshot at ``start_time`` and at each later refresh with a new loan."""
    next_refresh = ceil_to_interval(col("posted_at"), settings.refresh_seconds)
    # A placeholder row ensures the first refresh is emitted even if it has no loans.
    placeholder = loans.sparkSession.range(1).select(
        lit(settings.branches[0]).alias("branch")
    )
    loans_with_refresh = (
        loans.unionByName(placeholder, allowMissingColumns=True)
        .withColumn(
            "published_at", greatest(next_refresh, timestamp_ntz_lit(start_time))
        )
        .filter(col("published_at") <= timestamp_ntz_lit(end_time))
    )
    aggregates = board_aggregates()
    # After this aggregation there is one row per branch and refresh, regardless of loan volume.
    per_refresh = aggregate_by_branch(
        loans_with_refresh, aggregates, settings, by=["published_at"], grand_total=True
    )
    cumulative_window = Window.partitionBy("branch").orderBy("published_at")
    return per_refresh.select(
        "published_at",
        "branch",
        *(F.sum(name).over(cumulative_window).alias(name) for name in aggregates),
    )


def _get_changed_boards(boards: DataFrame, last_published: DataFrame) -> DataFrame:
    """Return the board snapshots that differ from the previous one, with their deltas."""
    branch_window = Window.partitionBy("branch").orderBy("published_at")
    timeline = boards.withColumn("is_new", lit(True)).unionByName(
        last_published.select(*boards.columns, lit(False).alias("is_new"))
    )
    has_changed = (
        (col("delta_count") != 0) | (col("delta_amount") != 0) | col("is_first")
    )
    return (
        timeline.withColumns(
            {
                **delta_columns(branch_window),
                "is_first": row_number().over(branch_window) == 1,
            }
        )
        .withColumn(
            "changed", bool_or(has_changed).over(Window.partitionBy("published_at"))
        )
        .filter(col("is_new") & col("changed"))
        .withColumn("delta_label", delta_label(col("delta_count"), col("delta_amount")))
        .drop("is_new", "is_first", "changed")
    )
