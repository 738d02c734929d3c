"""Build the daily boards from a change feed of entered, corrected and cancelled loans.

Change events carry no before-image, so the state holds the latest event of each type per loan, and
the days affected by a micro-batch are recomputed from it. Only changes made by the end of a day
apply to it. Once the feed advances past a day, its loan state is evicted and only its board remains.
"""

import logging
import os
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    collect_set,
    count_if,
    lit,
    struct,
    trim,
    when,
)

from loanloom.functions.dates import to_day
from loanloom.functions.money import sum_money, total
from loanloom.operators.branch_totals import aggregate_by_branch
from loanloom.operators.keyed import keep_latest_per_key
from loanloom.plans.loanbook import LOAN_KEY, get_board_officers, has_board_product
from loanloom.session import materialize_with_metrics
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.schemas import conform_to_schema
from loanloom.sources.store import Store, TableSpec
from loanloom.sources.tables import Source, open_tables, stream_files
from loanloom.streaming.grant_days import is_on_days, overwrite_days, join_placements
from loanloom.streaming.runner import (
    UNTIL_IDLE,
    StreamOptions,
    is_batch_committed,
    run_stream,
)

log = logging.getLogger(__name__)

# Values of ``change``, in the order they are applied when timestamps tie.
ENTERED, CORRECTED, CANCELLED = KINDS = "entered", "corrected", "cancelled"
CHANGE_SCHEMA = """note_id string, account_id string, granted_at timestamp_ntz,
    changed_at timestamp_ntz, change string, amount decimal(18,2), product_code string"""

CORRECTED_BOARDS = TableSpec(
    "corrected_boards",
    """period string, board_date date, branch string, loan_count bigint, loan_amount decimal(28,2),
    cancelled_count bigint""",
    partition_by="period",
)
OPEN_CHANGES = TableSpec(
    "open_loan_changes", f"{CHANGE_SCHEMA}, board_date date", partition_by="board_date"
)
UNAPPLIED_CHANGES = TableSpec(
    "unapplied_loan_changes", f"{CHANGE_SCHEMA}, reason string"
)

_MIN_GRANT_DATE = "1600-01-01"


def board_corrections_stream(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    changes: DataFrame | str | os.PathLike,
    settings: Settings = DEFAULTS,
    options: StreamOptions = UNTIL_IDLE,
    grace_days: int = 0,
) -> DataFrame:
    """Maintain the daily boards as loans are entered, corrected and cancelled.

    ``changes`` is a stream matching ``CHANGE_SCHEMA``, or a directory that receives Parquet files
    with that schema. A correction carries the new amount, and a product only if that also changed.
    A cancelled loan can be re-entered. Changes made after the loan's grant date are ignored.

    A day's state is retained until the feed is ``grace_days`` past it. If a change arrives after
    that, a directory source is re-read for that day. A stream cannot be re-read, so the change is
    quarantined in ``unapplied_loan_changes``, as is any change with a missing key, a missing
    timestamp or an unknown type. A change dated after both today and ``settings.as_of`` does not
    advance the watermark.
    """
    store = Store(spark, out)
    feed_dir = None if isinstance(changes, DataFrame) else str(changes)
    if feed_dir:
        changes = stream_files(spark, feed_dir, CHANGE_SCHEMA, options.files_per_batch)
    updater = _BoardUpdater(
        store, source, settings, feed_dir, timedelta(days=grace_days)
    )
    run_stream(
        _normalize_changes(changes),
        updater.apply,
        store,
        CORRECTED_BOARDS.name,
        options,
    )
    return store.table(CORRECTED_BOARDS).read().drop("period")


@dataclass(frozen=True)
class _BoardUpdater:
    store: Store
    source: Source
    settings: Settings
    feed_folder: str | None
    grace: timedelta

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.store.spark
        state = self.store.table(OPEN_CHANGES)
        if is_batch_committed(state, batch_id):
            return
        # Ignore future dates, or one mistyped year would advance the watermark irreversibly.
        change_date = to_day("changed_at")
        today = max(self.settings.as_of, date.today())
        batch, (days, max_change_date, malformed_count) = materialize_with_metrics(
            batch,
            collect_set(when(_is_applicable_change(), col("board_date"))),
            F.max(when(_is_valid_change() & (change_date <= today), change_date)),
            count_if(~_is_valid_change()),
        )
        watermark = date.fromisoformat(state.notes.get("open_from", _MIN_GRANT_DATE))
        evicted_days = [day for day in days if day < watermark]
        unrecoverable_days = [] if self.feed_folder else evicted_days
        if unrecoverable_days or malformed_count:
            self._set_aside(batch, unrecoverable_days, batch_id)

        days = [day for day in days if day not in unrecoverable_days]
        new_changes = batch.filter(
            _is_applicable_change() & (col("board_date") >= watermark)
        )
        changes = state.read(days).unionByName(new_changes)
        if evicted_days and self.feed_folder:
            feed = _normalize_changes(
                spark.read.schema(CHANGE_SCHEMA).parquet(self.feed_folder)
            )
            changes = changes.unionByName(
                feed.filter(
                    _is_applicable_change() & is_on_days("granted_at", evicted_days)
                )
            )
        if days:
            overwrite_days(
                self.store.table(CORRECTED_BOARDS), days, self._boards(changes, days)
            )

        # Commit the state last, so a batch replayed after an earlier failure yields the same boards.
        watermark = (
            max(watermark, max_change_date - self.grace)
            if max_change_date
            else watermark
        )
        open_changes = changes.filter(col("board_date") >= watermark)
        state.replace_partitions(
            keep_latest_per_key(
                open_changes,
                [*LOAN_KEY, "change", "product_code"],
                ["changed_at", "amount"],
            ),
            [day for day in state.partitions if day < watermark.isoformat()],
            batch=batch_id,
            open_from=watermark.isoformat(),
        )
        state.discard_superseded()

    def _boards(self, changes: DataFrame, days: list[date]) -> DataFrame:
        tables = open_tables(self.store.spark, self.source)
        settings = self.settings
        active_copies = when(~col("cancelled"), col("copies"))
        aggregates = {
            "loan_count": total(active_copies),
            "loan_amount": sum_money(col("amount") * active_copies),
            "cancelled_count": total(when(col("cancelled"), col("copies"))),
        }
        officer_totals = (
            join_placements(
                _apply_loan_changes(changes).filter(has_board_product(settings)),
                tables,
                days,
            )
            .groupBy("period", "board_date", "officer_id")
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
            .join(get_board_officers(tables["officers"], settings), "officer_id")
        )
        sums = {name: F.sum(name) for name in aggregates}
        group_keys = ["period", "board_date"]
        return aggregate_by_branch(
            officer_totals, sums, settings, by=group_keys, grand_total=True
        )

    def _set_aside(
        self, batch: DataFrame, late_days: list[date], batch_id: int
    ) -> None:
        is_late = _is_applicable_change() & is_on_days("granted_at", late_days)
        reason = when(~_is_valid_change(), "malformed").when(is_late, "late")
        table = self.store.table(UNAPPLIED_CHANGES)
        if not is_batch_committed(table, batch_id):
            rejected = batch.withColumn("reason", reason).dropna(subset="reason")
            log.warning(
                "set %d loan changes aside", table.append(rejected, batch=batch_id)
            )


def _apply_loan_changes(changes: DataFrame) -> DataFrame:
    """Reduce change events to the current state of each entered loan."""
    change_type = col("change")
    sort_key = struct(
        "changed_at", array_position(lit(list(KINDS)), change_type).alias("step")
    )

    def latest_value(name: str, condition: Column) -> Column:
        return F.max(when(condition, struct(sort_key.alias("moment"), name)))[
            name
        ].alias(name)

    loans = changes.groupBy(*LOAN_KEY, "board_date").agg(
        bool_or(change_type == ENTERED).alias("entered"),
        latest_value("amount", change_type != CANCELLED),
        latest_value(
            "product_code", (change_type != CANCELLED) & col("product_code").isNotNull()
        ),
        latest_value("change", change_type != CORRECTED),
    )
    return loans.filter("entered").withColumn("cancelled", change_type == CANCELLED)


def _normalize_changes(changes: DataFrame) -> DataFrame:
    derived_columns = {"note_id": trim("note_id"), "board_date": to_day("granted_at")}
    return conform_to_schema(changes, CHANGE_SCHEMA).withColumns(derived_columns)


def _is_valid_change() -> Column:
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in (*LOAN_KEY, "changed_at", "change")
    )
    return F.expr(not_null_sql) & col("change").isin(*KINDS)


def _is_applicable_change() -> Column:
    return _is_valid_change() & (to_day("changed_at") <= col("board_date"))
