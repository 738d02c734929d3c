"""Orchestrate a collections run, from ingesting promises to publishing the branch sheets."""

import logging
from collections.abc import Callable
from datetime import datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from loanloom.functions.branches import is_known_branch
from loanloom.functions.dates import (
    timestamp_ntz_lit,
    parse_partition_time,
    format_partition_time,
)
from loanloom.functions.messages import tag_warned_member
from loanloom.models import Model
from loanloom.operators.fingerprint import unordered_fingerprint
from loanloom.plans.collections.annotations import promise_and_alert
from loanloom.plans.collections.feed import publish_feeds
from loanloom.plans.collections.payment_log import (
    PAYMENT_LOG,
    describe_payments,
    log_payments,
    exclude_logged_payments,
)
from loanloom.plans.collections.polls import (
    WORKLIST_SCHEMA,
    Worklist,
    derive_payments,
    find_first_worklist,
    get_poll_times,
)
from loanloom.plans.collections.promises import save_promises
from loanloom.plans.collections.rescue import rescue_promises
from loanloom.plans.collections.tabs import CollectionTabs
from loanloom.plans.collections.worklist import (
    ARREARS_WORKLIST,
    store_worklist,
    worklist_rows,
)
from loanloom.plans.loanbook import deduplicate_snapshots
from loanloom.plans.warning.alerts import ALERT_LIST, early_warning_alerts
from loanloom.session import run_concurrently, materialize_with_metrics
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.branch_sheets import BranchSheets
from loanloom.sources.schemas import conform_to_schema, create_empty_df
from loanloom.sources.store import Store, Table, TableSpec
from loanloom.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

# One partition per run, so a rerun can still read the preceding worklist.
PAST_WORKLISTS = TableSpec(
    "past_worklists", f"run string, {WORKLIST_SCHEMA}", partition_by="run"
)

ALERT_SHEETS = TableSpec(
    "alert_sheets",
    """branch string, line bigint, note_id string, account_id string, member string,
    officer string, balance decimal(18,2), probability double, risk_label string""",
)

_SUMMARY_SCHEMA = """section string, branch string, note_id string, balance decimal(18,2),
    paid decimal(18,2), promise string, promise_date string, warned boolean"""


def collections_cycle(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    model: Model | None = None,
    run_at: datetime | None = None,
    trust_empty: bool = False,
) -> DataFrame:
    """Refresh the alerts, save promises, log payments and publish the worklists."""
    tables = open_tables(spark, source)
    store = Store(spark, out)
    scoring_options = {"settings": settings, "model": model, "catch_up": True}
    score = partial(early_warning_alerts, spark, tables, store.path, **scoring_options)
    run_options = {"settings": settings, "run_at": run_at, "trust_empty": trust_empty}
    return run_collections(spark, tables, store.path, score=score, **run_options)


def run_collections(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    run_at: datetime | None = None,
    trust_empty: bool = False,
    score: Callable[[], object] = lambda: None,
) -> DataFrame:
    """Save promises, log payments since the last run and publish each branch's sheets.

    Promises come from snapshots of the collections workbook and from manual edits to the published
    files. ``score`` is an optional callback that refreshes the alerts concurrently.

    The result contains the published rows in section 'worklist' and the payments in 'full' and
    'partial'. The run timestamp is ``run_at``, which defaults to the last second of the day.
    Reruns are idempotent, even after a partial failure, but a changed worklist counts as a new run
    even with the same timestamp. An empty worklist is treated as a failed extract and ends the
    run, unless ``trust_empty`` is set to allow for every note having been paid.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out)
    requested_run_at, run_at = run_at, run_at or settings.day_end.replace(microsecond=0)
    cutoff = run_at.replace(microsecond=time.max.microsecond)
    history_table = store.table(PAST_WORKLISTS)

    def ingest_promises() -> None:
        save_promises(tables["sheet_rows"], store, cutoff, settings)
        rescue_promises(store, settings, requested_run_at)

    previous, *_ = run_concurrently(
        spark,
        lambda: _get_previous_worklist(tables, history_table, run_at, settings),
        ingest_promises,
        score,
    )
    promises, alerts = promise_and_alert(store, cutoff)
    worklist, (row_count, fingerprint) = materialize_with_metrics(
        _annotate_worklist(worklist_rows(tables, settings, promises, alerts)),
        count("*"),
        unordered_fingerprint("note_id", "balance"),
    )
    if not row_count and not trust_empty:
        log.warning("the worklist is empty; nothing was published")
        return create_empty_df(spark, _SUMMARY_SCHEMA)

    if run_number := _get_run_number(store, run_at, fingerprint):
        run_at += timedelta(microseconds=run_number)
        previous = _get_previous_worklist(tables, history_table, run_at, settings)
    balances = worklist.groupBy("note_id").agg(F.max("balance").alias("remaining"))
    detected_payments = derive_payments(
        previous.notes.join(balances, "note_id", "left"), timestamp_ntz_lit(run_at)
    )
    detected_payments = _annotate_worklist(
        detected_payments.join(*promises).join(*alerts)
    )
    payments, (payment_count,) = materialize_with_metrics(detected_payments, count("*"))

    enriched_payments = describe_payments(payments, tables["members"])
    logged_count, *_ = run_concurrently(
        spark,
        lambda: _log_and_publish_payments(
            enriched_payments, previous.taken_at, store, settings
        ),
        lambda: _publish_worklist(worklist, store, settings),
        lambda: _publish_alerts(store, settings),
    )
    # Save this last: until it is written, a new run still compares against the previous worklist.
    _save_run_worklist(worklist, history_table, run_at)
    log.info(
        "found %d payments, %d of them new to the log", payment_count, logged_count
    )

    published = worklist.filter(is_known_branch(col("branch"), settings))
    summary = published.withColumn("section", lit("worklist")).unionByName(
        payments.withColumnsRenamed({"kind": "section", "remaining": "balance"}),
        allowMissingColumns=True,
    )
    return conform_to_schema(summary, _SUMMARY_SCHEMA)


def _get_run_number(store: Store, run_at: datetime, mark: str) -> int:
    """Record and return the zero-based sequence number among runs with the same timestamp.

    The number increments only when the worklist fingerprint ``mark`` changes.
    """
    progress = store.progress("collections")
    run_key = format_partition_time(run_at)
    run_number, last_mark = progress.notes.get(run_key, (0, mark))
    run_number += mark != last_mark
    progress.record(**{run_key: [run_number, mark]})
    return run_number


def _get_previous_worklist(
    tables: Tables, history_table: Table, run_at: datetime, settings: Settings
) -> Worklist:
    """Return the latest worklist before ``run_at``, from an earlier run or a more recent poll."""
    last_run = [
        partition
        for partition in history_table.partitions
        if partition < format_partition_time(run_at)
    ][-1:]
    last_run_at = parse_partition_time(last_run[0]) if last_run else datetime.min
    poll_times = [
        polled_at
        for polled_at in get_poll_times(tables, last_run_at)
        if polled_at < run_at
    ]
    polled_worklist = find_first_worklist(tables, reversed(poll_times), settings)
    return polled_worklist or Worklist(last_run_at, history_table.read(last_run))


def _save_run_worklist(
    worklist: DataFrame, history_table: Table, run_at: datetime
) -> None:
    """Save this run's worklist and drop all earlier partitions except the most recent."""
    run_key = format_partition_time(run_at)
    expired_partitions = [
        partition for partition in history_table.partitions if partition < run_key
    ][:-1]
    deduplicated = deduplicate_snapshots(
        worklist.withColumn("polled_at", timestamp_ntz_lit(run_at)), per="polled_at"
    )
    history_table.replace_partitions(
        deduplicated.withColumn("run", lit(run_key)), [run_key, *expired_partitions]
    )


def _annotate_worklist(rows: DataFrame) -> DataFrame:
    flagged = rows.withColumn("warned", col("first_alert").isNotNull())
    return flagged.fillna("", ["promise", "promise_date"])


def _log_and_publish_payments(
    payments: DataFrame, since: datetime, store: Store, settings: Settings
) -> int:
    payment_log = store.table(PAYMENT_LOG)
    logged_count = log_payments(
        exclude_logged_payments(payments, payment_log, since), payment_log
    )
    publish_feeds(
        payment_log.read([settings.yesterday, settings.as_of]), store, settings
    )
    return logged_count


def _publish_worklist(worklist: DataFrame, store: Store, settings: Settings) -> None:
    tagged = worklist.withColumn(
        "member", tag_warned_member(col("member"), col("warned"))
    )
    CollectionTabs(store, settings).publish_worklist(tagged)
    # If reports read the worklist as a table, keep that table in sync with the tabs.
    if store.table(ARREARS_WORKLIST).exists:
        store_worklist(worklist, store, settings)


def _publish_alerts(store: Store, settings: Settings) -> int:
    sheets = BranchSheets(store, ALERT_SHEETS, settings)
    return sheets.publish(
        store.table(ALERT_LIST).read(), [desc("probability"), "note_id"]
    )
