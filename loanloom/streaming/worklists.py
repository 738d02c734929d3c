"""Collections streams: payments and worklist stays from polls, promises from sheet reads.

A note that is missing from a poll produces no event for a keyed stateful operator. These streams
therefore diff full snapshots with joins and windows, and persist their state in tables. Late or
partially late snapshots trigger reprocessing, so the result matches a batch run over all rows.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from loanloom.functions.dates import (
    is_after_bookmark,
    timestamp_ntz_lit,
    format_partition_time,
)
from loanloom.functions.money import null_to_zero
from loanloom.operators.keyed import keep_latest_per_key
from loanloom.plans.collections.payment_log import log_payments
from loanloom.plans.collections.polls import (
    WORKLIST_SCHEMA,
    detect_payments,
    get_listed_notes,
    build_poll_calendar,
    get_worklists_since,
)
from loanloom.plans.collections.promises import COLLECTIONS, promises_per_read
from loanloom.session import materialize
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.store import Store, Table, TableSpec
from loanloom.sources.tables import Tables, open_tables
from loanloom.streaming.runner import (
    UNTIL_IDLE,
    SnapshotSource,
    StreamOptions,
    run_snapshot_stream,
)

LAST_WORKLIST = TableSpec("last_worklist", WORKLIST_SCHEMA)
STREAMED_PAYMENTS = TableSpec(
    "streamed_payments",
    """polled_at timestamp_ntz, note_id string, detected date, branch string, kind string,
    paid decimal(18,2), remaining decimal(18,2)""",
    partition_by="detected",
)
# Open stays share one partition, the only one read back as state. Closed ones are partitioned by batch.
WORKLIST_STAYS = TableSpec(
    "worklist_stays",
    """shelf string, note_id string, entered_at timestamp_ntz, last_seen timestamp_ntz,
    left_at timestamp_ntz, polls int, entry_balance decimal(18,2), last_balance decimal(18,2)""",
    partition_by="shelf",
)
# Likewise, the open partition holds a copy of each note's latest version; changes are partitioned by batch.
PROMISE_CHANGES = TableSpec(
    "promise_changes",
    """shelf string, note_id string, version int, changed_at timestamp_ntz, promise string,
    promise_date string, previous_date string""",
    partition_by="shelf",
)

OPEN_PARTITION = "open"


def payment_stream(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    options: StreamOptions = UNTIL_IDLE,
) -> DataFrame:
    """Diff each incoming worklist against the previous one, and log each payment exactly once."""
    store = Store(spark, out)
    state_table = store.table(LAST_WORKLIST)
    payments_table = store.table(STREAMED_PAYMENTS)

    def process_batch(polls_df: DataFrame, reprocess_from: date | None) -> None:
        tables = open_tables(spark, source).replacing(arrears_polls=polls_df)
        if reprocess_from:
            stale_partitions = [
                day
                for day in payments_table.partitions
                if day >= reprocess_from.isoformat()
            ]
            payments_table.replace_partitions(payments_table.read([]), stale_partitions)
            worklists_df = get_worklists_since(tables, reprocess_from, settings)
        else:
            new_worklists_df = _load_worklists_after(
                state_table.notes.get("last_poll"), tables, settings
            )
            worklists_df = state_table.read().unionByName(new_worklists_df)
        log_payments(
            detect_payments(worklists_df), payments_table, details=("paid", "remaining")
        )
        # Update state only after logging, so a retry after a crash detects the same payments again.
        last_poll = worklists_df.agg(F.max("polled_at")).first()[0] or datetime.min
        latest_df = worklists_df.filter(
            col("polled_at") == timestamp_ntz_lit(last_poll)
        )
        state_table.replace(latest_df, last_poll=last_poll.isoformat())
        state_table.discard_superseded()

    snapshot_source = SnapshotSource(source, "arrears_polls", "polled_at")
    run_snapshot_stream(
        snapshot_source, process_batch, store, STREAMED_PAYMENTS.name, options
    )
    return payments_table.read()


def worklist_stay_stream(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    options: StreamOptions = UNTIL_IDLE,
) -> DataFrame:
    """Track each note's stays (runs of consecutive polls) on the worklist, including open ones."""
    store = Store(spark, out)
    stays_table = store.table(WORKLIST_STAYS)

    def process_batch(polls_df: DataFrame, reprocess_from: date | None) -> None:
        tables = open_tables(spark, source).replacing(arrears_polls=polls_df)
        open_stays_df, bookmark, write = _restore_state(stays_table, reprocess_from)
        worklists_df = _load_worklists_after(bookmark, tables, settings)
        if last_poll := _get_max_timestamp(polls_df, "polled_at", bookmark):
            partition = when(col("left_at").isNull(), OPEN_PARTITION).otherwise(
                format_partition_time(last_poll)
            )
            stays_df = _extend_stays(open_stays_df, worklists_df).withColumn(
                "shelf", partition
            )
            write(stays_df, through=last_poll.isoformat())
            stays_table.discard_superseded()

    snapshot_source = SnapshotSource(source, "arrears_polls", "polled_at")
    run_snapshot_stream(
        snapshot_source, process_batch, store, WORKLIST_STAYS.name, options
    )
    return stays_table.read().drop("shelf")


def promise_changes_stream(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    options: StreamOptions = UNTIL_IDLE,
) -> DataFrame:
    """Build a change feed of new and updated promises from snapshots of the branch tabs."""
    store = Store(spark, out)
    changes_table = store.table(PROMISE_CHANGES)

    def process_batch(reads_df: DataFrame, reprocess_from: date | None) -> None:
        current_df, bookmark, write = _restore_state(changes_table, reprocess_from)
        if last_read := _get_max_timestamp(reads_df, "read_at", bookmark):
            promises_df = promises_per_read(
                reads_df.filter(is_after_bookmark("read_at", bookmark)), settings
            )
            changes_df = materialize(
                _build_promise_versions(current_df, promises_df).select(
                    current_df.columns
                )
            )
            latest_df = keep_latest_per_key(
                current_df.unionByName(changes_df), ["note_id"], ["version"]
            )
            output_df = latest_df.withColumn("shelf", lit(OPEN_PARTITION)).unionByName(
                changes_df.withColumn("shelf", lit(format_partition_time(last_read)))
            )
            write(output_df, through=last_read.isoformat())
            changes_table.discard_superseded()

    snapshot_source = SnapshotSource(
        source, "sheet_rows", "read_at", col("book") == COLLECTIONS
    )
    run_snapshot_stream(
        snapshot_source, process_batch, store, PROMISE_CHANGES.name, options
    )
    return changes_table.read(set(changes_table.partitions) - {OPEN_PARTITION}).drop(
        "shelf"
    )


def _restore_state(
    table: Table, reprocess_from: date | None
) -> tuple[DataFrame, str | None, Callable]:
    """Return the open partition, its bookmark and a write function; late data forces a full rebuild."""
    if reprocess_from:
        return table.read([]), None, table.replace
    return (
        table.read([OPEN_PARTITION]),
        table.notes.get("through"),
        table.replace_partitions,
    )


def _get_max_timestamp(
    df: DataFrame, column: str, bookmark: str | None
) -> datetime | None:
    return df.filter(is_after_bookmark(column, bookmark)).agg(F.max(column)).first()[0]


def _load_worklists_after(
    last_poll: str | None, tables: Tables, settings: Settings
) -> DataFrame:
    new_polls_df = tables["arrears_polls"].filter(
        is_after_bookmark("polled_at", last_poll)
    )
    return materialize(get_listed_notes(new_polls_df, tables["officers"], settings))


def _extend_stays(open_stays_df: DataFrame, worklists_df: DataFrame) -> DataFrame:
    """Merge open stays and new worklist rows into runs of consecutive polls."""
    segments_df = open_stays_df.withColumnRenamed("last_seen", "polled_at").unionByName(
        worklists_df.select(
            "note_id",
            "polled_at",
            col("polled_at").alias("entered_at"),
            lit(1).alias("polls"),
            col("balance").alias("entry_balance"),
            col("balance").alias("last_balance"),
        ),
        allowMissingColumns=True,
    )
    # Gaps and islands: poll number minus row number is constant across consecutive polls.
    history_window = Window.partitionBy("note_id").orderBy("polled_at")
    stay_id = col("poll_no") - row_number().over(history_window)
    return (
        segments_df.join(build_poll_calendar(segments_df), "polled_at")
        .withColumn("stay", stay_id)
        .groupBy("note_id", "stay")
        .agg(
            F.min("entered_at").alias("entered_at"),
            F.max("polled_at").alias("last_seen"),
            max_by("next_poll", "polled_at").alias("left_at"),
            F.sum("polls").alias("polls"),
            min_by("entry_balance", "polled_at").alias("entry_balance"),
            max_by("last_balance", "polled_at").alias("last_balance"),
        )
    )


def _build_promise_versions(current_df: DataFrame, promises_df: DataFrame) -> DataFrame:
    """Return each note's new or changed promises, continuing the version numbers in ``current_df``."""
    note_window = Window.partitionBy("note_id")
    history_window = note_window.orderBy(asc_nulls_last("version"), "changed_at")
    tracked_fields = struct("promise", "promise_date")
    return (
        promises_df.withColumnRenamed("read_at", "changed_at")
        .unionByName(current_df, allowMissingColumns=True)
        .withColumns(
            {
                "differs": ~tracked_fields.eqNullSafe(
                    lag(tracked_fields).over(history_window)
                ),
                "previous_date": lag("promise_date").over(history_window),
                "emitted": null_to_zero(F.max("version").over(note_window)),
            }
        )
        .filter(col("version").isNull() & col("differs"))
        .withColumn("version", col("emitted") + row_number().over(history_window))
    )
