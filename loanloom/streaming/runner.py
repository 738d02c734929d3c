"""Run streaming queries that write to stored tables and keep all their state in those tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanloom.functions.dates import is_after_bookmark, timestamp_ntz_lit
from loanloom.session import materialize
from loanloom.sources.arrivals import detect_arrivals
from loanloom.sources.files import Folder
from loanloom.sources.store import Store, Table
from loanloom.sources.tables import open_tables, stream_table

BatchHandler = Callable[[DataFrame, int], None]
SnapshotHandler = Callable[[DataFrame, date | None], None]


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and input options for a streaming query."""

    # Trigger interval, such as "2 minutes". If unset, the query stops after the available data.
    every: str | None = None
    # Maximum files per micro-batch, in modification time order. Defaults to all available files.
    files_per_batch: int | None = None
    # By default, a partial snapshot (poll or read) is processed immediately and the result is
    # corrected when the rest arrives. If set, the latest snapshot is deferred until a newer one
    # arrives or its timestamp is written to the <table>.complete marker file next to the table.
    split_snapshots: bool = False


UNTIL_IDLE = StreamOptions()


class SnapshotSource(NamedTuple):
    """A source table filtered by ``wanted``, where rows sharing ``taken_at`` form one snapshot."""

    source: str
    table: str
    taken_at: str
    wanted: Column | str = "true"


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    store: Store,
    name: str,
    options: StreamOptions,
) -> None:
    """Call ``handler`` for each micro-batch. After a failure, the last batch is replayed."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{store.path}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_snapshot_stream(
    snapshots: SnapshotSource,
    handler: SnapshotHandler,
    store: Store,
    name: str,
    options: StreamOptions,
) -> None:
    """Call ``handler(df, None)`` with snapshots newer than those already processed.

    When late data arrives, the handler receives all snapshots so far and the earliest affected
    date, and must recompute its result. Any call may be retried, so it must be idempotent.
    """
    source, table, timestamp_col, predicate = snapshots
    spark = store.spark
    progress = store.progress(name)

    def process_snapshots(df: DataFrame) -> None:
        previous_ledger = progress.notes.get("ledger", {})
        ledger, late_from = detect_arrivals(df, timestamp_col, previous_ledger)
        if late_from or ledger["through"] != previous_ledger.get("through"):
            new_rows = df.filter(
                is_after_bookmark(timestamp_col, previous_ledger.get("through"))
            )
            handler(df if late_from else new_rows, late_from)
            progress.record(ledger=ledger)

    def read_source() -> DataFrame:
        return open_tables(spark, source)[table].filter(predicate)

    def process_batch(batch: DataFrame, _: int) -> None:
        if bookmark := progress.notes.get("ledger", {}).get("through"):
            min_ts, max_ts = batch.agg(
                F.min(timestamp_col), F.max(timestamp_col)
            ).first()
            if min_ts and min_ts <= (bookmark_ts := datetime.fromisoformat(bookmark)):
                batch = read_source().filter(
                    col(timestamp_col) <= timestamp_ntz_lit(max(max_ts, bookmark_ts))
                )
        process_snapshots(batch)

    def process_complete_snapshots(*_: object) -> None:
        # Read the marker before listing files, so it never covers a file missing from the listing.
        folder = Folder(spark, source)
        marker = f"{table}.complete"
        complete_through = (
            folder.read_text(marker).strip() if folder.exists(marker) else None
        )
        df = read_source()
        if max_ts := df.agg(F.max(timestamp_col)).first()[0]:
            is_pending = (
                col(timestamp_col) == timestamp_ntz_lit(max_ts)
            ) & is_after_bookmark(timestamp_col, complete_through)
            process_snapshots(df.filter(~is_pending))

    stream = stream_table(spark, source, table, options.files_per_batch).filter(
        predicate
    )
    batch_handler = (
        process_complete_snapshots if options.split_snapshots else process_batch
    )
    run_stream(stream, batch_handler, store, name, options)
    if options.split_snapshots:
        process_complete_snapshots()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Check the table's ``batch`` metadata to see if a replayed batch was already committed."""
    return table.notes.get("batch", -1) >= batch_id


def merge_periods(
    table: Table,
    batch: DataFrame,
    batch_id: int,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the affected periods with ``merge(stored, batch)``, exactly once per batch."""
    if is_batch_committed(table, batch_id):
        return
    periods = []
    if table.exists:
        batch = materialize(batch)
        periods = [row.period for row in batch.select("period").distinct().collect()]
        if not periods:
            return
    table.replace_partitions(merge(table.read(periods), batch), batch=batch_id)
    table.discard_superseded()
