"""Recover collectors' edits from the published tabs using a three-way merge.

A *pair* is a promise and its date. Each note has three versions: the published pair, the pair
currently in its tab, and the stored pair, which a newer read may have updated. The tab's pair is
applied only if it differs from the published one, so unedited cells never overwrite stored values.
Missing tabs, removed rows and pairs with both cells cleared are ignored, not treated as deletes.
"""

import logging
from datetime import datetime, time, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from loanloom.functions.dates import (
    timestamp_ntz_lit,
    parse_partition_time,
    format_partition_time,
)
from loanloom.operators.keyed import keep_latest_per_key
from loanloom.plans.collections.promises import (
    PROMISES,
    PROMISES_BY_READ,
    merge_typed,
    stored_promises,
    typed_promises,
)
from loanloom.plans.collections.tabs import CollectionTabs
from loanloom.session import materialize_with_metrics
from loanloom.settings import Settings
from loanloom.sources.resaved_files import normalize_lossy_text
from loanloom.sources.store import Store, TableSpec

log = logging.getLogger(__name__)

# Write-ahead log of every pair recovered from a tab and the pair it replaced, written before the
# promises table is updated. Partitions are named <current publication>-<sequence number>-<time>.
RESCUED_PROMISES = TableSpec(
    "rescued_promises",
    """rescue string, publication bigint, read_at timestamp_ntz, tab string, row_no bigint,
    note_id string, promise string, promise_date string, replaced_promise string,
    replaced_promise_date string, conflict boolean""",
    partition_by="rescue",
)

_PUBLISHED_NOTE_KEY = ["publication", "note_id"]


def rescue_promises(
    store: Store, settings: Settings, run_at: datetime | None = None
) -> int:
    """Store the pairs edited since the tabs were published and return their count.

    Edits are timestamped at ``run_at`` (by default the start of the day), but always after every
    stored read, so they override existing values and can be overridden by a later read.
    """
    _merge_rescued_promises(store)
    tabs = CollectionTabs(store, settings)
    day_start = datetime.combine(max(settings.as_of, tabs.published_on), time.min)
    read_partitions = store.table(PROMISES_BY_READ).partitions
    after_last_read = [
        parse_partition_time(partition) + timedelta(microseconds=1)
        for partition in read_partitions[-1:]
    ]
    return _take(
        tabs, store, settings, max(day_start, run_at or day_start, *after_last_read)
    )


def confirm_promises(store: Store, settings: Settings, read_at: datetime) -> int:
    """Store every pair in the tabs, edited or not, as of ``read_at`` and return their count."""
    _merge_rescued_promises(store)
    return _take(
        CollectionTabs(store, settings), store, settings, read_at, every_pair=True
    )


def _take(
    tabs: CollectionTabs,
    store: Store,
    settings: Settings,
    read_at: datetime,
    every_pair: bool = False,
) -> int:
    folders = tabs.open_publications()
    rescue_log = store.table(RESCUED_PROMISES)
    if not folders:
        return 0
    # Use the last rescued pair as the baseline, or the same edit would be reapplied on every run.
    prior_rescues_df = rescue_log.read(
        name for name in rescue_log.partitions if name >= f"{min(folders):06d}"
    )
    last_rescued_df = keep_latest_per_key(
        prior_rescues_df, _PUBLISHED_NOTE_KEY, ["rescue"]
    ).select(*_PUBLISHED_NOTE_KEY, _promise_struct("seen"))
    is_new = ~col("typed").eqNullSafe(coalesce("seen", "published"))
    is_forced = (col("publication") == tabs.publication) & lit(every_pair)
    updates_df = (
        _read_promise_pairs(tabs, settings)
        .join(last_rescued_df, _PUBLISHED_NOTE_KEY, "left")
        .filter(is_new | is_forced)
    )

    stored_df = stored_promises(store).select("note_id", _promise_struct("stored"))
    stored_differs = [
        ~col("stored").eqNullSafe(col(name)) for name in ("typed", "published", "seen")
    ]
    partition = f"{tabs.publication:06d}-{len(rescue_log.partitions):07d}-{format_partition_time(read_at)}"
    rescued_df = updates_df.join(stored_df, "note_id", "left").select(
        lit(partition).alias("rescue"),
        timestamp_ntz_lit(read_at).alias("read_at"),
        *_PUBLISHED_NOTE_KEY,
        "place.tab",
        "place.row_no",
        "typed.*",
        col("stored.promise").alias("replaced_promise"),
        col("stored.promise_date").alias("replaced_promise_date"),
        reduce(and_, stored_differs, col("stored").isNotNull()).alias("conflict"),
    )
    rescued_df, (row_count, conflict_count) = materialize_with_metrics(
        rescued_df, count("*"), count_if("conflict")
    )
    if row_count:
        rescue_log.append(rescued_df)
        _merge_rescued_promises(store)
        log.info(
            "took %d promises from the tabs, %d of them over newer ones",
            row_count,
            conflict_count,
        )
    return row_count


def _read_promise_pairs(tabs: CollectionTabs, settings: Settings) -> DataFrame:
    """Return the ``published`` and current (``typed``) pair for each open publication and note.

    If a note appears in several rows, the last edited row takes precedence over all others.
    """
    typed_df = typed_promises(
        tabs.edited_rows(), settings, "publication", "path", "narrowed"
    )
    pairs_df = (
        typed_df.groupBy(*_PUBLISHED_NOTE_KEY, _promise_struct("typed"), "narrowed")
        .agg(F.max(struct("tab", "path", "row_no")).alias("place"))
        .join(
            tabs.published_promises().select(
                *_PUBLISHED_NOTE_KEY, _promise_struct("published")
            ),
            _PUBLISHED_NOTE_KEY,
            "left",
        )
        .withColumn(
            "typed",
            when(_is_encoding_loss_only(), col("published")).otherwise(col("typed")),
        )
        .withColumn("changed", ~col("typed").eqNullSafe(col("published")))
    )
    return keep_latest_per_key(pairs_df, _PUBLISHED_NOTE_KEY, ["changed", "place"])


def _is_encoding_loss_only() -> Column:
    """Check whether a pair matches the published one except for characters lost in encoding."""
    field_matches = (
        normalize_lossy_text(col("typed")[name])
        == normalize_lossy_text(col("published")[name])
        for name in ("promise", "promise_date")
    )
    return reduce(and_, field_matches, col("narrowed"))


def _merge_rescued_promises(store: Store) -> None:
    """Merge pending rescue log entries into the promises, including any from an interrupted run."""
    rescue_log = store.table(RESCUED_PROMISES)
    last_merged = store.table(PROMISES).notes.get("rescue", "")
    for partition in rescue_log.partitions:
        if partition > last_merged:
            read_partition = partition.split("-", 2)[2]
            latest_df = keep_latest_per_key(
                rescue_log.read([partition]), ["note_id"], ["publication"]
            )
            merge_typed(
                latest_df.withColumn("read", lit(read_partition)),
                store,
                [read_partition],
                rescue=partition,
            )


def _promise_struct(name: str) -> Column:
    return struct("promise", "promise_date").alias(name)
