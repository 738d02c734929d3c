"""Publish the branch tabs while preserving edits made to the previous version."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from loanloom.plans.collections.polls import find_first_worklist, get_poll_times
from loanloom.plans.collections.promises import save_promises, stored_promises
from loanloom.plans.collections.rescue import (
    RESCUED_PROMISES,
    confirm_promises,
    rescue_promises,
)
from loanloom.plans.collections.tabs import CollectionTabs
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.store import Store
from loanloom.sources.tables import Source, open_tables


def publish_poll(
    worklist_df: DataFrame,
    store: Store,
    settings: Settings,
    run_at: datetime | None = None,
) -> CollectionTabs:
    """Recover edited promises, then publish a poll's worklist joined to the stored promises."""
    rescue_promises(store, settings, run_at)
    tabs = CollectionTabs(store, settings)
    tabs.publish_worklist(worklist_df.join(stored_promises(store), "note_id", "left"))
    return tabs


def promise_rescue(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    run_at: datetime | None = None,
) -> DataFrame:
    """Recover the promises edited in the current tabs, then publish the latest poll's tabs.

    Returns every stored or published note, with its tab as ``branch``. ``rescued`` flags promises
    recovered from a tab, and ``conflict`` flags those that overwrote a stored promise the collector
    had not seen.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out)
    save_promises(tables["sheet_rows"], store, run_at or settings.day_end, settings)
    if latest_worklist := find_first_worklist(
        tables, reversed(get_poll_times(tables)), settings
    ):
        publish_poll(latest_worklist.notes, store, settings, run_at)
    else:
        rescue_promises(store, settings, run_at)

    rescued_df = (
        store.table(RESCUED_PROMISES).read().withColumnRenamed("read_at", "updated_at")
    )
    rescue_flags_df = rescued_df.groupBy("note_id", "updated_at").agg(
        lit(True).alias("rescued"), max_by("conflict", "publication").alias("conflict")
    )
    promises_df = stored_promises(store).join(
        rescue_flags_df, ["note_id", "updated_at"], "left"
    )
    published_df = (
        CollectionTabs(store, settings).read().select("note_id", "branch").distinct()
    )
    return (
        published_df.join(promises_df, "note_id", "full")
        .select("note_id", "branch", "promise", "promise_date", "rescued", "conflict")
        .fillna(
            {"promise": "", "promise_date": "", "rescued": False, "conflict": False}
        )
    )


def collect_promises(
    spark: SparkSession, out: str, *, read_at: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the published tabs as one full read and return all stored promises.

    Every promise in the tabs, edited or not, is confirmed as of ``read_at``. This step is optional:
    any job that replaces the tabs recovers the edited promises automatically.
    """
    store = Store(spark, out)
    confirm_promises(store, settings, read_at)
    return stored_promises(store)
