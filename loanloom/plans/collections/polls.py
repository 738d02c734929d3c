"""Detect payments by comparing consecutive snapshots (polls) of overdue loans.

The core system does not report payments, so they are inferred: a note that leaves the worklist
was paid in full, and a note whose balance decreases was partially paid.
"""

from collections.abc import Iterable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    lead,
    posexplode,
    sort_array,
    when,
)

from loanloom.functions.dates import to_day, is_after_bookmark, timestamp_ntz_lit
from loanloom.functions.loans import in_potential_arrears
from loanloom.functions.money import MONEY
from loanloom.plans.loanbook import (
    deduplicate_open_snapshots,
    build_officer_roster,
    with_officer,
)
from loanloom.session import materialize
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.tables import Source, Tables, open_tables

WORKLIST_SCHEMA = """polled_at timestamp_ntz, note_id string, account_id string, officer_id string,
    branch string, balance decimal(18,2), dpd int"""


class Worklist(NamedTuple):
    """A point-in-time snapshot of the notes on the worklist."""

    taken_at: datetime
    notes: DataFrame


def get_collectors(officers: DataFrame, settings: Settings) -> DataFrame:
    """Return the officers whose notes belong on the worklist, with their branch label."""
    has_both_roles = col("credit_officer") & col("analyst")
    return (
        build_officer_roster(officers, settings)
        .filter(has_both_roles)
        .select("officer_id", "branch")
    )


def get_listed_notes(
    polls: DataFrame, officers: DataFrame, settings: Settings
) -> DataFrame:
    """Return each poll's worklist: one row per poll and note in potential arrears that day."""
    return (
        deduplicate_open_snapshots(polls, per="polled_at")
        .filter(in_potential_arrears(col("polled_at")))
        .transform(with_officer, get_collectors(officers, settings))
        .select(
            "polled_at",
            "note_id",
            "account_id",
            "officer_id",
            "branch",
            "balance",
            "dpd",
        )
    )


def materialize_worklists(tables: Tables, settings: Settings) -> DataFrame:
    """Materialize the worklists of all polls for plans that read them more than once."""
    return materialize(
        get_listed_notes(tables["arrears_polls"], tables["officers"], settings)
    )


def get_poll_times(tables: Tables, after: datetime | None = None) -> list[datetime]:
    """Return the sorted poll timestamps. There are only a few per day, so collecting is safe."""
    polls = tables["arrears_polls"].filter(
        is_after_bookmark("polled_at", after and after.isoformat())
    )
    return sorted(
        row.polled_at for row in polls.select("polled_at").distinct().collect()
    )


def find_first_worklist(
    tables: Tables, poll_times: Iterable[datetime], settings: Settings
) -> Worklist | None:
    """Return the first non-empty worklist among the given polls, without reading the rest."""
    for polled_at in poll_times:
        poll = tables["arrears_polls"].filter(
            col("polled_at") == timestamp_ntz_lit(polled_at)
        )
        notes = materialize(get_listed_notes(poll, tables["officers"], settings))
        if not notes.isEmpty():
            return Worklist(polled_at, notes)
    return None


def build_poll_calendar(worklists: DataFrame) -> DataFrame:
    """Return each poll's sequence number (``poll_no``) and next poll time (``next_poll``).

    Polls with an empty worklist are omitted: they indicate a failed extract, not that every note
    was paid. There are only a few polls per day regardless of data volume, so their timestamps
    can safely be collected into a single array.
    """
    poll_times = worklists.agg(sort_array(collect_set("polled_at")).alias("times"))
    next_index = col("index") + 1
    return poll_times.select(
        "times", posexplode("times").alias("index", "polled_at")
    ).select(
        "polled_at",
        next_index.alias("poll_no"),
        get("times", next_index).alias("next_poll"),
    )


def next_poll_value(column: Column | str) -> Column:
    """Return the note's ``column`` value in the next poll, or null if the note is not in it."""
    note_window = Window.partitionBy("note_id").orderBy("polled_at")
    is_in_next_poll = lead("polled_at").over(note_window) == col("next_poll")
    return when(is_in_next_poll, lead(column).over(note_window))


def derive_payments(notes: DataFrame, detected_at: Column) -> DataFrame:
    """Infer payments by comparing each note's ``balance`` with its later ``remaining`` balance."""
    remaining = col("remaining")
    return notes.filter(remaining.isNull() | (remaining < col("balance"))).select(
        detected_at.alias("polled_at"),
        "note_id",
        "account_id",
        "officer_id",
        "branch",
        when(remaining.isNull(), "full").otherwise("partial").alias("kind"),
        col("balance").alias("previous_balance"),
        (col("balance") - remaining).cast(MONEY).alias("paid"),
        remaining,
    )


def detect_payments(worklists: DataFrame) -> DataFrame:
    """Detect payments between consecutive worklists, stamped with the later ``polled_at``."""
    notes = worklists.join(build_poll_calendar(worklists), "polled_at")
    notes = notes.withColumn("remaining", next_poll_value("balance"))
    return derive_payments(notes.dropna(subset="next_poll"), col("next_poll"))


def get_worklists_since(
    tables: Tables, start_date: date, settings: Settings
) -> DataFrame:
    """Return the worklists from ``start_date`` onward, plus the preceding one as a baseline."""
    earlier_poll_times = [
        polled_at
        for polled_at in get_poll_times(tables)
        if polled_at.date() < start_date
    ]
    recent_polls = tables["arrears_polls"].filter(to_day("polled_at") >= start_date)
    worklists = materialize(
        get_listed_notes(recent_polls, tables["officers"], settings)
    )
    if baseline := find_first_worklist(tables, reversed(earlier_poll_times), settings):
        worklists = worklists.unionByName(baseline.notes)
    return worklists


def payment_detection(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all full and partial payments detected between consecutive worklists."""
    return detect_payments(
        materialize_worklists(open_tables(spark, source), settings)
    ).drop("officer_id")
