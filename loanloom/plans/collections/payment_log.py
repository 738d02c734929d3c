"""Append-only, deduplicated log of detected payments."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    least,
    lit,
    size,
    struct,
    when,
)

from loanloom.functions.dates import to_day, timestamp_ntz_lit
from loanloom.functions.messages import format_payment_line
from loanloom.functions.money import null_to_zero
from loanloom.functions.text import blank_placeholders, short_name
from loanloom.operators.joins import join_as_of
from loanloom.operators.ordering import preceding_rows_window
from loanloom.plans.collections.polls import (
    materialize_worklists,
    detect_payments,
    get_worklists_since,
)
from loanloom.plans.collections.promises import promises_per_read
from loanloom.plans.loanbook import get_member_profiles
from loanloom.session import materialize
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.arrivals import detect_arrivals
from loanloom.sources.store import Store, Table, TableSpec
from loanloom.sources.tables import Source, open_tables

PAYMENT_LOG = TableSpec(
    "payment_log",
    """polled_at timestamp_ntz, note_id string, detected date, branch string, kind string,
    short_name string, promise string, paid decimal(18,2), remaining decimal(18,2), text string""",
    partition_by="detected",
)


def describe_payments(payments: DataFrame, members: DataFrame) -> DataFrame:
    """Add the payer's short name and display text. ``payments`` must have a ``promise`` column."""
    return (
        payments.join(
            get_member_profiles(members).select("account_id", "member"),
            "account_id",
            "left",
        )
        .withColumn("short_name", short_name(col("member")))
        .withColumn("promise", blank_placeholders(col("promise"), "nan", "none"))
        .withColumn("text", format_payment_line(col("short_name"), col("promise")))
    )


def exclude_logged_payments(
    payments: DataFrame, payment_log: Table, since: datetime
) -> DataFrame:
    """Exclude payments already logged after the worklist snapshot taken at ``since``.

    If a run fails after logging, that worklist remains the baseline, so the next run detects the
    same payments again, possibly on a later day or with larger amounts. Only the additional
    amount is kept.
    """
    partitions = [
        day for day in payment_log.partitions if day >= since.date().isoformat()
    ]
    logged = payment_log.read(partitions).filter(
        col("polled_at") > timestamp_ntz_lit(since)
    )
    min_logged_balances = logged.groupBy("note_id").agg(
        F.min(null_to_zero("remaining")).alias("logged")
    )
    paid = least("previous_balance", "logged") - col("remaining")
    has_unlogged_amount = col("logged").isNull() | (
        null_to_zero("remaining") < col("logged")
    )
    return (
        payments.join(min_logged_balances, "note_id", "left")
        .filter(has_unlogged_amount)
        .withColumn("paid", paid)
    )


def log_payments(
    payments: DataFrame,
    payment_log: Table,
    details: Sequence[str] = ("short_name", "promise", "paid", "remaining"),
) -> int:
    """Deduplicate payments, append the new ones to the log and return the number appended.

    A note can leave the worklist and reappear within a day. A full payment is therefore logged
    only if it is the note's first entry of the day, and a partial payment only if none of the
    note's entries that day has the same ``details``. Replaying a poll is idempotent.
    """
    payments = payments.withColumn("detected", to_day("polled_at"))
    partitions = []
    if payment_log.exists:
        payments = materialize(payments)
        partitions = [
            row.detected for row in payments.select("detected").distinct().collect()
        ]
    logged = payment_log.read(partitions)
    entries = logged.withColumn("is_new", lit(False)).unionByName(
        payments.select(*logged.columns, lit(True).alias("is_new"))
    )

    # A note has at most one payment per poll, so each daily window holds only a few rows.
    preceding_window = preceding_rows_window(
        ["note_id", "detected"], "is_new", "polled_at"
    )
    dedup_key = struct(*details)
    previous_poll_times = collect_list("polled_at").over(preceding_window)
    is_duplicate = (
        when(col("kind") == "full", size(previous_poll_times) > 0)
        .when(array_contains(previous_poll_times, col("polled_at")), True)
        .otherwise(
            array_contains(collect_list(dedup_key).over(preceding_window), dedup_key)
        )
    )
    new_payments = entries.withColumn("repeated", is_duplicate).filter(
        col("is_new") & ~col("repeated")
    )
    return payment_log.append(new_payments)


def payment_log_append(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Log the payments from all polls with the promise in effect at the time, and return the log.

    Incremental runs resume from the last processed date, or from the date of a late-arriving poll.
    """
    tables = open_tables(spark, source)
    payment_log = Store(spark, out).table(PAYMENT_LOG)
    previous_ledger = payment_log.notes.get("ledger", {})
    ledger, earliest_late_date = detect_arrivals(
        tables["arrears_polls"], "polled_at", previous_ledger
    )
    if watermark := previous_ledger.get("through"):
        start_date = earliest_late_date or datetime.fromisoformat(watermark).date()
        worklists = get_worklists_since(tables, start_date, settings)
    else:
        worklists = materialize_worklists(tables, settings)
    promises = promises_per_read(tables["sheet_rows"], settings).drop("promise_date")
    payments_with_promises = join_as_of(
        detect_payments(worklists), promises, "note_id", "polled_at", "read_at"
    )
    log_payments(
        describe_payments(payments_with_promises, tables["members"]), payment_log
    )
    payment_log.record(ledger=ledger)
    return payment_log.read()
