"""Maintain daily results by recomputing the grant dates affected by incoming rows.

A micro-batch only identifies the stale dates. Their results are recomputed from the source tables,
filtered to those dates, and overwrite the stored rows. Totals can therefore decrease as well as
increase, a loan and its snapshot row can arrive in any order, replays are idempotent, and no
per-loan state is kept. Sources must retain a date's rows as long as more can arrive for that date.
"""

from collections.abc import Callable, Collection
from datetime import date
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit

from loanloom.functions.dates import to_day
from loanloom.operators.fingerprint import has_same_rows
from loanloom.operators.keyed import keep_latest_per_key
from loanloom.plans.loanbook import LOAN_KEY, get_grant_month_rows, in_grant_month
from loanloom.session import materialize
from loanloom.sources.schemas import conform_to_schema
from loanloom.sources.store import Store, Table, TableSpec
from loanloom.sources.tables import Tables, open_tables, stream_table
from loanloom.streaming.runner import StreamOptions, run_stream


def run_day_stream(
    source: str,
    posting_filter: Column,
    aggregate: Callable[[DataFrame, Tables], DataFrame],
    store: Store,
    spec: TableSpec,
    today: date,
    options: StreamOptions,
) -> Table:
    """Keep a table in sync with ``aggregate(loans, tables)`` as loans and snapshot rows arrive.

    ``loans`` is the result of ``join_placements`` on each loan's latest posting that matches
    ``posting_filter``, so reposting a loan corrects it. Deleted or rewritten files do not trigger
    a micro-batch, so ``today`` is also recomputed whenever the stream restarts.
    """
    spark, table = store.spark, store.table(spec)

    def recompute(days: list[date]) -> DataFrame:
        tables = open_tables(spark, source)
        postings = tables["loans"].filter(
            is_on_days("granted_at", days) & posting_filter
        )
        loans = keep_latest_per_key(
            postings, LOAN_KEY, ["posted_at", "amount", "product_code"]
        )
        return conform_to_schema(
            aggregate(join_placements(loans, tables, days), tables), spec.schema
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        if days := batch.agg(collect_set("day")).first()[0]:
            overwrite_days(table, days, recompute(days))

    if table.exists:
        today_df = materialize(recompute([today]))
        if not has_same_rows(
            today_df,
            table.read(_distinct_periods([today])).filter(col("board_date") == today),
        ):
            overwrite_days(table, [today], today_df)

    streams = (
        stream_table(spark, source, name, options.files_per_batch)
        .filter(predicate)
        .select(to_day("granted_at").alias("day"))
        for name, predicate in (
            ("loans", posting_filter),
            ("loan_months", in_grant_month()),
        )
    )
    run_stream(
        reduce(DataFrame.union, streams), process_batch, store, spec.name, options
    )
    return table


def join_placements(
    loans: DataFrame, tables: Tables, days: Collection[date]
) -> DataFrame:
    """Join loans granted on ``days`` to their grant-month ``officer_id`` and ``copies``."""
    predicate = col("period").isin(_distinct_periods(days)) & is_on_days(
        "granted_at", days
    )
    return loans.join(
        get_grant_month_rows(tables["loan_months"].filter(predicate)), LOAN_KEY
    )


def overwrite_days(table: Table, days: Collection[date], df: DataFrame) -> None:
    """Overwrite the given ``board_date`` values in a month-partitioned table, even with no rows."""
    unchanged = table.read(_distinct_periods(days)).filter(
        ~is_on_days("board_date", days)
    )
    table.replace_partitions(
        unchanged.unionByName(df.select(unchanged.columns)), _distinct_periods(days)
    )
    table.discard_superseded()


def is_on_days(column: str, days: Collection[date]) -> Column:
    """Check whether a column falls on any of ``days``, with one range per month for pushdown."""
    if not days:
        return lit(False)
    days_by_month = (
        list(group)
        for _, group in groupby(sorted(days), lambda day: day.replace(day=1))
    )
    ranges = [to_day(column).between(group[0], group[-1]) for group in days_by_month]
    while len(ranges) > 1:
        ranges = [reduce(or_, ranges[i : i + 2]) for i in range(0, len(ranges), 2)]
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return ranges[0] & expr(f"CAST({column} AS DATE) IN ({date_literals})")


def _distinct_periods(days: Collection[date]) -> list[str]:
    return sorted({f"{day:%Y%m}" for day in days})
