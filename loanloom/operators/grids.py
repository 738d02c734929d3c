"""Order-dependent operations on spreadsheet rows, ordered by ``row_no``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from loanloom.functions.dates import ceil_to_interval
from loanloom.operators.joins import join_summary
from loanloom.operators.ordering import RunningAggregate, with_running_aggregates

_ROWS_PER_BLOCK = 10_000


def row_block() -> Column:
    """Bucket a tab's rows into slices for running totals. Unique row numbers bound the slice size."""
    return floor(col("row_no") / _ROWS_PER_BLOCK)


def with_running_over_reads(
    reads_df: DataFrame, sheet_keys: Sequence[str], **measures: RunningAggregate
) -> DataFrame:
    """Add running aggregates in ``read_at`` order, sliced by hour. Expects one row per read."""
    return with_running_aggregates(
        reads_df,
        sheet_keys,
        ["read_at"],
        measures,
        ceil_to_interval(col("read_at"), 3600),
    )


def first_row_no(condition: Column) -> Column:
    """Aggregate to the lowest ``row_no`` that matches the condition, or null if none does."""
    return F.min(when(condition, col("row_no")))


def with_sheet_aggregates(
    df: DataFrame, sheet_keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-sheet aggregates, such as the position of the total row, to every row."""
    summary_df = df.groupBy(*sheet_keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_summary(df, summary_df, sheet_keys)
