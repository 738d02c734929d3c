"""Skew-aware and as-of join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, last, struct, when


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join detail rows to a summary that was just aggregated by the same keys.

    Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
    shuffle, which an aggregate does not. Rebalancing the summary, the smaller side, re-enables it.
    """
    return df.join(
        summary_df.hint("rebalance"), keys if isinstance(keys, str) else list(keys), how
    )


def join_as_of(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    row_time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Left-join each row to the latest event for its key at or before the row's time.

    Both sides are unioned into one timeline per key to avoid a range join, so the work is linear.
    Deduplicate ``events_df`` by key and time first, so that the time range bounds each timeline.
    """
    order_by = (col("_time"), col("_row").isNotNull())
    return _join_nearest_event(
        df, events_df, key, row_time_col, event_time_col, order_by
    )


def join_next_event(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    row_time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Like ``join_as_of``, but match the first event for the key strictly after the row's time."""
    order_by = (desc("_time"), col("_row").isNull())
    return _join_nearest_event(
        df, events_df, key, row_time_col, event_time_col, order_by
    )


def _join_nearest_event(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    row_time_col: str,
    event_time_col: str,
    order_by: Sequence,
) -> DataFrame:
    event_cols = [name for name in events_df.columns if name != key]
    timeline_df = df.select(
        key, col(row_time_col).alias("_time"), struct("*").alias("_row")
    )
    timeline_df = timeline_df.unionByName(
        events_df.dropna(subset=[key, event_time_col]).select(
            key, col(event_time_col).alias("_time"), struct(*event_cols).alias("_event")
        ),
        allowMissingColumns=True,
    )
    window = (
        Window.partitionBy(key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    nearest_event = when(
        col("_time").isNotNull(), last("_event", ignorenulls=True).over(window)
    )
    return (
        timeline_df.withColumn("_event", nearest_event)
        .filter(col("_row").isNotNull())
        .select("_row.*", "_event.*")
    )
