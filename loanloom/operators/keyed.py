"""Top-N selection, deduplication and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles only
    ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest."""
    descending = [desc_nulls_last(name) for name in order_by]
    return top_n_per_key(df, keys, descending, 1, "_place").drop("_place")


def upsert(
    existing_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Merge ``updates_df`` into ``existing_df`` without deleting any keys.

    Keeps the row with the greatest ``order_by`` values per key, preferring the update on ties.
    """
    combined_df = existing_df.withColumn("_fresh", lit(False)).unionByName(
        updates_df.select(*existing_df.columns, lit(True).alias("_fresh"))
    )
    return keep_latest_per_key(combined_df, keys, [*order_by, "_fresh"]).drop("_fresh")


def refresh_columns(
    existing_df: DataFrame, updates_df: DataFrame, key: str
) -> DataFrame:
    """Overwrite the columns present in ``updates_df``, leaving other existing columns unchanged."""
    updated_cols = [name for name in updates_df.columns if name != key]
    return updates_df.join(existing_df.drop(*updated_cols), key, "full")
