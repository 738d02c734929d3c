"""Distributed change detection using fingerprints and row comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    lit,
    to_json,
    when,
    xxhash64,
)


def ordered_fingerprint(line_number: Column, content: Column) -> Column:
    """Aggregate a group's contents into a digest that is sensitive to ``line_number`` order.

    Line numbers must be distinct. Each row is hashed with its line number, so the hashes can be
    combined in any order and before the shuffle. Hashing JSON preserves cell boundaries and
    distinguishes null from ''. Rows with a null line number are ignored.
    """
    content_json = to_json(content)
    hashes = (
        F.hex(
            bit_xor(
                when(
                    line_number.isNotNull(),
                    xxhash64(lit(seed), line_number, content_json),
                )
            )
        )
        for seed in (1, 2)
    )
    return concat_ws("-", count(line_number), *hashes)


def unordered_fingerprint(*columns: str) -> Column:
    """Aggregate a group's rows into an order-independent digest. Duplicates affect the result."""
    null_flags = (col(name).isNull() for name in columns)
    return concat_ws(":", count("*"), F.sum(F.hash(*columns, *null_flags)))


def has_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two DataFrames have the same rows, counting duplicates and ignoring order."""
    combined_df = left_df.withColumn("_side", lit(1)).unionByName(
        right_df.withColumn("_side", lit(-1))
    )
    count_diff_df = combined_df.groupBy(*left_df.columns).agg(
        F.sum("_side").alias("_surplus")
    )
    return count_diff_df.filter(col("_surplus") != 0).isEmpty()
