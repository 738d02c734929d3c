"""Running totals, row numbers and ranks over groups of any size.

A standard window sorts an entire group in one task. These operators split each group into ordered
slices, run the window within each slice, and carry earlier results forward using one summary row
per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from loanloom.functions.money import null_to_zero
from loanloom.operators.sizing import repartition_by_keys
from loanloom.session import materialize

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed from per-slice partial aggregates.

    ``merge`` combines the result for the preceding slices with the result for the preceding rows
    in the current slice. If it is omitted, the aggregate covers the whole group.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column] | None = None


def preceding_rows_window(
    group_cols: Sequence[str], *order_by: Column | str
) -> WindowSpec:
    """Return a standard window over all preceding rows. Use only for groups known to be small."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the group's preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda carry, local: null_to_zero(carry) + null_to_zero(local)
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum of the group's preceding non-null values; null for the first row."""
    return RunningAggregate(value, F.max, greatest)


def group_sum(value: Column) -> RunningAggregate:
    """Define a sum over the whole group."""
    return RunningAggregate(value, F.sum)


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, RunningAggregate],
    slice_by: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add one column per measure, computed within each group sorted by ``order_by``.

    By default, slices are evenly sized ranges found by sampling. If the sort key has natural
    buckets of bounded size, such as the hour of a timestamp, pass them as ``slice_by`` to skip
    that pass. Set ``tasks`` to sort in that many partitions instead of letting Spark choose.
    """
    if slice_by is None:
        rows = _with_range_slices(rows, [*group_cols, *order_by], tasks)
        slice_by = col("_slice")
    # Use a struct as the join key so that groups with null keys also match.
    rows = rows.withColumn("_slice", struct(*group_cols, slice_by.alias("_number")))

    group_fields = [f"_slice.{name}" for name in group_cols]
    all_slices = Window.partitionBy(*group_fields)
    preceding_slices = preceding_rows_window(group_fields, "_slice._number")
    preceding_rows = preceding_rows_window(["_slice"], *order_by)

    partial_aggs = []
    carry_exprs = {}
    result_exprs = {}
    for name, measure in measures.items():
        carry_col = f"_carried_{name}"
        partial_agg = measure.aggregate(measure.value)
        partial_aggs.append(partial_agg.alias(carry_col))
        if measure.merge:
            carry_exprs[carry_col] = measure.aggregate(col(carry_col)).over(
                preceding_slices
            )
            result_exprs[name] = measure.merge(
                col(carry_col), partial_agg.over(preceding_rows)
            )
        else:
            carry_exprs[carry_col] = measure.aggregate(col(carry_col)).over(all_slices)
            result_exprs[name] = col(carry_col)

    summary_df = rows.groupBy("_slice").agg(*partial_aggs).withColumns(carry_exprs)
    joined_df = repartition_by_keys(rows, tasks, "_slice").join(summary_df, "_slice")
    return joined_df.withColumns(result_exprs).drop("_slice", *carry_exprs)


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    name: str,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by``."""
    counted_df = with_running_aggregates(
        rows, group_cols, order_by, {name: sum_before(lit(1))}, slice_by
    )
    return counted_df.withColumn(name, col(name) + 1)


def with_rank(rows: DataFrame, key: Column, name: str) -> DataFrame:
    """Add a global rank by ascending ``key``: 1 plus the number of rows with a smaller key."""
    sliced_df = _with_range_slices(rows.withColumn("_key", struct(key)), ["_key"])
    key_counts_df = sliced_df.groupBy("_key").agg(
        count("*").alias("_rows"),
        F.min("_slice").alias("_first"),
        F.max("_slice").alias("_last"),
    )
    offsets_df = with_running_aggregates(
        key_counts_df, [], ["_key"], {name: sum_before(col("_rows"))}, col("_first")
    )
    # A hot key spans multiple slices, so include the slice in the join key to avoid skew.
    slice_id = explode(sequence("_first", "_last")).alias("_slice")
    ranks_df = offsets_df.select("_key", slice_id, (col(name) + 1).alias(name))
    return sliced_df.join(ranks_df, ["_key", "_slice"]).drop("_key", "_slice")


def sort_with_row_number(
    rows: DataFrame, group_col: str, order_by: SortOrder, name: str
) -> DataFrame:
    """Sort globally by ``group_col`` and ``order_by``, and add a 1-based row number per group.

    The rows are shuffled only once and can be written without re-sorting. ``group_col`` must be a
    non-null code from a fixed list, because one offset per group and partition is broadcast.
    """
    sort_keys = [group_col, *order_by]
    position_exprs = {
        "_slice": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    sorted_df = _range_partition(rows, sort_keys).sortWithinPartitions(sort_keys)
    materialized_df = materialize(sorted_df.withColumns(position_exprs))
    running_count = F.sum(count("*")).over(
        Window.partitionBy(group_col).orderBy("_slice")
    )
    offsets_df = materialized_df.groupBy(group_col, "_slice").agg(
        (running_count - F.max("_id")).alias("_offset")
    )
    row_number = (col("_id") + col("_offset")).alias(name)
    return materialized_df.join(broadcast(offsets_df), [group_col, "_slice"]).select(
        *rows.columns, row_number
    )


def _range_partition(
    rows: DataFrame, order_by: SortOrder, tasks: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by``. Ties may span partitions, so duplicates do not cause skew."""
    tagged_df = rows.withColumn("_origin", spark_partition_id())
    partition_args = [tasks] if tasks else []
    return tagged_df.repartitionByRange(*partition_args, *order_by, "_origin").drop(
        "_origin"
    )


def _with_range_slices(
    rows: DataFrame, order_by: SortOrder, tasks: int | None = None
) -> DataFrame:
    # Range bounds are sampled, so materialize to give both branches of a plan the same slices.
    partitioned_df = _range_partition(rows, order_by, tasks)
    return materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
