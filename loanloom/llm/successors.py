"""Pair each document with its successor, shuffling the texts once into balanced partitions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    floor,
    from_json,
    get,
    lead,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
)

from loanloom.operators.ordering import sum_before, with_running_aggregates
from loanloom.session import (
    get_conf_bytes,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Estimated per-row overhead, excluding the text.
_ROW_BYTES = 64
# Range bounds are embedded in the query plan, so past this limit ranges get larger instead.
_MAX_RANGES = 200_000
_MIN_ID = -(1 << 63)


def with_successor(
    docs: DataFrame,
    columns: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return ``doc_id``, ``text``, columns added by ``prepare``, and the next row's ``columns``.

    The next row's columns are prefixed with ``next_``. Rows are ordered by id, nulls first, then by
    text, and the last row wraps around to the first. They are range-partitioned by id into ranges
    of roughly equal byte size, one per task, and the first row of each range is also copied to the
    previous range. ``prepare`` runs after that shuffle, so its columns are computed once and never
    shuffled. Rows with the same id land in the same range, so ids should be mostly distinct.
    """
    key = coalesce(col("doc_id").cast("long"), lit(_MIN_ID))
    df = docs.select("doc_id", "text", key.alias("key"))
    starts = _range_starts(df)
    bounds = from_json(lit(json.dumps(starts)), "array<bigint>")
    df = df.withColumn("range", _binary_search_floor(bounds, len(starts), col("key")))

    is_range_start = bounds[col("range")] == col("key")
    df = df.withColumn("is_copy", explode(sequence(lit(0), is_range_start.cast("int"))))
    df = df.withColumn("range", pmod(col("range") - col("is_copy"), len(starts)))
    sort_columns = "is_copy", "key", "text"
    partitioned = df.repartitionById(len(starts), "range")
    prepared = prepare(partitioned.sortWithinPartitions("range", *sort_columns))

    window = Window.partitionBy("range").orderBy(*sort_columns)
    paired = prepared.withColumns(
        {f"next_{name}": lead(name).over(window) for name in columns}
    )
    return paired.filter("is_copy = 0").drop("key", "range", "is_copy")


def _range_starts(df: DataFrame) -> list[int]:
    """Return the first key of each range.

    A range exceeds the advisory partition size by at most one key's rows.
    """
    size = F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES).alias("size")
    key_sizes, (total_bytes,) = materialize_with_metrics(
        df.groupBy("key").agg(size), F.sum("size")
    )
    if not total_bytes:
        return [0]
    advisory_bytes = get_conf_bytes(
        df.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    target_bytes = max(
        min(advisory_bytes, total_bytes / get_shuffle_partitions(df.sparkSession)),
        total_bytes / _MAX_RANGES,
    )
    offsets = with_running_aggregates(
        key_sizes, [], ["key"], {"at": sum_before(col("size"))}
    )
    first_keys = offsets.groupBy(floor(col("at") / target_bytes)).agg(
        F.min("key").alias("key")
    )
    return sorted(row.key for row in first_keys.collect())


def _binary_search_floor(bounds: Column, size: int, key: Column) -> Column:
    """Return the index of the last bound <= ``key``. Requires sorted bounds, the first <= ``key``."""

    def advance(index: Column, stride: Column) -> Column:
        return when(get(bounds, index + stride) <= key, index + stride).otherwise(index)

    strides = [1 << power for power in reversed(range(size.bit_length()))]
    return aggregate(lit(strides), lit(0), advance)
