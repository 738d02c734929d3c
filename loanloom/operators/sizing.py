"""Shuffle partition sizing based on row counts.

Adaptive query execution coalesces partitions by compressed size and never exceeds the session's
configured count. Without an explicit partition count, each task's sort grows with the table.
"""

import math

from pyspark.sql import DataFrame

from loanloom.session import get_conf_bytes, get_shuffle_partitions

# Column metadata key that marks a table's bucketing column.
BUCKETED = "bucketed"

_ROWS_PER_TASK = 250_000
# Up to this many partitions' worth of rows still fits in one task, however Spark distributes them.
_SMALL_TABLE_PARTITIONS = 4


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold; False if unavailable."""
    try:
        # PySpark has no public API for the estimate, and Spark Connect does not expose the JVM plan.
        estimated_bytes = (
            rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
    except AttributeError:
        return False
    return estimated_bytes <= get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def estimate_partitions(rows: DataFrame) -> int | None:
    """Estimate the shuffle partition count for ``rows``, or return None for a small table.

    Triggers a count unless the table fits in a broadcast, so ``rows`` should be read from files
    or a checkpoint.
    """
    if fits_broadcast(rows):
        return None
    num_partitions = math.ceil(rows.count() / _ROWS_PER_TASK)
    return (
        max(num_partitions, get_shuffle_partitions(rows.sparkSession))
        if num_partitions > _SMALL_TABLE_PARTITIONS
        else None
    )


def repartition_by_keys(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into ``tasks`` partitions, unless already bucketed by one of them."""
    if tasks is None or any(BUCKETED in rows.schema[key].metadata for key in keys):
        return rows
    return rows.repartition(tasks, *keys)
