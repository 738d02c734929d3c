"""Skew-tolerant joins between a stored fact table and several other tables.

Adaptive query execution detects skew by compressed size, so it misses repeated rows that compress
well. This module detects hot keys by row count instead, and salts only those keys.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from loanloom.operators.sizing import (
    fits_broadcast,
    repartition_by_keys,
    estimate_partitions,
)
from loanloom.session import get_shuffle_partitions

# Approximate row count at which a key is hot, and the sample fraction used to estimate it.
_HOT_ROWS = 50_000
_SAMPLED_SHARE = 0.002
# Salt only the most frequent keys. The rest each hold a small share of the rows and join unsalted.
_MAX_HOT_KEYS = 500
# A key's salt count is proportional to its row count, capped at a few per shuffle partition.
_SALTS_AT_HOT_THRESHOLD = 10
_SALTS_PER_PARTITION = 4
_DIMENSION_SALTS = 32


class JoinSide(NamedTuple):
    """A table to join to the fact table on a single string column."""

    rows: DataFrame
    key: str
    how: Literal["inner", "left"] = "inner"


def star_join(facts: DataFrame, *sides: JoinSide) -> DataFrame:
    """Join ``facts`` to each side, salting hot keys. The result matches sequential joins.

    Sides under Spark's broadcast threshold are left for Spark to broadcast. For the others, salts
    are assigned by row position, so ``facts`` must be read directly from files or a checkpoint,
    where a retried task sees the same row order. For large fact tables, the number of join
    partitions scales with the row count.
    """
    keys = list(dict.fromkeys(side.key for side in sides))
    shuffle_keys = sorted({side.key for side in sides if not fits_broadcast(side.rows)})
    salt_counts = {
        key: _salt_count(key, hot_values)
        for key, hot_values in _detect_hot_keys(facts, shuffle_keys).items()
    }
    for key, num_salts in salt_counts.items():
        facts = facts.withColumn(
            _salt(key), pmod(F.hash(monotonically_increasing_id()), num_salts)
        )

    num_partitions = estimate_partitions(facts) if shuffle_keys else None
    partition_key = None
    # Join sides with the same key consecutively so they share one shuffle of the fact table.
    for side_df, key, how in sorted(sides, key=lambda side: keys.index(side.key)):
        join_keys = [key, _salt(key)] if key in salt_counts else [key]
        is_large = num_partitions and not fits_broadcast(side_df)
        if key in salt_counts:
            side_df = side_df.withColumn(
                _salt(key), explode(sequence(lit(0), salt_counts[key] - 1))
            )
        if is_large:
            # Without the hint, Spark broadcasts millions of rows if few of their columns are read.
            side_df = repartition_by_keys(side_df, num_partitions, *join_keys).hint(
                "merge"
            )
            if key != partition_key:
                facts, partition_key = (
                    repartition_by_keys(facts, num_partitions, *join_keys),
                    key,
                )
        facts = facts.join(side_df, join_keys, how)
    return facts.drop(*map(_salt, salt_counts))


def join_dimension(
    rows: DataFrame, side: JoinSide, salt_by: str = "note_id"
) -> DataFrame:
    """Join ``rows`` to a much smaller dimension table, such as officers, avoiding skew.

    If the dimension cannot be broadcast, it is replicated once per salt and ``rows`` is salted by
    a hash of ``salt_by``. No sampling is needed, so ``rows`` may be a derived DataFrame.
    """
    if fits_broadcast(side.rows):
        return rows.join(*side)
    salt_col = _salt(side.key)
    replicated = side.rows.withColumn(
        salt_col, explode(sequence(lit(0), lit(_DIMENSION_SALTS - 1)))
    )
    salted = rows.withColumn(salt_col, pmod(F.hash(salt_by), _DIMENSION_SALTS))
    # Spark's size estimate ignores the replication, so it would broadcast if few columns are read.
    return salted.join(replicated.hint("merge"), [side.key, salt_col], side.how).drop(
        salt_col
    )


def is_hot_key(facts: DataFrame, key: str) -> Column | None:
    """Return a predicate matching the hot values of ``key``, or None if there are none."""
    hot_keys = _detect_hot_keys(facts, [key])
    return _salt_count(key, hot_keys[key]) > 1 if hot_keys else None


def _salt(key: str) -> str:
    return f"_salt_{key}"


def _detect_hot_keys(
    facts: DataFrame, keys: Sequence[str]
) -> dict[str, dict[str | None, int]]:
    """Return the salt count per hot value (which may be null) for each skewed key column."""
    if not keys:
        return {}
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    sampled = facts.sample(_SAMPLED_SHARE, seed=0).unpivot(
        [], list(keys), "key", "value"
    )
    skew_ratio = (count("*") / (_HOT_ROWS * _SAMPLED_SHARE)).alias("heat")
    ranked_keys = (
        sampled.groupBy("key", "value")
        .agg(skew_ratio)
        .filter("heat >= 1")
        .orderBy(desc("heat"))
    )
    hot_keys = defaultdict(dict)
    for row in ranked_keys.take(_MAX_HOT_KEYS):
        hot_keys[row.key][row.value] = min(
            int(row.heat * _SALTS_AT_HOT_THRESHOLD), max_salts
        )
    return hot_keys


def _salt_count(key: str, salts_by_value: Mapping[str | None, int]) -> Column:
    values = [value for value in salts_by_value if value is not None]
    num_salts = when(col(key).isNull(), salts_by_value.get(None, 1))
    if values:
        lookup = map_from_arrays(
            lit(values), lit([salts_by_value[value] for value in values])
        )
        num_salts = num_salts.when(col(key).isin(values), lookup[col(key)])
    return num_salts.otherwise(1)
