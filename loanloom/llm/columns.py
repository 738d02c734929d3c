"""Column expressions and joins shared by several corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

from loanloom.session import get_shuffle_partitions


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def hash_uniform(namespace: str, *values: Column | str) -> Column:
    """Hash the arguments to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(namespace), *values), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of a struct as columns, evaluating the struct once."""
    temp_col = unique_column_name(df, "_record")
    fields = {name: col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark inlines a plain column into the lambdas that reference it, re-evaluating it per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative ``combine``.

    Doubling the stride takes O(n log n) steps; appending to an accumulator would take O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        levels = sequence(lit(0), floor(log2(size(initial) + 1)))
        return aggregate(
            transform(levels, lambda n: F.pow(2, n).cast("int")), initial, scan_step
        )

    return let(values, scan)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one row per key), salting the join key to mitigate skew.

    A lookup row is replicated only for the salts that occur with its key, so rare keys stay cheap.
    """
    salt_col = unique_column_name(df, "_salt")
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn(salt_col, pmod(xxhash64(salt_by), num_salts))
    replicated_df = salted_df.select(key, salt_col).distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)
