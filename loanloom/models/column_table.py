"""Model input columns stored as a DataFrame, for categorical features of any cardinality.

Category values are indexed in Spark and one-hot encoded with joins. Only per-feature summary rows
are collected, so neither driver memory nor query plan size grows with cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    col,
    concat,
    lit,
    map_entries,
    map_from_entries,
    size,
    struct,
    when,
)

from loanloom.models.inputs import Input
from loanloom.operators.ordering import with_row_number
from loanloom.operators.star import JoinSide, star_join
from loanloom.session import materialize
from loanloom.sources.schemas import conform_to_schema, create_literal_df

COLUMN_TABLE_SCHEMA = "position int, feature string, kind string, value string"


def fit_column_table(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Return the same inputs as ``fit_inputs``, one per row, with a zero-based ``position``."""
    feature_order = array_position(
        lit([*numeric_cols, *categorical_cols]), col("feature")
    ).alias("order")
    values_df = (
        df.unpivot([], list(categorical_cols), "feature", "value").dropna().distinct()
    )
    values_df = materialize(values_df.withColumn("kind", lit("equals")))
    baselines_df = values_df.groupBy("feature").agg(F.min("value").alias("value"))
    static_inputs = [
        *((name, "number") for name in numeric_cols),
        *((name, "missing") for name in categorical_cols),
    ]
    inputs_df = values_df.join(
        baselines_df, ["feature", "value"], "left_anti"
    ).unionByName(
        create_literal_df(
            df.sparkSession, static_inputs, "feature string, kind string"
        ),
        allowMissingColumns=True,
    )
    numbered_df = with_row_number(
        inputs_df.select("*", feature_order), [], ["order", "kind", "value"], "line"
    )
    return conform_to_schema(
        numbered_df.withColumn("position", col("line") - 1), COLUMN_TABLE_SCHEMA
    )


def with_sparse_inputs(df: DataFrame, column_table: DataFrame) -> tuple[DataFrame, int]:
    """Add ``inputs``, a sparse position-to-value map, and return the DataFrame and vector size.

    Unset indicators are omitted. Missing numeric values stay null, and category values that are
    not in the column table set no indicator.
    """
    layout = (
        column_table.groupBy("feature", "kind")
        .agg(F.max("position").alias("last"))
        .collect()
    )
    entries, lookups = [], []
    for feature, kind, last_position in sorted(layout, key=lambda row: row.last):
        if kind == "equals":
            position_col = f"position_of_{feature}"
            is_feature = col("feature") == feature
            lookup_df = column_table.filter(is_feature & (col("kind") == kind)).select(
                "value", "position"
            )
            lookups.append(
                JoinSide(lookup_df.toDF(feature, position_col), feature, "left")
            )
            position, value = col(position_col), lit(1.0)
        elif kind == "missing":
            position = when(col(feature).isNull(), last_position)
            value = lit(1.0)
        else:
            position = lit(last_position)
            value = Input(feature).column()
        entries.append(struct(position.alias("position"), value.alias("value")))

    inputs = map_from_entries(
        F.filter(array(*entries), lambda entry: entry.position.isNotNull())
    )
    # A category's most frequent value is a hot key, salted if the lookup is too large to broadcast.
    joined_df = star_join(materialize(df), *lookups)
    vector_size = max((row.last + 1 for row in layout), default=0)
    return joined_df.select(*df.columns, inputs.alias("inputs")), vector_size


def to_dense_array(inputs: Column, vector_size: int) -> Column:
    """Convert a map from ``with_sparse_inputs`` to a dense array of length ``vector_size``."""

    def pad_with_zeros(length: Column | int, values: Column) -> Column:
        return concat(values, array_repeat(lit(0.0), length - size(values)))

    return aggregate(
        map_entries(inputs),
        array().cast("array<double>"),
        lambda acc, entry: concat(pad_with_zeros(entry.key, acc), array(entry.value)),
        lambda acc: pad_with_zeros(vector_size, acc),
    )
