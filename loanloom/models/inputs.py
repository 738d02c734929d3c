"""Model input columns, which define each position of the feature vector.

The inputs are fitted once on the training data and saved with the model. Scoring encodes against
them, so a row's vector never depends on the other rows in the batch.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Literal
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    nanvl,
    try_element_at,
)

log = logging.getLogger(__name__)

_VALUES_PER_BUCKET = 8
# Cap cardinality because a model has one weight per value and is sent to every task.
_MAX_CATEGORY_VALUES = 1_000_000


@dataclass(frozen=True)
class Input:
    """A numeric feature, or an indicator that a feature equals ``value`` or is missing."""

    feature: str
    kind: Literal["number", "equals", "missing"] = "number"
    value: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in ("number", "equals", "missing"):
            raise ValueError(f"unknown kind of model input: {self.kind!r}")

    def column(self) -> Column:
        feature = col(self.feature)
        if self.kind == "number":
            return nanvl(feature.cast("double"), lit(None))
        is_match = (
            feature.isNull()
            if self.kind == "missing"
            else feature.eqNullSafe(self.value)
        )
        return is_match.cast("double")


class Encoding(Sequence[Column]):
    """One double column per input, in order. Missing numerics stay null; absent features are 0.

    Columns are built lazily, and a category's indicators can be evaluated as a single lookup, so
    query plan size does not depend on cardinality.
    """

    def __init__(self, inputs: Sequence[Input], overrides: Mapping[str, float | None]):
        self.inputs, self._fixed = inputs, overrides

    def __len__(self) -> int:
        return len(self.inputs)

    def __getitem__(self, index: int) -> Column:
        model_input = self.inputs[index]
        if model_input.feature in self._fixed:
            return lit(self._fixed[model_input.feature]).cast("double")
        return model_input.column()

    def without(self, feature: str) -> "Encoding":
        """Return a copy of this encoding with ``feature`` set to null."""
        return Encoding(self.inputs, {**self._fixed, feature: None})

    def groups(self) -> list[tuple[str | None, list[int]]]:
        """Group consecutive input indices by category, using None for all but value indicators."""

        def get_category(index: int) -> str | None:
            model_input = self.inputs[index]
            is_value_indicator = (
                model_input.kind == "equals" and model_input.feature not in self._fixed
            )
            return model_input.feature if is_value_indicator else None

        return [
            (name, list(indices))
            for name, indices in groupby(range(len(self)), get_category)
        ]

    def as_array(self) -> Column:
        """Return all inputs as a single array column."""

        def encode_group(category: str | None, indices: list[int]) -> Column:
            if category is None:
                return array(*(self[index] for index in indices))
            offset_by_value = {
                self.inputs[index].value: i for i, index in enumerate(indices)
            }
            offset = coalesce(
                look_up(category, offset_by_value), lit(len(indices))
            ).cast("int")
            zeros = (
                array_repeat(lit(0.0), count)
                for count in (offset, len(indices) - offset)
            )
            return F.slice(
                concat(next(zeros), lit([1.0]), next(zeros)), 1, len(indices)
            )

        return concat(*(encode_group(*group) for group in self.groups()))


def encode(df: DataFrame, inputs: Sequence[Input]) -> Encoding:
    """Encode the model inputs as column expressions over ``df``."""
    absent_features = {model_input.feature for model_input in inputs} - set(df.columns)
    if absent_features:
        log.warning(
            "these model inputs are not available and count as 0: %s",
            sorted(absent_features),
        )
    return Encoding(inputs, dict.fromkeys(absent_features, 0.0))


def look_up(category: str, mapping: Mapping[str, float]) -> Column:
    """Look up each row's ``category`` value in ``mapping``, returning null if it is not found.

    Spark map lookups are linear scans, so the keys are hashed into many small buckets.
    """
    buckets = [{} for _ in range(len(mapping) // _VALUES_PER_BUCKET + 1)]
    for key, mapped_value in mapping.items():
        buckets[crc32(key.encode()) % len(buckets)][key] = mapped_value
    bucket_maps = from_json(lit(json.dumps(buckets)), "array<map<string, double>>")
    key = col(category).cast("string")
    return try_element_at(
        bucket_maps[(F.crc32(key.cast("binary")) % len(buckets)).cast("int")], key
    )


def fit_inputs(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> tuple[Input, ...]:
    """Derive the model inputs from training data: numeric features, then category indicators."""
    return (*map(Input, numeric_cols), *count_indicators(df, categorical_cols))


def count_indicators(
    df: DataFrame,
    categorical_cols: Sequence[str],
    most_values: int = _MAX_CATEGORY_VALUES,
) -> dict[Input, int]:
    """Count rows per indicator. Each category has one for null and for every value but the first.

    Values are never truncated: more than ``most_values`` in total raises ValueError. Use
    ``fit_column_table`` for unbounded cardinality.
    """
    unpivoted_df = df.unpivot([], list(categorical_cols), "feature", "value")
    counts_df = unpivoted_df.groupBy("feature", "value").count()
    counts = {(name, value): n for name, value, n in counts_df.take(most_values + 1)}
    if len(counts) > most_values:
        cardinalities = dict(sorted(counts_df.groupBy("feature").count().collect()))
        raise ValueError(
            f"a model takes {most_values} category values at most, not {cardinalities}"
        )

    indicator_counts = {}
    for category in categorical_cols:
        values = sorted(
            value for name, value in counts if name == category and value is not None
        )
        for value in values[1:]:
            indicator_counts[Input(category, "equals", value)] = counts[category, value]
        indicator_counts[Input(category, "missing")] = counts.get((category, None), 0)
    return indicator_counts
