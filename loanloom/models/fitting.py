"""Distributed training that produces this package's native model classes."""

import math
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, when

from loanloom.models.boosting import fit_boosted_trees
from loanloom.models.inputs import Input, count_indicators, encode, look_up
from loanloom.models.linear import LinearModel
from loanloom.models.trees import TreeEnsemble


class TrainingSet:
    """Training examples with a 0/1 ``label``, encoded once and reused across models.

    MLlib does not support missing values, so missing numeric values are imputed with the column
    mean. The fitted models apply the same imputation when scoring.
    """

    def __init__(
        self,
        examples_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ):
        numeric_inputs = [*map(Input, numeric_cols)]
        indicator_counts = count_indicators(examples_df, categorical_cols)
        self.inputs = (*numeric_inputs, *indicator_counts)
        row_count, positive_count, *means = examples_df.agg(
            F.count("*"),
            count_if(col("label") == 1),
            *map(avg, encode(examples_df, numeric_inputs)),
        ).first()
        frequencies = (count / max(row_count, 1) for count in indicator_counts.values())
        self.typical = [*(mean or 0.0 for mean in means), *frequencies]
        values_with_means = zip(encode(examples_df, numeric_inputs), self.typical)
        imputed_exprs = {
            f"number{i}": coalesce(value, lit(mean))
            for i, (value, mean) in enumerate(values_with_means)
        }
        self._size = row_count
        self._numbers = list(imputed_exprs)
        self._rows, self._categories = _index_categories(
            examples_df, imputed_exprs, list(indicator_counts)
        )
        self.vectors = _assemble_sparse_vectors(
            self._rows, self._numbers, list(self._categories)
        )
        # With only one class, the models fall back to a smoothed base rate.
        self._has_both_classes = 0 < positive_count < row_count
        self._base_log_odds = math.log(
            (positive_count + 0.5) / (row_count - positive_count + 0.5)
        )

    def fit_linear(self, reg_param: float = 0.002) -> LinearModel:
        intercept = self._base_log_odds
        weights = [0.0] * len(self.inputs)
        if self._has_both_classes:
            lr_model = LogisticRegression(regParam=reg_param, tol=1e-3).fit(
                self.vectors
            )
            intercept = lr_model.intercept
            weights = lr_model.coefficients.toArray().tolist()
        return LinearModel(self.inputs, intercept, weights, self.typical)

    def fit_trees(
        self, count: int = 6, depth: int = 4, step: float = 0.5
    ) -> TreeEnsemble:
        if not self._has_both_classes:
            return TreeEnsemble(self.inputs, [], self._base_log_odds)
        training_args = self._rows, self._size, self._numbers, self._categories
        trees = fit_boosted_trees(*training_args, count=count, depth=depth, step=step)
        return TreeEnsemble(self.inputs, [[*map(self._node, tree)] for tree in trees])

    def _node(self, fitted_node: dict) -> dict[str, float]:
        if "leaf" in fitted_node:
            return fitted_node
        index = fitted_node["input"]
        yes_child = fitted_node["yes"]
        no_child = fitted_node["no"]
        threshold = math.nextafter(fitted_node["threshold"], math.inf)
        default_child = yes_child if self.typical[index] < threshold else no_child
        return dict(
            input=index,
            below=threshold,
            yes=yes_child,
            no=no_child,
            missing=default_child,
        )


def _index_categories(
    examples_df: DataFrame,
    numeric_exprs: Mapping[str, Column],
    indicators: Sequence[Input],
) -> tuple[DataFrame, dict[str, int]]:
    """Select ``label``, numeric features and category indices; also count indicators per category."""
    columns = [value.alias(name) for name, value in numeric_exprs.items()]
    category_sizes = {}
    for category, category_inputs in groupby(
        indicators, lambda indicator: indicator.feature
    ):
        index_by_value = {
            indicator.value: i for i, indicator in enumerate(category_inputs)
        }
        null_index = index_by_value.pop(None)
        # The baseline value has no indicator, so it takes the final index, which the encoder drops.
        index = when(col(category).isNull(), null_index).otherwise(
            look_up(category, index_by_value)
        )
        metadata = {"ml_attr": {"type": "nominal", "num_vals": null_index + 2}}
        columns.append(
            coalesce(index, lit(null_index + 1)).alias(category, metadata=metadata)
        )
        category_sizes[category] = null_index + 1
    return examples_df.select("label", *columns), category_sizes


def _assemble_sparse_vectors(
    df: DataFrame, numeric_cols: list[str], categorical_cols: list[str]
) -> DataFrame:
    """Return ``label`` and sparse ``features``, storing at most one entry per categorical feature."""
    encoded_cols = [f"{name}_vector" for name in categorical_cols]
    if categorical_cols:
        df = (
            OneHotEncoder(inputCols=categorical_cols, outputCols=encoded_cols)
            .fit(df)
            .transform(df)
        )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *encoded_cols], outputCol="features"
    )
    # Clear the metadata so that trees split indicators by threshold, like continuous features.
    return (
        assembler.transform(df).select("label", "features").withMetadata("features", {})
    )
