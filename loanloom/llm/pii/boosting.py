"""Gradient-boosted trees that Spark evaluates as one compact expression.

The trees are oblivious: all nodes at a level share the same split, so the split outcomes form the
bits of the leaf index, and the whole model is an array literal that the expression aggregates over.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit

from loanloom.llm.columns import let
from loanloom.llm.fitting import sigmoid

_TREES_TYPE = "array<struct<splits: array<struct<feature: int, above: int>>, leaves: array<double>>>"
_FEATURE_BINS = 32
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble serialized as JSON, which is also its storage format."""

    trees: str

    def margin(self, features: Column) -> Column:
        """Return the log odds for an array column of features."""

        def sum_trees(values: Column) -> Column:
            def apply_split(leaf_idx: Column, split: Column) -> Column:
                return 2 * leaf_idx + (values[split.feature] > split.above).cast("int")

            def add_tree(acc: Column, tree: Column) -> Column:
                return acc + tree.leaves[aggregate(tree.splits, lit(0), apply_split)]

            return aggregate(
                from_json(lit(self.trees), _TREES_TYPE), lit(0.0), add_tree
            )

        return let(features, sum_trees)


def fit_boosted_trees(
    features: np.ndarray,
    row_counts: np.ndarray,
    positive_counts: np.ndarray,
    rounds: int = 60,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting with logistic loss, on distinct feature vectors with counts."""
    binned = np.minimum(features, _FEATURE_BINS - 1).T
    margins, trees = np.zeros(len(row_counts)), []
    for _ in range(rounds if len(row_counts) else 0):
        probs = sigmoid(margins)
        residuals, hessians = (
            positive_counts - row_counts * probs,
            row_counts * probs * (1 - probs),
        )
        leaf_idx, splits = np.zeros(len(row_counts), int), []
        for level in range(depth):
            gains = np.array(
                [
                    _split_gains(
                        leaf_idx * _FEATURE_BINS + x, 1 << level, residuals, hessians
                    )
                    for x in binned
                ]
            )
            feature, threshold = np.unravel_index(gains.argmax(), gains.shape)
            splits.append({"feature": int(feature), "above": int(threshold)})
            leaf_idx = 2 * leaf_idx + (binned[feature] > threshold)
        residual_sums, hessian_sums = (
            np.bincount(leaf_idx, values, 1 << depth)
            for values in (residuals, hessians)
        )
        leaf_values = np.round(
            learning_rate * residual_sums / (hessian_sums + _L2_PENALTY), 4
        )
        margins += leaf_values[leaf_idx]
        trees.append({"splits": splits, "leaves": leaf_values.tolist()})
    return BoostedTrees(json.dumps(trees))


def _split_gains(
    bin_idx: np.ndarray, num_leaves: int, residuals: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Return the split gain of each threshold on one feature, summed over the leaves."""
    cum_residuals, cum_hessians = (
        np.bincount(bin_idx, values, num_leaves * _FEATURE_BINS)
        .reshape(num_leaves, _FEATURE_BINS)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    left_gain = cum_residuals**2 / (cum_hessians + _L2_PENALTY)
    right_gain = (cum_residuals[:, -1:] - cum_residuals) ** 2 / (
        cum_hessians[:, -1:] - cum_hessians + _L2_PENALTY
    )
    return (left_gain + right_gain).sum(axis=0)[:-1]
