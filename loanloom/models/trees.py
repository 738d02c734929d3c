"""Boosted tree ensembles of any size and depth, with support for missing values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, pandas_udf, when

from loanloom.models.base import Model, balanced_sum

Tree = Sequence[Mapping[str, float]]

# Above this size, the generated code is too large for the JVM to compile and array lookups are faster.
_MAX_EXPRESSION_NODES = 200


@dataclass(frozen=True)
class TreeEnsemble(Model):
    """A tree ensemble whose log-odds are ``intercept`` plus one leaf value from each tree.

    A tree is a list of nodes, root first. A leaf is ``{"leaf": value}``. A split is
    ``{"input": i, "below": x, "yes": a, "no": b, "missing": a or b}``: it routes to node a if
    input i is less than x, to b if it is not, and to ``missing`` if the input is missing. Child
    nodes must come after their parent.
    """

    trees: Sequence[Tree]
    intercept: float = 0.0

    def __post_init__(self) -> None:
        for tree_index, tree in enumerate(self.trees):
            splits = (
                (node_id, node)
                for node_id, node in enumerate(tree)
                if "leaf" not in node
            )
            is_valid = all(
                0 <= node["input"] < len(self.inputs)
                and node["missing"] in (node["yes"], node["no"])
                and all(node_id < node[branch] < len(tree) for branch in ("yes", "no"))
                for node_id, node in splits
            )
            if not (tree and is_valid):
                raise ValueError(
                    f"tree {tree_index} points to a node or an input that it cannot have"
                )

    def log_odds(self, values: Sequence[Column]) -> Column:
        if sum(map(len, self.trees)) > _MAX_EXPRESSION_NODES:
            return self.intercept + _predict_in_batches(self.trees, values)
        leaf_values = (_tree_to_expression(tree, 0, values) for tree in self.trees)
        return balanced_sum([lit(self.intercept), *leaf_values])


def _tree_to_expression(tree: Tree, node_id: int, values: Sequence[Column]) -> Column:
    node = tree[node_id]
    if "leaf" in node:
        return lit(float(node["leaf"]))
    value = values[node["input"]]
    yes_expr, no_expr = (
        _tree_to_expression(tree, node[branch], values) for branch in ("yes", "no")
    )
    # Comparisons with null are never true, so the branch for missing values goes in ``otherwise``.
    if node["missing"] == node["no"]:
        return when(value < node["below"], yes_expr).otherwise(no_expr)
    return when(value >= node["below"], no_expr).otherwise(yes_expr)


def _predict_in_batches(trees: Sequence[Tree], values: Sequence[Column]) -> Column:
    """Sum leaf values in a pandas UDF, traversing each tree level by level for a whole Arrow batch."""
    fields = ("leaf", "input", "below", "yes", "no", "missing")
    tree_arrays = [
        {name: np.array([node.get(name, -1) for node in tree]) for name in fields}
        for tree in trees
    ]
    # Only send the inputs used by a split to the Python workers.
    used_inputs = sorted(
        {node["input"] for tree in trees for node in tree if "leaf" not in node}
    )
    for tree in tree_arrays:
        tree["column"] = np.searchsorted(used_inputs, tree["input"])

    @pandas_udf("double")
    def sum_leaf_values(vectors: pd.Series) -> pd.Series:
        matrix = np.stack(vectors.to_numpy()) if len(vectors) else np.empty((0, 0))
        margin = np.zeros(len(matrix))
        for tree in tree_arrays:
            node_ids = np.zeros(len(matrix), dtype=int)
            active_rows = np.flatnonzero(tree["input"][node_ids] >= 0)
            while active_rows.size:
                split_ids = node_ids[active_rows]
                value = matrix[active_rows, tree["column"][split_ids]]
                child_ids = np.where(
                    value < tree["below"][split_ids],
                    tree["yes"][split_ids],
                    tree["no"][split_ids],
                )
                node_ids[active_rows] = np.where(
                    np.isnan(value), tree["missing"][split_ids], child_ids
                )
                active_rows = active_rows[tree["input"][node_ids[active_rows]] >= 0]
            margin += tree["leaf"][node_ids]
        return pd.Series(margin)

    return sum_leaf_values(
        array(*(coalesce(values[i], lit(float("nan"))) for i in used_inputs))
    )
