"""Histogram-based gradient-boosted trees, trained on binned and packed examples.

The loss, thresholds and splits match MLlib's ``GBTClassifier``. MLlib caches several objects and
one number per one-hot indicator for every example, and slows down sharply once they exceed executor
memory. Here each example takes about one byte per feature and is streamed from shared storage. Each
tree level requires one pass over the data, and only its histograms are collected to the driver.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.session import materialize

_MAX_BINS = 32
# Approximate sample size for finding candidate splits; their gains are evaluated on all examples.
_SAMPLE_SIZE = 10_000
# The sampling seed that MLlib derives from seed 0.
_SAMPLE_SEED = 520_798_028
_BATCHES_PER_BLOCK = 6
_ROWS_PER_TASK = 1_000_000
# Smaller gains are treated as floating-point error.
_MIN_INFO_GAIN = 1e-13


class _Split(NamedTuple):
    """A candidate split. The input exceeds ``threshold`` in bins ``low`` through ``high``."""

    input: int
    threshold: float
    column: int
    low: int
    high: int


def fit_boosted_trees(
    examples: DataFrame,
    n_rows: int,
    numeric_cols: Sequence[str],
    category_sizes: Mapping[str, int],
    *,
    count: int,
    depth: int,
    step: float,
) -> list[list[dict]]:
    """Fit trees on all ``n_rows`` examples; their leaf values sum to the log-odds of ``label``.

    Each categorical column holds the index of its active one-hot indicator, and ``category_sizes``
    gives its number of indicators. Inputs are indexed with numeric columns first, then indicators.
    """
    fraction = min(_SAMPLE_SIZE / n_rows, 1.0)
    sample = _sample_like_mllib(examples, fraction)
    bin_edges = {}
    splits = []
    for column, name in enumerate(numeric_cols):
        bin_edges[name] = edges = _compute_bin_thresholds(
            sample[name].to_numpy(), fraction * n_rows
        )
        splits += [
            _Split(column, edge, column, i + 1, len(edges))
            for i, edge in enumerate(edges)
        ]
    input_offset = len(numeric_cols)
    for column, (name, n_indicators) in enumerate(
        category_sizes.items(), len(numeric_cols)
    ):
        observed = [
            int(index) for index in np.unique(sample[name]) if index < n_indicators
        ]
        bin_edges[name] = np.unique(
            [index + delta for index in observed for delta in (-0.5, 0.5)]
        )
        bins = np.searchsorted(bin_edges[name], observed).tolist()
        splits += [
            _Split(input_offset + index, 0.5, column, i, i)
            for index, i in zip(observed, bins)
        ]
        input_offset += n_indicators

    n_partitions = math.ceil(n_rows / _ROWS_PER_TASK)
    blocks_df = materialize(_pack_binned_blocks(examples, bin_edges)).coalesce(
        n_partitions
    )
    trees = []
    bin_offsets = np.cumsum([0, *(len(edges) + 1 for edges in bin_edges.values())])
    for iteration in range(count):
        # Trees are fitted to half the log-odds, and the learning rate does not apply to the first.
        scale, tree, level = 2 * step if iteration else 2, [{"leaf": 0.0}], range(1)
        for _ in range(max(depth, 1)):
            for node_id, histogram in zip(
                level,
                _compute_histograms(
                    blocks_df, n_partitions, bin_offsets, trees, tree, level
                ),
            ):
                row_count, residual_sum = histogram[:, : bin_offsets[1]].sum(axis=1)
                tree[node_id] = {"leaf": float(scale * residual_sum / row_count)}
                if depth and (best := _find_best_split(histogram, bin_offsets, splits)):
                    split, means = best
                    tree[node_id] = split._asdict() | {
                        "yes": len(tree),
                        "no": len(tree) + 1,
                    }
                    tree += [{"leaf": float(scale * mean)} for mean in means]
            if not (level := range(level.stop, len(tree))):
                break
        trees.append(tree)
    return trees


def _sample_like_mllib(examples: DataFrame, fraction: float) -> pa.Table:
    """Sample the same rows MLlib uses for thresholds; PySpark's samplers select different rows."""
    jdf = examples._jdf
    sampled_rdd = jdf.rdd().sample(False, fraction, _SAMPLE_SEED)
    sampled_jdf = jdf.sparkSession().createDataFrame(sampled_rdd, jdf.schema())
    return DataFrame(sampled_jdf, examples.sparkSession).toArrow()


def _compute_bin_thresholds(sample: np.ndarray, expected_size: float) -> np.ndarray:
    """Return midpoints for equal-frequency bins, zero-padding the sample to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 1e-6:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < _MAX_BINS:
        return midpoints
    thresholds, cum_counts = [], np.cumsum(counts)
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        target = (len(thresholds) + 1) * expected_size / _MAX_BINS
        if abs(cum_count - target) < abs(next_cum_count - target):
            thresholds.append(midpoint)
    return np.array(thresholds)


def _pack_binned_blocks(
    examples: DataFrame, bin_edges: Mapping[str, np.ndarray]
) -> DataFrame:
    """Pack each block of examples into one row of ``labels`` and column-major ``bins``."""
    dtype = np.min_scalar_type(max(map(len, bin_edges.values())))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_BLOCK)):
            bins = [
                np.searchsorted(edges, block[name].to_numpy())
                for name, edges in bin_edges.items()
            ]
            labels = (2 * block["label"].to_numpy() - 1).astype(np.int8)
            packed = [labels.tobytes()], [np.array(bins, dtype).tobytes()], [dtype.str]
            yield pa.record_batch(list(packed), ["labels", "bins", "kind"])

    return examples.mapInArrow(pack, "labels binary, bins binary, kind string")


def _compute_histograms(
    blocks_df: DataFrame,
    n_partitions: int,
    bin_offsets: np.ndarray,
    fitted_trees: list,
    current_tree: list,
    level: range,
) -> np.ndarray:
    """Return the row count and residual sum per bin for each node in ``level``."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_leaf_ids(tree: list[dict], bins: np.ndarray) -> np.ndarray:
        node_ids = np.zeros(bins.shape[1], np.min_scalar_type(len(tree)))
        for node_id, node in enumerate(tree):
            if "leaf" not in node:
                feature_bins = bins[node["column"]]
                is_above = (feature_bins >= node["low"]) & (
                    feature_bins <= node["high"]
                )
                node_ids += (node_ids == node_id) * (
                    is_above + node_ids.dtype.type(node["yes"] - node_id)
                )
        return node_ids.astype(np.intp)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, len(current_tree), bin_offsets[-1]))
        for block in (block for batch in batches for block in batch.to_pylist()):
            labels = np.frombuffer(block["labels"], np.int8).astype(float)
            bins = np.frombuffer(block["bins"], block["kind"]).reshape(-1, len(labels))
            log_odds = sum(
                np.array([node.get("leaf", 0.0) for node in tree])[
                    find_leaf_ids(tree, bins)
                ]
                for tree in fitted_trees
            )
            residuals = (
                4 * labels / (1 + np.exp(labels * log_odds)) if fitted_trees else labels
            )
            leaf_ids = find_leaf_ids(current_tree, bins)
            for feature_bins, start, end in zip(bins, bin_offsets, bin_offsets[1:]):
                cell_ids = leaf_ids * (end - start) + feature_bins
                for total, weights in zip(totals[:, :, start:end], (None, residuals)):
                    total += np.bincount(cell_ids, weights, total.size).reshape(
                        total.shape
                    )
        counts, sums = totals[:, level.start :].reshape(2, -1)
        cell_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": cell_ids, "rows": counts[cell_ids], "residuals": sums[cell_ids]}
        )

    partials_df = blocks_df.mapInArrow(
        aggregate_partition, "cell bigint, rows double, residuals double"
    )
    totals_df = (
        partials_df.groupBy("cell").sum("rows", "residuals").coalesce(n_partitions)
    )
    cell_ids, *sums = (column.to_numpy() for column in totals_df.toArrow().columns)
    histograms = np.zeros((2, len(level) * bin_offsets[-1]))
    histograms[:, cell_ids] = sums
    return histograms.reshape(2, len(level), -1).swapaxes(0, 1)


def _find_best_split(
    histogram: np.ndarray, bin_offsets: np.ndarray, splits: Sequence[_Split]
) -> tuple[_Split, np.ndarray] | None:
    """Return the first split with maximum variance reduction and each child's mean residual."""
    child_stats = np.zeros((len(splits), 2, 2))
    for stats, split in zip(child_stats, splits):
        stats[1] = histogram[:, bin_offsets[split.column] :][
            :, split.low : split.high + 1
        ].sum(axis=1)
    parent_stats = histogram[:, : bin_offsets[1]].sum(axis=1)
    child_stats[:, 0] = parent_stats - child_stats[:, 1]
    counts, sums = child_stats.T

    def variance(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        # Squared residuals cancel out of the gain, so each is replaced by 1, the squared label.
        return (count - total**2 / np.maximum(count, 1)) / np.maximum(count, 1)

    left_impurity, right_impurity = counts / parent_stats[0] * variance(counts, sums)
    gains = np.where(
        counts.all(axis=0), variance(*parent_stats) - left_impurity - right_impurity, 0
    )
    if gains.max(initial=0) <= _MIN_INFO_GAIN:
        return None
    best_idx = gains.argmax()
    return splits[best_idx], sums[:, best_idx] / counts[:, best_idx]
