"""Product quantization with one byte per subvector, using k-means in exact integer arithmetic.

Vectors are split into equal-length contiguous subvectors, with one codebook per subspace. Training
scans all rows once per iteration and shuffles only one partial sum per task. Encoding needs no
shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from loanloom.llm.batches import to_list_array
from loanloom.llm.exact_products import matmul_int64
from loanloom.llm.vectors import (
    QuantizationGrid,
    as_binary,
    from_binary,
    fit_quantization_grid,
    sum_over_blocks,
    filter_valid_vectors,
    with_block_results,
)


class Codebooks(NamedTuple):
    """PQ codebooks. ``entries`` holds integer centroids indexed by (subspace, code, dimension)."""

    grid: QuantizationGrid
    entries: np.ndarray

    def nearest(self, vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the nearest centroid indices and the residuals for each subspace."""
        subvectors = np.hsplit(self.grid.integers(vectors), len(self.entries))
        for subvector, codebook in zip(subvectors, self.entries):
            max_diff = max(
                int(subvector.max()) - int(codebook.min()),
                int(codebook.max()) - int(subvector.min()),
            )
            _check_distance_overflow(max_diff, self.grid.width)
            # Intermediate terms may overflow, but their sum, the squared distance, fits in int64.
            distances = matmul_int64(subvector, -2 * codebook.T)
            distances += _squared_norms(codebook)
            distances += _squared_norms(subvector)[:, None]
            indices = distances.argmin(axis=1)
            yield indices, subvector - codebook[indices]


def fit_codebooks(
    df: DataFrame,
    *,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    vector_col: str = "embedding",
    key_col: str = "vec_id",
) -> Codebooks:
    """Fit codebooks on all valid vectors, quantizing each component c as floor(scale * c).

    Centroids are initialized from the vectors with the smallest keys (nulls last, ties broken by
    vector). Each iteration assigns every subvector to its nearest centroid (the lower index on a
    tie) and updates each non-empty cluster's centroid to its floored mean. Duplicates are retained.

    Vectors that are null or contain null or non-finite components are dropped. Short and empty
    vectors are zero-padded. With fewer vectors than ``entries``, each codebook has one centroid per
    vector; with none, it has a single zero centroid. Raises ValueError if a squared distance could
    overflow int64.
    """
    if not 1 <= entries <= 256:
        raise ValueError(
            "a code has one byte per part, so a codebook has 1 to 256 entries"
        )
    valid_df = filter_valid_vectors(df.select(key_col, vector_col), vector_col)
    grid = fit_quantization_grid(valid_df, vector_col, scale, multiple_of=parts)
    _check_distance_overflow(grid.highest - grid.lowest, grid.width)

    seeds = (
        valid_df.orderBy(asc_nulls_last(key_col), vector_col)
        .limit(entries)
        .toArrow()[vector_col]
    )
    centroids = (
        grid.integers(seeds.combine_chunks())
        if len(seeds)
        else np.zeros((1, grid.width), int)
    )
    codebooks = Codebooks(grid, np.stack(np.hsplit(centroids, parts)))
    for _ in range(rounds):
        codebooks = _update_centroids(codebooks, valid_df)
    return codebooks


def encode_vectors(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add a ``code`` with one byte per subvector, dropping rows with invalid vectors.

    ``code_error`` is the squared reconstruction error in quantized units. Existing columns with
    these names are overwritten; all others are preserved.
    """

    def encode(vectors: pa.ListArray) -> dict:
        indices, residuals = zip(*codebooks.nearest(vectors))
        return {
            "code": as_binary(np.column_stack(indices).astype(np.uint8)),
            "code_error": sum(map(_squared_norms, residuals)),
        }

    valid_df = filter_valid_vectors(df, codebooks.grid.column)
    return with_block_results(
        valid_df, codebooks.grid.column, encode, "code binary, code_error long"
    )


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the vector reconstructed from ``code`` as ``restored``, dropping rows with null codes."""
    n_subspaces = len(codebooks.entries)
    width = codebooks.grid.width
    centroids = ((codebooks.entries + 0.5) / codebooks.grid.scale).astype(np.float32)

    def decode(codes: pa.Array) -> dict:
        values = centroids[np.arange(n_subspaces), from_binary(codes, np.uint8)]
        return {
            "restored": to_list_array(values.ravel(), np.arange(len(codes) + 1) * width)
        }

    return with_block_results(
        encoded_df.filter(col("code").isNotNull()),
        "code",
        decode,
        "restored array<float>",
    )


def _update_centroids(codebooks: Codebooks, valid_df: DataFrame) -> Codebooks:
    """Run one k-means iteration, summing residuals because they are smaller than the subvectors."""
    n_subspaces, n_centroids, width = codebooks.entries.shape
    shape = n_subspaces, n_centroids, width + 1

    def compute_cluster_stats(vectors: pa.ListArray) -> np.ndarray:
        totals = np.zeros(shape, np.int64)
        for subspace_totals, (indices, residuals) in zip(
            totals, codebooks.nearest(vectors)
        ):
            np.add.at(
                subspace_totals,
                indices,
                np.column_stack([residuals, np.ones_like(indices)]),
            )
        return totals

    totals = sum_over_blocks(
        valid_df, codebooks.grid.column, compute_cluster_stats, shape
    )
    deltas = totals[..., :width] // np.maximum(totals[..., width:], 1)
    return codebooks._replace(entries=codebooks.entries + deltas.astype(np.int64))


def _squared_norms(block: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", block, block)


def _check_distance_overflow(max_diff: int, width: int) -> None:
    if max_diff**2 * width >= 1 << 63:
        raise ValueError(
            f"components {max_diff} steps apart overflow a distance; lower the scale"
        )
