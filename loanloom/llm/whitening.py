"""PCA whitening: centre embeddings, project onto the principal axes and scale to unit variance.

Spark aggregates the deduplicated vectors into an exact centred scatter matrix. Only that d x d
matrix is collected to the driver for eigendecomposition. Projection needs no shuffle.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.llm.batches import to_list_array
from loanloom.llm.eigenvectors import principal_axes
from loanloom.llm.exact_products import matmul_unbounded
from loanloom.llm.vectors import (
    QuantizationGrid,
    as_binary,
    from_binary,
    fit_quantization_grid,
    sum_over_blocks,
    filter_valid_vectors,
    with_block_results,
)
from loanloom.session import materialize


class ExactMean(NamedTuple):
    """The exact mean of ``count`` integer vectors: ``whole + remainder / count``."""

    count: int
    whole: np.ndarray
    remainder: np.ndarray

    def centred(self, block: np.ndarray) -> np.ndarray:
        """Subtract the mean, integer part first to avoid precision loss when the mean is large."""
        return (block - self.whole) - self.remainder / max(self.count, 1)

    def deviations(self, block: np.ndarray) -> np.ndarray:
        """Return each vector's squared distance from the mean times count^2, as exact integers."""
        n = self.count
        shifted = block - self.whole
        remainder = self.remainder
        if int(np.abs(shifted).max()) ** 2 * len(remainder) >= 1 << 63:
            squared_norms = (shifted.astype(object) ** 2).sum(axis=1)
        else:
            squared_norms = (shifted**2).sum(axis=1).astype(object)
        dot_products = matmul_unbounded(
            np.vstack([shifted, remainder]), remainder[:, None]
        ).ravel()
        return n * n * squared_norms - 2 * n * dot_products[:-1] + dot_products[-1]


class WhiteningModel(NamedTuple):
    """Unit-norm ``components`` as columns, with descending ``variances`` in quantized units."""

    grid: QuantizationGrid
    mean: ExactMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    # Maximum absolute difference between the whitened training covariance and the identity matrix.
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, block: np.ndarray) -> np.ndarray:
        return self.mean.centred(block) @ self.components / np.sqrt(self.variances)


def fit_whitening(
    df: DataFrame,
    components: int | None = None,
    *,
    scale: int = 256,
    vector_col: str = "embedding"
) -> WhiteningModel:
    """Fit the top principal components (all by default) of vectors quantized as floor(scale * c).

    Quantized vectors are deduplicated so that duplicates do not bias the axes. Vectors that are
    null or contain null or non-finite values are dropped; short and empty ones are zero-padded.
    Zero-variance directions cannot be scaled and are omitted, so n distinct vectors yield at most
    n - 1 components and empty input yields none. Ties in variance are ordered deterministically.
    """
    valid_df = filter_valid_vectors(df.select(vector_col), vector_col)
    grid = fit_quantization_grid(valid_df, vector_col, scale)
    width = grid.width
    packed_dtype = np.min_scalar_type(grid.highest - grid.lowest)

    def pack(vectors: pa.ListArray) -> dict:
        return {
            "packed": as_binary(
                (grid.integers(vectors) - grid.lowest).astype(packed_dtype)
            )
        }

    packed_df = with_block_results(valid_df, vector_col, pack, "packed binary")
    distinct_df = materialize(packed_df.select("packed").distinct())

    def aggregate(
        block_fn: Callable, shape: tuple[int, ...], dtype: type = object
    ) -> np.ndarray:
        def unpack_and_apply(values: pa.Array) -> np.ndarray:
            return block_fn(
                from_binary(values, packed_dtype).astype(np.int64) + grid.lowest
            )

        return sum_over_blocks(distinct_df, "packed", unpack_and_apply, shape, dtype)

    *sums, count = aggregate(
        lambda block: np.append(block.sum(axis=0), len(block)), (width + 1,)
    )
    n = max(count, 1)
    mean = ExactMean(count, *np.array([divmod(value, n) for value in sums], np.int64).T)

    def compute_scatter(block: np.ndarray) -> np.ndarray:
        centred = block - mean.whole
        return matmul_unbounded(centred.T, centred)

    # Subtract the mean's fractional part in integers too, so each covariance is rounded only once.
    remainder = mean.remainder.astype(object)
    scaled_covariance = n * aggregate(compute_scatter, (width, width)) - np.outer(
        remainder, remainder
    )
    covariance = (scaled_covariance / n**2).astype(np.float64)
    variances, axes = principal_axes(covariance)
    top_variances = variances[:components]
    model = WhiteningModel(
        grid,
        mean,
        axes[:, : len(top_variances)],
        top_variances,
        float(covariance.trace()),
    )

    def compute_moments(block: np.ndarray) -> np.ndarray:
        whitened = model.apply(block)
        return np.vstack([whitened.T @ whitened, whitened.sum(axis=0)])

    moments = (
        aggregate(compute_moments, (len(top_variances) + 1, len(top_variances)), float)
        / n
    )
    errors = (
        moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(top_variances))
    )
    return model._replace(identity_error=float(np.abs(errors).max(initial=0.0)))


def whiten_vectors(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened`` coordinates and ``deviation``, dropping rows with invalid vectors.

    ``deviation`` is the exact sum of (n * x - S)^2 over all dimensions, where S is the sum of the n
    training vectors. It serves as an outlier score and is null if it exceeds 38 digits. Duplicate
    rows are retained. Existing columns with these names are overwritten; all others are preserved.
    """

    def project(vectors: pa.ListArray) -> dict:
        block = model.grid.integers(vectors)
        offsets = np.arange(len(block) + 1) * len(model.variances)
        deviations = model.mean.deviations(block)
        return {
            "whitened": to_list_array(model.apply(block).ravel(), offsets),
            "deviation": np.where(deviations < 10**38, deviations, None),
        }

    column = model.grid.column
    schema = "whitened array<double>, deviation decimal(38,0)"
    return with_block_results(filter_valid_vectors(df, column), column, project, schema)
