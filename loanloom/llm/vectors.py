"""Integer quantization of embedding vectors, processed in blocks of bounded size.

Integer sums are exact, so models fitted from them are deterministic regardless of partitioning or
task retries.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    lit,
    size,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm.batches import tree_sum
from loanloom.llm.columns import with_struct_fields

_BLOCK_ROWS = 1024
_MAX_QUANTIZED_VALUE = 1 << 44


class QuantizationGrid(NamedTuple):
    """Quantization parameters for a vector ``column``: each component c maps to floor(scale * c).

    Vectors with fewer than ``width`` components, including empty ones, are zero-padded.
    """

    column: str
    scale: int
    width: int
    # Inclusive bounds on the quantized values of the fitted data, including padding.
    lowest: int
    highest: int

    def integers(self, vectors: pa.ListArray) -> np.ndarray:
        """Quantize the vectors into an int64 matrix with one row per vector."""
        lengths = vectors.value_lengths().to_numpy()
        quantized = np.floor(
            vectors.flatten().to_numpy().astype(np.float64) * self.scale
        )
        if (
            lengths.max(initial=0) > self.width
            or np.abs(quantized).max(initial=0) > _MAX_QUANTIZED_VALUE
        ):
            raise ValueError(
                f"a vector has over {self.width} components, or one beyond the grid"
            )
        block = np.zeros((len(vectors), self.width), np.int64)
        block[np.arange(self.width) < lengths[:, None]] = quantized
        return block


def filter_valid_vectors(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose vector is null or contains null, NaN or infinite values."""
    # With no match, array_contains returns null for arrays containing null, so those are dropped too.
    for non_finite in (math.nan, math.inf, -math.inf):
        df = df.where(~array_contains(column, lit(non_finite).cast("float")))
    return df


def fit_quantization_grid(
    valid_df: DataFrame, column: str, scale: int, multiple_of: int = 1
) -> QuantizationGrid:
    """Fit a grid covering all vectors. Raises ValueError if a quantized magnitude exceeds 2^44."""
    size_aggs = F.min(size(column)), F.max(size(column))
    stats = valid_df.agg(
        *size_aggs, F.min(array_min(column)), F.max(array_max(column))
    ).first()
    min_length, max_length, *bounds = (stat or 0 for stat in stats)
    width = -(-max(max_length, 1) // multiple_of) * multiple_of
    if max(map(abs, bounds)) * scale > _MAX_QUANTIZED_VALUE:
        raise ValueError(
            f"components from {bounds[0]} to {bounds[1]} are too large for scale {scale}"
        )
    quantized_bounds = [math.floor(bound * scale) for bound in bounds] + [0] * (
        min_length < width
    )
    return QuantizationGrid(
        column, scale, width, min(quantized_bounds), max(quantized_bounds)
    )


def with_block_results(
    df: DataFrame,
    column: Column | str,
    block_fn: Callable[[pa.Array], Mapping[str, Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``block_fn`` to each block of ``column`` and add the output columns in ``schema``."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @arrow_udf(result_type)
    def block_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in map(block_fn, _iter_blocks(batch)):
                columns = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Marked nondeterministic only to stop the optimizer re-evaluating it in a downstream filter.
    return with_struct_fields(
        df, block_udf.asNondeterministic()(column), result_type.names
    )


def sum_over_blocks(
    df: DataFrame,
    column: str,
    block_fn: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, ...],
    dtype: type = object,
) -> np.ndarray:
    """Sum ``block_fn`` over all blocks of a column, using unbounded Python integers by default."""

    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            block_fn(block) for batch in batches for block in _iter_blocks(batch[0])
        )

    return tree_sum(df.select(column), map_blocks, shape, dtype)


def as_binary(block: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    row_type = pa.binary(block.shape[1] * block.itemsize)
    fixed_size = pa.Array.from_buffers(
        row_type, len(block), [None, pa.py_buffer(block.tobytes())]
    )
    return fixed_size.cast(pa.binary())


def from_binary(values: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Deserialize the output of ``as_binary`` into a matrix."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)


def _iter_blocks(values: pa.Array) -> Iterator[pa.Array]:
    return (
        values[start : start + _BLOCK_ROWS]
        for start in range(0, len(values), _BLOCK_ROWS)
    )
