"""Helpers for running vectorized Arrow and NumPy code on document texts in size-bounded slices."""

import ctypes
import gc
import operator
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm.columns import text_or_empty, with_struct_fields

SLICE_BYTES = 1 << 20

_FAN_IN = 16


def with_arrow_columns(
    docs: DataFrame,
    compute: Callable[..., Mapping[str, Sequence]],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by running ``compute(texts, *inputs)`` in an Arrow UDF.

    ``compute`` receives Arrow arrays, with null texts replaced by empty strings, and returns a
    mapping of column name to values. No other columns are sent from the JVM to Python.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))
    # Compress the closure: hashed models are mostly zeros, and each executor stores a copy on disk.
    serialized_fn = zlib.compress(cloudpickle.dumps(compute), 1)

    @arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_fn = cloudpickle.loads(zlib.decompress(serialized_fn))
        for batch in batches:
            for row_slice in slice_by_bytes(batch.field(0), slice_bytes):
                outputs = compute_fn(*batch[row_slice].flatten())
                columns = [
                    pa.array(outputs[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        compute_fn = batch = outputs = columns = None
        _release_memory()

    # Marked nondeterministic only so the optimizer won't re-evaluate it in a filter on its result.
    result_struct = compute_udf.asNondeterministic()(struct(valid_utf8_text(), *inputs))
    return with_struct_fields(docs, result_struct, result_type.names)


def tree_sum(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Sum the arrays that ``map_fn`` produces from each partition's batches.

    Each task emits one partial sum. These are merged by tree aggregation, which limits the number
    of arrays that any task or the driver receives.
    """

    def sum_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray:
        return reduce(operator.iadd, arrays, np.zeros(shape, dtype))

    def to_record_batch(partial_sum: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"total": [pickle.dumps(partial_sum)]})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(sum_arrays(map_fn(batches)))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(
            sum_arrays(
                pickle.loads(value.as_py()) for batch in batches for value in batch[0]
            )
        )

    partials_df = df.mapInArrow(sum_partition, "total binary")
    num_partitions = partials_df.rdd.getNumPartitions()
    while num_partitions > _FAN_IN:
        num_partitions = -(-num_partitions // _FAN_IN)
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            merge_partial_sums, "total binary"
        )
    return sum_arrays(pickle.loads(row.total) for row in partials_df.collect())


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD. Spark allows it; Python does not."""
    return make_valid_utf8(text_or_empty())


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices, each exceeding ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def _release_memory() -> None:
    """Release unused memory. Workers are reused, so idle ones would retain their peak allocation."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a ListArray with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def reduce_segments(
    ufunc: np.ufunc,
    accumulators: np.ndarray,
    offsets: np.ndarray,
    get_rows: Callable[[int, int], np.ndarray],
    block: int = 1 << 13,
) -> np.ndarray:
    """Reduce each segment's rows with ``ufunc``, updating its row of ``accumulators`` in place.

    Rows are materialized ``block`` at a time, so memory use does not depend on segment length.
    """
    for start in range(0, offsets[-1], block):
        end = min(start + block, offsets[-1])
        first_segment = np.searchsorted(offsets, start, "right") - 1
        block_offsets = (
            np.clip(
                offsets[first_segment : np.searchsorted(offsets, end) + 1], start, end
            )
            - start
        )
        non_empty = np.flatnonzero(np.diff(block_offsets))
        partials = ufunc.reduceat(
            get_rows(start, end), block_offsets[non_empty], dtype=accumulators.dtype
        )
        accumulators[first_segment + non_empty] = ufunc(
            accumulators[first_segment + non_empty], partials
        )
    return accumulators
