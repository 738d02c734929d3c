"""Exact integer matrix multiplication at the speed of floating-point BLAS.

A double represents every integer up to 2^53 exactly. Both matrices are split into limbs narrow
enough that no limb product, nor any sum of such products, can reach that limit. BLAS is then exact
regardless of summation order, and the limb products are shifted and recombined as integers.
"""

from collections.abc import Iterator

import numpy as np

_EXACT_BITS = 53


def matmul_int64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` exactly in int64. Entries that overflow wrap modulo 2^64."""
    products = _limb_products(left, right)
    _, total = next(products)
    for shift, product in products:
        if shift < 64:
            total += product << shift
    return total


def matmul_unbounded(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` as Python integers, for small outputs that may overflow int64."""
    return sum(
        product.astype(object) << shift
        for shift, product in _limb_products(left, right)
    )


def _limb_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the bit shift and product of every limb pair, starting with the least significant."""
    available_bits = _EXACT_BITS - (left.shape[1] - 1).bit_length()
    left_bits = _max_bit_length(left)
    right_bits = _max_bit_length(right)

    def count_products(left_width: int) -> int:
        return -(-left_bits // left_width) * -(
            -right_bits // (available_bits - left_width)
        )

    width = min(range(1, available_bits), key=count_products)
    right_limbs = list(_split_limbs(right, right_bits, available_bits - width))
    for left_shift, left_limb in _split_limbs(left, left_bits, width):
        for right_shift, right_limb in right_limbs:
            yield left_shift + right_shift, (left_limb @ right_limb).astype(np.int64)


def _max_bit_length(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=1)), -int(matrix.min(initial=0))).bit_length()


def _split_limbs(
    matrix: np.ndarray, bits: int, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (shift, limb) pairs with limb magnitude at most 2^width. Only the top limb is signed."""
    *lower_shifts, top_shift = range(0, bits, width)
    for shift in lower_shifts:
        yield shift, ((matrix >> shift) & ((1 << width) - 1)).astype(np.float64)
    yield top_shift, (matrix >> top_shift).astype(np.float64)
