"""Bit-parallel minimum edit distance between a pattern and any substring of a text.

Uses the recurrence from Myers, "A fast bit-vector algorithm for approximate string matching based
on dynamic programming" (1999). Bit i of a vector describes row i of one column of the DP matrix.
``vp`` and ``vn`` mark the +1 and -1 vertical deltas, and ``hp`` and ``hn`` the horizontal ones.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

WORD_BITS = 64


def character_masks(pattern: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in the pattern."""
    masks = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    return dict(masks)


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum substring edit distance for a single pattern of any length."""
    masks = character_masks(pattern)
    full_mask = (1 << len(pattern)) - 1
    top_bit = len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        if not min_distance:
            break
        vp, vn, hp, hn = _advance_column(masks.get(character, 0), vp, vn)
        vp &= full_mask
        distance += (hp >> top_bit & 1) - (hn >> top_bit & 1)
        min_distance = min(min_distance, distance)
    return min_distance


def substring_distances(
    lengths: np.ndarray, eq_masks: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the minimum substring edit distances for a batch of patterns of up to 64 characters.

    Each array in ``eq_masks`` holds, per pattern, the bitmask of the next character of its text.
    """
    distance = lengths.astype(np.uint64)
    min_distance = distance.copy()
    top_bit = distance - 1
    vp = ~np.zeros_like(distance)
    vn = np.zeros_like(distance)
    for eq in eq_masks:
        vp, vn, hp, hn = _advance_column(eq, vp, vn)
        distance += (hp >> top_bit & 1) - (hn >> top_bit & 1)
        np.minimum(min_distance, distance, out=min_distance)
    return min_distance


def _advance_column[Bits](
    eq: Bits, vp: Bits, vn: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the next column's vertical and horizontal deltas as ``(vp, vn, hp, hn)``."""
    d0 = (((eq & vp) + vp) ^ vp) | eq | vn
    hp, hn = vn | ~(d0 | vp), vp & d0
    hp_shifted = hp << 1
    return (hn << 1) | ~(d0 | hp_shifted), hp_shifted & d0, hp, hn
