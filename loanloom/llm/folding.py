"""Normalization of texts to space-separated words, stored in a single array of code points."""

import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from loanloom.llm.batches import lengths_to_offsets

SPACE = ord(" ")


class NormalizedTexts(NamedTuple):
    """Text ``i`` is ``points[offsets[i]:offsets[i + 1]]``, with one space before each word.

    The array ends with an extra space, so every word is also followed by one.
    """

    points: np.ndarray
    offsets: np.ndarray


def normalize_texts(texts: Iterable[str]) -> NormalizedTexts:
    """Apply NFKC normalization and case folding, and keep the runs of letters, marks and digits."""
    folded = [" " + unicodedata.normalize("NFKC", text).casefold() for text in texts]
    code_points = to_code_points("".join(folded) + " ")
    counts = np.bincount(code_points)
    word_chars = [
        c for c in np.flatnonzero(counts) if unicodedata.category(chr(c))[0] in "LMN"
    ]
    translation_table = np.full(len(counts), SPACE, np.uint32)
    translation_table[word_chars] = word_chars
    code_points = translation_table.take(code_points)

    is_space = code_points == SPACE
    is_extra_space = np.append(is_space[:-1] & is_space[1:], False)
    offsets = lengths_to_offsets([len(text) for text in folded])
    return NormalizedTexts(
        code_points[~is_extra_space],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")
