"""Pigeonhole filtering: split a benchmark item into k + 1 pieces for an edit budget of k.

If an item occurs with at most k edits, at least one of its k + 1 pieces matches exactly. By the
same argument, some window of j pieces has fewer than j edits and contains an exactly matching piece.
"""

from itertools import pairwise
from typing import NamedTuple

from loanloom.llm.folding import from_code_points, normalize_texts

PIECES_PER_WINDOW = 4

# Items shorter than this could match inside unrelated words.
_MIN_SUBSTRING_CHARS = 8

Bounds = tuple[int, int]


class Pattern(NamedTuple):
    """An item's search pattern. If ``spaced``, the text is space-padded to match whole words."""

    text: str
    budget: int
    spaced: bool

    def stretches(self) -> list[list[Bounds]]:
        """Return the (start, end) bounds of each piece, grouped into windows of adjacent pieces."""
        pieces = _split_evenly(len(self.text), self.budget + 1)
        windows = _split_evenly(len(pieces), -(-len(pieces) // PIECES_PER_WINDOW))
        return [pieces[start:end] for start, end in windows]


def build_pattern(item: str, error_rate: float) -> Pattern | None:
    """Build a pattern from an item's normalized text, or return None if it has no words.

    Short items must match exactly and on word boundaries.
    """
    normalized = from_code_points(normalize_texts([item]).points).strip()
    if len(normalized) >= _MIN_SUBSTRING_CHARS:
        return Pattern(normalized, int(len(normalized) * error_rate), spaced=False)
    return Pattern(f" {normalized} ", 0, spaced=True) if normalized else None


def _split_evenly(length: int, num_parts: int) -> list[Bounds]:
    return list(pairwise(length * part // num_parts for part in range(num_parts + 1)))
