"""Candidate generation for matching texts against a benchmark too large to broadcast.

Tasks receive only a bounded-size Bloom filter of the items' pieces. Hits that pass the filter are
joined to the piece table and verified against the item's window around the piece (``stretch``).
No step introduces false negatives.

Single pieces are common in ordinary text, so a hit is shuffled only if half of an adjacent piece
also matches. This preserves recall: when the pieces of the best-matching window are paired up,
either some pair has at most one edit or the leftover piece has none, and a single edit leaves one
of the two halves intact.
"""

from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    pmod,
    size,
)

from loanloom.llm.batches import to_list_array, lengths_to_offsets, with_arrow_columns
from loanloom.llm.columns import salted_join
from loanloom.llm.edit_distance import WORD_BITS, substring_distances
from loanloom.llm.folding import to_code_points, normalize_texts
from loanloom.llm.pigeonhole import PIECES_PER_WINDOW, Pattern, build_pattern

_PIECES_SCHEMA = (
    "pieces array<struct<piece: bigint, width: bigint, key: bigint,"
    " stretch: binary, length: bigint, edits: bigint>>"
)
_HITS_SCHEMA = "hits array<struct<key: bigint, around: binary>>"

# A piece of this many characters is selective enough alone; longer ones are keyed by their prefix.
_MAX_PIECE_WIDTH = 16
# Which half of an adjacent piece is included in the join key, numbered outwards from the piece.
_ALONE, _AFTER, _BEFORE = (0,), (1, 2), (-1, -2)
# The (half, shift) pairs to probe in a text: an edit in the near half can shift the far half.
_PROBES = [
    (0, 0),
    (1, 0),
    (-1, 0),
    *((half, shift) for half in (2, -2) for shift in (-1, 0, 1)),
]
# How far the item window, and the text it is compared with, extend from the start of a piece.
_WINDOW_RADIUS = WORD_BITS // 2
_TEXT_RADIUS = _WINDOW_RADIUS + PIECES_PER_WINDOW - 1

# Caps the filter at 32 MB. A fuller filter sends more false positives to the join but loses no hits.
_MAX_FILTER_WORDS = 1 << 22
# Each key sets three bits in one word; these shifts extract the bit indices from the key.
_BLOOM_BIT_SHIFTS = (40, 48, 56)
# Keep slices small: every character can produce a hit, which takes far more memory than it does.
_SLICE_BYTES = 1 << 17
# An odd multiplier: 2 ** 64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def build_piece_table(items: DataFrame, error_rate: float) -> DataFrame:
    """Return a row per ``item`` and piece ``key`` of its ``text``, with the surrounding window."""
    extract = partial(_extract_pieces, error_rate=error_rate)
    pieces = with_arrow_columns(
        items, extract, _PIECES_SCHEMA, slice_bytes=_SLICE_BYTES
    )
    return pieces.select("item", inline("pieces")).distinct()


@dataclass(frozen=True)
class PieceBloomFilter:
    """A Bloom filter of piece hashes and join keys, along with the distinct piece widths."""

    words: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, pieces: DataFrame) -> Self:
        count, widths = pieces.agg(F.count("*"), collect_set("width")).first()
        words = np.zeros(min(1 << count.bit_length(), _MAX_FILTER_WORDS), np.int64)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int((entry >> {shift}) & 63))"
            for shift in _BLOOM_BIT_SHIFTS
        )
        nonzero_words = (
            pieces.select(explode(array("piece", "key")).alias("entry"))
            .groupBy(pmod("entry", lit(len(words))).alias("word"))
            .agg(bit_or(expr(bitmask_sql)).alias("bits"))
            .toArrow()
        )
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64), sorted(widths))

    def with_hits(self, docs: DataFrame) -> DataFrame:
        """Add ``hits``: each ``key`` that passes the filter, with its text context in ``around``."""
        return with_arrow_columns(
            docs, self._hits, _HITS_SCHEMA, slice_bytes=_SLICE_BYTES
        )

    def _hits(self, texts: pa.Array) -> dict:
        code_points, offsets = normalize_texts(texts.to_pylist())
        hasher = _RollingHash(code_points)
        all_positions = np.arange(offsets[-1])
        hit_positions = [np.zeros(0, np.int64)]
        hit_keys = [np.zeros(0, np.uint64)]
        for width in self.widths:
            positions = np.flatnonzero(
                self._may_hold(hasher.of_runs(all_positions, width))
            )
            for half, shift in _PROBES:
                keys = hasher.of_keys(positions, width, half, shift)
                is_hit = self._may_hold(keys)
                hit_positions.append(positions[is_hit])
                hit_keys.append(keys[is_hit])
        order = np.argsort(np.concatenate(hit_positions), kind="stable")
        positions = np.concatenate(hit_positions)[order]
        keys = np.concatenate(hit_keys)[order]
        around = _low_bytes(code_points, positions - _TEXT_RADIUS, 2 * _TEXT_RADIUS)
        # The texts are concatenated, so mask out characters that belong to adjacent documents.
        doc_idx = np.searchsorted(offsets, positions, "right") - 1
        deltas = np.arange(-_TEXT_RADIUS, _TEXT_RADIUS)
        min_delta = offsets[doc_idx] - positions
        max_delta = offsets[doc_idx + 1] - positions
        around[(deltas < min_delta[:, None]) | (deltas > max_delta[:, None])] = 0
        hits = _to_struct_array(
            key=keys.view(np.int64), around=_matrix_to_binary(around)
        )
        return {"hits": to_list_array(hits, np.searchsorted(positions, offsets))}

    def _may_hold(self, entries: np.ndarray) -> np.ndarray:
        words = self.words[entries & np.uint64(len(self.words) - 1)]
        return np.logical_and.reduce(
            [words >> (entries >> shift & 63) & 1 for shift in _BLOOM_BIT_SHIFTS]
        )


def find_candidate_pairs(docs_with_hits: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return distinct (``digest``, ``item``) pairs where one of the ``hits`` matches its window.

    Texts are deduplicated by digest, and the join is salted to spread hot keys over all partitions.
    """
    texts = (
        docs_with_hits.filter(size("hits") > 0)
        .select("digest", "hits")
        .dropDuplicates(["digest"])
    )
    joined = salted_join(
        texts.select("digest", inline("hits")), pieces, "key", "digest"
    )
    distance = arrow_udf(_window_distances, "bigint")("stretch", "length", "around")
    return joined.filter(distance <= col("edits")).select("digest", "item").distinct()


class _RollingHash:
    """Polynomial rolling hash over code points; any substring is hashed from two prefix sums."""

    def __init__(self, code_points: np.ndarray):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(code_points) + 1, base, np.uint64))

        self._sums = np.append(
            np.uint64(0), np.cumsum(code_points * powers(_HASH_BASE)[:-1])
        )
        self._inverses = powers(pow(_HASH_BASE, -1, 1 << 64))

    def of_runs(self, starts: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        range_sums = self._sums.take(starts + width, mode="clip") - self._sums.take(
            starts, mode="clip"
        )
        return _mix_hash(range_sums * self._inverses.take(starts, mode="clip"))

    def of_keys(
        self,
        starts: np.ndarray,
        width: np.ndarray | int,
        half: np.ndarray | int,
        shift: int = 0,
    ) -> np.ndarray:
        """Hash each piece with one half of an adjacent piece, which may be one character shorter."""
        half_width = (width - 1) // 2 * (half != 0)
        half_starts = (
            starts
            + shift
            + np.where(half > 0, width + (half - 1) * half_width, half * half_width)
        )
        piece_hashes = _mix_hash(
            self.of_runs(starts, width) + np.asarray(half).astype(np.uint64)
        )
        return _mix_hash(piece_hashes + self.of_runs(half_starts, half_width))


def _extract_pieces(texts: pa.Array, error_rate: float) -> dict:
    patterns = [build_pattern(text, error_rate) for text in texts.to_pylist()]
    pattern_texts = [pattern.text if pattern else "" for pattern in patterns]
    metadata = [_key_metadata(pattern) if pattern else [] for pattern in patterns]
    key_counts = list(map(len, metadata))
    text_start = np.repeat(
        lengths_to_offsets(list(map(len, pattern_texts)))[:-1], key_counts
    )
    flat_metadata = np.array(
        [row for rows in metadata for row in rows], np.int64
    ).reshape(-1, 6)
    piece_start, width, half, window_start, window_end, max_edits = flat_metadata.T

    code_points = to_code_points("".join(pattern_texts) + " ")
    hasher = _RollingHash(code_points)
    pieces = _to_struct_array(
        piece=hasher.of_runs(text_start + piece_start, width).view(np.int64),
        width=width,
        key=hasher.of_keys(text_start + piece_start, width, half).view(np.int64),
        stretch=_matrix_to_binary(
            _low_bytes(code_points, text_start + window_start, WORD_BITS)
        ),
        length=window_end - window_start,
        edits=max_edits,
    )
    return {"pieces": to_list_array(pieces, lengths_to_offsets(key_counts))}


def _key_metadata(pattern: Pattern) -> list[tuple[int, ...]]:
    """Return (piece start, width, half, window start, window end, max edits) for each key."""
    metadata = []
    for window in pattern.stretches():
        for pair in batched(window, 2):
            for (start, end), adjacent_halves in zip(pair, (_AFTER, _BEFORE)):
                width = min(end - start, _MAX_PIECE_WIDTH)
                halves = (
                    adjacent_halves
                    if len(pair) == 2 and width < _MAX_PIECE_WIDTH
                    else _ALONE
                )
                # Clipping is safe: part of a window has no more edits than the whole window.
                window_start = max(window[0][0], start - _WINDOW_RADIUS)
                window_end = min(window[-1][1], start + _WINDOW_RADIUS)
                metadata += [
                    (start, width, half, window_start, window_end, len(window) - 1)
                    for half in halves
                ]
    return metadata


def _window_distances(
    stretch: pa.Array, length: pa.Array, around: pa.Array
) -> pa.Array:
    windows = _binary_to_matrix(stretch, WORD_BITS)
    contexts = _binary_to_matrix(around, 2 * _TEXT_RADIUS)
    match_masks = (
        np.packbits(windows == character[:, None], bitorder="little").view("<u8")
        for character in contexts.T
    )
    return pa.array(
        substring_distances(length.to_numpy(), match_masks).astype(np.int64)
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = (values ^ values >> 29) * np.uint64(_HASH_BASE)
    return mixed ^ mixed >> 32


def _low_bytes(code_points: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return substrings as each character's low byte; collisions can only lower edit distance."""
    padded = np.pad(code_points.astype(np.uint8), width)
    return np.lib.stride_tricks.sliding_window_view(padded, width)[starts + width]


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers).cast(
        pa.binary()
    )


def _binary_to_matrix(values: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(-1, width)


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
