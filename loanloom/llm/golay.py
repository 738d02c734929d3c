"""Join keys for 64-bit words: any two within Hamming distance three share at least one key.

The (23, 12) Golay code is perfect: every 23-bit word lies within three bits of exactly one
codeword. Decoding a word and each of its one-bit neighbours gives one or six 12-bit codeword
indices, and two words within two bits of each other share a neighbour, hence an index. See
Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing"
(2000).

A word is split into three segments. A key combines a codeword index of one segment with about 21
other bits that must match exactly. With three differing bits there are two cases:

* Some segment has none. Then some equal segment is followed, cyclically, by one with at most two.
* Each segment has one. Then one half of the second and one half of the third are equal.

This gives seven tables with keys of at least 32 bits, so random collisions are rare enough to keep
buckets small for up to tens of billions of words.
"""

from itertools import combinations, product

import numpy as np

MAX_DISTANCE = 3

_GENERATOR_POLYNOMIAL = 0b110001110101
_CODE_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_SEGMENTS = range(0, 22), range(22, 43), range(43, 64)


def fuzzy_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all join keys of the unsigned ``words``, and the index of each key's source word."""
    keys, word_indices = [], []
    for table_id, (segment, exact_mask) in enumerate(_TABLES):
        indices = nearby_codewords((words & _bit_mask(segment)) >> segment.start)
        is_distinct = np.ones(indices.shape, bool)
        is_distinct[:, 1:] = indices[:, 1:] != indices[:, :1]
        tagged_indices = (indices | table_id << _INDEX_BITS) << segment.start
        keys.append((tagged_indices | (words & exact_mask)[:, None])[is_distinct])
        word_indices.append(np.nonzero(is_distinct)[0])
    return np.concatenate(keys), np.concatenate(word_indices)


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six indices per 23-bit word: those of the codewords within four bits, nearest first."""
    return (words[:, None] ^ _SYNDROME_TABLE[_syndromes(words)]) >> _CHECK_BITS


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after division by the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(_CODE_BITS), weight)
    )
    errors = np.array([_bit_mask(bits) for bits in error_positions], np.uint64)
    syndromes = _syndromes(errors)
    order = np.argsort(syndromes, kind="stable")
    _, group_starts, counts = np.unique(
        syndromes[order], return_index=True, return_counts=True
    )
    return errors[order][group_starts[:, None] + np.arange(6) % counts[:, None]]


def _bit_mask(bits: range | tuple[int, ...]) -> int:
    return sum(1 << bit for bit in bits)


def _half_masks(segment: range) -> tuple[int, int]:
    return _bit_mask(segment[: len(segment) // 2]), _bit_mask(
        segment[len(segment) // 2 :]
    )


_SYNDROME_TABLE = _build_syndrome_table()
# Each entry is the segment to decode and a mask of the bits that must match exactly.
_TABLES = [(_SEGMENTS[n], _bit_mask(_SEGMENTS[n - 1])) for n in range(3)] + [
    (_SEGMENTS[0], a | b)
    for a, b in product(_half_masks(_SEGMENTS[1]), _half_masks(_SEGMENTS[2]))
]
