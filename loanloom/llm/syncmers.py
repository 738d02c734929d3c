"""Document fingerprinting with closed syncmers, using only built-in SQL functions.

A k-mer (k consecutive symbols) is a closed syncmer if its smallest s-mer is its first or its last
(Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends only on the k-mer
itself, so a passage yields the same anchors at any position, and any k - s consecutive k-mers
contain at least one anchor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    array_union,
    coalesce,
    concat,
    concat_ws,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from loanloom.llm.columns import let, text_or_empty

# Symbols are words, split every 32 characters, or single characters in scripts without spaces.
WORD_PATTERN = r"[^\s\u0E00-\u0EFF\u2E80-\u9FFF]{1,32}|\S"
CHARACTER_PATTERN = r"(?s)."


def with_anchors(
    docs: DataFrame, k: int = 8, s: int = 2, symbol_pattern: str = WORD_PATTERN
) -> DataFrame:
    """Add ``anchors``, the ``syncmer_anchors`` of the full text, without a shuffle.

    Null, empty and blank texts have no anchors; any other text has at least one. Identical texts,
    including duplicate rows, have identical anchors. Empty input yields empty output.
    """
    return docs.withColumn(
        "anchors", syncmer_anchors(text_or_empty(), k, s, symbol_pattern)
    )


def syncmer_anchors(
    text: Column, k: int = 8, s: int = 2, symbol_pattern: str = WORD_PATTERN
) -> Column:
    """Return the ``hash`` and ``position`` (in symbols) of each closed syncmer.

    A first or last s-mer that ties for smallest also qualifies. The text is padded with k - 1 empty
    symbols at both ends, so short texts and the ends of long texts also get anchors. As a result,
    the first positions are negative.
    """
    if not 0 < s < k:
        raise ValueError("the inner length s must lie between 0 and k")
    smers_per_kmer = k - s + 1

    def hash_smers(symbols: Column) -> Column:
        starts = sequence(lit(0), size(symbols) - s)
        return transform(
            starts, lambda i: xxhash64(*(symbols[i + j] for j in range(s)))
        )

    def select_anchors(smer_hashes: Column) -> Column:
        def is_closed(i: Column) -> Column:
            boundary_min = least(smer_hashes[i], smer_hashes[i + (k - s)])
            return boundary_min == array_min(
                F.slice(smer_hashes, i + 1, smers_per_kmer)
            )

        def build_anchor(i: Column) -> Column:
            kmer_hash = xxhash64(F.slice(smer_hashes, i + 1, smers_per_kmer))
            return struct(kmer_hash.alias("hash"), (i - (k - 1)).alias("position"))

        num_kmers = size(smer_hashes) - (k - s)
        starts = when(num_kmers >= k, sequence(lit(0), num_kmers - 1)).otherwise(
            array()
        )
        return transform(F.filter(starts, is_closed), build_anchor)

    padding = array_repeat(lit(""), k - 1)
    padded = concat(padding, regexp_extract_all(text, lit(symbol_pattern), 0), padding)
    return let(let(padded, hash_smers), select_anchors)


def format_fingerprint(anchors: Column) -> Column:
    """Format anchors as comma-separated ``position:hash`` pairs."""
    return array_join(
        transform(anchors, lambda a: concat_ws(":", a.position, F.hex(a.hash))), ","
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two anchor arrays, ignoring position; 1 if both are empty."""
    intersection_size = size(array_intersect(left.hash, right.hash))
    return coalesce(
        try_divide(intersection_size, size(array_union(left.hash, right.hash))),
        lit(1.0),
    )


def matched_positions(left: Column, right: Column) -> Column:
    """Return each shared anchor's first position in ``left`` (``ours``) and ``right`` (``theirs``).

    A run of matches with a constant offset between the two positions indicates a shared passage.
    """

    def match_adjacent(merged: Column) -> Column:
        def match_pair(current: Column, following: Column) -> Column:
            positions = struct(
                (-current.order).alias("ours"), following.order.alias("theirs")
            )
            return when(
                (current.hash == following.hash) & (current.side < following.side),
                positions,
            )

        return array_compact(
            zip_with(merged, F.slice(merged, 2, size(merged)), match_pair)
        )

    def tag_with_side(anchors: Column, side: int) -> Column:
        """Tag anchors so that each side's first occurrence of a hash sorts next to the other's."""
        return transform(
            anchors,
            lambda a: struct(
                a.hash, lit(side).alias("side"), (a.position * side).alias("order")
            ),
        )

    return sort_array(
        let(
            sort_array(concat(tag_with_side(left, -1), tag_with_side(right, 1))),
            match_adjacent,
        )
    )
