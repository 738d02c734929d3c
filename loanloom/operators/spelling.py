"""Fuzzy matching within an edit distance of two, without a cross join.

Strings are joined on blocking signatures, at least one of which survives any two edits. Each
pair is then verified with the Levenshtein distance, so no match is missed.

* Short strings use deletion signatures: every variant with up to two characters removed. Only
  near-identical strings share one, even when they contain a common surname.
* Long strings would generate too many variants. They are split into a fixed number of segments
  instead, of which two edits can affect at most two.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

from loanloom.operators.keyed import top_n_per_key
from loanloom.session import get_shuffle_partitions

MAX_EDIT_DISTANCE = 2
_MAX_SHORT_TEXT_LENGTH = 48
_NUM_SEGMENTS = 10


def find_closest_matches(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the closest ``candidate`` and its ``distance`` for each distinct ``typed`` value.

    Ties are broken by the candidate's code point order. Values without a match are omitted.
    """
    # Repartition first, because generating signatures multiplies the row count.
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    queries = queries.select("typed").repartition(num_partitions, "typed")
    candidates = candidates.select("candidate").repartition(num_partitions, "candidate")

    is_short = F.length("candidate") <= _MAX_SHORT_TEXT_LENGTH
    index = _deletion_signatures(candidates.filter(is_short), "candidate").unionByName(
        _segment_signatures(candidates.filter(~is_short), "candidate", shifts=[0])
    )
    short_queries = queries.filter(
        F.length("typed") <= _MAX_SHORT_TEXT_LENGTH + MAX_EDIT_DISTANCE
    )
    long_queries = queries.filter(
        F.length("typed") > _MAX_SHORT_TEXT_LENGTH - MAX_EDIT_DISTANCE
    )
    probes = _deletion_signatures(short_queries, "typed").unionByName(
        _segment_signatures(long_queries, "typed", shifts=[-1, 0, 1])
    )

    distance = levenshtein("typed", "candidate", MAX_EDIT_DISTANCE)
    # Force a sort-merge join: Spark estimates one signature per string and would broadcast them.
    pairs = probes.join(index.hint("merge"), "signature")
    matches = pairs.select("typed", "candidate", distance.alias("distance"))
    matches = matches.filter(col("distance") >= 0)
    return top_n_per_key(
        matches, ["typed"], ["distance", "candidate"], 1, "_place"
    ).drop("_place")


def _deletion_signatures(df: DataFrame, col_name: str) -> DataFrame:
    """Hash each string with characters i and j removed; an index past the end removes nothing."""
    text = col(col_name)
    i = col("i")
    j = col("j")
    length = F.length(text)
    variant = concat(
        _slice_text(text, lit(0), i),
        _slice_text(text, i + 1, j),
        _slice_text(text, j + 1, length),
    )
    return (
        df.withColumn("i", explode(sequence(lit(0), length)))
        .withColumn("j", explode(sequence(i + 1, length + 1)))
        .select(col_name, xxhash64(variant).alias("signature"))
        .distinct()
    )


def _segment_signatures(df: DataFrame, col_name: str, shifts: list[int]) -> DataFrame:
    """Hash each string with segments i and j removed, for each possible change in their lengths.

    Two edits within one segment are covered by dropping it together with an adjacent segment.
    """
    text = col(col_name)
    first_shift = col("first_shift")
    second_shift = col("second_shift")
    i, j = col("dropped")[0], col("dropped")[1]
    original_length = F.length(text) - first_shift - second_shift

    def segment_start(segment: Column) -> Column:
        return (original_length * segment / _NUM_SEGMENTS).cast("int")

    signature = xxhash64(
        original_length,
        "dropped",
        _slice_text(text, lit(0), segment_start(i)),
        _slice_text(
            text, segment_start(i + 1) + first_shift, segment_start(j) + first_shift
        ),
        _slice_text(
            text, segment_start(j + 1) + first_shift + second_shift, F.length(text)
        ),
    )
    segment_pairs = [list(pair) for pair in combinations(range(_NUM_SEGMENTS), 2)]
    return (
        df.withColumn("dropped", explode(lit(segment_pairs)))
        .withColumn("first_shift", explode(lit(shifts)))
        .withColumn("second_shift", explode(lit(shifts)))
        .select(col_name, signature.alias("signature"))
        .distinct()
    )


def _slice_text(text: Column, start: Column, end: Column) -> Column:
    """Return the substring from zero-based ``start`` (inclusive) to ``end`` (exclusive)."""
    return text.substr(start + 1, end - start)
