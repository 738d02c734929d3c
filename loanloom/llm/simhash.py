"""SimHash near-duplicate detection, using Golay-code keys to bucket candidates.

Only fingerprints are shuffled, and they are deduplicated before the search. Skewed buckets are
split into stripes that are compared pairwise in separate tasks. Each task emits a spanning forest
of its verified matches rather than every matching pair.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from loanloom.llm.batches import with_arrow_columns
from loanloom.llm.columns import salted_join
from loanloom.llm.golay import MAX_DISTANCE, fuzzy_keys
from loanloom.operators.components import connected_components
from loanloom.operators.joins import join_summary
from loanloom.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_STRIPE_SIZE = 1024
_MAX_BROADCAST_KEYS = 1_000_000


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``simhash``, a 64-bit fingerprint with the bits set in over half of the shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    forms one shingle, and null or blank text has fingerprint 0. Long texts are not truncated.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        fingerprints = [
            _simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return {"simhash": np.frombuffer(b"".join(fingerprints), "<i8")}

    return with_arrow_columns(docs, compute_fingerprints, "simhash bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``simhash`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component, or null if all its ids are null. Null and blank
    texts form one component. Duplicate rows are preserved.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "identity.doc_id", "simhash", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row per component: the one with the smallest id, nulls last.

    Duplicates are found without shuffling the texts. The full corpus is shuffled only if there are
    too many duplicate keys to broadcast.
    """
    packed = docs.select(_document_key().alias("identity"), struct("*").alias("row"))
    key_counts = (
        _with_representatives(docs, shingle_words, max_distance)
        .groupBy("identity", "leader")
        .count()
    )
    is_representative = col("identity") == col("leader")
    duplicate_keys, (num_keys, num_repeated_representatives) = materialize_with_metrics(
        key_counts.filter(~is_representative | (col("count") > 1)).select(
            "identity", is_representative.alias("leads")
        ),
        count("*"),
        count_if("leads"),
    )

    def deduplicate_by_key(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy(_content_hash())
        )
        return df.withColumn("copy", row_number).filter("copy = 1").drop("copy")

    if num_keys > _MAX_BROADCAST_KEYS:
        deduplicated = deduplicate_by_key(packed).join(
            duplicate_keys.filter("NOT leads"), "identity", "left_anti"
        )
    else:
        deduplicated = packed.join(broadcast(duplicate_keys), "identity", "left_anti")
        if num_repeated_representatives:
            repeated_rows = packed.join(
                broadcast(duplicate_keys.filter("leads")), "identity", "left_semi"
            )
            deduplicated = deduplicated.unionByName(deduplicate_by_key(repeated_rows))
    return deduplicated.select("row.*")


def spanning_edges(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct ``simhash`` values.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _spanning_forest(batch["left"], batch["right"], max_distance)
            yield pa.record_batch({"a": a, "b": b})

    keyed = fingerprints.select("simhash").mapInArrow(
        _emit_fuzzy_keys, "key bigint, simhash bigint"
    )
    shared_keys = keyed.groupBy("key").count().filter("count > 1")
    stripe_counts = shared_keys.select(
        "key", ceil(col("count") / _STRIPE_SIZE).alias("stripes")
    )
    stripe = pmod(xxhash64("simhash"), col("stripes")).alias("stripe")
    # Force a sort-merge join: Spark estimates one key per fingerprint and would broadcast them all.
    grouped = join_summary(keyed.hint("merge"), stripe_counts, "key").groupBy(
        "key", "stripes", stripe
    )
    stripes = materialize(grouped.agg(collect_list("simhash").alias("right")))
    # Pair each stripe with itself and all later stripes, so the join has no hot key.
    target_stripe = explode(sequence("stripe", col("stripes") - 1)).alias("stripe")
    replicated = stripes.select("key", target_stripe, col("right").alias("left"))
    # Spark's size estimate also ignores the rows added by this explode.
    stripe_pairs = (
        replicated.hint("merge")
        .join(stripes, ["key", "stripe"])
        .select("left", "right")
    )
    return stripe_pairs.mapInArrow(verify_candidates, "a bigint, b bigint")


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity``, ``simhash`` and ``leader`` (its component's min identity)."""
    hashed = with_simhash(docs, shingle_words).select(
        _document_key().alias("identity"), "simhash"
    )
    hashed = materialize(hashed)
    fingerprints = materialize(
        hashed.groupBy("simhash").agg(F.min("identity").alias("first"))
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    edges = spanning_edges(
        fingerprints.repartition(num_partitions, "simhash"), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "simhash")
    assigned = fingerprints.join(components, "simhash", "left")
    assigned = materialize(
        assigned.withColumn("component", coalesce("component", "simhash"))
    )
    representatives = assigned.groupBy("component").agg(F.min("first").alias("leader"))
    representative_lookup = salted_join(
        assigned, representatives, "component", "simhash"
    ).select("simhash", "leader")
    return salted_join(hashed, representative_lookup, "simhash", "identity")


def _document_key() -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes texts that share an id."""
    is_null_id = col("doc_id").isNull().alias("unnamed")
    return struct(is_null_id, "doc_id", xxhash64("text").alias("text_hash"))


def _content_hash() -> Column:
    return xxhash64(col("row").cast("string"))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + offset : start + offset + _SHINGLE_BATCH_SIZE]
                for offset in range(width)
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _emit_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["simhash"].to_numpy()
        keys, row_indices = fuzzy_keys(fingerprints.view(np.uint64))
        yield pa.record_batch(
            {"key": keys.view(np.int64), "simhash": fingerprints[row_indices]}
        )


def _spanning_forest(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each left list with its right list and return (node, root) edges via union-find."""
    left_values = left.flatten().to_numpy()
    right_values = right.flatten().to_numpy()
    nodes, node_ids = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    bits = nodes.view(np.uint64)
    root = np.arange(len(nodes))
    left_sizes = left.value_lengths().to_numpy()
    right_sizes = right.value_lengths().to_numpy()
    ends = np.repeat(len(left_values) + np.cumsum(right_sizes), left_sizes)
    left_ids = node_ids[: len(left_values)]
    cursors = ends - np.repeat(right_sizes, left_sizes)
    # Advance all left values through their right lists in lockstep to keep memory linear.
    while len(left_ids):
        right_ids = node_ids[cursors]
        is_match = np.bitwise_count(bits[left_ids] ^ bits[right_ids]) <= max_distance
        a, b = left_ids[is_match], right_ids[is_match]
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        has_next = cursors + 1 < ends
        left_ids = left_ids[has_next]
        cursors = cursors[has_next] + 1
        ends = ends[has_next]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]
