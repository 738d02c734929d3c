import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import transform, xxhash64

from loanloom.llm import simhash
from loanloom.llm.golay import fuzzy_keys
from tests.comparing import values
from tests.conditions import simulate_large_tables, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_edge_case_table,
    generate_text,
)


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    labels = np.arange(num_nodes)
    for a, b in edges:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


def find_close_pairs(
    fingerprints: list[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_within_hamming_distance_three_share_a_key():
    flip_masks = [
        sum(1 << b for b in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    for fingerprint in [
        0,
        2**64 - 1,
        *(random.Random(seed).getrandbits(64) for seed in range(4)),
    ]:
        keys, source_indices = fuzzy_keys(np.array(flip_masks, np.uint64) ^ fingerprint)
        assert len(
            set(source_indices[np.isin(keys, keys[source_indices == 0])])
        ) == len(flip_masks)


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = fuzzy_keys(
        np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    )
    assert len(keys) <= 42 * 20_000 and len(keys) - len(np.unique(keys)) < 50


def test_fingerprints_match_bitwise_majority_of_spark_xxhash64(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", generate_text(random.Random(1), 70_000)]
    words_by_doc = [
        [word.decode() for word in (text or "").encode().lower().split()]
        for text in texts
    ]
    shingles = [
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        for words in words_by_doc
    ]
    docs = make_documents_df(spark, texts, shingles=shingles)
    hashes_by_doc = collect_by_id(
        docs.withColumn("hashes", transform("shingles", lambda s: xxhash64(s))),
        "hashes",
    )
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * (hash_array >> bit & 1).sum() > len(hash_array)
        )
        for hash_array in (np.array(hashes, np.int64) for hashes in hashes_by_doc)
    ]
    assert [
        value % 2**64 for value in collect_by_id(simhash.with_simhash(docs), "simhash")
    ] == expected


def test_components_match_brute_force(spark):
    rng = random.Random(2)
    originals = [generate_text(rng, 300) for _ in range(12)]
    texts = [
        f"{rng.choice(originals)} {generate_text(rng, rng.randrange(12))}"
        for _ in range(200)
    ]
    with simulate_large_tables(spark):
        rows = sorted(
            simhash.near_duplicate_groups(
                make_documents_df(spark, texts + EDGE_CASE_TEXTS)
            ).collect()
        )
    expected = reference_connected_components(
        len(rows), find_close_pairs([row.simhash for row in rows])
    )
    assert [row.component_id for row in rows] == expected
    assert len(set(expected)) < len({row.simhash for row in rows}) - 50


@pytest.mark.parametrize("distance", [1, 3])
def test_striping_skewed_buckets_preserves_connected_components(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "_STRIPE_SIZE", 40)
    fingerprints = random.Random(3).sample(range(1 << (7 + 4 * distance)), 400)
    fingerprints_df = spark.createDataFrame(
        pa.table({"simhash": fingerprints})
    ).coalesce(1)
    edges = [
        map(fingerprints.index, edge)
        for edge in simhash.spanning_edges(fingerprints_df, distance).collect()
    ]
    expected = reference_connected_components(
        400, find_close_pairs(fingerprints, distance)
    )
    assert (
        reference_connected_components(400, edges) == expected
        and 1 < len(set(expected)) < 300
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs = spark.createDataFrame(make_edge_case_table()).coalesce(2)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [
        None,
        0,
        3,
        5,
        5,
        6,
        7,
        8,
        9,
        10,
        11,
        12,
    ]


def test_deduplication_never_broadcasts_search_keys(spark, out):
    make_documents_df(
        spark, [generate_text(random.Random(n % 20), 50) for n in range(30)]
    ).write.parquet(out)
    with patch.object(
        simhash, "materialize", wraps=simhash.materialize
    ) as materialize_spy:
        assert simhash.drop_near_duplicates(spark.read.parquet(out)).count() == 20
    plans = "".join(
        get_query_plan(*call.args) for call in materialize_spy.call_args_list
    )
    assert "SortMergeJoin [key" in plans and "BroadcastHashJoin [key" not in plans


def test_stripes_are_not_broadcast_despite_small_size_estimate(spark):
    edges_df = simhash.spanning_edges(spark.range(8).toDF("simhash"))
    assert "Broadcast" not in get_query_plan(edges_df)
    assert reference_connected_components(8, edges_df.collect()) == [0] * 8
