import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id
from xxhash import xxh64_intdigest

from loanloom.llm.successors import with_successor
from loanloom.llm.syncmers import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    jaccard_similarity,
    matched_positions,
    syncmer_anchors,
    with_anchors,
)
from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)


def reference_syncmer_positions(symbols: list[str], k: int, s: int) -> list[int]:
    def hash_smer(smer: list[str]) -> int:
        hash_value = 42
        for symbol in smer:
            hash_value = xxh64_intdigest(symbol.encode(), hash_value)
        return hash_value ^ 1 << 63

    padded = [""] * (k - 1) + symbols + [""] * (k - 1)
    smer_hashes = [
        hash_smer(padded[pos : pos + s]) for pos in range(len(padded) - s + 1)
    ]
    kmers = (smer_hashes[pos : pos + k - s + 1] for pos in range(len(padded) - k + 1))
    return [
        pos
        for pos, hashes in enumerate(kmers, 1 - k)
        if symbols and min(hashes) in (hashes[0], hashes[-1])
    ]


@pytest.mark.parametrize(
    "k, s, symbol, split",
    [(8, 2, WORD_PATTERN, str.split), (12, 4, CHARACTER_PATTERN, list)],
)
def test_anchors_match_brute_force_and_gaps_are_bounded(spark, k, s, symbol, split):
    rng = random.Random(1)
    texts = [
        "",
        "a",
        "la " * 30,
        *(generate_text(rng, size) for size in range(2, 60, 5)),
    ]
    anchors_by_doc = collect_by_id(
        with_anchors(make_documents_df(spark, texts), k, s, symbol), "anchors"
    )
    for text, anchors in zip(texts, anchors_by_doc, strict=True):
        positions = [anchor.position for anchor in anchors]
        assert positions == reference_syncmer_positions(split(text), k, s)
        assert all(b - a <= k - s for a, b in pairwise(positions))


def test_shared_passage_matches_at_its_offset_regardless_of_context(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 100)
    texts = [
        f"{generate_text(rng, 10)} {passage}",
        f"{generate_text(rng, 35)} {passage} end",
        generate_text(rng, 100),
        "",
    ]
    original, shifted, unrelated, empty = map(col, "abcd")
    anchors_df = (
        spark.range(1)
        .select(*(syncmer_anchors(lit(text)) for text in texts))
        .toDF(*"abcd")
    )
    pairs = (
        (original, original),
        (original, shifted),
        (original, unrelated),
        (original, empty),
        (empty, empty),
    )
    matches, *similarities = anchors_df.select(
        matched_positions(original, shifted), *(jaccard_similarity(*p) for p in pairs)
    ).first()
    assert {match.theirs - match.ours for match in matches} == {25} and len(
        matches
    ) >= 93 // 6
    assert similarities == [1, pytest.approx(0.6, abs=0.15), 0, 0, 1]


def test_edge_case_texts_get_anchors_without_python_udfs_or_shuffle(spark, capsys):
    docs = with_anchors(
        make_documents_df(spark, EDGE_CASE_TEXTS, anchors=["x"] * len(EDGE_CASE_TEXTS))
    )
    anchors_by_doc = collect_by_id(docs, "anchors")
    assert (
        anchors_by_doc[:3] == [[], [], []]
        and all(anchors_by_doc[3:])
        and anchors_by_doc[3] == anchors_by_doc[4]
    )
    docs.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


@pytest.mark.parametrize("count", [0, 1, 900])
def test_each_row_is_paired_with_its_successor_with_wraparound(spark, count):
    rng = random.Random(3)
    ids = [
        None,
        None,
        *sorted([rng.getrandbits(63) - 2**62 for _ in range(450)] * 2),
    ][:count]
    texts = [f"{i:03d}" for i in range(count)]
    paired_df = with_successor(
        make_documents_df(spark, texts, ids).repartition(3), ["text"]
    )
    assert values(paired_df, "text", "next_text") == list(
        zip(texts, texts[1:] + texts[:1])
    )


def test_partitions_are_balanced_by_bytes_when_long_texts_are_adjacent(
    spark, configure, capsys
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    texts = ["x" * 5000] * 60 + ["y"] * 900

    def with_partition_id(df):
        return df.withColumn("task", spark_partition_id())

    paired_df = with_successor(
        make_documents_df(spark, texts), ["text"], with_partition_id
    )
    paired_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    partition_sizes = values(
        paired_df.groupBy("task").agg(F.sum(length("text")).alias("load")), "load"
    )
    assert sum(partition_sizes) == 300_900 and max(partition_sizes) <= 20 * 1024 + 5000
