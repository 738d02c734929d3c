import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from loanloom.llm.decontamination import (
    drop_contaminated,
    find_common_items,
    with_benchmark_matches,
)
from loanloom.llm.edit_distance import (
    character_masks,
    substring_distance,
    substring_distances,
)
from loanloom.llm.piece_join import (
    PieceBloomFilter,
    find_candidate_pairs,
    build_piece_table,
)
from tests.comparing import values
from tests.conditions import simulate_large_tables
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_table,
    generate_text,
)


def reference_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text`, using textbook DP."""
    text_chars = np.array(list(text), str)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for pattern_char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != pattern_char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "ł", "q"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def make_benchmark_df(spark, texts, ids=None):
    return make_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def test_bit_parallel_distances_match_reference():
    rng = random.Random(1)
    text = "".join(rng.choices("abc", k=90))
    patterns = ["".join(rng.choices("abc", k=size)) for size in range(1, 130)]
    expected = [reference_edit_distance(pattern, text) for pattern in patterns]
    assert [substring_distance(pattern, text) for pattern in patterns] == expected

    masks = [character_masks(pattern) for pattern in patterns[:64]]
    columns = (
        np.array([mask.get(char, 0) for mask in masks], np.uint64) for char in text
    )
    assert substring_distances(np.arange(1, 65), columns).tolist() == expected[:64]


@pytest.mark.parametrize(
    "rate, block_chars",
    [(0.1, 10**6), (0.02, 10**6), (0.25, 400), (0.1, 100), (0.02, 400)],
)
def test_matches_equal_brute_force(spark, rate, block_chars):
    rng = random.Random(2)
    items = [generate_text(rng, num_words) for num_words in (2, 5, 9, 14, 20, 30, 45)]
    texts = []
    for item in items * 12:
        edited = add_typos(rng, item, rng.randint(0, int(2 * rate * len(item)) + 1))
        parts = [
            generate_text(rng, rng.choice([0, 20])),
            edited,
            generate_text(rng, rng.choice([0, 20])),
        ]
        texts.append(" ".join(" ".join(parts).split()))
    # An item split across two adjacent documents must not match either one.
    texts += [items[-1][:100].strip(), items[-1][100:].strip()]

    matches_df = with_benchmark_matches(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        rate,
        block_chars,
    )
    distances = (
        [(n, reference_edit_distance(item, text)) for n, item in enumerate(items)]
        for text in texts
    )
    expected = [
        [(n, d) for n, d in doc_distances if d <= int(rate * len(items[n]))]
        for doc_distances in distances
    ]
    assert collect_by_id(matches_df, "matches") == expected
    assert 20 < sum(map(bool, expected)) < len(texts) - 2


def test_short_items_match_whole_words_and_common_items_drop_no_rows(spark, caplog):
    docs = make_documents_df(
        spark, ["A", "banana", "is a", "a cat", "an x9 cat", "ax9", ""]
    )
    items = make_benchmark_df(spark, ["A", "X9"])
    assert collect_by_id(with_benchmark_matches(docs, items), "matches.item_id") == [
        [0],
        [],
        [0],
        [0],
        [1],
        [],
        [],
    ]
    assert find_common_items(docs, items).collect() == [("A", 3)]
    assert collect_by_id(drop_contaminated(docs, items), "doc_id") == [0, 1, 2, 3, 5, 6]
    assert "such as ['A']" in caplog.text


def test_edge_case_matches_are_independent_of_block_size(spark):
    docs = spark.createDataFrame(make_edge_case_table()).coalesce(1)
    items = make_benchmark_df(
        spark, [None, "two, words", "NO ID AT ALL", "la " * 30], [1, 4, None, 6]
    )
    small_block_df = with_benchmark_matches(docs, items, block_chars=60)
    assert values(small_block_df, "doc_id", "matches") == values(
        with_benchmark_matches(docs, items), "doc_id", "matches"
    )


def test_handles_edge_case_documents_and_items(spark):
    docs = spark.createDataFrame(make_edge_case_table()).coalesce(1)
    texts = [None, "", "?!", "two, words", "two, words", "NO ID AT ALL", "la " * 30]
    items = make_benchmark_df(spark, texts, [1, 2, 3, 4, 4, None, 6])
    matches_df = with_benchmark_matches(docs, items).filter("size(matches) > 0")
    assert matches_df.select("doc_id", "matches").collect() == [
        (5, [(4, 0)]),
        (11, [(6, 0)]),
        (None, [(None, 0)]),
        (None, [(None, 0)]),
    ]
    assert drop_contaminated(docs, items.limit(0)).collect() == docs.collect()


def test_large_benchmark_reads_each_document_once(spark):
    rng = random.Random(3)
    rows_read = spark.sparkContext.accumulator(0)
    items = [generate_text(rng, 12) for _ in range(40)]
    # Half of the rows duplicate one benchmark item, and the last row contains every item.
    texts = [
        *(generate_text(rng, 30) for _ in range(60)),
        *[items[7]] * 60,
        " ".join(items),
    ]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = make_documents_df(spark, texts)
    docs = docs.mapInArrow(count_rows, docs.schema)
    with simulate_large_tables(spark):
        matches_df = with_benchmark_matches(
            docs, make_benchmark_df(spark, items), block_chars=200
        )
        assert collect_by_id(matches_df, "matches.item_id") == [
            *[[]] * 60,
            *[[7]] * 60,
            list(range(40)),
        ]
    assert rows_read.value == len(texts)


def test_piece_join_finds_edits_at_any_position_and_drops_false_positives(spark):
    item = "abcdefghijklmnopqrstuvwxyzłø"
    edits = [
        (pos, *edit)
        for pos in range(len(item))
        for edit in [(1, ""), (1, "9"), (0, "9")]
    ]
    contaminated = set()
    for edit_pair in product(edits, repeat=2):
        text = item
        for pos, num_deleted, inserted in edit_pair:
            text = text[:pos] + inserted + text[pos + num_deleted :]
        contaminated.add(text)
    non_matches = [f"00 {item[:14]} 00", f"00 {item[-12:]} 00", "", "nothing alike"]

    pieces = build_piece_table(
        make_benchmark_df(spark, [item]).withColumn("item", lit(0)), 0.1
    )
    docs = make_documents_df(spark, [*contaminated, *non_matches]).withColumn(
        "digest", col("text")
    )
    pairs = find_candidate_pairs(PieceBloomFilter.of(pieces).with_hits(docs), pieces)
    assert set(values(pairs, "digest")) == contaminated


def test_large_benchmark_handles_edge_case_items_and_column_name_collisions(spark):
    colliding_columns = {
        name: lit(name) for name in ("matches", "row", "digest", "hits", "item")
    }
    docs = make_documents_df(
        spark, ["an x9 cat", "ax9", None, "one item with two texts"]
    )
    docs = docs.withColumns(colliding_columns)
    texts = ["X9", "?!", "one item with two texts", "one item with two tests"]
    items = make_benchmark_df(spark, texts, [None, 1, 2, 2])
    joined_df, broadcast_df = (
        with_benchmark_matches(docs, items, block_chars=n) for n in (1, 100)
    )
    assert (
        joined_df.orderBy("doc_id").collect()
        == broadcast_df.orderBy("doc_id").collect()
    )
    assert collect_by_id(joined_df, "matches") == [[(None, 0)], [], [], [(2, 0)]]

    punctuation_items = items.filter("item_id = 1")
    assert (
        with_benchmark_matches(
            docs.limit(0), punctuation_items, block_chars=1
        ).collect()
        == []
    )
