import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa

from loanloom.llm.label_propagation import _with_target_shards, balanced_partition
from loanloom.llm.sharding import assign_shards, write_shards
from tests.comparing import values
from tests.conditions import simulate_large_tables
from tests.llm.corpora import make_documents_df, make_edge_case_table, generate_text


def test_label_propagation_reduces_edge_cut_and_keeps_shards_balanced(spark):
    rng = random.Random(1)
    cluster_edges = [
        (n, n - n % 10 + rng.randrange(10)) for n in range(600) for _ in range(3)
    ]
    edges = [*cluster_edges, *((0, n) for n in range(200)), (1, 999), (None, 2)]
    nodes_df = spark.createDataFrame(
        pa.table({"node": range(600), "size": [1, 2, 3] * 200})
    )
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))

    def count_cut_edges(rounds: int) -> int:
        assignments = balanced_partition(
            nodes_df, edges_df, shards=4, rounds=rounds, slack=0.05
        ).collect()
        shard_by_node = {row.node: row.shard for row in assignments}
        shard_sizes = Counter(row.shard for row in assignments for _ in range(row.size))
        assert len(assignments) == 600 and all(
            285 <= shard_sizes[shard] <= 315 for shard in range(4)
        )
        return sum(shard_by_node[a] != shard_by_node[b] for a, b in cluster_edges)

    assert count_cut_edges(rounds=4) < count_cut_edges(rounds=0) / 3


def test_colocates_duplicates_and_shared_passages_and_splits_only_oversized_groups(
    spark,
):
    rng = random.Random(2)
    passages = [generate_text(rng, 30) for _ in range(150)]
    overlapping_texts = [
        f"{passage}\n{generate_text(rng, 5)}" for passage in passages for _ in range(2)
    ]
    duplicated_texts = [generate_text(rng, 10) for _ in range(20)]
    hot_text = generate_text(rng, 30)
    texts = [
        *overlapping_texts,
        *duplicated_texts * 4,
        *[hot_text] * 200,
        None,
        "",
        "é",
    ]
    with simulate_large_tables(spark):
        rows = sorted(
            assign_shards(make_documents_df(spark, texts), shards=4).collect()
        )

    encoded_texts = [(text or "").encode() for text in texts]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(b) + 1, zlib.crc32(b)) for b in encoded_texts
    ]
    shards_by_text = defaultdict(set)
    target_size = sum(row.size for row in rows) / 4
    for text, row in zip(texts, rows):
        shards_by_text[text].add(row.shard)
    assert {text for text in shards_by_text if len(shards_by_text[text]) > 1} == {
        hot_text
    }
    assert sum(a.shard == b.shard for a, b in zip(rows[:300:2], rows[1:300:2])) > 135
    for shard in range(4):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert (
            0.98 * target_size
            <= sum(row.size for row in shard_rows)
            <= 1.02 * target_size
        )


def test_groups_are_split_only_as_needed_to_balance_shards(spark):
    texts = [f"made-up text {n:02d}" for n in range(17)] * 100
    rows = sorted(
        assign_shards(make_documents_df(spark, texts), shards=16, rounds=1).collect()
    )
    row_counts = Counter(row.shard for row in rows)
    shards_by_text = defaultdict(set)
    for text, row in zip(texts, rows):
        shards_by_text[text].add(row.shard)
    assert all(
        0.98 <= row_counts[shard] / (len(texts) / 16) <= 1.02 for shard in range(16)
    )
    assert sum(len(shards) > 1 for shards in shards_by_text.values()) == 1


def test_written_shards_contain_every_row_once(spark, out):
    docs = spark.createDataFrame(make_edge_case_table()).coalesce(2)
    assignment_df = assign_shards(docs, shards=3, rounds=1)
    write_shards(docs, assignment_df, out)
    written_df = spark.read.parquet(out)
    assert values(written_df.drop("shard", "slot")) == values(docs.drop("shard"))
    assignment_columns = "doc_id", "shard", "slot"
    assert values(written_df, *assignment_columns) == values(
        assignment_df, *assignment_columns
    )


def test_target_shards_match_reference_neighbor_counts(spark):
    rng, iteration = random.Random(4), 1
    shard_by_node = {node: rng.randrange(4) for node in range(120)}
    edges = [tuple(rng.sample(range(110), 2)) for _ in range(300)]
    edge_counts = Counter([*edges, *((b, a) for a, b in edges)])
    assignments = pa.table(
        {
            "node": list(shard_by_node),
            "size": [1] * len(shard_by_node),
            "shard": list(shard_by_node.values()),
        }
    )
    edge_columns = dict(zip(("node", "other"), zip(*edge_counts))) | {
        "count": list(edge_counts.values())
    }
    input_dfs = map(spark.createDataFrame, (assignments, pa.table(edge_columns)))
    rows = _with_target_shards(*input_dfs, shards=4, turn=iteration).collect()

    assert len(rows) == 120 and sum(row.target is not None for row in rows) > 20
    for row in rows:
        source = shard_by_node[row.node]
        neighbor_counts = Counter(
            shard_by_node[neighbor]
            for node, neighbor in edge_counts.elements()
            if node == row.node
        )
        allowed_targets = [
            dest
            for dest in range(4)
            if dest != source and (source + dest + iteration) % 2 == (source > dest)
        ]
        max_count = max((neighbor_counts[dest] for dest in allowed_targets), default=0)
        best_targets = [
            dest
            for dest in allowed_targets
            if neighbor_counts[dest] == max_count > neighbor_counts[source]
        ]
        assert row.target in (best_targets or [None])
