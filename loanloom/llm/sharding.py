"""Size-balanced sharding that co-locates related documents.

Co-locating duplicates and shared passages lets a shard be held out without leaking into the
others, and improves compression. Shard assignment shuffles only hashes and sizes, never the texts.
"""

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    crc32,
    create_map,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from loanloom.llm.columns import salted_join, text_or_empty
from loanloom.llm.label_propagation import balanced_partition
from loanloom.operators.ordering import sort_with_row_number
from loanloom.session import materialize

# Chunks are this many times smaller than the slack, since hashing rows gives uneven chunk sizes.
_CHUNKS_PER_SLACK = 4
_MIN_SLACK = 0.001
_DOC_KEY_COLUMNS = ("doc_id", "size", "text_crc32")


def assign_shards(
    docs: DataFrame,
    shards: int,
    rounds: int = 4,
    slack: float = 0.02,
    passage_bytes: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each input row.

    A document's size is its UTF-8 byte length plus one for a separator. Identical texts form one
    graph node, unless the group fits in no shard: balance takes priority, so it is split into
    chunks. Nodes are connected by shared lines of at least ``passage_bytes`` and assigned by
    ``balanced_partition``. A document is never split, so a very long one can overflow its shard.

    Null text is treated as empty. Within a shard, slots are consecutive from 0 in id order, nulls
    first; duplicate rows get consecutive slots. Other columns are ignored, and empty input yields
    empty output.
    """
    text = text_or_empty()
    lines = F.filter(
        split(text, "\n"), lambda line: octet_length(line) >= passage_bytes
    )
    metadata = docs.select(
        *_doc_key_exprs(),
        xxhash64(text).alias("text_hash"),
        array_distinct(transform(lines, lambda line: xxhash64(line))).alias("passages"),
        monotonically_increasing_id().alias("row"),
    )
    metadata = _with_nodes(materialize(metadata), shards, slack)
    nodes = metadata.groupBy("node").agg(F.sum("size").alias("size"))
    node_shards = balanced_partition(
        nodes, _shared_passage_edges(metadata), shards, rounds, slack
    )

    assigned = salted_join(metadata, node_shards.select("node", "shard"), "node", "row")
    assigned = materialize(assigned.select(*_DOC_KEY_COLUMNS, "shard"))
    numbered = sort_with_row_number(assigned, "shard", _DOC_KEY_COLUMNS, "slot")
    return numbered.withColumn("slot", col("slot") - 1)


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write all rows to a new Parquet directory, partitioned by shard and sorted by slot.

    ``assignment`` is the output of ``assign_shards`` for ``docs``; its ``shard`` and ``slot``
    replace any existing columns with those names. Large shards are written by multiple tasks.
    """

    def with_join_keys(df: DataFrame, key_columns: list, struct_name: str) -> DataFrame:
        packed = df.select(
            struct(*key_columns).alias("key"), struct("*").alias(struct_name)
        )
        row_number = F.row_number().over(
            Window.partitionBy("key").orderBy(col(struct_name).cast("string"))
        )
        return packed.withColumn("copy", row_number)

    keyed_docs = with_join_keys(docs.drop("shard", "slot"), _doc_key_exprs(), "row")
    joined = keyed_docs.join(
        with_join_keys(assignment, list(_DOC_KEY_COLUMNS), "place"), ["key", "copy"]
    )
    ordered = joined.select("row.*", "place.shard", "place.slot").orderBy(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _doc_key_exprs() -> list[Column]:
    text_bytes = text_or_empty().cast("binary")
    size = (length(text_bytes) + 1).cast("long")
    return [col("doc_id"), size.alias("size"), crc32(text_bytes).alias("text_crc32")]


def _with_nodes(metadata: DataFrame, shards: int, slack: float) -> DataFrame:
    """Add a ``node`` id per group of identical texts, splitting groups that would overflow a shard.

    Overflow is detected by greedily packing groups, largest first, into the least-loaded shard.
    """
    target_size = (metadata.agg(F.sum("size")).first()[0] or 0) / shards
    slack_bytes = target_size * max(slack, _MIN_SLACK)
    groups = (
        metadata.groupBy("text_hash")
        .agg(F.sum("size").alias("size"))
        .select("size", "text_hash")
    )
    loads, chunk_counts = [0] * shards, {}
    # Safe to collect: at most shards / slack groups can be this large.
    for size, text_hash in sorted(
        groups.filter(col("size") > slack_bytes).collect(), reverse=True
    ):
        if loads[0] + size <= target_size:
            heapq.heapreplace(loads, loads[0] + size)
        else:
            chunk_counts[text_hash] = int(size / slack_bytes * _CHUNKS_PER_SLACK)
    chunk_count_map = create_map(
        *(lit(n).cast("long") for entry in chunk_counts.items() for n in entry)
    )
    num_chunks = (
        coalesce(try_element_at(chunk_count_map, col("text_hash")), lit(1))
        if chunk_counts
        else lit(1)
    )
    node = xxhash64("text_hash", pmod(xxhash64("row"), num_chunks))
    # A split group cannot be co-located, so its edges would only use up other nodes' quota.
    return metadata.withColumns(
        {"node": node, "passages": when(num_chunks == 1, col("passages"))}
    )


def _shared_passage_edges(metadata: DataFrame) -> DataFrame:
    """Connect the nodes that share a passage to one hub node, avoiding all-pairs edges."""
    node_passages = metadata.select("node", explode("passages").alias("passage"))
    node_bounds = node_passages.groupBy("passage").agg(
        F.min("node").alias("b"), F.max("node").alias("last")
    )
    hubs = node_bounds.filter("b != last").select("passage", "b")
    edges = salted_join(node_passages, hubs, "passage", "node").distinct()
    return edges.select(col("node").alias("a"), "b")
