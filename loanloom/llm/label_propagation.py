"""Balanced graph partitioning: split a graph into evenly sized shards with a small edge cut.

The method follows Ugander and Backstrom, "Balanced label propagation for partitioning massive
graphs" (2013). Nodes and edges stay in Spark; the driver collects only histograms, whose size
depends solely on the number of shards.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from loanloom.llm.columns import salted_join
from loanloom.session import materialize

_BUCKETS_PER_SHARD = 256
# Moves are approved in batches, keyed by source and target shard, gain level and a hashed ticket.
_GAIN_LEVELS, _TICKETS_PER_SHARD = 6, 512
_MOVE_BATCH_COLUMNS = ("shard", "target", "level", "ticket")


def balanced_partition(
    nodes: DataFrame,
    edges: DataFrame,
    shards: int,
    rounds: int = 4,
    slack: float = 0.02,
) -> DataFrame:
    """Assign each distinct ``node``, weighted by ``size``, a ``shard`` from 0 to ``shards - 1``.

    The initial shards are as balanced as the largest nodes allow. In each round, nodes propose a
    move to the shard that most of their ``edges`` (``a``, ``b``) lead to. The highest-gain moves
    are approved as long as every shard stays within ``slack`` of the mean load or, if it is
    already outside that range, deviates no further.
    """
    nodes = materialize(nodes.select("node", "size"))
    assignments, loads = _assign_initial_shards(nodes, shards)
    valid_edges = edges.select("a", "b").filter("a != b")
    both_directions = expr(
        "array(struct(a AS node, b AS other), struct(b AS node, a AS other))"
    )
    adjacency = materialize(
        valid_edges.select(inline(both_directions)).groupBy("node", "other").count()
    )

    for turn in range(rounds):
        proposals = materialize(
            _with_target_shards(assignments, adjacency, shards, turn)
        )
        batches = (
            proposals.dropna(subset="target")
            .groupBy(*_MOVE_BATCH_COLUMNS)
            .agg(F.sum("size").alias("size"))
        )
        approved, loads = _approve_moves(batches.collect(), loads, slack)
        columns = {
            name: [batch[name] for batch in approved] for name in _MOVE_BATCH_COLUMNS
        }
        approved_moves = _broadcast_table(nodes, **columns).withColumn(
            "moved_to", col("target")
        )
        moved = proposals.join(approved_moves, list(_MOVE_BATCH_COLUMNS), "left")
        assignments = moved.select(
            "node", "size", coalesce("moved_to", "shard").alias("shard")
        )
    return assignments.withColumn("shard", col("shard").cast("int"))


def _assign_initial_shards(
    nodes: DataFrame, shards: int
) -> tuple[DataFrame, np.ndarray]:
    """Hash nodes into buckets and assign each bucket, largest first, to the least loaded shard."""
    num_buckets = shards * _BUCKETS_PER_SHARD
    total_size = nodes.agg(F.sum("size")).first()[0] or 0
    # A node larger than the average bucket gets its own; there are fewer such nodes than buckets.
    node_hash = xxhash64("node")
    nodes = nodes.withColumn(
        "cell",
        when(col("size") > total_size / num_buckets, node_hash).otherwise(
            pmod(node_hash, num_buckets)
        ),
    )
    loads = np.zeros(shards, np.int64)
    shard_by_bucket = {}
    bucket_sizes = (
        nodes.groupBy("cell").agg(F.sum("size").alias("size")).select("size", "cell")
    )
    for size, bucket in sorted(bucket_sizes.collect(), reverse=True):
        shard_by_bucket[bucket] = int(loads.argmin())
        loads[shard_by_bucket[bucket]] += size
    shard_lookup = _broadcast_table(
        nodes, cell=list(shard_by_bucket), shard=list(shard_by_bucket.values())
    )
    return nodes.join(shard_lookup, "cell").drop("cell"), loads


def _with_target_shards(
    assignments: DataFrame, adjacency: DataFrame, shards: int, turn: int
) -> DataFrame:
    """Return every node with a ``target`` shard that would cut fewer of its edges, or null."""
    neighbour_shards = assignments.select(
        col("node").alias("other"), col("shard").alias("target")
    )
    edge_counts = salted_join(adjacency, neighbour_shards, "other", "node").groupBy(
        "node", "target"
    )
    edge_counts = edge_counts.agg(F.sum("count").alias("pull"))

    # Moves between two shards go in one direction only, alternating each round, so that two
    # neighbours never swap shards.
    shard, target = col("shard"), col("target")
    is_allowed = (shard != target) & (
        ((shard + target + turn) % 2 == 0) == (shard < target)
    )
    best_move = F.max(
        when(is_allowed, struct("pull", xxhash64("node", "target"), "target"))
    )
    local_edges = F.sum(when(shard == target, col("pull")).otherwise(0))
    gains = assignments.join(edge_counts, "node", "left").groupBy(
        "node", "size", "shard"
    )
    gains = gains.agg(
        best_move["target"].alias("target"),
        (best_move["pull"] - local_edges).alias("gain"),
    )
    num_tickets = max(_TICKETS_PER_SHARD // shards, 1)
    return gains.select(
        "node",
        "size",
        "shard",
        when(col("gain") > 0, target).alias("target"),
        least(floor(log2("gain")), lit(_GAIN_LEVELS - 1)).alias("level"),
        pmod(xxhash64("node", lit(turn)), num_tickets).alias("ticket"),
    )


def _approve_moves(
    batches: Sequence[Row], loads: np.ndarray, slack: float
) -> tuple[list[Row], np.ndarray]:
    """Return the approved move batches and the resulting shard loads.

    All batches start out approved, so that opposite flows cancel out. Shards outside their load
    bounds then have their lowest-priority batches revoked. Finally, any revoked batch that fits
    on its own is approved again.
    """
    max_loads = np.maximum(loads, loads.mean() * (1 + slack))
    min_loads = np.minimum(loads, loads.mean() * (1 - slack))
    loads, approved = loads.copy(), set()
    incoming = defaultdict(list)
    outgoing = defaultdict(list)

    def toggle_approval(batch: Row) -> None:
        approved.symmetric_difference_update([batch])
        delta = batch.size if batch in approved else -batch.size
        loads[batch.target] += delta
        loads[batch.shard] -= delta

    ranked_batches = sorted(
        batches, key=lambda batch: (-batch.level, batch.size, batch)
    )
    for batch in ranked_batches:
        toggle_approval(batch)
        incoming[batch.target].append(batch)
        outgoing[batch.shard].append(batch)
    while (excess := np.maximum(loads - max_loads, min_loads - loads)).max() > 0:
        worst_shard = excess.argmax()
        batch = (incoming if loads[worst_shard] > max_loads[worst_shard] else outgoing)[
            worst_shard
        ].pop()
        if batch in approved:
            toggle_approval(batch)
    for batch in ranked_batches:
        capacity = min(
            max_loads[batch.target] - loads[batch.target],
            loads[batch.shard] - min_loads[batch.shard],
        )
        if batch not in approved and batch.size <= capacity:
            toggle_approval(batch)
    return sorted(approved), loads


def _broadcast_table(df: DataFrame, **columns: list[int]) -> DataFrame:
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    return broadcast(df.sparkSession.createDataFrame(table))
