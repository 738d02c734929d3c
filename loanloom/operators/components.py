"""Connected components by iterative graph contraction.

Follows the randomised contraction algorithm of Bögeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020), using hashes in place of random numbers.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from loanloom.operators.joins import join_summary
from loanloom.session import materialize

# Bound task memory by running union-find on at most this many Arrow batches of edges at a time.
_MAX_BATCHES_IN_MEMORY = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map every ``node`` connected to another by the edges (``a``, ``b``) to its ``component``.

    A component's ID is one of its nodes. In each iteration, every node merges into the connected
    node with the smallest hash found by any task. This shrinks the graph by at least a constant
    factor regardless of its shape, and never collects a node's neighbours in a single task.
    """
    edges_df = _simplify_edges(edges_df)
    leader_mappings = []
    while not edges_df.isEmpty():
        leaders_df = materialize(_elect_leaders(edges_df, seed=len(leader_mappings)))
        leader_mappings.append(leaders_df)
        edges_df = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges_df, "a", leaders_df), "b", leaders_df)
        )

    components_df = edges_df.select(
        col("a").alias("node"), col("b").alias("leader")
    ).limit(0)
    # Later iterations have fewer nodes, so resolving in reverse order keeps every join small.
    for leaders_df in reversed(leader_mappings):
        components_df = _relabel_nodes(leaders_df, "leader", components_df)
    return components_df.withColumnRenamed("leader", "component")


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the edges and truncate their lineage."""
    normalized_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(normalized_df.where(col("a") != col("b")).distinct())


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in map(pd.concat, batched(batches, _MAX_BATCHES_IN_MEMORY)):
            endpoints = pd.concat(
                chunk[[f"{endpoint}_hash", endpoint]].set_axis(["hash", "node"], axis=1)
                for endpoint in "ab"
            )
            nodes = endpoints.drop_duplicates("node").sort_values(
                "hash", ignore_index=True
            )
            a, b = np.split(pd.Index(nodes["node"]).get_indexer(endpoints["node"]), 2)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            leaders = nodes.iloc[root].rename(columns={"node": "leader"})
            yield leaders.assign(node=nodes["node"].to_numpy())

    node_type = dict(edges_df.dtypes)["a"]
    hashed_df = edges_df.withColumns(
        {f"{endpoint}_hash": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    candidates_df = hashed_df.mapInPandas(
        find_local_leaders, f"hash bigint, leader {node_type}, node {node_type}"
    )
    return candidates_df.groupBy("node").agg(min_by("leader", "hash").alias("leader"))


def _relabel_nodes(df: DataFrame, node_col: str, leaders_df: DataFrame) -> DataFrame:
    mapping_df = leaders_df.select(
        col("node").alias(node_col), col("leader").alias("_new")
    )
    relabeled_df = join_summary(df, mapping_df, node_col, "left").withColumn(
        node_col, coalesce("_new", node_col)
    )
    return relabeled_df.select(*df.columns)
