"""Connected components by randomized contraction.

Each iteration relabels every node to the locally reachable node with the lowest random priority,
then drops self-loops and duplicate edges. This is expected to eliminate a constant fraction of the
nodes per iteration for any graph topology (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Here local reachability extends beyond direct neighbours: edges are
hashed into blocks of bounded size, and a node reaches all nodes connected to it within any block.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from marketlens.workspace import materialize

EDGES_PER_BLOCK = 100_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Assign each `node` a `component` label, which is the id of one of the component's nodes.

    `edges` must have two non-null bigint columns. Nodes with only self-loops are omitted.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    mappings = []
    while True:
        num_blocks = max(1, math.ceil(edges.count() / edges_per_block))
        mapping = materialize(
            _choose_component_labels(edges, num_blocks, seed=len(mappings))
        )
        if num_blocks == 1:
            break
        mappings.append(mapping)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    # Later mappings are smaller, so composing them in reverse order is cheapest.
    for previous_mapping in reversed(mappings):
        mapping = materialize(_relabel_nodes(previous_mapping, "component", mapping))
    return mapping


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.where("a != b").distinct())


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(
        col("node").alias(node_col), col("component").alias("_name")
    )
    relabeled = df.join(labels, node_col, "left").withColumn(
        node_col, coalesce("_name", node_col)
    )
    return relabeled.select(df.columns)


def _choose_component_labels(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    def find_local_components(block: pd.DataFrame) -> pd.DataFrame:
        endpoints = np.concatenate([block["a"], block["b"]])
        priorities = np.concatenate([block["a_priority"], block["b_priority"]])
        _, first_idx, inverse_idx = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes, (left, right) = endpoints[first_idx], np.split(inverse_idx, 2)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            low, high = np.sort([root[left], root[right]], axis=0)
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame({"node": nodes, "component": nodes[root]})

    # Hash by edge so that a high-degree node is spread across all blocks.
    block_id = pmod(xxhash64(lit(seed), "a", "b"), lit(num_blocks))
    return (
        edges.withColumns({"a_priority": priority("a"), "b_priority": priority("b")})
        .withColumn("block", block_id)
        .groupBy("block")
        .applyInPandas(find_local_components, "node long, component long")
        .groupBy("node")
        .agg(min_by("component", priority("component")).alias("component"))
    )
