"""Rollups over a parent-pointer hierarchy of any depth, with support for cycles.

Uses pointer jumping. Each node holds a pointer to an ancestor; in every iteration it adds its
totals to that ancestor and adopts the ancestor's pointer. Depth d therefore takes about log2(d)
iterations over one row per node, and the transitive closure is never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from marketlens.operators.components import connected_components
from marketlens.operators.joins import flag_matches
from marketlens.operators.reshape import union_by_name
from marketlens.workspace import materialize


def roll_up(
    nodes: DataFrame, id_col: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Return each node's `depth`, `root_id` and measures summed over itself and its descendants.

    A node's ancestor path ends at a null or unknown parent, or before a node would repeat. `depth`
    is the path length and `root_id` is its last node, or null if the path reaches a cycle.
    """
    edges = nodes.select(
        col(id_col).alias("node"), col(parent_col).alias("parent"), *measures
    )
    parent_lookup = edges.select(col("node").alias("parent"), col("node").alias("jump"))
    edges = materialize(edges.join(parent_lookup, "parent", "left").drop("parent"))
    rollup_df, num_cycle_nodes = _roll_up_by_pointer_jumping(edges, measures)
    if num_cycle_nodes:
        cycle_nodes = rollup_df.select(col("jump").alias("node"))
        rollup_df = _roll_up_with_cycles(
            flag_matches(edges, cycle_nodes, "node", "on_loop"), measures
        )
    return rollup_df.select(col("node").alias(id_col), "depth", "root_id", *measures)


def _roll_up_by_pointer_jumping(
    edges: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, int]:
    """Run pointer jumping until the target count stops falling. Remaining targets lie on cycles."""
    state = edges.withColumns({"depth": lit(1), "root_id": col("node")})
    prev_num_targets = None
    while (num_targets := state.agg(count_distinct("jump")).first()[0]) not in (
        0,
        prev_num_targets,
    ):
        ancestors = state.select(
            col("node").alias("jump"), struct("jump", "depth", "root_id").alias("above")
        )
        advanced = state.join(ancestors, "jump", "left").select(
            "node",
            *measures,
            "above.jump",
            (col("depth") + coalesce("above.depth", lit(0))).alias("depth"),
            coalesce("above.root_id", "root_id").alias("root_id"),
        )
        contributions = state.select(col("jump").alias("node"), *measures).dropna(
            subset="node"
        )
        path_aggs = (F.max(name).alias(name) for name in ("jump", "depth", "root_id"))
        state = materialize(
            union_by_name([advanced, contributions])
            .groupBy("node")
            .agg(*path_aggs, *_sum_measures(edges, measures))
        )
        prev_num_targets = num_targets
    return state, num_targets


def _roll_up_with_cycles(edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Roll up with cycle nodes as roots, then assign each cycle's totals to all of its nodes."""
    trees, _ = _roll_up_by_pointer_jumping(
        edges.withColumn("jump", when(~col("on_loop"), col("jump"))), measures
    )
    cycle_edges = edges.filter("on_loop").select("node", "jump")
    cycle_nodes = cycle_edges.join(
        connected_components(cycle_edges), "node", "left"
    ).select("node", coalesce("component", "node").alias("loop_id"))
    cycles = materialize(
        cycle_nodes.join(trees, "node")
        .groupBy("loop_id")
        .agg(
            struct(count("*").alias("_length"), *_sum_measures(edges, measures)).alias(
                "loop"
            )
        )
    )
    cycles_by_root = cycle_nodes.join(cycles, "loop_id").withColumnRenamed(
        "node", "root_id"
    )
    cycle_totals = when(col("node") == col("root_id"), col("loop"))
    return trees.join(cycles_by_root, "root_id", "left").select(
        "node",
        (col("depth") + coalesce("loop._length", lit(1)) - 1)
        .cast("int")
        .alias("depth"),
        when(isnull("loop"), col("root_id")).alias("root_id"),
        *(coalesce(cycle_totals[name], name).alias(name) for name in measures),
    )


def _sum_measures(edges: DataFrame, measures: Sequence[str]) -> list[Column]:
    return [
        F.sum(name).cast(edges.schema[name].dataType).alias(name) for name in measures
    ]
