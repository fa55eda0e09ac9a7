"""Exact nonparametric bootstrap whose cost scales with distinct values rather than rows.

Sampling n units with replacement gives multinomial counts over the distinct values. Units are
therefore counted by value first, and each group's values are hashed into blocks. One multinomial
sample allocates a replicate's n draws to the blocks, which then allocate them to their values in
parallel. No weights are approximated: every resample is exactly the size of its group.
"""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from marketlens.operators.joins import skew_join
from marketlens.workspace import materialize

REPLICATES = 10_000
SEED = 42
CONFIDENCE = 0.95

# A group of d distinct values gets sqrt(d) / _BLOCK_SCALE blocks, so that neither the number of
# blocks nor their size grows faster than sqrt(d).
_BLOCK_SCALE = 5

# Maximum number of cells (replicates times values) that a task processes at a time.
_CELLS_PER_DRAW = 500_000


def resample_totals(
    df: DataFrame,
    group_col: str,
    value_col: str,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Resample each group with replacement `replicates` times, preserving the group size.

    Returns one row per group and 1-based `replicate` with the resample's `total` and the group's
    `size` and `observed` total. Values must be integers, such as cents, so totals are exact and a
    seed gives the same result regardless of partitioning. Null groups and values are dropped.
    """
    if replicates < 1:
        raise ValueError("at least one replicate is needed")
    blocks = _build_value_blocks(df.select(group_col, value_col).toDF("group", "value"))
    blocks = blocks.join(
        _sample_block_counts(blocks, replicates, seed), ["group", "block"]
    )
    return (
        _sample_block_totals(blocks, seed)
        .select(
            "group", "size", "observed", posexplode("totals").alias("index", "total")
        )
        .groupBy(col("group").alias(group_col), (col("index") + 1).alias("replicate"))
        .agg(*(F.sum(name).alias(name) for name in ("size", "observed", "total")))
    )


def percentile_interval(value_col: str, confidence: float = CONFIDENCE) -> list[Column]:
    """Return `ci_low` and `ci_high` aggregates for the percentile interval over replicates.

    The bounds are order statistics: the 251st and 9,751st of 10,000 at 95%. The collected array
    has one entry per replicate, regardless of the size of the data.
    """
    if not 0 < confidence < 1:
        raise ValueError(
            f"confidence must lie strictly between 0 and 1, not {confidence}"
        )
    tail = (1 - Decimal(str(confidence))) / 2
    sorted_values = sort_array(collect_list(value_col))
    return [
        get(sorted_values, floor(count(value_col) * lit(quantile)).cast("int")).alias(
            name
        )
        for name, quantile in (("ci_low", tail), ("ci_high", 1 - tail))
    ]


def _build_value_blocks(df: DataFrame) -> DataFrame:
    """Return sorted `amounts`, their `counts`, `size` and `observed` for each group and block."""
    value_counts = materialize(df.dropna().groupBy("group", "value").count())
    blocks_per_group = value_counts.groupBy("group").agg(
        ceil(sqrt(count("*")) / _BLOCK_SCALE).alias("blocks")
    )
    sorted_entries = sort_array(collect_list(struct("value", "count")))
    return (
        skew_join(value_counts, blocks_per_group, "group", "value")
        .groupBy("group", pmod(xxhash64("value"), "blocks").alias("block"))
        .agg(
            sorted_entries["value"].alias("amounts"),
            sorted_entries["count"].alias("counts"),
            F.sum("count").alias("size"),
            F.sum(col("value") * col("count")).alias("observed"),
        )
    )


def _sample_block_counts(blocks: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Sample `picks`, the number of draws allocated to each block in each replicate."""

    def allocate_draws(group_pdf: pd.DataFrame) -> pd.DataFrame:
        group_pdf = group_pdf.sort_values("block")
        sizes = group_pdf["size"].to_numpy()
        rng = np.random.default_rng(group_pdf["seed"].iloc[0])
        draw_counts = rng.multinomial(sizes.sum(), sizes / sizes.sum(), size=replicates)
        return group_pdf[["group", "block"]].assign(picks=list(draw_counts.T))

    schema = blocks.select("group", "block").schema.add("picks", ArrayType(LongType()))
    sizes = blocks.select("group", "block", "size", _derive_seed(seed, "group"))
    return sizes.groupBy("group").applyInPandas(allocate_draws, schema)


def _sample_block_totals(blocks: DataFrame, seed: int) -> DataFrame:
    """Resample the values within each block and return its per-replicate `totals`."""

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                rng, draw_counts = np.random.default_rng(block["seed"]), block["picks"]
                amounts, probabilities = (
                    block["amounts"],
                    block["counts"] / block["size"],
                )
                chunks = np.array_split(
                    draw_counts, 1 + len(draw_counts) * len(amounts) // _CELLS_PER_DRAW
                )
                totals = [
                    rng.multinomial(chunk, probabilities) @ amounts for chunk in chunks
                ]
                row = (
                    block["group"],
                    block["size"],
                    block["observed"],
                    np.concatenate(totals),
                )
                yield pd.DataFrame([row])

    schema = blocks.select("group", "size", "observed").schema.add(
        "totals", ArrayType(LongType())
    )
    # Blocks are small but compute-heavy, so their partitions must not be coalesced by size.
    partitioned = blocks.repartition(
        blocks.sparkSession.sparkContext.defaultParallelism
    )
    return partitioned.select("*", _derive_seed(seed, "group", "block")).mapInPandas(
        resample, schema
    )


def _derive_seed(seed: int, *keys: str) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 1).alias("seed")
