"""Distributed row numbers, running totals and ranks that avoid single-task sorts.

A window function processes each window partition in one task. These operators range-partition the
rows instead, so a large group spans many tasks, and offset each partition by the preceding ones.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from marketlens.functions.columns import ColumnLike
from marketlens.functions.numbers import total
from marketlens.operators.joins import skew_join
from marketlens.workspace import checkpoint, materialize

# The low bits of `monotonically_increasing_id`, which hold the row offset within a partition.
_ROW_OFFSET_MASK = 2**33 - 1


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. `order_by` must uniquely identify each row."""
    # Range boundaries are sampled, so checkpoint to fix the partitioning before counting rows.
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    local_row_number = col("_serial").bitwiseAND(_ROW_OFFSET_MASK) + 1
    row_number = _partition_offset(partitioned, count("*")) + local_row_number
    return partitioned.select(*df.columns, row_number.alias(output_col))


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnLike], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer `value_col` over all preceding rows (0 for the first row)."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    window = Window.partitionBy("_range").orderBy(*order_by)
    local_sum = F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    running_sum = _partition_offset(partitioned, total(value_col)) + coalesce(
        local_sum, lit(0)
    )
    return partitioned.select(*df.columns, running_sum.alias(output_col))


def with_rank(
    df: DataFrame, by: Sequence[str], value_col: str, row_id: str, output_col: str
) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows in the group with a greater `value_col`.

    Only the distinct values are sorted, each with its count of tied rows.
    """
    # Wrap the keys in structs for null-safe equality.
    keyed = checkpoint(df).withColumn(
        "_tie", struct(struct(*by).alias("group"), value_col)
    )
    ties = keyed.groupBy("_tie").count().withColumn("_group", col("_tie.group"))
    ties = with_running_total(
        ties, ["_group", col("_tie")[value_col].desc()], "count", "_above"
    )
    group_offsets = materialize(
        ties.groupBy("_group").agg(F.min("_above").alias("_before_group"))
    )
    rank = (col("_above") - col("_before_group") + 1).alias(output_col)
    ranks = ties.join(group_offsets, "_group").select("_tie", rank)
    return skew_join(keyed, ranks, "_tie", row_id).select(*df.columns, output_col)


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnLike], n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `position`. Each task keeps only its local top `n`."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("position", position)


def _partition_offset(partitioned: DataFrame, agg_expr: Column) -> Column:
    """Sum `agg_expr` over all preceding partitions. Collects one row per partition."""
    totals = dict(partitioned.groupBy("_range").agg(agg_expr).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_range")
    ]
