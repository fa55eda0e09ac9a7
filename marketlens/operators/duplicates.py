"""Identify the original row and its duplicates within each group.

The earliest row is found with an aggregation rather than a window. A hot key, such as a template
covering a third of the table, is then reduced map-side instead of being sorted in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from marketlens.operators.joins import skew_join


def earliest_id(id_col: str, time_col: str) -> Column:
    """Return an aggregate for the id of the earliest row, breaking ties by the smaller id."""
    return F.min(struct(time_col, id_col))[id_col]


def flag_copies(
    df: DataFrame, group_key: Column, id_col: str, time_col: str
) -> DataFrame:
    """Add `is_copy`, which is true for every row except the earliest in its group.

    The originals are joined back on the row id, so the join has no hot keys.
    """
    originals = (
        df.groupBy(group_key.alias("_group"))
        .agg(earliest_id(id_col, time_col).alias(id_col))
        .select(id_col, lit(False).alias("is_copy"))
    )
    return df.join(originals, id_col, "left").fillna({"is_copy": True})


def with_original_id(
    df: DataFrame, group_key: Column, id_col: str, time_col: str
) -> DataFrame:
    """Add `original_id`, the id of the earliest row in the group. `group_key` must not be null."""
    keyed_df = df.withColumn("_group", group_key)
    duplicate_groups = (
        keyed_df.groupBy("_group")
        .agg(
            earliest_id(id_col, time_col).alias("original_id"),
            count("*").alias("_size"),
        )
        .filter(col("_size") > 1)
    )
    return skew_join(keyed_df, duplicate_groups, "_group", id_col).select(
        *df.columns, coalesce("original_id", id_col).alias("original_id")
    )
