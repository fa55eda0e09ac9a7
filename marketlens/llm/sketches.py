"""Mergeable quantile sketches stored as DataFrames.

A sketch counts values in logarithmic buckets (Masson, Rim and Lee, "DDSketch", 2019). Its size
depends on the value range rather than the row count, and sketches merge by summing bucket counts.
Unlike a sampling sketch, it is deterministic regardless of partitioning, order or recomputation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, ceil, coalesce, col, lit, log, when

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count values per group and `bucket`. Zero maps to the null bucket; negatives are dropped."""
    value = col(value_col)
    bucket = when(value > 0, ceil(log(_BUCKET_GROWTH_FACTOR, value)))
    return df.filter(value >= 0).groupBy(*group_cols, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by `group_cols`. Equivalent to sketching the source rows by those columns."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's `count` and named quantiles, accurate to within `RELATIVE_ERROR`."""
    group_window = Window.partitionBy(*group_cols)
    bucket_value = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    ranked_df = sketches.withColumns(
        {
            "reached": F.sum("count").over(
                group_window.orderBy(asc_nulls_first("bucket"))
            ),
            "last_rank": F.sum("count").over(group_window) - 1,
        }
    )
    return ranked_df.groupBy(*group_cols).agg(
        F.sum("count").alias("count"),
        *(
            F.min(
                when(col("reached") > quantile * col("last_rank"), bucket_value)
            ).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
