"""Key-range pruning, which limits a table scan to data that can match a batch's keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, width_bucket

from marketlens.operators.joins import skew_join
from marketlens.sources.store import RowFilter

# Maximum number of ranges covering a batch's keys. Only the ranges are collected to the driver.
_NUM_KEY_RANGES = 32


def build_key_filter(batch_df: DataFrame, key: str) -> RowFilter:
    """Build a filter that keeps the stored rows whose integer `key` appears in `batch_df`.

    Range predicates are pushed down to the scan, which skips non-matching pages if the table is
    sorted by that key. If the batch is empty, nothing is read.
    """
    keys = batch_df.select(key).dropna().distinct()
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lambda df: df.limit(0)
    bucket = width_bucket(
        key, lit(float(min_key)), lit(float(max_key)), _NUM_KEY_RANGES - 1
    )
    ranges = keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    in_range = _any_of([col(key).between(lower, upper) for _, lower, upper in ranges])
    return lambda df: skew_join(
        df.filter(in_range), keys, key, df.columns[0], "left_semi"
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree, since a long chain overflows the planner's stack."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
