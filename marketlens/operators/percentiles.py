"""Exact percentiles per group, without sorting a group or holding its values in memory.

A quantile sketch first finds narrow bounds that must contain the percentile. Values are then
clamped to those bounds, which preserves the relevant ranks. Aggregating to value counts leaves at
most a thousandth of a large group to be sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    isnull,
    least,
    percentile_approx,
    struct,
    when,
)

from marketlens.operators.reshape import unpivot
from marketlens.workspace import checkpoint, materialize

# The sketch's relative rank error is at most 1 / _ACCURACY. The margin is three times that error.
_ACCURACY = 10_000
_PERCENTILE_MARGIN = 3 / _ACCURACY


def aggregate_with_percentiles(
    df: DataFrame,
    by: Sequence[str],
    percentiles: Mapping[str, tuple[str, float]],
    *agg_exprs: Column,
) -> DataFrame:
    """Return one row per group with `agg_exprs` and the requested exact percentiles.

    `percentiles` maps each output name to a column and a quantile p. The result is interpolated
    linearly at zero-based position p(n - 1) of the n sorted non-null values, or null if n is 0.
    """
    # Wrap the keys in a struct for null-safe equality.
    df = checkpoint(df).withColumn("_group", struct(*by))
    bounds = (
        _range(column, p).alias(name) for name, (column, p) in percentiles.items()
    )
    groups = materialize(
        df.groupBy("_group").agg(struct(*bounds).alias("_ranges"), *agg_exprs)
    )

    def build_clamped_template(
        name: str, column: str, quantile: float
    ) -> dict[str, object]:
        lower, upper = (col("_ranges")[name][i] for i in (0, 1))
        clamped = least(greatest(col(column).cast("double"), lower), upper)
        return {
            "name": name,
            "share": float(quantile),
            "value": when(~isnull(column), clamped),
        }

    with_bounds = df.join(groups.select("_group", "_ranges"), "_group")
    templates = (
        build_clamped_template(name, *spec) for name, spec in percentiles.items()
    )
    counts = unpivot(with_bounds, templates, ["_group"]).dropna(subset="value")
    counts = counts.groupBy("_group", "name", "share", "value").count()

    window = Window.partitionBy("_group", "name")
    ranked = counts.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("value")),
            "position": col("share") * (F.sum("count").over(window) - 1),
        }
    )
    exact = ranked.groupBy("_group").agg(
        *(_interpolate_percentile(name).alias(name) for name in percentiles)
    )
    summary = groups.drop("_ranges").join(exact, "_group", "left")
    return summary.select("_group.*", *summary.columns[1:])


def _range(column: str, quantile: float) -> Column:
    """Aggregate to lower and upper percentile bounds; null if the margin is under three ranks."""
    quantiles = [
        max(quantile - _PERCENTILE_MARGIN, 0.0),
        min(quantile + _PERCENTILE_MARGIN, 1.0),
    ]
    bounds = percentile_approx(col(column).cast("double"), quantiles, _ACCURACY)
    return when(count(column) >= _ACCURACY, bounds)


def _interpolate_percentile(name: str) -> Column:
    matches_name = col("name") == name
    position = col("position")
    lower, upper = (
        F.min(when(matches_name & (col("reached") > rank), col("value")))
        for rank in (floor(position), ceil(position))
    )
    return lower + F.max(when(matches_name, position - floor(position))) * (
        upper - lower
    )
