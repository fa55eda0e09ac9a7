"""Equal-width histograms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    posexplode,
    when,
)


def histogram(df: DataFrame, value_col: str, bins: int = 10) -> DataFrame:
    """Count the non-null values in `bins` equal-width bins from the minimum to the maximum.

    Returns `bin_no` (1-based), `bin_start`, `bin_end` and `members`, including for empty bins. All
    bins but the last are right-open. Constant input gives one bin; empty or all-null input, none.
    """
    low, high = F.min(value_col), F.max(value_col)

    def bin_edge(index: int) -> Column:
        return low + (high - low) * index / bins

    inner_edges = array(*map(bin_edge, range(1, bins))).cast("array<double>")
    edges_df = df.agg(
        when(low == high, array(low, high))
        .when(low < high, concat(array(low), inner_edges, array(high)))
        .alias("edges")
    )
    # Compare values against the reported edges so that rounding cannot assign the wrong bin.
    edges = col("edges")
    bin_starts = F.slice(edges, 1, array_size(edges) - 1)
    bin_no = array_size(F.filter(bin_starts, lambda start: start <= col(value_col)))
    counts = (
        df.select(value_col, edges_df.scalar().alias("edges"))
        .groupBy(bin_no.alias("bin_no"))
        .agg(count(value_col).alias("members"))
    )
    return (
        edges_df.select("edges", posexplode(bin_starts).alias("index", "bin_start"))
        .withColumn("bin_no", col("index") + 1)
        .select("bin_no", "bin_start", edges[col("bin_no")].alias("bin_end"))
        .join(counts, "bin_no", "left")
        .fillna({"members": 0})
    )
