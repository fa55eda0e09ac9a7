"""Operators for combining DataFrames and unpivoting from wide to long format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from marketlens.functions.numbers import total

# One template per output row, mapping each column name to a literal or an expression.
RowTemplates = Iterable[Mapping[str, object]]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, computing them in parallel."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def sum_by_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Sum the count and flag columns of several DataFrames by key. Null keys form their own group.

    This replaces one aggregation and one full outer join per DataFrame with a single shuffle, which
    is pre-aggregated and therefore unaffected by key skew.
    """
    unioned = union_by_name(dfs)
    count_cols = (name for name in unioned.columns if name != key)
    return unioned.groupBy(key).agg(
        *(total(col(name).cast("long")).alias(name) for name in count_cols)
    )


def unpivot(
    df: DataFrame, templates: RowTemplates, keep: Sequence[str] = ()
) -> DataFrame:
    """Expand each row of `df` into one row per template, retaining the `keep` columns."""
    return df.select(*keep, inline(_row_array(templates)))


def aggregate_and_unpivot(df: DataFrame, templates: RowTemplates) -> DataFrame:
    """Return one row per template, computing all aggregates in a single pass over `df`."""
    return df.agg(_row_array(templates).alias("rows")).select(inline("rows"))


def _row_array(templates: RowTemplates) -> Column:
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in row.items()))
            for row in templates
        )
    )
