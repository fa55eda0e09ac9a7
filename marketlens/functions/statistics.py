"""Significance tests and least-squares fits, as expressions over aggregates."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    exp,
    lit,
    sqrt,
    var_pop,
    when,
)

from marketlens.functions.columns import ColumnLike, as_column
from marketlens.functions.numbers import ratio

# The two-sided 5% critical value of the normal distribution.
CRITICAL_Z = 1.96


def is_significant(z: Column, critical_z: float = CRITICAL_Z) -> Column:
    """Return whether the absolute z-score exceeds `critical_z`, or false if it is null."""
    return coalesce(F.abs(z) > critical_z, lit(False))


def is_significant_bonferroni(
    z: Column, num_comparisons: Column, alpha: float = 0.05
) -> Column:
    """Return whether a positive z-score is significant after Bonferroni correction.

    The normal tail probability is approximated by its upper bound, density / z.
    """
    density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return coalesce(2 * num_comparisons * density < alpha * z, lit(False))


class ProportionTest(NamedTuple):
    rate_a: Column
    rate_b: Column
    standard_error: Column
    z: Column
    significant: Column


def proportion_test(
    successes_a: ColumnLike,
    n_a: ColumnLike,
    successes_b: ColumnLike,
    n_b: ColumnLike,
    critical_z: float = CRITICAL_Z,
) -> ProportionTest:
    """Compute a pooled two-proportion z-test without continuity correction.

    If a group is empty or the pooled variance is zero, z is null and the result is not significant.
    """
    successes_a, n_a, successes_b, n_b = map(
        as_column, (successes_a, n_a, successes_b, n_b)
    )
    rate_a = ratio(successes_a, n_a)
    rate_b = ratio(successes_b, n_b)
    pooled = ratio(successes_a + successes_b, n_a + n_b)
    standard_error = sqrt(
        pooled * (1 - pooled) * (ratio(lit(1), n_a) + ratio(lit(1), n_b))
    )
    z = ratio(rate_a - rate_b, standard_error)
    return ProportionTest(
        rate_a, rate_b, standard_error, z, is_significant(z, critical_z)
    )


class LinearFit(NamedTuple):
    slope: Column
    intercept: Column
    correlation: Column


def fit_linear_regression(x: ColumnLike, y: ColumnLike) -> LinearFit:
    """Return aggregate expressions for the least-squares fit of `y` on `x` and Pearson's r.

    Neither column may contain nulls. Constant columns are detected by comparing min and max,
    because merging partial variances can leave floating-point error instead of an exact zero.
    """
    x = as_column(x).cast("double")
    y = as_column(y).cast("double")
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    covariance = when(x_varies & y_varies, covar_pop(x, y))
    slope = when(x_varies, coalesce(ratio(covariance, var_pop(x)), lit(0.0)))
    return LinearFit(
        slope=slope,
        intercept=avg(y) - slope * avg(x),
        correlation=ratio(covariance, sqrt(var_pop(x) * var_pop(y))),
    )
