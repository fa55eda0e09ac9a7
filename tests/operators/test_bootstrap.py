import numpy as np
import pytest
from pyspark.sql.functions import col, lit, rand

from marketlens.operators.bootstrap import percentile_interval, resample_totals
from marketlens.operators.histogram import histogram
from tests.support import create_df, collect_rows

# The "wide" group has enough distinct values to be sampled in multiple blocks.
GROUPS = {
    "wide": [0] * 300 + [value**2 for value in range(1, 400)] + [-5000, 2_000_000],
    "coin": [0, 1],
    "flat": [7] * 11,
}


@pytest.fixture(scope="module")
def units(spark):
    rows = [(group, value) for group, values in GROUPS.items() for value in values]
    return create_df(
        spark, "team string, cents long", [*rows, ("coin", None), (None, 5)]
    )


@pytest.fixture(scope="module")
def resampled(units):
    return resample_totals(units, "team", "cents").toPandas()


def get_sorted_totals(resampled, group):
    return np.sort(resampled.total[resampled.team == group])


def test_each_group_has_all_replicates_with_size_and_observed_total(resampled):
    assert set(resampled.team) == set(GROUPS)
    for group, rows in resampled.groupby("team"):
        assert sorted(rows.replicate) == list(range(1, 10_001))
        assert set(zip(rows["size"], rows.observed)) == {
            (len(GROUPS[group]), sum(GROUPS[group]))
        }


def test_distribution_matches_naive_bootstrap(resampled):
    values = GROUPS["wide"]
    expected = np.sort(
        np.random.default_rng(0).choice(values, (20_000, len(values))).sum(axis=1)
    )
    actual = get_sorted_totals(resampled, "wide")
    cdf_diffs = np.searchsorted(expected, actual) / len(expected) - np.arange(
        len(actual)
    ) / len(actual)
    assert np.abs(cdf_diffs).max() < 0.025
    assert actual.std() == pytest.approx(np.std(values) * len(values) ** 0.5, rel=0.03)


def test_resample_size_equals_group_size(resampled):
    assert set(get_sorted_totals(resampled, "flat")) == {77}
    frequencies = np.bincount(get_sorted_totals(resampled, "coin")) / 10_000
    assert frequencies == pytest.approx([0.25, 0.5, 0.25], abs=0.02)


def test_sample_size_is_preserved_across_blocks(spark):
    # Every value is about 10**9, so total // 10**9 gives the number of draws.
    units = spark.range(900).select(
        lit(1).alias("team"), (col("id") + 10**9).alias("cents")
    )
    totals_df = resample_totals(units, "team", "cents", replicates=200)
    assert {row.total // 10**9 for row in totals_df.collect()} == {900}


def test_resampling_depends_on_seed_but_not_row_order_or_partitioning(
    units, large_data_plans
):
    def resample(df, seed):
        return collect_rows(resample_totals(df, "team", "cents", 50, seed))

    baseline = resample(units, 1)
    assert resample(units.orderBy(rand(1)).repartition(5), 1) == baseline
    assert resample(units, 2) != baseline


@pytest.mark.parametrize(
    ("size", "confidence", "bounds"),
    [
        (10_000, 0.95, (251, 9751)),
        (1000, 0.9, (51, 951)),
        (1, 0.95, (1, 1)),
        (0, 0.95, (None, None)),
    ],
)
def test_interval_bounds_are_order_statistics(spark, size, confidence, bounds):
    assert (
        spark.range(size, 0, -1).agg(*percentile_interval("id", confidence)).first()
        == bounds
    )


def test_histogram_matches_numpy(spark):
    values = [0.0, 1.0, 1.0, 2.5, 3.0, 9.99, 10.0]
    counts, edges = np.histogram(values, bins=10)
    histogram_df = histogram(
        create_df(spark, "x double", [(value,) for value in (*values, None)]), "x"
    )
    assert collect_rows(histogram_df) == list(
        zip(range(1, 11), edges, edges[1:], counts)
    )


@pytest.mark.parametrize(
    ("values", "bins"), [([3.0, 3.0], [(1, 3.0, 3.0, 2)]), ([None], [])]
)
def test_histogram_handles_constant_or_all_null_input(spark, values, bins):
    assert (
        collect_rows(histogram(create_df(spark, "x double", zip(values)), "x")) == bins
    )
