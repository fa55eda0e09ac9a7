import numpy as np
import pytest
from pyspark.sql.functions import count

from marketlens.operators.percentiles import aggregate_with_percentiles
from tests.support import create_df


def test_percentiles_are_exact_for_any_group_size_and_ignore_nulls(
    spark, large_data_plans
):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.lognormal(0, 3, 60_000),
        "barely sketched": rng.normal(0, 1, 10_000),
        "close together": 1e9 + rng.random(20_001),
        "tied": rng.integers(0, 3, 30_000) * 1.0,
        None: rng.normal(0, 1, 601),
        "even": [4.0, 5.0, None],
        "one": [-2.0],
        "none": [None, None],
    }
    rows = [(team, value) for team, values in groups.items() for value in values]
    quantiles = {"least": 0, "median": 0.5, "p90": 0.9, "most": 1}
    actual = aggregate_with_percentiles(
        create_df(spark, "team string, score double", rows).repartition(8),
        ["team"],
        {name: ("score", quantile) for name, quantile in quantiles.items()},
        count("*").alias("rows"),
    ).collect()
    assert {row.team for row in actual} == set(groups)
    for team, row_count, *percentiles in actual:
        values = [value for value in groups[team] if value is not None]
        assert row_count == len(groups[team])
        if values:
            assert percentiles == pytest.approx(
                np.quantile(values, [*quantiles.values()]), rel=1e-15
            )
        else:
            assert percentiles == [None] * 4
