"""Test sampling, sketch and bootstrap queries against exact or brute-force reference results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import rand

from marketlens.plans.catalog import active_listing_sample
from marketlens.plans.liquidity import approx_time_to_deal, city_liquidity_bootstrap
from marketlens.plans.markets import (
    bootstrap_histogram,
    bootstrap_interval,
    bootstrap_replicates,
)
from marketlens.plans.tracking import approx_event_reach
from marketlens.sources.schema import LISTINGS
from marketlens.sources.tables import read_table
from tests.support import collect_by_key, collect_rows

NUM_RESAMPLES = 40_000


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def deals_with_listings(data_dir):
    deals_with_bookings = table(data_dir, "deals").merge(
        table(data_dir, "view_bookings"), on="booking_id"
    )
    return deals_with_bookings.merge(table(data_dir, "listings"), on="listing_id")


def resampled_means(values, seed):
    return (
        np.random.default_rng(seed)
        .choice(values, (NUM_RESAMPLES, len(values)))
        .mean(axis=1)
    )


def assert_is_95_percent_interval(ci_low, ci_high, reference):
    quantiles = np.quantile(reference, [0.015, 0.035, 0.965, 0.985])
    assert quantiles[0] - 1e-9 <= ci_low <= quantiles[1] + 1e-9
    assert quantiles[2] - 1e-9 <= ci_high <= quantiles[3] + 1e-9


@pytest.fixture(scope="module")
def market_gmv(awkward_tables):
    deals = deals_with_listings(awkward_tables)
    users = table(awkward_tables, "users")
    gmv_by_seller = deals.deal_amount.astype(float).groupby(deals.seller_id).sum()
    gmv = gmv_by_seller.reindex(users.user_id, fill_value=0).to_numpy()
    return gmv[users.country == "UA"], gmv[users.country == "PL"]


@pytest.fixture(scope="module")
def differences(spark, awkward_tables):
    replicates = bootstrap_replicates(spark, awkward_tables).toPandas()
    assert sorted(replicates.replicate) == list(range(1, 10_001))
    return np.sort(replicates.difference)


def test_replicate_distribution_matches_naive_bootstrap(market_gmv, differences):
    reference = np.sort(
        resampled_means(market_gmv[0], 1) - resampled_means(market_gmv[1], 2)
    )
    cdf_diffs = (
        np.searchsorted(reference, differences) / NUM_RESAMPLES
        - np.arange(10_000) / 10_000
    )
    standard_error = math.sqrt(sum(gmv.var() / len(gmv) for gmv in market_gmv))
    assert np.abs(cdf_diffs).max() < 0.03
    assert differences.std() == pytest.approx(standard_error, rel=0.05)


def test_bootstrap_interval_matches_replicates(
    spark, awkward_tables, market_gmv, differences
):
    ua_gmv, pl_gmv = market_gmv
    ci_low = differences[250]
    ci_high = differences[9750]
    observed = pytest.approx(ua_gmv.mean() - pl_gmv.mean())
    expected = (
        len(ua_gmv),
        len(pl_gmv),
        observed,
        ci_low,
        ci_high,
        ci_low <= 0 <= ci_high,
    )
    assert collect_rows(bootstrap_interval(spark, awkward_tables)) == [expected]


def test_bootstrap_histogram_matches_replicates(spark, awkward_tables, differences):
    bins = bootstrap_histogram(spark, awkward_tables).toPandas().sort_values("bin_no")
    counts, edges = np.histogram(differences)
    assert list(bins.replicates) == list(counts)
    assert [*bins.bin_start, bins.bin_end.iloc[-1]] == pytest.approx(edges)
    assert set(zip(bins.ci_low, bins.ci_high)) == {
        (differences[250], differences[9750])
    }


@pytest.mark.parametrize("users", [0, 2])
def test_empty_market_yields_null_difference(spark, marketplace, users):
    data_dir = marketplace(users=[{}] * users)
    assert collect_rows(bootstrap_replicates(spark, data_dir, replicates=2)) == [
        (1, None),
        (2, None),
    ]
    assert collect_rows(bootstrap_interval(spark, data_dir)) == [
        (users, 0, None, None, None, None)
    ]
    assert collect_rows(bootstrap_histogram(spark, data_dir)) == []


def test_markets_without_sales_yield_single_bin_and_zero_interval(spark, marketplace):
    data_dir = marketplace(users=[{}, {"country": "PL"}])
    assert collect_rows(bootstrap_interval(spark, data_dir)) == [(1, 1, 0, 0, 0, True)]
    assert collect_rows(bootstrap_histogram(spark, data_dir)) == [
        (1, 0, 0, 10_000, 0, 0)
    ]


def test_city_intervals_and_best_share_match_naive_bootstrap(spark, awkward_tables):
    listings = table(awkward_tables, "listings")
    deal_counts = deals_with_listings(awkward_tables).listing_id.value_counts()
    listings["pct"] = (
        100 * deal_counts.reindex(listings.listing_id, fill_value=0).to_numpy()
    )
    pct_by_city = dict(list(listings.groupby("city_id").pct))
    reference = pd.DataFrame(
        {city: resampled_means(pct, city) for city, pct in pct_by_city.items()}
    )
    best_cities = reference.idxmax(axis=1)

    actual = collect_by_key(city_liquidity_bootstrap(spark, awkward_tables), "city_id")
    assert set(actual) == set(pct_by_city)
    assert sum(row.best_share for row in actual.values()) == pytest.approx(1)
    for city, row in actual.items():
        assert row[1:3] == (
            len(pct_by_city[city]),
            pytest.approx(pct_by_city[city].mean()),
        )
        assert row.best_share == pytest.approx((best_cities == city).mean(), abs=0.03)
        assert_is_95_percent_interval(row.ci_low, row.ci_high, reference[city])


def test_best_city_ties_are_broken_by_lowest_id(spark, marketplace):
    data_dir = marketplace(listings=[{"city_id": 7}, {"city_id": 3}])
    best_shares = collect_rows(
        city_liquidity_bootstrap(spark, data_dir), "city_id", "best_share"
    )
    assert best_shares == [(3, 1), (7, 0)]


def test_listing_sample_is_uniform_and_deterministic_per_seed(spark, marketplace):
    statuses = ["active", "active", "Active", None]
    rows = [{"status": statuses[i % 4], "city_id": i % 5} for i in range(20_000)]
    data_dir = marketplace(listings=rows)
    shuffled_tables = {
        "listings": read_table(spark, data_dir, LISTINGS)
        .orderBy(rand(0))
        .repartition(7)
    }

    sample = collect_rows(
        active_listing_sample(spark, data_dir), "listing_id", "city_id"
    )
    assert len(set(sample)) == len(sample)
    assert all(rows[listing_id - 1]["status"] == "active" for listing_id, _ in sample)
    for count in np.bincount([city for _, city in sample], minlength=5):
        assert count == pytest.approx(600, abs=4 * math.sqrt(0.21 * 2000))
    assert (
        collect_rows(
            active_listing_sample(spark, shuffled_tables), "listing_id", "city_id"
        )
        == sample
    )
    reseeded_sample = collect_rows(
        active_listing_sample(spark, data_dir, seed=43), "listing_id", "city_id"
    )
    assert len(set(reseeded_sample) & set(sample)) == pytest.approx(
        0.3 * len(sample), rel=0.15
    )


def test_approx_reach_is_exact_at_low_cardinality(spark, awkward_tables):
    events = table(awkward_tables, "clickstream_events").dropna()
    weeks = events.event_ts.dt.to_period("W").dt.start_time.dt.date
    expected = dict(events.groupby(["event_type", weeks]).user_id.nunique())
    for event_type, user_count in (
        events.groupby("event_type").user_id.nunique().items()
    ):
        expected[event_type, None] = user_count
    actual = approx_event_reach(spark, awkward_tables).collect()
    assert {
        (event_type, week): user_count for event_type, week, user_count in actual
    } == expected


def test_approx_reach_is_within_tolerance_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    events_df = spark.range(300_000).selectExpr(
        "id AS event_id",
        "id % 150001 AS user_id",
        "'ping' AS event_type",
        "TIMESTAMP_NTZ'2025-03-03' + make_dt_interval(7 * int(id DIV 100000)) AS event_ts",
    )
    baseline = collect_rows(
        approx_event_reach(spark, {"clickstream_events": events_df})
    )
    with_duplicates_df = approx_event_reach(
        spark, {"clickstream_events": events_df.union(events_df).repartition(3)}
    )
    assert [row[2] for row in baseline] == pytest.approx(
        [100_000] * 3 + [150_001], rel=0.03
    )
    assert collect_rows(with_duplicates_df) == baseline


def test_approx_quantiles_are_within_rank_error_bounds(
    spark, awkward_tables, data_root
):
    for data_dir, accuracy in (
        (awkward_tables, 10_000),
        (str(data_root / "sf0.1"), 200),
    ):
        deals = deals_with_listings(data_dir).dropna(subset="closed_at")
        days_to_deal = (deals.closed_at - deals.created_at) / pd.Timedelta(days=1)
        actual = collect_by_key(
            approx_time_to_deal(spark, data_dir, accuracy), "category_id"
        )
        assert set(actual) == set(deals.category_id)
        for category, days in days_to_deal.groupby(deals.category_id):
            days, deal_count = sorted(days), len(days)
            assert actual[category].deals == deal_count
            for quantile, estimate in zip((0.5, 0.9, 0.99), actual[category][2:]):
                min_rank = max(1, math.floor((quantile - 0.005) * deal_count))
                max_rank = min(
                    deal_count, math.ceil((quantile + 0.005) * deal_count + 1)
                )
                assert (
                    days[min_rank - 1] - 1e-9 <= estimate <= days[max_rank - 1] + 1e-9
                )
