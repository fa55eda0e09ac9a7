"""Worked example with 1,500 users and 3,000 listings, checked against known metric values."""

from decimal import Decimal

import pytest

from marketlens.plans import (
    demand,
    duplicates,
    liquidity,
    markets,
    moderation,
    onboarding,
    promotions,
    revenue,
    segments,
    tracking,
)
from marketlens.plans.rules import ONBOARDING_STEPS
from tests.builders import write_tables
from tests.support import collect_rows


def expand_runs(*runs):
    """Expand run-length encoded (value, length) pairs into a list."""
    return [value for value, length in runs for _ in range(length)]


def collect_rounded_rows(df, *columns, places=2):
    return [
        tuple(
            round(value, places) if isinstance(value, float) else value for value in row
        )
        for row in collect_rows(df, *columns)
    ]


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    events = [
        {"user_id": first_user_id + offset, "event_type": step}
        for first_user_id, counts in ((1, (977, 526, 205)), (978, (523, 288, 112)))
        for step, count in zip(ONBOARDING_STEPS, counts)
        for offset in range(count)
    ]
    # Listings 1 to 660 are booked, 1 to 300 confirmed and 1 to 174 sold. In each column, the runs
    # for the sold listings come first.
    columns = {
        "seller_id": expand_runs((1, 111), (978, 63), (1, 1859), (978, 967)),
        "category_id": expand_runs(
            (1, 72), (2, 52), (3, 50), (1, 935), (2, 915), (3, 976)
        ),
        "city_id": expand_runs(
            (1, 33), (2, 60), (3, 30), (4, 51), (1, 458), (2, 947), (3, 509), (4, 912)
        ),
        "status": expand_runs(("active", 2242), ("inactive", 758)),
        "view_count": expand_runs((10, 2226), (0, 774)),
    }
    listings = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    for listing in listings[19::20]:
        listing["title"] = "Puppies for sale"
    promoted_ids = [*range(1, 28), *range(175, 234), *range(661, 975)]
    reported_ids = [*range(40, 340, 20), *range(1, 548, 2)]
    amounts = expand_runs((200, 110), ("1318.55", 1), (200, 62), ("1665.99", 1))
    return write_tables(
        tmp_path_factory.mktemp("example"),
        cities=[{}] * 4,
        categories=[
            {"category_name": name} for name in ("Services", "Animals", "Supplies")
        ],
        users=expand_runs(({"country": "UA"}, 977), ({"country": "PL"}, 523)),
        clickstream_events=events,
        listings=listings,
        listing_promotions=[
            {"listing_id": key, "amount_paid": "13.60"} for key in promoted_ids
        ],
        view_bookings=[
            {"listing_id": key, "status": "confirmed" if key <= 300 else "cancelled"}
            for key in range(1, 661)
        ],
        deals=[
            {"booking_id": key, "deal_amount": amount}
            for key, amount in enumerate(amounts, 1)
        ],
        listing_moderation_logs=[{"listing_id": key} for key in reported_ids],
    )


def test_onboarding_rates(spark, example):
    assert collect_rounded_rows(onboarding.onboarding_funnel(spark, example)) == [
        ("PL", 523, 288, 112, 55.07, 38.89, 21.41),
        ("UA", 977, 526, 205, 53.84, 38.97, 20.98),
    ]


@pytest.mark.parametrize(("pair", "z"), [(("UA", "PL"), -0.455), (("PL", "UA"), 0.455)])
def test_onboarding_difference_between_markets_is_not_significant(
    spark, example, pair, z
):
    result = onboarding.two_proportion_ztest(spark, example, pair)
    assert collect_rounded_rows(result, "z", "significant", places=3) == [(z, False)]


def test_event_coverage(spark, example):
    actual = collect_rounded_rows(
        tracking.event_coverage(spark, example), "records", "coverage_pct"
    )
    assert actual == [(317, 21.13), (814, 54.27), (1500, 100)]


def test_demand_rates(spark, example):
    assert collect_rounded_rows(demand.demand_funnel(spark, example)) == [
        (1, "all_listings", 3000, None, 100),
        (2, "active", 2242, 74.73, 74.73),
        (3, "viewed", 2226, 99.29, 74.2),
        (4, "booked", 660, 29.65, 22),
        (5, "confirmed", 300, 45.45, 10),
        (6, "closed", 174, 58, 5.8),
    ]
    assert collect_rounded_rows(demand.booking_outcomes(spark, example)) == [
        (660, 360, 300, 174, 54.55, 58)
    ]


def test_onboarding_dropoff_is_highest_at_profile_step(spark, example):
    dropoff_df = demand.funnel_dropoff(spark, example).filter("funnel = 'onboarding'")
    assert collect_rows(dropoff_df, "step_no", "lost", "is_worst") == [
        (2, 686, True),
        (3, 497, False),
    ]


def test_promoted_listings_have_no_booking_uplift(spark, example):
    result = promotions.promotion_segment(spark, example)
    assert collect_rounded_rows(
        result, "segment", "listings", "booking_pct", "liquidity_pct"
    ) == [
        ("paid", 400, 21.5, 6.75),
        ("unpaid", 2600, 22.08, 5.65),
    ]


def test_liquidity_by_category_and_city(spark, example):
    by_category = collect_rounded_rows(
        segments.category_segment(spark, example), "category_name", "deal_pct"
    )
    by_city = collect_rounded_rows(
        liquidity.city_liquidity(spark, example), "city_id", "liquidity_pct"
    )
    assert by_category == [("Animals", 5.38), ("Services", 7.15), ("Supplies", 4.87)]
    assert by_city == [(1, 6.72), (2, 5.96), (3, 5.57), (4, 5.3)]


def test_complaint_rate_is_similar_for_duplicates_and_originals(spark, example):
    clusters_df = duplicates.duplicate_clusters(spark, example)
    assert collect_rows(clusters_df, "original_id", "listings", "copies") == [
        (20, 150, 149)
    ]
    assert collect_rounded_rows(moderation.complaints_by_duplicate(spark, example)) == [
        (False, 2851, 274, 274, 9.61),
        (True, 149, 15, 15, 10.07),
    ]


def test_market_comparison(spark, example):
    result = markets.market_comparison(spark, example)
    assert collect_rounded_rows(
        result, "country", "listings", "deal_pct", "average_check", "gmv_per_user"
    ) == [
        ("PL", 1030, 6.12, 223.27, 26.89),
        ("UA", 1970, 5.63, 210.08, 23.87),
    ]


def test_revenue_and_take_rate(spark, example):
    gmv = Decimal("37384.54")
    assert collect_rounded_rows(revenue.revenue_mix(spark, example), places=1) == [
        ("booking_fee", 1650, 23.3),
        ("promotion", 5440, 76.7),
        ("total", 7090, 100),
    ]
    assert collect_rounded_rows(revenue.take_rate(spark, example)) == [
        (7090, gmv, 18.97)
    ]
    realized = collect_rounded_rows(revenue.realized_take_rate(spark, example))
    assert realized == [(750, 900, 0, 5440, gmv, 6190, 18.97, 16.56)]


def test_best_segment_has_over_twice_the_liquidity_of_worst(spark, marketplace):
    listings, sold_ids = [], []
    for category_id, (deal_count, listing_count) in enumerate(
        [(6, 171), (15, 327), (13, 170), (18, 197)]
    ):
        sold_ids += range(len(listings) + 1, len(listings) + 1 + deal_count)
        listings += [{"category_id": category_id}] * listing_count
    data_dir = marketplace(
        listings=listings,
        view_bookings=[{"booking_id": key, "listing_id": key} for key in sold_ids],
        deals=[{"booking_id": key} for key in sold_ids],
    )
    rates = collect_rounded_rows(
        segments.city_category_liquidity(spark, data_dir), "liquidity_pct"
    )
    gap_df = segments.segment_gap(spark, data_dir).filter("cut = 'city_category'")
    assert rates == [(3.51,), (4.59,), (7.65,), (9.14,)]
    assert collect_rounded_rows(gap_df, "gap_ratio", places=1) == [(2.6,)]


def test_booking_rate_is_similar_across_view_buckets(spark, marketplace):
    listings, booked_ids = [], []
    buckets = {
        29: (135, 451),
        30: (134, 465),
        89: (119, 424),
        90: (139, 451),
        149: (131, 443),
    }
    for view_count, (booking_count, listing_count) in buckets.items():
        booked_ids += range(len(listings) + 1, len(listings) + 1 + booking_count)
        listings += [{"view_count": view_count}] * listing_count
    data_dir = marketplace(
        listings=listings, view_bookings=[{"listing_id": key} for key in booked_ids]
    )
    rates = collect_rounded_rows(
        demand.views_conversion_buckets(spark, data_dir), "bucket_start", "booking_pct"
    )
    assert rates == [(0, 29.93), (30, 28.82), (60, 28.07), (90, 30.82), (120, 29.57)]


@pytest.mark.parametrize("lone_deals", [[], [0], [1]])
def test_city_spread_excludes_single_listing_categories_from_best_and_worst(
    spark, marketplace, lone_deals
):
    def build_listing_outcomes(city_id, category_counts):
        return [
            ({"city_id": city_id, "category_id": category_id}, i < deal_count)
            for category_id, (deal_count, listing_count) in enumerate(
                category_counts, start=1
            )
            for i in range(listing_count)
        ]

    category_counts = [(6, 171), (18, 197), (6, 171)]
    rows = build_listing_outcomes(
        1, category_counts + [(deals, 1) for deals in lone_deals]
    )
    rows += build_listing_outcomes(
        2, [(3 * deals, 3 * listings) for deals, listings in category_counts]
    )
    sold_ids = [key for key, (_, has_deal) in enumerate(rows, start=1) if has_deal]
    data_dir = marketplace(
        listings=[listing for listing, _ in rows],
        view_bookings=[{"booking_id": key, "listing_id": key} for key in sold_ids],
        deals=[{"booking_id": key} for key in sold_ids],
    )
    spread_df = segments.city_category_spread(spark, data_dir)
    assert (
        collect_rounded_rows(spread_df, "worst_pct", "best_pct", "gap_ratio")
        == [(3.51, 9.14, 2.6)] * 2
    )
    assert collect_rounded_rows(spread_df.filter("categories = 3"), "city_pct")[0] == (
        5.57,
    )
    # The same gap is statistically significant only in the city with three times the listings.
    significance = collect_rounded_rows(
        spread_df, "worst_listings", "best_listings", "z", "significant"
    )
    assert significance == [(171, 197, 2.18, False), (513, 591, 3.78, True)]
