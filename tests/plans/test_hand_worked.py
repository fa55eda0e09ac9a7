"""Test queries against hand-calculated results for a seven-listing marketplace dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import sqrt

import pytest

from marketlens.plans.rules import (
    DISCOUNT_USED,
    PRODUCT_STEPS,
    PROFILE_CREATED,
    REGISTERED,
)
from marketlens.queries import QUERIES
from tests.builders import START, after_start, write_tables
from tests.support import assert_same_rows

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
IN_APRIL = after_start(days=31)
IN_MAY = after_start(days=61)
IN_JUNE = after_start(days=92)

TABLES = {
    "cities": [{}, {"country": "PL"}],
    "categories": [{}, {}],
    "users": [{}, {}, {"country": "PL", "city_id": 2}, {"registered_at": IN_APRIL}],
    "user_profiles": [
        {"pet_type": "dog"},
        {"pet_type": "cat"},
        {"user_id": 2, "pet_type": "dog"},
        {"user_id": 3, "has_pet_profile": False},
        {"user_id": 4, "has_pet_profile": None, "pet_name": "🐾" * 51},
    ],
    "listings": [
        {"title": "Pup"},
        {"title": "pup ", "view_count": 0, "created_at": IN_APRIL},
        {"seller_id": 2},
        {"seller_id": 2, "category_id": 2, "status": "inactive"},
        {"seller_id": 3, "city_id": 2},
        {"seller_id": 3, "city_id": 2, "category_id": 2},
        {"seller_id": 9, "city_id": 9, "category_id": 2, "created_at": IN_JUNE},
    ],
    "listing_promotions": [
        {"promo_type": "BUMP"},
        {"promo_type": "BUMP"},
        {"promo_type": "FRAME", "amount_paid": -2, "purchased_at": IN_APRIL},
        {"promo_type": "BUMP", "amount_paid": 7, "listing_id": 5},
        {"promo_type": "BUMP", "amount_paid": None, "listing_id": 3},
    ],
    "view_bookings": [
        {"buyer_id": 2},
        {"buyer_id": 3, "status": "cancelled"},
        {"buyer_id": 2, "listing_id": 2, "booked_at": IN_MAY},
        {"buyer_id": 2, "listing_id": 5, "status": "pending"},
        {"buyer_id": 2, "listing_id": 99, "status": None, "booking_fee": None},
    ],
    "deals": [
        {},
        {"deal_amount": 50},
        {"booking_id": 2, "deal_amount": 30, "closed_at": after_start(days=-1)},
        {"booking_id": 4, "deal_amount": None, "closed_at": None},
        {"booking_id": 77, "deal_amount": 10},
    ],
    "partner_discounts": [
        {"partner_name": "Shop", "user_id": user_id} for user_id in (1, 1, 3, 9)
    ],
    "clickstream_events": [
        {"event_id": 1},
        {"event_id": 1},
        {"user_id": 2},
        {"event_type": PROFILE_CREATED},
        {"user_id": 3, "event_type": DISCOUNT_USED},
        {"user_id": 9},
        {"user_id": None, "event_type": "Zed"},
    ],
    "listing_moderation_logs": [
        {"log_id": 1, "flag_reason": "SCAM_RISK"},
        {"log_id": 1, "flag_reason": "SCAM_RISK"},
        {"flag_reason": "SCAM_RISK", "resolved": True},
        {"listing_id": 3, "resolved": None, "flagged_at": None},
        {"listing_id": 99, "flag_reason": "SCAM_RISK", "resolved": True},
    ],
    "moderation_resolutions": [
        {"log_id": log_id, "resolved_at": after_start(hours=hours)}
        for log_id, hours in [(1, 1), (3, -1), (3, 24), (3, 100), (5, 34)]
    ],
    "booking_status_changes": [
        {
            "booking_id": 2,
            "status": status,
            "status_changed_at": after_start(hours=hours),
        }
        for status, hour_offsets in (("cancelled", (0, 6)), ("confirmed", (1, 2)))
        for hours in hour_offsets
    ],
    "promotion_trials": [
        {},
        {"treated": False, "assigned_at": IN_APRIL},
        {"listing_id": 3, "treated": False},
        {"listing_id": 5, "treated": False, "assigned_at": after_start(seconds=1)},
    ],
}

# Standard error for comparing one listing with the other six, given a pooled proportion of 2/7.
POOLED_STANDARD_ERROR = sqrt(2 / 7 * 5 / 7 * (1 + 1 / 6))

EXPECTED = {
    "registration_audit": [(4, 2, 2, False)],
    "pet_type_segment": [("cat", 1, 1, 100.0), ("dog", 2, 1, 50.0)],
    "profile_activity": [
        (False, 1, 1.0, 1.0),
        (True, 3, 1 / 3, 1.0),
        (None, 1, 0.0, 0.0),
    ],
    "funnel_long": [
        (country, step_no, PRODUCT_STEPS[step_no - 1], user_count)
        for country, counts in (("PL", (0, 0, 1)), ("UA", (2, 1, 0)))
        for step_no, user_count in enumerate(counts, start=1)
    ],
    "revenue_sources": [("booking_fee", 10, 4), ("gmv", 190, 4), ("promotion", 15, 4)],
    "chronology_check": [(3, 1)],
    "deals_on_cancelled": [(1, 1, 30)],
    "event_type_inventory": [
        ("Zed", 1),
        (DISCOUNT_USED, 2),
        (PROFILE_CREATED, 3),
        (REGISTERED, 4),
    ],
    "tracking_gaps": [
        (step_no, PRODUCT_STEPS[step_no - 1], record_count, step_no <= 3)
        for step_no, record_count in enumerate([3, 1, 1, 0, 0, 0, 0, 0, 0], start=1)
    ],
    "zero_view_bookings": [(2, 1, "active", 1)],
    "catalog_problem_summary": [
        ("duplicate", 1, 100 / 7),
        ("inactive", 1, 100 / 7),
        ("no_views", 1, 100 / 7),
        ("open_complaint", 2, 200 / 7),
        ("stale", 2, 200 / 7),
        ("any", 5, 500 / 7),
    ],
    "moderation_backlog": [("SCAM_RISK", 3, 1, 100 / 3), (None, 1, 1, 100.0)],
    "moderation_coverage": [(7, 2, 200 / 7)],
    "moderation_response_time": [
        ("SCAM_RISK", 3, 1, 0, 2, 29.0, 33.0, 100 / 3, 100.0),
        (None, 1, 1, 0, 0, None, None, 0.0, None),
    ],
    "booking_cancellation_timing": [
        (1, "before_booking", 0, 0.0, 0, 0, None),
        (2, "under_1h", 0, 0.0, 0, 0, None),
        (3, "1h_to_6h", 0, 0.0, 0, 0, None),
        (4, "6h_to_24h", 1, 100.0, 1, 2.5, 6.0),
        (5, "24h_to_72h", 0, 0.0, 0, 0, None),
        (6, "72h_or_more", 0, 0.0, 0, 0, None),
        (7, "unknown", 0, 0.0, 0, 0, None),
        (8, "all", 1, 100.0, 1, 2.5, 6.0),
    ],
    "booking_status_history": [
        (2, 1, "cancelled", START, after_start(hours=1), None),
        (2, 2, "confirmed", after_start(hours=1), after_start(hours=6), None),
        (2, 3, "cancelled", after_start(hours=6), None, True),
    ],
    "dead_share": [
        ("city", "UA", 1, 4, 2, 50.0),
        ("city", "PL", 2, 2, 0, 0.0),
        ("city", None, 9, 1, 0, 0.0),
        ("country", "UA", None, 4, 2, 50.0),
        ("country", "PL", None, 2, 0, 0.0),
        ("country", None, None, 1, 0, 0.0),
        ("total", None, None, 7, 2, 200 / 7),
    ],
    "foreign_key_check": [
        ("clickstream_events", "user_id", "users", 6, 1, 1),
        ("deals", "booking_id", "view_bookings", 5, 1, 1),
        ("listing_moderation_logs", "listing_id", "listings", 5, 1, 1),
        ("listings", "city_id", "cities", 7, 1, 1),
        ("listings", "seller_id", "users", 7, 1, 1),
        ("partner_discounts", "user_id", "users", 4, 1, 1),
        ("view_bookings", "listing_id", "listings", 5, 1, 1),
    ],
    "not_null_check": [("clickstream_events", "user_id", 7, 1, False)],
    "type_bounds_check": [("user_profiles", "pet_name", 1, 1, 51)],
    "partner_reach": [
        ("Shop", "PL", 1, 1, 0, 0, None),
        ("Shop", "UA", 2, 1, 1, 1, 50.0),
    ],
    "seller_scorecard": [
        (1, "UA", 2, 1, 1, 3, 180, 8, 1),
        (2, "UA", 2, 1, 0, 0, 0, 0, 2),
        (3, "PL", 2, 0, 0, 1, 0, 7, 1),
        (9, None, 1, 0, 0, 0, 0, 0, 1),
    ],
    "liquidity_extremes": [
        ("best", 1, 1, 1, 3, 3, 100.0),
        ("best", 2, 2, 1, 1, 1, 100.0),
        ("worst", 1, 1, 2, 1, 0, 0.0),
        ("worst", 2, 2, 2, 1, 0, 0.0),
        ("worst", 3, 9, 2, 1, 0, 0.0),
    ],
    "clean_catalog_liquidity": [
        (1, 4, 3, 75.0, 2, 3, 150.0),
        (2, 2, 1, 50.0, 2, 1, 50.0),
        (9, 1, 0, 0.0, 1, 0, 0.0),
    ],
    "segment_significance": [
        (
            1,
            1,
            3,
            1,
            1 / 3,
            1 / 4,
            1 / 12 / sqrt(2 / 7 * 5 / 7 * (1 / 3 + 1 / 4)),
            False,
        ),
        (2, 1, 1, 1, 1.0, 1 / 6, 5 / 6 / POOLED_STANDARD_ERROR, False),
        *(
            (city, 2, 1, 0, 0.0, 1 / 3, -1 / 3 / POOLED_STANDARD_ERROR, False)
            for city in (1, 2, 9)
        ),
    ],
    "booking_city_flows": [
        (1, 1, True, 2, 0, 2, 150, 200 / 3),
        (1, 2, False, 1, 0, 1, 0, 100 / 3),
        (2, 1, False, 1, 1, 1, 30, 100.0),
    ],
    "promotion_adjusted_effect": [
        ("BUMP", 1, 10, 100.0, 50.0, 2.0),
        ("FRAME", 1, -2, 100.0, 50.0, 2.0),
    ],
    "promotion_trial_effect": [(1, 1, 1, 2, 0, 100.0, 0.0, 100.0, sqrt(3), False)],
    "cohort_lifetime_value": [
        ("UA", MARCH, 0, 2, 2, 12.5, 6.25),
        ("UA", MARCH, 1, 2, 1, -2, 5.25),
        ("UA", MARCH, 2, 2, 1, 2.5, 6.5),
        ("UA", APRIL, 0, 1, 0, 0, 0.0),
        ("PL", MARCH, 0, 1, 1, 7, 7.0),
    ],
    "promotion_seller_churn": [
        (MARCH, True, 2, 1, 50.0),
        (MARCH, False, 1, 1, 100.0),
        (APRIL, False, 1, 1, 100.0),
    ],
    "comparison_significance": [
        ("owners_buy", 2, 1, 2, 1, 0.5, 0.5, 0.0, False),
        ("owners_sell", 2, 2, 2, 1, 1.0, 0.5, 0.5 / sqrt(3 / 16), False),
        (
            "promoted_are_booked",
            2,
            2,
            5,
            1,
            1.0,
            0.2,
            0.8 / sqrt(3 / 7 * 4 / 7 * 0.7),
            False,
        ),
        (
            "copies_are_reported",
            1,
            0,
            6,
            2,
            0.0,
            1 / 3,
            -1 / 3 / POOLED_STANDARD_ERROR,
            False,
        ),
    ],
    "category_consistency": [
        (1, 2, 2, 2, 1.25, 1.6, 0.75 / sqrt(3 / 16 + 1 / 4), False),
        (2, 2, 0, 0, 0.75, 0.0, -0.75 / sqrt(3 / 16 + 1 / 4), False),
    ],
    "double_charges": [("promotion", 2, 1, 1, START, 5)],
    "adhoc_sql_run": [("PL", 1, 0, 1, 30, 0), ("UA", 1, 1, 3, 150, 150)],
}

# These audits return many rows, so EXPECTED lists only the rows with violations.
VIOLATION_FILTERS = {
    "foreign_key_check": "orphan_rows > 0",
    "not_null_check": "null_rows > 0",
    "type_bounds_check": "violations > 0",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("seven"), **TABLES)

    def run_query(name):
        return (
            QUERIES[name](spark, data_dir)
            .filter(VIOLATION_FILTERS.get(name, "true"))
            .collect()
        )

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
