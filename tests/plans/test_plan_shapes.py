"""Test physical plans for column pruning, predicate pushdown and shuffle behaviour."""

import re

import pytest

from marketlens.queries import QUERIES
from tests.support import measured, get_physical_plan


@pytest.fixture
def plan(spark, awkward_tables):
    return lambda name: get_physical_plan(QUERIES[name](spark, awkward_tables))


@pytest.mark.parametrize(
    "name",
    ["demand_funnel", "market_comparison", "consistency_audit", "foreign_key_check"],
)
def test_unused_listing_text_columns_are_pruned(plan, name):
    assert not re.search(r"ReadSchema:.*(title|description)", plan(name))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("stale_listings", "EqualTo(status,active)"),
        ("zero_view_bookings", "EqualTo(view_count,0)"),
        ("onboarding_funnel", "In(event_type"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert re.search(f"PushedFilters:.*{re.escape(pushed)}", plan(name))


@pytest.mark.parametrize(
    "name", ["demand_funnel", "realized_take_rate", "foreign_key_check"]
)
def test_count_queries_avoid_joins(plan, name):
    assert "Join" not in plan(name)


@pytest.mark.parametrize(
    "name",
    ["duplicate_copies", "listing_quality_score", "seller_scorecard", "time_to_deal"],
)
def test_unbounded_groups_are_not_materialized_in_single_task(
    plan, large_data_plans, name
):
    physical_plan = plan(name)
    assert not re.search(r"percentile\(|collect_list", physical_plan)
    # A window partition may hold only one sort range or the few values around a percentile.
    window_keys = re.findall(
        r"windowspecdefinition\((?:_group#\d+, )?(\w+)", physical_plan
    )
    assert set(window_keys) <= {"_range", "name"}
    # Only hot key hashes may be broadcast, since their count is bounded.
    assert set(
        re.findall(r"BroadcastExchange\nInput \[\d+\]: \[(\w+)", physical_plan)
    ) <= {"_key_hash"}


@pytest.mark.parametrize(
    "name", ["listing_deal_fact", "consistency_audit", "event_coverage"]
)
def test_building_plan_triggers_no_spark_jobs(
    spark, awkward_tables, large_data_plans, name
):
    with measured(spark) as metrics:
        QUERIES[name](spark, awkward_tables)
    assert metrics["jobs"] == 0
