"""Test boundary conditions, tie-breaking and one-to-many relationships on minimal datasets."""

from marketlens.plans import (
    catalog,
    cohorts,
    consistency,
    duplicates,
    facts,
    liquidity,
    markets,
    moderation,
    onboarding,
    segments,
    tracking,
    validation,
)
from marketlens.plans.rules import DISCOUNT_USED, PROFILE_CREATED, REGISTERED
from tests.builders import after_start
from tests.support import collect_by_key, collect_rows


def test_join_fanout_multiplies_fact_rows_without_inflating_metrics(spark, marketplace):
    data_dir = marketplace(
        users=[{}],
        listings=[{}],
        view_bookings=[{}, {}],
        listing_promotions=[{}, {}],
        deals=[{}],
    )
    assert facts.listing_deal_fact(spark, data_dir).count() == 4
    assert collect_rows(facts.join_fanout_check(spark, data_dir)) == [
        (1, 4, 1, 4, False)
    ]
    comparison_df = markets.market_comparison(spark, data_dir)
    assert collect_rows(comparison_df, "listings", "bookings", "deals", "gmv") == [
        (1, 2, 1, 100)
    ]


def test_user_journey_ignores_event_order_duplicates_and_unknown_users(
    spark, marketplace
):
    discount_event = {"event_type": DISCOUNT_USED, "event_ts": None}
    events = [discount_event, discount_event, {"user_id": 9}, {"user_id": None}]
    data_dir = marketplace(users=[{}, {}], clickstream_events=events)
    expected = [(1, "UA", 0, 0, 1), (2, "UA", 0, 0, 0)]
    assert collect_rows(onboarding.user_journey(spark, data_dir)) == expected


def test_ordered_cohorts_count_only_steps_in_chronological_order(spark, marketplace):
    steps = [(1, PROFILE_CREATED, -1), (1, DISCOUNT_USED, 1), (1, PROFILE_CREATED, 2)]
    steps += [(2, PROFILE_CREATED, 5), (2, DISCOUNT_USED, 5), (3, DISCOUNT_USED, 1)]
    events = [
        {"user_id": user_id, "event_type": step, "event_ts": after_start(hours=hour)}
        for user_id, step, hour in steps
    ]
    data_dir = marketplace(users=[{}] * 3, clickstream_events=events)
    [cohort] = cohorts.ordered_onboarding_cohorts(spark, data_dir).collect()
    assert cohort[2:] == (3, 2, 1, 3.5)


def test_summary_lines_round_half_to_even(spark, marketplace):
    data_dir = marketplace(
        users=[{}] * 32, clickstream_events=[{"event_type": PROFILE_CREATED}]
    )
    lines = collect_rows(onboarding.market_summary_lines(spark, data_dir), "line")
    assert lines == [("UA: 1 of 32 users (3.12%)",)]


def test_only_first_profile_row_emits_event(spark, marketplace):
    data_dir = marketplace(
        users=[{}, {}],
        user_profiles=[
            {"has_pet_profile": None},
            {},
            {"user_id": 2, "updated_at": None},
        ],
        partner_discounts=[{"used_at": after_start(days=2)}, {}],
    )
    assert collect_rows(tracking.event_log_from_state(spark, data_dir)) == [
        (1, 1, REGISTERED, after_start()),
        (2, 1, DISCOUNT_USED, after_start(days=2)),
        (3, 2, REGISTERED, after_start()),
        (4, 2, PROFILE_CREATED, None),
    ]


def test_original_is_earliest_listing_with_ties_broken_by_lowest_id(spark, marketplace):
    listings = [
        {"title": "рудий кіт", "created_at": after_start(days=1)},
        {"title": " РУДИЙ\tКіт"},
    ]
    listings += [{"title": "рудий  кіт"}, {"title": "рудий\xa0кіт"}]
    duplicates_df = duplicates.duplicate_copies(spark, marketplace(listings=listings))
    assert collect_rows(duplicates_df) == [
        (1, 2, True),
        (2, 2, False),
        (3, 2, True),
        (4, 4, False),
    ]


def test_duplicate_groups_match_transitively_and_ignore_blank_text(spark, marketplace):
    texts = [
        ("a", "x"),
        ("b", "X "),
        ("B", "y"),
        ("c", "y"),
        ("x", ""),
        (" ", ""),
        (" ", None),
    ]
    data_dir = marketplace(
        listings=[
            {"title": title, "description": description} for title, description in texts
        ]
    )
    groups_df = duplicates.duplicate_source_groups(spark, data_dir)
    assert collect_rows(groups_df) == [
        (listing_id, 1, 4, 1) for listing_id in (1, 2, 3, 4)
    ]


def test_listing_exactly_fourteen_days_old_is_not_stale(spark, marketplace):
    timestamps = [
        after_start(),
        after_start(seconds=-1),
        after_start(days=-9),
        after_start(days=14),
    ]
    data_dir = marketplace(
        listings=[{"created_at": created_at} for created_at in timestamps],
        view_bookings=[{"listing_id": 3, "status": "cancelled"}],
    )
    assert collect_rows(catalog.stale_listings(spark, data_dir), "listing_id") == [(2,)]
    assert collect_rows(catalog.stale_listings(spark, data_dir, 13), "listing_id") == [
        (1,),
        (2,),
    ]


def test_quality_penalties_apply_once_and_are_configurable(spark, marketplace):
    data_dir = marketplace(
        listings=[
            {"title": "a"},
            {"title": "A", "view_count": 0},
            {"created_at": after_start(days=15)},
        ],
        listing_moderation_logs=[
            {"listing_id": 2},
            {"listing_id": 2, "resolved": None},
        ],
    )
    default_df = catalog.listing_quality_score(spark, data_dir)
    custom_df = catalog.listing_quality_score(
        spark, data_dir, {"no_views": 1}, max_views=10
    )
    assert collect_rows(default_df, "listing_id", "score") == [
        (1, 85),
        (2, 5),
        (3, 100),
    ]
    assert collect_rows(custom_df, "score") == [(99,)] * 3


def test_moderation_queue_sorts_fraud_first_and_null_timestamps_last(
    spark, marketplace
):
    complaints = [
        {"listing_id": 1, "flagged_at": None},
        {"listing_id": 2},
        {"listing_id": 2, "flag_reason": "SCAM_RISK", "resolved": True},
        {
            "listing_id": 3,
            "flag_reason": "SCAM_RISK",
            "flagged_at": after_start(days=9),
        },
    ]
    data_dir = marketplace(listings=[{}] * 3, listing_moderation_logs=complaints)
    queue_df = moderation.moderation_priority_queue(spark, data_dir)
    assert collect_rows(queue_df, "queue_position", "listing_id") == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]


def test_median_averages_two_middle_values(spark, marketplace):
    deals = [
        {"closed_at": after_start(days=4)},
        {"closed_at": after_start(days=5)},
        {"closed_at": None},
    ]
    data_dir = marketplace(listings=[{}], view_bookings=[{}], deals=deals)
    expected = [(1, 2, 4, 4.5, 5), (None, 2, 4, 4.5, 5)]
    assert collect_rows(liquidity.time_to_deal(spark, data_dir)) == expected


def test_segment_ties_are_broken_by_lexicographic_label_order(spark, marketplace):
    data_dir = marketplace(listings=[{"city_id": 9}, {"city_id": 10}])
    city_row = collect_by_key(segments.segment_gap(spark, data_dir), "cut")["city"]
    assert city_row[1:] == ("10", 0, "10", 0, 0, None)


def test_consistent_tables_pass_every_check(spark, marketplace):
    default_rows = [{}]
    data_dir = marketplace(
        users=default_rows,
        user_profiles=default_rows,
        partner_discounts=default_rows,
        clickstream_events=[
            {},
            {"event_type": PROFILE_CREATED},
            {"event_type": DISCOUNT_USED},
        ],
        listings=default_rows,
        view_bookings=default_rows,
        deals=default_rows,
    )
    assert (
        collect_rows(consistency.consistency_audit(spark, data_dir), "violations")
        == [(0,)] * 13
    )


def test_inconsistent_tables_fail_every_check(spark, awkward_tables):
    audit_df = consistency.consistency_audit(spark, awkward_tables)
    assert audit_df.filter("violations > 0").count() == 13


def test_primary_key_check_distinguishes_swapped_nulls_from_exact_duplicates(
    spark, marketplace
):
    conflicting_rows = [
        {"profile_id": 1, "pet_type": "a"},
        {"profile_id": 1, "pet_name": "a"},
    ]
    data_dir = marketplace(
        user_profiles=conflicting_rows
        + [{"profile_id": 2}] * 3
        + [{"profile_id": None}] * 2
    )
    report = collect_by_key(validation.primary_key_check(spark, data_dir), "table_name")
    assert report["user_profiles"][1:] == ("profile_id", 7, 2, 2, 3, 1)
