import pytest

from marketlens.definitions import get_sql_definitions
from marketlens.jobs.analysis import product_analysis
from marketlens.jobs.backfill import event_log_backfill
from marketlens.jobs.cleanup import (
    ARCHIVE,
    REMOVED,
    SEARCH_CATALOG,
    catalog_cleanup,
    read_output,
)
from marketlens.jobs.imports import listing_import_upsert
from marketlens.jobs.publish import LISTING_FACT, GrainError, listing_fact_publish
from marketlens.jobs.report import stored_sql_report
from marketlens.plans.rules import PROFILE_CREATED, REGISTERED
from marketlens.sources.schema import LISTINGS
from marketlens.sources.store import TableStore
from marketlens.sources.tables import read_table
from tests.builders import after_start
from tests.support import assert_matches_sql, collect_by_key, collect_rows


def test_upsert_keeps_latest_valid_version_and_is_idempotent(spark, marketplace, store):
    feed = [
        {"title": "tied, lower id"},
        {"title": "winner"},
        {
            "title": "newer but invalid",
            "sent_at": after_start(days=1),
            "price": "12,50",
        },
        {"title": "new", "listing_id": 7, "price": " 3 "},
    ]
    input_dir = marketplace(
        listings=[{"price": 9, "view_count": None}, {}], listing_imports=feed
    )
    columns = ("listing_id", "title", "price", "view_count", "merge_action")
    expected = [
        (1, "winner", None, None, "updated"),
        (2, "Offer 2", None, 10, "kept"),
        (7, "new", 3, 0, "inserted"),
    ]
    assert (
        collect_rows(listing_import_upsert(spark, input_dir, store.root), *columns)
        == expected
    )

    stale_row = {
        "import_id": 99,
        "title": "sent long ago",
        "sent_at": after_start(days=-1),
    }
    replay_dir = marketplace(listing_imports=[*feed, stale_row])
    assert (
        collect_rows(listing_import_upsert(spark, replay_dir, store.root), *columns)
        == expected
    )
    rejects = collect_rows(
        store["listing_imports_rejects"], "import_id", "price", "reject_reason"
    )
    assert rejects == [(3, "12,50", "unreadable:price")]


def test_upsert_merges_later_feed_into_existing_store(spark, marketplace, store):
    listing_import_upsert(
        spark, marketplace(listing_imports=[{"title": "first"}]), store.root
    )
    update_dir = marketplace(listing_imports=[{"import_id": 2, "title": "second"}])
    merged_df = listing_import_upsert(spark, update_dir, store.root)
    assert collect_rows(merged_df, "title", "merge_action") == [("second", "updated")]


def test_upsert_keeps_listings_absent_from_later_feed(spark, marketplace, store):
    initial_dir = marketplace(
        listings=[{}, {}], listing_imports=[{}, {"listing_id": 7}]
    )
    listing_import_upsert(spark, initial_dir, store.root)
    update_dir = marketplace(listing_imports=[{"import_id": 3, "listing_id": 2}] * 2)
    merged_df = listing_import_upsert(spark, update_dir, store.root)
    actions = collect_rows(merged_df, "listing_id", "merge_action")
    assert actions == [(1, "kept"), (2, "updated"), (7, "kept")]


def test_backfill_adds_only_missing_events_and_is_idempotent(spark, marketplace, store):
    profiles = [
        {"updated_at": after_start(days=2)},
        {"updated_at": after_start(days=1)},
    ]
    profiles += [{"user_id": 2, "updated_at": None}, {"user_id": 9}]
    events = [{"event_id": -4, "event_ts": None}] * 2
    input_dir = marketplace(
        users=[{}, {}], user_profiles=profiles, clickstream_events=events
    )

    added_df = event_log_backfill(spark, input_dir, store.root)
    assert collect_rows(added_df) == [
        (1, PROFILE_CREATED, after_start(days=1), -5),
        (2, REGISTERED, after_start(), -6),
    ]
    assert event_log_backfill(spark, input_dir, store.root).count() == 0
    stored_events = collect_rows(store["clickstream_events"], "event_id", "event_ts")
    assert stored_events == [(-6, after_start()), (-5, after_start(days=1)), (-4, None)]


def test_publish_overwrites_table_unless_grain_check_fails(spark, marketplace, store):
    listing_fact_publish(spark, marketplace(listings=[{}, {}]), store.root)
    listing_fact_publish(spark, marketplace(listings=[{"listing_id": 5}]), store.root)
    duplicate_users_dir = marketplace(listings=[{}], users=[{"user_id": 1}] * 2)
    with pytest.raises(GrainError):
        listing_fact_publish(spark, duplicate_users_dir, store.root)
    assert collect_rows(store[LISTING_FACT], "listing_id") == [(5,)]


def test_cleanup_splits_catalog_and_rerun_overwrites_all_outputs(
    spark, marketplace, store
):
    listings = [{"title": "a", "status": "inactive"}, {"title": "a", "status": None}]
    listings += [{"title": "A"}, {}, {"created_at": after_start(days=15)}]
    input_dir = marketplace(listings=listings)
    catalog_cleanup(spark, input_dir, store.root)

    expected_df = read_table(spark, input_dir, LISTINGS).filter("listing_id IN (2, 5)")
    assert collect_rows(
        read_output(store, SEARCH_CATALOG), *LISTINGS.columns
    ) == collect_rows(expected_df)
    assert collect_rows(read_output(store, ARCHIVE), "listing_id") == [(4,)]
    removed_rows = collect_rows(
        read_output(store, REMOVED), "listing_id", "action", "original_id"
    )
    assert removed_rows == [(1, "remove", None), (3, "drop_copy", 2)]

    catalog_cleanup(spark, marketplace(listings=[{}]), store.root)
    row_counts = [
        read_output(store, output).count()
        for output in (SEARCH_CATALOG, ARCHIVE, REMOVED)
    ]
    assert row_counts == [1, 0, 0]


def test_report_sections_match_sql_definitions(spark, awkward_tables, store, tmp_path):
    report_store = TableStore(spark, str(tmp_path / "report"))
    stored_sql_report(spark, awkward_tables, store.root, report_store.root)
    assert len(report_store.names()) == 11
    for section in report_store.names():
        assert_matches_sql(
            report_store[section], get_sql_definitions()[section], awkward_tables
        )
    stored_events_df = spark.sql("SELECT * FROM clickstream_events")
    assert_matches_sql(
        stored_events_df, "SELECT * FROM clickstream_events", awkward_tables
    )


def test_analysis_sections_match_sql_definitions_and_summary_metrics(
    spark, awkward_tables, store
):
    summary = collect_by_key(
        product_analysis(spark, awkward_tables, store.root), "metric"
    )
    exact_sections = [
        section for section in store.names() if not section.startswith("bootstrap")
    ]
    assert (len(store.names()), len(exact_sections), len(summary)) == (19, 17, 10)
    for section in exact_sections:
        assert_matches_sql(
            store[section], get_sql_definitions()[section], awkward_tables
        )
    for section, metric, value in summary.values():
        assert collect_rows(store[section], metric) == [(value,)]
    assert store["bootstrap_histogram"].first().ci_low == summary["ci_low"].value
