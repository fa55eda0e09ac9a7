import random

import pytest
from marketlens.jobs.mirror import LoadCancelledError, mirror_tables
from marketlens.jobs.warehouse import warehouse_load
from marketlens.sources.schema import BOOKINGS, WAREHOUSE_TABLES
from marketlens.sources.store import TableStore
from marketlens.sources.tables import read_table
from tests.support import collect_by_key, measured, collect_rows


def test_rejections_cascade_and_later_loads_add_no_duplicates(
    spark, marketplace, store
):
    tables = {
        "cities": [{}],
        "categories": [{"parent_id": 77}],
        "users": [{"country": " ua"}, {"email": "e" * 101, "city_id": 9}],
        "listings": [{"view_count": None}, {"seller_id": 2}],
        "view_bookings": [{"listing_id": 2}],
        "clickstream_events": [{"event_id": 1}] * 3
        + [{"user_id": None, "event_type": "x" * 51}],
    }
    input_dir = marketplace(**tables)
    first_report = collect_by_key(
        warehouse_load(spark, input_dir, store.root, "march"), "table_name"
    )
    assert first_report["users"][1:] == (2, 0, 0, 1, 0, 1)
    assert first_report["view_bookings"][1:] == (1, 0, 0, 0, 1, 0)
    assert first_report["clickstream_events"][1:] == (4, 2, 1, 0, 0, 1)
    assert collect_rows(store["users"], "country") == [(" ua",)]
    assert collect_rows(store["listings"], "view_count") == [(None,)]
    assert collect_rows(store["listings_rejects"], "title", "reject_reason") == [
        ("Offer 2", "orphan:seller_id")
    ]

    assert (
        collect_by_key(
            warehouse_load(spark, input_dir, store.root, "march"), "table_name"
        )
        == first_report
    )

    incremental_dir = marketplace(listings=[{"view_count": None}, {"listing_id": 3}])
    second_report = collect_by_key(
        warehouse_load(spark, incremental_dir, store.root), "table_name"
    )
    assert second_report["listings"][1:] == (2, 1, 0, 0, 0, 1)
    assert collect_rows(store["listings"], "listing_id") == [(1,), (3,)]


def test_incremental_load_does_not_shuffle_wide_stored_rows(spark, marketplace, store):
    rng = random.Random(0)
    listings = [{"description": rng.randbytes(500).hex()} for _ in range(3000)]
    parent_tables = {"cities": [{}], "categories": [{}], "users": [{}]}
    warehouse_load(spark, marketplace(**parent_tables, listings=listings), store.root)
    incremental_dir = marketplace(listings=[listings[0], {"listing_id": 9999}])
    with measured(spark) as metrics:
        report = collect_by_key(
            warehouse_load(spark, incremental_dir, store.root), "table_name"
        )
    assert report["listings"][1:] == (2, 1, 0, 0, 0, 1)
    assert metrics["bytes_shuffled"] < 100_000


def test_resumed_load_does_not_read_completed_tables(spark, awkward_tables, store):
    def cancel_on_bookings(table, written_df):
        if table is BOOKINGS:
            assert written_df.count() > 0
            raise LoadCancelledError

    with pytest.raises(LoadCancelledError):
        mirror_tables(awkward_tables, store, "march", audit=cancel_on_bookings)
    listing_files = store["listings"].inputFiles()
    assert listing_files and store["view_bookings"].count() == 0

    pending_tables = WAREHOUSE_TABLES[WAREHOUSE_TABLES.index(BOOKINGS) :]
    pending_dfs = {
        table.name: read_table(spark, awkward_tables, table) for table in pending_tables
    }
    mirror_tables(pending_dfs, TableStore(spark, store.root), "march")
    mirror_tables({}, TableStore(spark, store.root), "march")
    assert store["listings"].inputFiles() == listing_files
    for name, df in pending_dfs.items():
        assert collect_rows(store[name]) == collect_rows(df.distinct())
