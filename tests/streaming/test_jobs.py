"""Test streaming job state across micro-batches, crashes and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from marketlens.plans.rules import DISCOUNT_USED, PROFILE_CREATED
from marketlens.sources.schema import EVENTS, LISTINGS, USERS
from marketlens.sources.tables import read_table
from marketlens.streaming.clickstream import (
    EVENTS_TABLE,
    QUARANTINE_TABLE,
    ClickstreamIngestJob,
)
from marketlens.streaming.duplicate_gate import DuplicateDetectionJob
from marketlens.streaming.funnel import OnboardingFunnelJob
from marketlens.streaming.matching import BookingDealMatchJob
from marketlens.streaming.revenue import DAILY_REVENUE_TABLE, DailyRevenueJob
from tests.builders import after_start
from tests.streaming.inbox import Inbox
from tests.support import collect_rows


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


@pytest.fixture
def deliver_with_crash(inbox, store, monkeypatch):
    """Return a helper that lands rows, crashes the job after its first commit and restarts it."""

    def deliver(job, **tables):
        original_commit = store._commit

        def commit_then_fail(*args):
            original_commit(*args)
            raise OSError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(store, "_commit", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                inbox.deliver(job, **tables)
        return inbox.deliver(job)

    return deliver


def test_ingest_deduplicates_events_across_batches_and_crash(
    store, inbox, deliver_with_crash
):
    job = ClickstreamIngestJob(store)
    events = [{"event_id": 5}, {"event_id": 5}, {"event_id": 6, "event_ts": None}]
    inbox.deliver(job, clickstream_events=events)
    late_events = [
        {"event_id": 1, "event_ts": after_start(days=-400)},
        {"event_id": 9, "event_type": "x" * 51},
    ]
    deliver_with_crash(job, clickstream_events=events + late_events)
    assert collect_rows(store[EVENTS_TABLE], "event_id") == [(1,), (5,)]
    assert collect_rows(store[QUARANTINE_TABLE], "event_id", "reject_reason") == [
        (6, "null:event_ts"),
        (9, "length:event_type"),
    ]


def test_funnel_counts_each_step_once_per_user(
    spark, store, inbox, marketplace, deliver_with_crash
):
    users_df = read_table(spark, marketplace(users=[{}, {"country": "PL"}]), USERS)
    job = OnboardingFunnelJob(store, users_df)
    discount = {"event_type": DISCOUNT_USED}
    profile = {"event_type": PROFILE_CREATED}
    ignored_events = [
        {"user_id": 9},
        {"user_id": None},
        {"user_id": 2, "event_type": "ping"},
    ]

    initial_rows = inbox.deliver(
        job, clickstream_events=[discount, discount, *ignored_events]
    )
    assert initial_rows == [("UA", 0, 0, 1, 0, None)]
    completed_funnel = [("UA", 1, 1, 1, 1, 100)]
    assert (
        deliver_with_crash(job, clickstream_events=[{}, profile, discount])
        == completed_funnel
    )
    assert inbox.deliver(job, clickstream_events=[{}, profile]) == completed_funnel


def test_daily_revenue_updates_only_dates_with_late_data(
    store, inbox, deliver_with_crash
):
    job = DailyRevenueJob(store)
    first_day = after_start().date()
    later_day = after_start(days=90).date()
    inbox.deliver(
        job, deals=[{}, {"closed_at": after_start(days=90)}, {"closed_at": None}]
    )
    deliver_with_crash(
        job, listing_promotions=[{}], view_bookings=[{"status": "cancelled"}]
    )
    assert inbox.deliver(job, view_bookings=[{}], deals=[{"closed_at": None}]) == [
        (first_day, 5, 5, 2.5, 100, 10),
        (later_day, 0, 0, 0, 100, 0),
        (None, 0, 0, 0, 200, 0),
    ]
    assert collect_rows(
        store.read_batch(DAILY_REVENUE_TABLE, "daily_revenue-1"), "revenue_date"
    ) == [(first_day,)]


def test_deals_match_bookings_regardless_of_arrival_order(
    store, inbox, deliver_with_crash
):
    job = BookingDealMatchJob(store)
    window_end = after_start(hours=72)
    early_deals = [
        {"closed_at": window_end},
        {"closed_at": after_start(hours=72, microseconds=1)},
    ]
    early_deals += [
        {"booking_id": 2, "closed_at": after_start(seconds=-1)},
        {"closed_at": None},
    ]
    bookings = [{}, {}, {"status": "pending"}, {"booked_at": None}]
    closed_row = (1, 1, 1, window_end, 100, "closed")

    assert inbox.deliver(job, deals=early_deals) == []
    assert inbox.deliver(job, view_bookings=bookings) == [
        closed_row,
        (2, 1, 0, None, 0, "unmatched"),
    ]
    deliver_with_crash(
        job, deals=[{"deal_id": 8, "booking_id": 2, "deal_amount": None}]
    )
    final_rows = inbox.deliver(job, deals=[{"deal_id": 9, "booking_id": 2}])
    assert final_rows == [closed_row, (2, 1, 2, after_start(), 100, "closed")]


def test_late_submission_with_earlier_timestamp_becomes_original(
    spark, store, inbox, marketplace, deliver_with_crash
):
    catalog_df = read_table(
        spark, marketplace(listings=[{"title": "Old  Cat"}]), LISTINGS
    )
    job = DuplicateDetectionJob(store, catalog_df)
    submissions = [
        {"listing_id": 10, "title": "Pup"},
        {"listing_id": 11, "title": "pup "},
        {"listing_id": 12, "title": "old cat", "sent_at": after_start(days=-99)},
        {"listing_id": 1, "title": "pup", "sent_at": after_start(days=-99)},
    ]
    assert inbox.deliver(job, listing_imports=submissions) == [
        (1, 10, "accepted", 10),
        (2, 11, "import_copy", 10),
        (3, 12, "catalog_copy", 1),
    ]
    earlier_submission = {
        "import_id": 9,
        "listing_id": 11,
        "title": "PUP",
        "sent_at": after_start(days=-1),
    }
    assert deliver_with_crash(
        job, listing_imports=[submissions[0], earlier_submission]
    ) == [
        (1, 10, "import_copy", 11),
        (2, 11, "accepted", 11),
        (3, 12, "catalog_copy", 1),
        (9, 11, "accepted", 11),
    ]
    latest_submission = {"import_id": 20, "listing_id": 13, "title": "pup"}
    assert inbox.deliver(job, listing_imports=[latest_submission])[-1] == (
        20,
        13,
        "import_copy",
        11,
    )


def test_replay_splits_duplicate_rows_across_batches(store, marketplace, monkeypatch):
    job = ClickstreamIngestJob(store)
    batch_counts = []
    original_write_batch = job.write_batch

    def count_and_write(batch_df, batch_id):
        batch_counts.append(batch_df.filter("event IS NOT NULL").count())
        original_write_batch(batch_df, batch_id)

    monkeypatch.setattr(job, "write_batch", count_and_write)
    result = job.replay(marketplace(clickstream_events=[{"event_id": 1}] * 3))
    assert (batch_counts, collect_rows(result, "events")) == ([1, 1, 1], [(1,)])


def test_ingest_deduplicates_against_seeded_events(spark, store, inbox, marketplace):
    store.seed(
        EVENTS_TABLE,
        read_table(spark, marketplace(clickstream_events=[{}]), EVENTS),
        EVENTS.key,
    )
    inbox.deliver(ClickstreamIngestJob(store), clickstream_events=[{}, {}])
    assert collect_rows(store[EVENTS_TABLE], "event_id") == [(1,), (2,)]


def test_replay_rejects_store_already_used_by_job(store, inbox, marketplace):
    inbox.deliver(DailyRevenueJob(store), deals=[{}])
    with pytest.raises(ValueError, match="twice"):
        DailyRevenueJob(store).replay(marketplace(deals=[{}]))


def test_running_job_processes_new_files(store, inbox):
    job = DailyRevenueJob(store)
    (query,) = job.start(inbox.path, processingTime="100 milliseconds")
    try:
        for expected in (100, 200):
            inbox.land(deals=[{}])
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_rows(job.result(), "gmv") == [(expected,)]
    finally:
        query.stop()
