"""Check that rows read by a small micro-batch on the oldest key stay bounded as history grows 10x."""

import pytest

from marketlens.plans.rules import PROFILE_CREATED
from marketlens.sources.schema import LISTINGS, USERS
from marketlens.sources.store import TableStore
from marketlens.sources.tables import read_table
from marketlens.streaming.clickstream import ClickstreamIngestJob
from marketlens.streaming.duplicate_gate import DuplicateDetectionJob
from marketlens.streaming.funnel import OnboardingFunnelJob
from marketlens.streaming.matching import BookingDealMatchJob
from tests.builders import after_start
from tests.streaming.inbox import Inbox
from tests.support import measured, session_settings


def ingest(size):
    micro_batch = [{"event_id": 1}, {"event_id": size + 1}]
    return (
        ClickstreamIngestJob,
        [],
        {"clickstream_events": [{}] * size},
        {"clickstream_events": micro_batch},
    )


def funnel(size):
    events = [{"user_id": key} for key in range(1, size + 1)]
    micro_batch = [{"event_type": PROFILE_CREATED}]
    return (
        OnboardingFunnelJob,
        [USERS],
        {"clickstream_events": events},
        {"clickstream_events": micro_batch},
    )


def gate(size):
    """Build the worst case for duplicate detection: a listing replaces a title's original."""
    submissions = [
        {"listing_id": -key, "title": f"New {key}"} for key in range(1, size + 1)
    ]
    micro_batch = [
        {
            "import_id": 0,
            "listing_id": 0,
            "title": "new 1",
            "sent_at": after_start(days=-1),
        }
    ]
    return (
        DuplicateDetectionJob,
        [LISTINGS],
        {"listing_imports": submissions},
        {"listing_imports": micro_batch},
    )


def matching(size):
    """Build the worst case for deal matching: a booking receives its third deal."""
    deals = [{}] + [{"booking_id": key} for key in range(1, size + 1)]
    micro_batch = [{"deal_id": 0}]
    return (
        BookingDealMatchJob,
        [],
        {"view_bookings": [{}] * size, "deals": deals},
        {"deals": micro_batch},
    )


@pytest.mark.parametrize("scenario", [ingest, funnel, gate, matching])
def test_rows_read_stay_bounded_as_history_grows(
    spark, marketplace, tmp_path, scenario
):
    def measure_rows_read(size):
        job_class, static_tables, history, micro_batch = scenario(size)
        data_dir = marketplace(**{table.name: [{}] * size for table in static_tables})
        store = TableStore(spark, f"{tmp_path}/{size}/store")
        inbox = Inbox(tmp_path / str(size))
        job = job_class(
            store, *(read_table(spark, data_dir, table) for table in static_tables)
        )
        inbox.land(**history)
        job.catch_up(inbox.path)
        inbox.land(**micro_batch)
        with measured(spark) as metrics:
            job.catch_up(inbox.path)
        return metrics["rows_read"]

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        rows_read_small = measure_rows_read(2000)
        rows_read_large = measure_rows_read(20_000)
    assert 0 < rows_read_large <= 2 * rows_read_small and rows_read_large < 2000
