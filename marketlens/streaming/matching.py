"""Streaming join of confirmed bookings to their deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, inline, lit, struct
from pyspark.sql.types import StructType

from marketlens.functions.numbers import to_money, sum_money
from marketlens.functions.times import hours
from marketlens.operators.reshape import union_by_name
from marketlens.plans.rules import is_confirmed
from marketlens.sources.pruning import build_key_filter
from marketlens.sources.schema import BOOKINGS, DEALS
from marketlens.sources.store import TableStore, open_store
from marketlens.sources.tables import Source
from marketlens.streaming.job import StreamJob, cached

MATCH_WINDOW_HOURS = 72

OUTCOMES_TABLE = "booking_match_outcomes"
_SEEN_DEALS_TABLE = "booking_match_deals"
_BOOKING_COLUMNS = ["booking_id", "listing_id", "booked_at"]
_OUTCOME_SCHEMA = (
    "booking_id long, listing_id long, booked_at timestamp_ntz, deals long, "
    "first_closed_at timestamp_ntz, gmv decimal(20,2), outcome string"
)


class BookingDealMatchJob(StreamJob):
    """Maintains one outcome per confirmed booking: `closed` in the window, or `unmatched` so far.

    An outer stream-stream join requires a watermark, which would drop late rows and delay the
    latest bookings. Instead, the state holds each booking with its first and last deal, and each
    micro-batch recomputes the bookings affected by either stream. To keep the state per booking
    bounded, bookings with more than two deals have their deals read back from a stored table.
    """

    name = "booking_deal_match"
    inputs = (BOOKINGS, DEALS)

    def __init__(self, store: TableStore, within_hours: int = MATCH_WINDOW_HOURS):
        super().__init__(store)
        self._within_hours = within_hours
        store.create(OUTCOMES_TABLE, StructType.fromDDL(_OUTCOME_SCHEMA), "booking_id")
        store.create(_SEEN_DEALS_TABLE, DEALS.struct, order_by="booking_id")

    def transform(self, bookings: DataFrame, deals: DataFrame) -> DataFrame:
        confirmed_bookings = bookings.filter(
            is_confirmed() & col("booked_at").isNotNull()
        )
        deals = deals.filter(col("closed_at").isNotNull())
        deals = deals.select("booking_id", struct("*").alias("deal"))
        keyed_bookings = confirmed_bookings.select(
            "booking_id", struct(*_BOOKING_COLUMNS).alias("booking")
        )
        booking_state = (
            union_by_name([keyed_bookings, deals])
            .groupBy("booking_id")
            .agg(
                F.max("booking").alias("booking"),
                count("deal").alias("deals"),
                array(F.min("deal"), F.max("deal")).alias("outer_deals"),
            )
        )
        return union_by_name([booking_state, deals])

    def write_batch(self, rows: DataFrame, batch: str) -> None:
        with cached(rows):
            incoming_deals = rows.filter(col("deal").isNotNull()).select("deal.*")
            self.store.append(_SEEN_DEALS_TABLE, incoming_deals, batch)
            updated_state = rows.filter(col("booking").isNotNull())
            overflow_filter = build_key_filter(
                updated_state.filter(col("deals") > 2), "booking_id"
            )
            deals = updated_state.select(
                inline(array_compact("outer_deals"))
            ).unionByName(self.store.read(_SEEN_DEALS_TABLE, narrow=overflow_filter))
            bookings = updated_state.select("booking.*")
            outcomes = match_deals(bookings, deals.distinct(), self._within_hours)
            self.store.upsert(OUTCOMES_TABLE, outcomes, batch)

    def result(self) -> DataFrame:
        return self.store.read(OUTCOMES_TABLE).drop("booked_at")


def match_deals(bookings: DataFrame, deals: DataFrame, within_hours: int) -> DataFrame:
    """Add metrics for deals closed from each booking's time to `within_hours` later, inclusive."""
    booked_at = col("booked_at")
    matches = (
        deals.join(bookings, "booking_id")
        .filter(col("closed_at").between(booked_at, booked_at + hours(within_hours)))
        .groupBy("booking_id")
        .agg(
            count("*").alias("deals"),
            F.min("closed_at").alias("first_closed_at"),
            sum_money("deal_amount").alias("gmv"),
            lit("closed").alias("outcome"),
        )
    )
    return (
        bookings.join(matches, "booking_id", "left")
        .fillna({"deals": 0, "outcome": "unmatched"})
        .withColumn("gmv", to_money("gmv"))
    )


def stream_booking_deal_match(
    spark: SparkSession, source: Source, within_hours: int = MATCH_WINDOW_HOURS
) -> DataFrame:
    """Replay bookings and deals through the job and return each booking's final outcome."""
    return BookingDealMatchJob(open_store(spark), within_hours).replay(source)
