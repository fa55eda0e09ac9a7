"""Daily revenue and GMV, aggregated from the promotion, booking and deal streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from marketlens.functions.numbers import MONEY_TOTAL_TYPE, sum_money, percent
from marketlens.functions.times import to_day
from marketlens.operators.reshape import union_by_name
from marketlens.plans.rules import is_confirmed
from marketlens.sources.schema import BOOKINGS, DEALS, PROMOTIONS
from marketlens.sources.store import TableStore, open_store
from marketlens.sources.tables import Source
from marketlens.streaming.job import StreamJob, cached

DAILY_REVENUE_TABLE = "daily_revenue"
_AMOUNT_COLUMNS = ("promotion_revenue", "accrued_fees", "confirmed_fees", "gmv")


class DailyRevenueJob(StreamJob):
    """Upserts the totals for every day affected by a micro-batch, however late the data is.

    The state holds one row per day. Rows without a timestamp are grouped under a null date.
    """

    name = "daily_revenue"
    inputs = (PROMOTIONS, BOOKINGS, DEALS)

    def __init__(self, store: TableStore):
        super().__init__(store)
        amounts_ddl = ", ".join(
            f"{name} {MONEY_TOTAL_TYPE}" for name in _AMOUNT_COLUMNS
        )
        store.create(
            DAILY_REVENUE_TABLE,
            StructType.fromDDL(f"day string, revenue_date date, {amounts_ddl}"),
            "day",
        )

    def transform(
        self, promotions: DataFrame, bookings: DataFrame, deals: DataFrame
    ) -> DataFrame:
        confirmed_fee = when(is_confirmed(), col("booking_fee"))
        amount_streams = [
            promotions.select("purchased_at", "amount_paid").toDF(
                "time", "promotion_revenue"
            ),
            bookings.select("booked_at", "booking_fee", confirmed_fee).toDF(
                "time", "accrued_fees", "confirmed_fees"
            ),
            deals.select("closed_at", "deal_amount").toDF("time", "gmv"),
        ]
        return (
            union_by_name(amount_streams)
            .groupBy(to_day("time").alias("revenue_date"))
            .agg(*(sum_money(name).alias(name) for name in _AMOUNT_COLUMNS))
        )

    def write_batch(self, rows: DataFrame, batch: str) -> None:
        # Spark commits state only if the batch is computed, so do that even for a skipped write.
        with cached(rows) as daily_totals:
            day_key = coalesce(col("revenue_date").cast("string"), lit("undated"))
            # There is only one row per day, so coalesce to avoid a small file per state partition.
            self.store.upsert(
                DAILY_REVENUE_TABLE,
                daily_totals.withColumn("day", day_key).coalesce(1),
                batch,
            )

    def result(self) -> DataFrame:
        revenue = col("promotion_revenue") + col("accrued_fees")
        daily_totals = self.store.read(DAILY_REVENUE_TABLE).drop("day")
        return daily_totals.withColumn("take_rate_pct", percent(revenue, "gmv"))


def stream_daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Replay promotions, bookings and deals through the revenue job and return the daily totals."""
    return DailyRevenueJob(open_store(spark)).replay(source)
