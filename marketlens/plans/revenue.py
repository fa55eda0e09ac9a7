"""Marketplace revenue and take rate metrics.

Revenue is promotion income plus booking fees. Deal amounts (GMV) go to sellers and serve only as
the take rate denominator. Totals include all payment rows, including orphan records and refunds.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from marketlens.functions.numbers import to_money, sum_money, percent
from marketlens.operators.duplicates import with_original_id
from marketlens.operators.reshape import combine_summaries, union_by_name
from marketlens.plans.rules import is_cancelled, is_confirmed
from marketlens.sources.schema import BOOKINGS, DEALS, PROMOTIONS
from marketlens.sources.tables import Source, read_table, read_tables

# (payment type, table, amount column) for each payment source.
_PAYMENT_SOURCES = (
    ("promotion", PROMOTIONS, "amount_paid"),
    ("booking_fee", BOOKINGS, "booking_fee"),
    ("gmv", DEALS, "deal_amount"),
)


def revenue_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total amount and payment count for promotion income, booking fees and GMV."""
    return union_by_name(
        read_table(spark, source, table).agg(
            lit(payment_type).alias("source"),
            sum_money(amount_col).alias("amount"),
            count(amount_col).alias("payments"),
        )
        for payment_type, table, amount_col in _PAYMENT_SOURCES
    )


def revenue_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shares of revenue from promotions and booking fees, plus a total row."""
    promotions, bookings = read_tables(spark, source, PROMOTIONS, BOOKINGS)
    income = combine_summaries(
        promotions.agg(sum_money("amount_paid").alias("promotion")),
        bookings.agg(sum_money("booking_fee").alias("booking_fee")),
    )
    return (
        income.withColumns({"total": _revenue(), "revenue": _revenue()})
        .unpivot("revenue", ["promotion", "booking_fee", "total"], "source", "amount")
        .select("source", "amount", percent("amount", "revenue").alias("share_pct"))
    )


def take_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue as a percentage of GMV, including fees from cancelled bookings."""
    return _compute_revenue_totals(spark, source).select(
        "revenue", "gmv", percent("revenue", "gmv").alias("take_rate_pct")
    )


def realized_take_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Split fees by booking status and restate revenue and take rate with confirmed fees only."""
    other_fees = col("booking_fee") - col("confirmed_fees") - col("cancelled_fees")
    realized_revenue = to_money(col("promotion") + col("confirmed_fees"))
    return _compute_revenue_totals(spark, source).select(
        "confirmed_fees",
        "cancelled_fees",
        to_money(other_fees).alias("other_fees"),
        col("promotion").alias("promotion_revenue"),
        "gmv",
        realized_revenue.alias("realized_revenue"),
        percent("revenue", "gmv").alias("accrued_take_pct"),
        percent(realized_revenue, "gmv").alias("realized_take_pct"),
    )


def double_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate charges recorded under a new ID, which inflate revenue until refunded.

    A duplicate matches the original on listing, timestamp, positive amount, and promotion type or
    buyer. Charges with a null timestamp are excluded because they cannot be distinguished from
    legitimate repeat purchases.
    """
    promotions, bookings = read_tables(spark, source, PROMOTIONS, BOOKINGS)
    charges_by_type = {
        "promotion": promotions.select(
            "promo_id", "promo_type", "listing_id", "purchased_at", "amount_paid"
        ),
        "booking_fee": bookings.select(
            "booking_id", "buyer_id", "listing_id", "booked_at", "booking_fee"
        ),
    }
    common_cols = ["listing_id", "charged_at", "amount"]

    def find_duplicates(payment_type: str) -> DataFrame:
        charges = charges_by_type[payment_type].toDF(
            "charge_id", "subject", *common_cols
        )
        charges = charges.filter(col("charged_at").isNotNull() & (col("amount") > 0))
        return (
            with_original_id(
                charges, struct("subject", *common_cols), "charge_id", "charged_at"
            )
            .filter(col("charge_id") != col("original_id"))
            .select(
                lit(payment_type).alias("source"),
                "charge_id",
                "original_id",
                *common_cols
            )
        )

    return union_by_name(map(find_duplicates, charges_by_type))


def _compute_revenue_totals(spark: SparkSession, source: Source) -> DataFrame:
    promotions, bookings, deals = read_tables(
        spark, source, PROMOTIONS, BOOKINGS, DEALS
    )
    totals = combine_summaries(
        promotions.agg(sum_money("amount_paid").alias("promotion")),
        bookings.agg(
            sum_money("booking_fee").alias("booking_fee"),
            sum_money("booking_fee", where=is_confirmed()).alias("confirmed_fees"),
            sum_money("booking_fee", where=is_cancelled()).alias("cancelled_fees"),
        ),
        deals.agg(sum_money("deal_amount").alias("gmv")),
    )
    return totals.withColumn("revenue", _revenue())


def _revenue() -> Column:
    return to_money(col("promotion") + col("booking_fee"))
