"""Demand and conversion metrics from listing to booking to closed deal."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from marketlens.functions.numbers import bucket_start, sum_money, percent, total
from marketlens.functions.statistics import fit_linear_regression
from marketlens.operators.funnels import funnel_losses, funnel_steps
from marketlens.operators.reshape import combine_summaries, union_by_name
from marketlens.plans.onboarding import onboarding_counts, user_journey
from marketlens.plans.rollups import (
    bookings_with_deals,
    deals_with_listing,
    flag_booked,
)
from marketlens.plans.rules import is_active, is_cancelled, is_confirmed
from marketlens.sources.schema import BOOKINGS, DEALS, LISTINGS, USERS
from marketlens.sources.tables import Source, read_tables


def demand_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the six-step funnel from listing to closed deal, with step and overall conversion.

    The first three steps count listings, the next two bookings and the last deals. Each table is
    counted independently, without a join, so a step's count can exceed the previous one.
    """
    counts = _demand_counts(spark, source)
    return funnel_steps(counts, counts.columns)


def funnel_dropoff(spark: SparkSession, source: Source) -> DataFrame:
    """Return drop-off per step of the onboarding and demand funnels, identifying the largest."""
    funnels = {
        "onboarding": onboarding_counts(user_journey(spark, source)),
        "demand": _demand_counts(spark, source),
    }
    return union_by_name(
        funnel_losses(
            counts.withColumn("funnel", lit(name)), counts.columns, ["funnel"]
        )
        for name, counts in funnels.items()
    )


def booking_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the booking cancellation rate and the number of deals per 100 confirmed bookings."""
    bookings, deals = read_tables(spark, source, BOOKINGS, DEALS)
    counts = combine_summaries(
        bookings.agg(
            count("*").alias("bookings"),
            count_if(is_cancelled()).alias("cancelled"),
            count_if(is_confirmed()).alias("confirmed"),
        ),
        deals.agg(count("*").alias("deals")),
    )
    return counts.select(
        "*",
        percent("cancelled", "bookings").alias("cancelled_pct"),
        percent("deals", "confirmed").alias("close_pct"),
    )


def views_conversion_buckets(
    spark: SparkSession, source: Source, width: int = 30
) -> DataFrame:
    """Return the booking rate of active listings, in buckets of `width` views."""
    listings, bookings = read_tables(spark, source, LISTINGS, BOOKINGS)
    start = bucket_start("view_count", width)
    return (
        flag_booked(
            listings.filter(is_active() & col("view_count").isNotNull()), bookings
        )
        .groupBy(start.alias("bucket_start"), (start + width - 1).alias("bucket_end"))
        .agg(count("*").alias("listings"), count_if("booked").alias("booked_listings"))
        .withColumn("booking_pct", percent("booked_listings", "listings"))
    )


def booking_city_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate bookings, cancellations and GMV by buyer and listing city, flagging local pairs."""
    bookings, users, listings, deals = read_tables(
        spark, source, BOOKINGS, USERS, LISTINGS, DEALS
    )
    buyer_cities = users.select("user_id", "city_id").toDF("buyer_id", "buyer_city_id")
    listing_cities = listings.select(
        "listing_id", col("city_id").alias("listing_city_id")
    )
    enriched_bookings = bookings.join(buyer_cities, "buyer_id").join(
        listing_cities, "listing_id"
    )
    is_local = col("buyer_city_id") == col("listing_city_id")
    buyer_city_total = F.sum("bookings").over(Window.partitionBy("buyer_city_id"))
    return (
        bookings_with_deals(enriched_bookings, deals)
        .groupBy("buyer_city_id", "listing_city_id", is_local.alias("is_local"))
        .agg(
            count("*").alias("bookings"),
            count_if(is_cancelled()).alias("cancelled"),
            total("deals").alias("deals"),
            sum_money("gmv").alias("gmv"),
        )
        .withColumn("share_pct", percent("bookings", buyer_city_total))
    )


def price_deal_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Pearson's r of asking price and deal amount, which is near 1 in realistic data."""
    fit = fit_linear_regression("price", "deal_amount")
    return _read_priced_deals(spark, source).agg(
        count("*").alias("pairs"), fit.correlation.alias("correlation")
    )


def deal_amount_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of deal amount on asking price for each category."""
    fit = fit_linear_regression("price", "deal_amount")
    return (
        _read_priced_deals(spark, source)
        .groupBy("category_id")
        .agg(
            count("*").alias("pairs"),
            fit.slope.alias("slope"),
            fit.intercept.alias("intercept"),
            (fit.correlation**2).alias("r_squared"),
        )
    )


def _demand_counts(spark: SparkSession, source: Source) -> DataFrame:
    listings, bookings, deals = read_tables(spark, source, LISTINGS, BOOKINGS, DEALS)
    return combine_summaries(
        listings.agg(
            count("*").alias("all_listings"),
            count_if(is_active()).alias("active"),
            count_if(is_active() & (col("view_count") > 0)).alias("viewed"),
        ),
        bookings.agg(
            count("*").alias("booked"), count_if(is_confirmed()).alias("confirmed")
        ),
        deals.agg(count("*").alias("closed")),
    )


def _read_priced_deals(spark: SparkSession, source: Source) -> DataFrame:
    deals = deals_with_listing(*read_tables(spark, source, LISTINGS, BOOKINGS, DEALS))
    return deals.filter(col("price").isNotNull() & col("deal_amount").isNotNull())
