"""Denormalized fact tables joining listings to their bookings and deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    xxhash64,
)

from marketlens.functions.numbers import total
from marketlens.operators.joins import HotKeys, skew_join_children
from marketlens.plans.rollups import (
    bookings_with_deals,
    with_complaints,
    with_demand_metrics,
    with_promotion_spend,
)
from marketlens.sources.schema import (
    BOOKINGS,
    CATEGORIES,
    CITIES,
    COMPLAINTS,
    DEALS,
    LISTINGS,
    PROMOTIONS,
    USERS,
)
from marketlens.sources.tables import Source, read_tables


def listing_deal_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Left join each listing to its bookings, their deals and its promotions.

    A listing without child records keeps one row with nulls. The joins fan out, so use this table
    to inspect individual transactions and `listing_summary` for metrics.
    """
    listings, bookings, deals, users, cities, promotions = read_tables(
        spark, source, LISTINGS, BOOKINGS, DEALS, USERS, CITIES, PROMOTIONS
    )
    bookings = bookings.withColumnRenamed("status", "booking_status")
    transactions = skew_join_children(
        bookings, deals, "booking_id", "deal_id"
    ).withColumn("trade_id", xxhash64("booking_id", "deal_id"))
    listing_locations = _with_country_and_city(listings, users, cities).select(
        "listing_id", "country", "city_name"
    )
    joined = skew_join_children(listing_locations, promotions, "listing_id", "promo_id")
    hot_keys = HotKeys(
        _count_booking_deal_rows(bookings, deals), "listing_id", size=col("trade_rows")
    )
    joined = skew_join_children(
        joined, transactions, "listing_id", "trade_id", hot_keys
    )
    # Listing text columns dominate the data size, so join them last to shuffle them only once.
    return joined.join(listings, "listing_id").select(
        *LISTINGS.columns,
        "booking_id",
        "buyer_id",
        "booking_status",
        "deal_id",
        "deal_amount",
        "closed_at",
        "country",
        "city_name",
        "amount_paid",
    )


def join_fanout_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether joining listings to bookings, deals and promotions causes fan-out.

    The joined row count is derived from per-listing counts, without building the joined table.
    """
    listings, bookings, deals, promotions = read_tables(
        spark, source, LISTINGS, BOOKINGS, DEALS, PROMOTIONS
    )
    promotion_counts = promotions.groupBy("listing_id").agg(
        count("*").alias("promotion_rows")
    )
    rows_per_listing = coalesce("trade_rows", lit(1)) * coalesce(
        "promotion_rows", lit(1)
    )
    return (
        listings.join(_count_booking_deal_rows(bookings, deals), "listing_id", "left")
        .join(promotion_counts, "listing_id", "left")
        .agg(
            count("*").alias("listings"),
            total(rows_per_listing).alias("joined_rows"),
            count_if(rows_per_listing > 1).alias("fanned_listings"),
            coalesce(F.max(rows_per_listing), lit(0)).alias("max_rows_per_listing"),
        )
        .withColumn("counts_match", col("joined_rows") == col("listings"))
    )


def listing_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return exactly one row per listing with its market, bookings, deals, spend and complaints."""
    listings, users, cities, categories = read_tables(
        spark, source, LISTINGS, USERS, CITIES, CATEGORIES
    )
    bookings, deals, promotions, complaints = read_tables(
        spark, source, BOOKINGS, DEALS, PROMOTIONS, COMPLAINTS
    )
    summary = _with_country_and_city(listings, users, cities)
    summary = summary.join(categories, "category_id", "left")
    summary = with_demand_metrics(summary, bookings, deals)
    summary = with_complaints(with_promotion_spend(summary, promotions), complaints)
    return summary.select(
        "listing_id",
        "seller_id",
        "country",
        "city_name",
        "category_name",
        "bookings",
        "confirmed_bookings",
        "deals",
        "gmv",
        "promotion_spend",
        "complaints",
        "first_booked_at",
        "first_closed_at",
    )


def _with_country_and_city(
    listings: DataFrame, users: DataFrame, cities: DataFrame
) -> DataFrame:
    sellers = users.select(col("user_id").alias("seller_id"), "country")
    listings_with_city = listings.join(
        cities.select("city_id", "city_name"), "city_id", "left"
    )
    return listings_with_city.join(sellers, "seller_id", "left")


def _count_booking_deal_rows(bookings: DataFrame, deals: DataFrame) -> DataFrame:
    """Count the rows per listing (`trade_rows`) that left joining bookings to deals produces."""
    return (
        bookings_with_deals(bookings.dropna(subset="listing_id"), deals)
        .groupBy("listing_id")
        .agg(F.sum(greatest("deals", lit(1))).alias("trade_rows"))
    )
