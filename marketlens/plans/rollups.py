"""Aggregations of child tables to the grain of their parent table.

Every relationship in the schema is one-to-many. Joining raw child tables would fan out a listing
to one row per booking, deal and promotion, inflating its metrics and causing data skew on popular
listings. Child tables are therefore pre-aggregated, so the remaining joins have one row per join
key on both sides. The optimizer prunes any aggregates that a query does not use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from marketlens.functions.numbers import to_money, sum_money, total
from marketlens.functions.times import elapsed_days
from marketlens.operators.duplicates import flag_copies
from marketlens.operators.joins import flag_matches
from marketlens.plans.rules import is_confirmed, is_paid, title_key


def bookings_with_deals(bookings: DataFrame, deals: DataFrame) -> DataFrame:
    """Add each booking's `deals`, `gmv` and `first_closed_at`."""
    joined = bookings.join(_deals_per_booking(deals), "booking_id", "left")
    return joined.fillna({"deals": 0}).withColumn("gmv", to_money("gmv"))


def sales_per_listing(bookings: DataFrame, deals: DataFrame) -> DataFrame:
    """Return `deals` and `gmv` for each listing ID with a deal, regardless of booking status."""
    return (
        bookings.join(_deals_per_booking(deals), "booking_id")
        .groupBy("listing_id")
        .agg(total("deals").alias("deals"), sum_money("gmv").alias("gmv"))
    )


def with_sales(listings: DataFrame, bookings: DataFrame, deals: DataFrame) -> DataFrame:
    """Add each listing's `deals` and `gmv`."""
    joined = listings.join(sales_per_listing(bookings, deals), "listing_id", "left")
    return joined.fillna({"deals": 0}).withColumn("gmv", to_money("gmv"))


def with_demand_metrics(
    listings: DataFrame, bookings: DataFrame, deals: DataFrame
) -> DataFrame:
    """Add each listing's booking and deal counts, `gmv`, and first booking and deal timestamps."""
    demand = (
        bookings_with_deals(bookings, deals)
        .groupBy("listing_id")
        .agg(
            count("*").alias("bookings"),
            count_if(is_confirmed()).alias("confirmed_bookings"),
            total("deals").alias("deals"),
            sum_money("gmv").alias("gmv"),
            F.min("booked_at").alias("first_booked_at"),
            F.min("first_closed_at").alias("first_closed_at"),
        )
    )
    return (
        listings.join(demand, "listing_id", "left")
        .fillna(0, ["bookings", "confirmed_bookings", "deals"])
        .withColumn("gmv", to_money("gmv"))
    )


def with_promotion_spend(listings: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add each listing's `promotion_spend`, net of refunds."""
    spend = promotions.groupBy("listing_id").agg(
        F.sum("amount_paid").alias("promotion_spend")
    )
    joined = listings.join(spend, "listing_id", "left")
    return joined.withColumn("promotion_spend", to_money("promotion_spend"))


def with_complaints(listings: DataFrame, complaints: DataFrame) -> DataFrame:
    """Add each listing's `complaints` count, deduplicated by `log_id`."""
    counts = complaints.groupBy("listing_id").agg(
        count_distinct("log_id").alias("complaints")
    )
    return listings.join(counts, "listing_id", "left").fillna({"complaints": 0})


def flag_booked(listings: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add `booked`: whether the listing has a booking of any status."""
    return flag_matches(listings, bookings, "listing_id", "booked")


def flag_paid(listings: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add `paid`: whether the listing has a promotion with a non-null amount."""
    return flag_matches(listings, promotions.filter(is_paid()), "listing_id", "paid")


def flag_duplicate_titles(listings: DataFrame) -> DataFrame:
    """Add `is_copy`: whether an earlier listing has a matching title."""
    return flag_copies(listings, title_key(), "listing_id", "created_at")


def flag_pet_owners(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `owner`: whether the user has at least one completed pet profile."""
    return flag_matches(users, profiles.filter("has_pet_profile"), "user_id", "owner")


def flag_buyers_and_sellers(
    users: DataFrame, bookings: DataFrame, listings: DataFrame
) -> DataFrame:
    """Add `buyer` (the user has a booking) and `seller` (the user has a listing)."""
    buyers = bookings.select(col("buyer_id").alias("user_id"))
    sellers = listings.select(col("seller_id").alias("user_id"))
    flagged_users = flag_matches(users, buyers, "user_id", "buyer")
    return flag_matches(flagged_users, sellers, "user_id", "seller")


def deals_with_listing(
    listings: DataFrame, bookings: DataFrame, deals: DataFrame
) -> DataFrame:
    """Inner join deals to listings via bookings and add `days` from listing creation to close."""
    booked_deals = deals.join(bookings.select("booking_id", "listing_id"), "booking_id")
    listing_details = listings.select(
        "listing_id", "category_id", "city_id", "price", "created_at"
    )
    return booked_deals.join(listing_details, "listing_id").withColumn(
        "days", elapsed_days("created_at", "closed_at")
    )


def _deals_per_booking(deals: DataFrame) -> DataFrame:
    return deals.groupBy("booking_id").agg(
        count("*").alias("deals"),
        F.sum("deal_amount").alias("gmv"),
        F.min("closed_at").alias("first_closed_at"),
    )
