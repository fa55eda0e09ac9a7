"""Cross-table data consistency checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from marketlens.functions.numbers import sum_money, total
from marketlens.operators.reshape import (
    unpivot,
    combine_summaries,
    union_by_name,
    sum_by_key,
)
from marketlens.plans.rollups import bookings_with_deals, deals_with_listing
from marketlens.plans.rules import (
    DISCOUNT_USED,
    ONBOARDING_STEPS,
    PROFILE_CREATED,
    REGISTERED,
    is_cancelled,
)
from marketlens.sources.schema import (
    BOOKINGS,
    DEALS,
    DISCOUNTS,
    EVENTS,
    LISTINGS,
    PROFILES,
    USERS,
)
from marketlens.sources.tables import Source, read_tables

# Audit check names, in `check_no` order.
CHECKS = (
    "user_without_registration_event",
    "event_without_user",
    "user_registered_repeatedly",
    "deal_on_cancelled_booking",
    "booked_listing_without_views",
    "deal_before_listing",
    "deal_before_booking",
    "booking_before_listing",
    "event_before_registration",
    "profile_disagrees_with_events",
    "discount_disagrees_with_events",
    "discount_without_pet_profile",
    "orphan_booking_or_deal",
)


def consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of thirteen consistency checks across the event logs and state tables.

    The checks share two passes, one over users and one over transactions, to avoid a scan each.
    """
    counts = combine_summaries(
        _run_user_checks(
            *read_tables(spark, source, USERS, PROFILES, DISCOUNTS, EVENTS)
        ),
        _run_transaction_checks(*read_tables(spark, source, LISTINGS, BOOKINGS, DEALS)),
    )
    templates = (
        {"check_no": check_no, "check_name": name, "violations": col(name)}
        for check_no, name in enumerate(CHECKS, start=1)
    )
    return unpivot(counts, templates)


def zero_view_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return listings that have bookings despite a view count of zero."""
    listings, bookings = read_tables(spark, source, LISTINGS, BOOKINGS)
    counts = bookings.groupBy("listing_id").agg(count("*").alias("bookings"))
    unviewed = listings.filter(col("view_count") == 0).select(
        "listing_id", "seller_id", "status"
    )
    return unviewed.join(counts, "listing_id")


def chronology_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count deals that closed before their listing was created."""
    return deals_with_listing(
        *read_tables(spark, source, LISTINGS, BOOKINGS, DEALS)
    ).agg(
        count("closed_at").alias("deals_checked"),
        count_if(col("closed_at") < col("created_at")).alias("deals_before_listing"),
    )


def deals_on_cancelled(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize deals recorded against cancelled bookings. Valid data has none."""
    bookings, deals = read_tables(spark, source, BOOKINGS, DEALS)
    return bookings_with_deals(bookings.filter(is_cancelled()), deals).agg(
        total("deals").alias("deals"),
        count_if(col("deals") > 0).alias("bookings"),
        sum_money("gmv").alias("gmv"),
    )


def _run_user_checks(
    users: DataFrame, profiles: DataFrame, discounts: DataFrame, events: DataFrame
) -> DataFrame:
    registrations = users.select("user_id", "registered_at")
    event_flags = (
        events.distinct()
        .join(registrations, "user_id", "left")
        .select(
            "user_id",
            lit(1).alias("events"),
            (col("event_ts") < col("registered_at")).alias("early_events"),
            *((col("event_type") == step).alias(step) for step in ONBOARDING_STEPS),
        )
    )
    user_counts = sum_by_key(
        "user_id",
        event_flags,
        users.select("user_id", lit(1).alias("accounts")),
        profiles.filter("has_pet_profile").select("user_id", lit(1).alias("pets")),
        discounts.select("user_id", lit(1).alias("discounts")),
    )
    has_account, has_pet, has_discount = (
        col(name) > 0 for name in ("accounts", "pets", "discounts")
    )
    profile_logged = col(PROFILE_CREATED) > 0
    discount_logged = col(DISCOUNT_USED) > 0
    return user_counts.agg(
        count_if(has_account & (col(REGISTERED) == 0)).alias(
            "user_without_registration_event"
        ),
        total(when(~has_account, col("events"))).alias("event_without_user"),
        count_if(has_account & (col(REGISTERED) > 1)).alias(
            "user_registered_repeatedly"
        ),
        total("early_events").alias("event_before_registration"),
        count_if(has_account & (has_pet != profile_logged)).alias(
            "profile_disagrees_with_events"
        ),
        count_if(has_account & (has_discount != discount_logged)).alias(
            "discount_disagrees_with_events"
        ),
        total(when(~has_pet, col("discounts"))).alias("discount_without_pet_profile"),
    )


def _run_transaction_checks(
    listings: DataFrame, bookings: DataFrame, deals: DataFrame
) -> DataFrame:
    bookings = bookings.select("booking_id", "listing_id", "booked_at", "status")
    joined_deals = deals.join(
        bookings.withColumn("has_booking", lit(True)), "booking_id", "left"
    )
    # Union bookings and deals before the join so that listings are shuffled only once.
    transactions = union_by_name([bookings, joined_deals])
    listing_attrs = listings.select(
        "listing_id", "created_at", "view_count", lit(True).alias("listed")
    )

    is_deal = col("deal_id").isNotNull()
    created_at = col("created_at")
    booked_at = col("booked_at")
    closed_at = col("closed_at")
    unviewed_listing_id = when(col("view_count") == 0, col("listing_id"))
    has_parent = when(is_deal, col("has_booking")).otherwise(col("listed"))
    return transactions.join(listing_attrs, "listing_id", "left").agg(
        count_if(is_deal & is_cancelled()).alias("deal_on_cancelled_booking"),
        count_distinct(unviewed_listing_id).alias("booked_listing_without_views"),
        count_if(closed_at < created_at).alias("deal_before_listing"),
        count_if(closed_at < booked_at).alias("deal_before_booking"),
        count_if(~is_deal & (booked_at < created_at)).alias("booking_before_listing"),
        count_if(has_parent.isNull()).alias("orphan_booking_or_deal"),
    )
