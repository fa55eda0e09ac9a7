"""Business rules and constants shared across analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from marketlens.functions.text import fingerprint
from marketlens.functions.times import days

# Clickstream event types for the onboarding steps and the rest of the product funnel.
REGISTERED = "user_registered"
PROFILE_CREATED = "pet_profile_created"
DISCOUNT_USED = "partner_discount_used"
ONBOARDING_STEPS = (REGISTERED, PROFILE_CREATED, DISCOUNT_USED)
PRODUCT_STEPS = (
    *ONBOARDING_STEPS,
    "listing_created",
    "promotion_purchased",
    "listing_viewed",
    "booking_created",
    "booking_cancelled",
    "deal_closed",
)

# Maps each onboarding step to its user count column in the funnel.
STEP_COUNTS = {
    REGISTERED: "registered_users",
    PROFILE_CREATED: "profile_users",
    DISCOUNT_USED: "discount_users",
}

# The home market and the expansion market.
MARKETS = ("UA", "PL")

STALE_AFTER_DAYS = 14


def is_active() -> Column:
    """Return whether a listing is active."""
    return col("status") == "active"


def is_inactive() -> Column:
    """Return whether a listing is inactive (null-safe). Listings in review are not inactive."""
    return col("status").eqNullSafe("inactive")


def is_unviewed(max_views: int = 0) -> Column:
    """Return whether a listing is active and has at most `max_views` views.

    A null `view_count` means unknown rather than zero, so the result is false.
    """
    return coalesce(is_active() & (col("view_count") <= max_views), lit(False))


def is_dead() -> Column:
    """Return whether a listing is inactive, or active with no views."""
    return is_inactive() | is_unviewed()


def is_stale_candidate(as_of: Column, stale_after_days: int) -> Column:
    """Return whether a listing is active and old enough to be stale if it has no bookings."""
    return is_active() & (col("created_at") < as_of - days(stale_after_days))


def is_confirmed() -> Column:
    """Return whether a booking is confirmed."""
    return col("status") == "confirmed"


def is_cancelled() -> Column:
    """Return whether a booking is cancelled."""
    return col("status") == "cancelled"


def is_paid() -> Column:
    """Return whether a promotion has a non-null amount, including zero amounts and refunds."""
    return col("amount_paid").isNotNull()


def is_open() -> Column:
    """Return whether a complaint is unresolved, treating a null `resolved` as unresolved."""
    return ~col("resolved").eqNullSafe(True)


def title_key() -> Column:
    """Return the title fingerprint used as the deduplication key for listings."""
    return fingerprint("title")


def max_timestamp(df: DataFrame, timestamp_col: str) -> Column:
    """Return the latest timestamp in `df` as a scalar subquery.

    Used in place of the current time to keep reruns deterministic.
    """
    return df.agg(F.max(timestamp_col)).scalar()
