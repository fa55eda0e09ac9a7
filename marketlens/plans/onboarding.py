"""Onboarding funnel metrics: registration, pet profile creation and partner discount use."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, when

from marketlens.functions.numbers import percent, ratio, rounded_percent, total
from marketlens.functions.statistics import proportion_test
from marketlens.operators.funnels import flag_steps, funnel_steps
from marketlens.operators.joins import flag_matches
from marketlens.plans.rollups import flag_pet_owners, flag_buyers_and_sellers
from marketlens.plans.rules import (
    MARKETS,
    ONBOARDING_STEPS,
    PROFILE_CREATED,
    STEP_COUNTS,
)
from marketlens.sources.schema import (
    BOOKINGS,
    DISCOUNTS,
    EVENTS,
    LISTINGS,
    PROFILES,
    USERS,
)
from marketlens.sources.tables import Source, read_tables


def user_journey(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per user with a 0/1 flag for each onboarding step.

    Any matching event sets the flag regardless of event order, so a later step can be flagged
    without an earlier one. Events from unknown users are ignored.
    """
    users, events = read_tables(spark, source, USERS, EVENTS)
    return flag_steps(
        users.select("user_id", "country"),
        events,
        "user_id",
        "event_type",
        ONBOARDING_STEPS,
    )


def onboarding_counts(journeys: DataFrame, *group_cols: str) -> DataFrame:
    """Count the users who reach each step, with one column named after each step."""
    return journeys.groupBy(*group_cols).agg(
        *(count_if(col(step) == 1).alias(step) for step in ONBOARDING_STEPS)
    )


def onboarding_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return conversion rates from registration to pet profile to partner discount by market."""
    return funnel_by_market(user_journey(spark, source))


def funnel_by_market(journeys: DataFrame) -> DataFrame:
    """Compute `onboarding_funnel` from the output of `user_journey`."""
    counts = onboarding_counts(journeys, "country").withColumnsRenamed(STEP_COUNTS)
    return counts.withColumns(
        {
            "profile_pct": percent("profile_users", "registered_users"),
            "discount_pct": percent("discount_users", "profile_users"),
            "end_to_end_pct": percent("discount_users", "registered_users"),
        }
    )


def funnel_long(spark: SparkSession, source: Source) -> DataFrame:
    """Return the onboarding funnel in long format for charting, one row per market and step."""
    counts = onboarding_counts(user_journey(spark, source), "country")
    steps = funnel_steps(counts, ONBOARDING_STEPS, ["country"])
    return steps.select("country", "step_no", "step", col("units").alias("users"))


def market_summary_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return each market's rounded profile conversion rate and a formatted report line."""
    pct = col("profile_pct").cast("string")
    line = format_string(
        "%s: %s of %s users (%s%%)", "country", "profile_users", "users", pct
    )
    return (
        user_journey(spark, source)
        .groupBy("country")
        .agg(count("*").alias("users"), F.sum(PROFILE_CREATED).alias("profile_users"))
        .withColumn(
            "profile_pct",
            rounded_percent("profile_users", "users").cast("decimal(5,2)"),
        )
        .withColumn("line", line)
    )


def two_proportion_ztest(
    spark: SparkSession, source: Source, markets: tuple[str, str] = MARKETS
) -> DataFrame:
    """Test whether two markets differ in the share of all users who create a pet profile.

    Per-market columns are suffixed with the lowercase market code. `z` is positive if the first
    market has the higher rate.
    """
    return compare_profile_rates(user_journey(spark, source), markets)


def compare_profile_rates(
    journeys: DataFrame, markets: tuple[str, str] = MARKETS
) -> DataFrame:
    """Compute `two_proportion_ztest` from the output of `user_journey`."""
    a, b = (market.lower() for market in markets)
    in_market_a, in_market_b = (col("country") == market for market in markets)
    converted = col(PROFILE_CREATED) == 1
    counts = journeys.agg(
        count_if(in_market_a).alias(f"users_{a}"),
        count_if(in_market_b).alias(f"users_{b}"),
        count_if(in_market_a & converted).alias(f"converted_{a}"),
        count_if(in_market_b & converted).alias(f"converted_{b}"),
    )
    z_test = proportion_test(
        f"converted_{a}", f"users_{a}", f"converted_{b}", f"users_{b}"
    )
    return counts.withColumns(
        {
            f"rate_{a}": z_test.rate_a,
            f"rate_{b}": z_test.rate_b,
            "standard_error": z_test.standard_error,
            "z": z_test.z,
            "significant": z_test.significant,
        }
    )


def pet_type_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of completed profiles whose user used a partner discount, by pet type."""
    profiles, discounts = read_tables(spark, source, PROFILES, DISCOUNTS)
    profile_counts = (
        profiles.filter("has_pet_profile").groupBy("user_id", "pet_type").count()
    )
    return (
        flag_matches(profile_counts, discounts, "user_id", "taker")
        .groupBy("pet_type")
        .agg(
            total("count").alias("profiles"),
            total(when(col("taker"), col("count"))).alias("with_discount"),
        )
        .withColumn("discount_pct", percent("with_discount", "profiles"))
    )


def profile_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shares of profiles belonging to buyers and sellers, by `has_pet_profile`.

    A buyer has at least one booking, even a cancelled one. A seller has at least one listing.
    """
    profiles, bookings, listings = read_tables(
        spark, source, PROFILES, BOOKINGS, LISTINGS
    )
    profile_counts = profiles.groupBy("user_id", "has_pet_profile").count()
    flagged_users = flag_buyers_and_sellers(profile_counts, bookings, listings)

    def compute_share(role_col: str) -> Column:
        return ratio(total(when(col(role_col), col("count"))), F.sum("count"))

    return flagged_users.groupBy("has_pet_profile").agg(
        F.sum("count").alias("profiles"),
        compute_share("buyer").alias("buyer_share"),
        compute_share("seller").alias("seller_share"),
    )


def partner_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count the users and pet owners who used each partner's discounts, by market."""
    discounts, users, profiles = read_tables(spark, source, DISCOUNTS, USERS, PROFILES)
    flagged_users = flag_pet_owners(users.select("user_id", "country"), profiles)
    owner_counts = flagged_users.groupBy("country").agg(
        count_if("owner").alias("market_owners")
    )
    usage_counts = discounts.groupBy("partner_name", "user_id").count()
    reach = (
        usage_counts.join(flagged_users, "user_id")
        .groupBy("partner_name", "country")
        .agg(
            F.sum("count").alias("uses"),
            count("*").alias("users"),
            count_if(col("count") > 1).alias("repeat_users"),
            count_if("owner").alias("owners"),
        )
    )
    return reach.join(owner_counts, "country").select(
        *reach.columns, percent("owners", "market_owners").alias("owner_reach_pct")
    )
