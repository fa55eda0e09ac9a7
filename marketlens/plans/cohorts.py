"""Cohort analyses of users by registration date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, months_between, when

from marketlens.functions.numbers import sum_money, ratio
from marketlens.functions.times import elapsed_hours, to_month_start, to_week_start
from marketlens.operators.percentiles import aggregate_with_percentiles
from marketlens.operators.reshape import union_by_name
from marketlens.plans.rules import DISCOUNT_USED, PROFILE_CREATED, is_confirmed
from marketlens.sources.schema import BOOKINGS, EVENTS, LISTINGS, PROMOTIONS, USERS
from marketlens.sources.tables import Source, read_tables


def ordered_onboarding_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ordered onboarding funnel and median time to profile creation per weekly cohort.

    A profile counts only at or after registration, and a discount only at or after profile
    creation, so no step's count can exceed the previous one.
    """
    users, events = read_tables(spark, source, USERS, EVENTS)

    def get_step_timestamp(step: str) -> Column:
        return when(col("event_type") == step, col("event_ts"))

    step_events = events.filter(col("event_type").isin(PROFILE_CREATED, DISCOUNT_USED))
    step_timestamps = (
        step_events.join(users.select("user_id", "registered_at"), "user_id")
        .filter(col("event_ts") >= col("registered_at"))
        .groupBy("user_id")
        .agg(
            F.min(get_step_timestamp(PROFILE_CREATED)).alias("profile_at"),
            F.max(get_step_timestamp(DISCOUNT_USED)).alias("last_discount_at"),
        )
    )
    journeys = users.join(step_timestamps, "user_id", "left").select(
        "country",
        to_week_start("registered_at").alias("cohort_week"),
        elapsed_hours("registered_at", "profile_at").alias("hours"),
        (col("last_discount_at") >= col("profile_at")).alias("discounted"),
    )
    return aggregate_with_percentiles(
        journeys,
        ["country", "cohort_week"],
        {"median_hours_to_profile": ("hours", 0.5)},
        count("*").alias("users"),
        count("hours").alias("profile_users"),
        count_if("discounted").alias("discount_users"),
    )


def cohort_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return cumulative revenue per user for each monthly cohort, by cohort age in months.

    Users pay for promotions as sellers and for confirmed bookings as buyers. Months without
    payments are omitted, except the registration month.
    """
    users, listings, promotions, bookings = read_tables(
        spark, source, USERS, LISTINGS, PROMOTIONS, BOOKINGS
    )
    seller_spend = (
        _sum_by_month(promotions, "listing_id", "purchased_at", "amount_paid")
        .join(listings, "listing_id")
        .select(col("seller_id").alias("user_id"), "month", "amount")
    )
    buyer_spend = bookings.filter(is_confirmed()).select(
        col("buyer_id").alias("user_id"),
        to_month_start("booked_at").alias("month"),
        col("booking_fee").alias("amount"),
    )
    user_cohorts = users.select(
        "user_id", "country", to_month_start("registered_at").alias("cohort_month")
    )
    monthly_spend = (
        _sum_by_month(
            union_by_name([seller_spend, buyer_spend]), "user_id", "month", "amount"
        )
        .join(user_cohorts, "user_id")
        .withColumn("age_months", months_between("month", "cohort_month").cast("int"))
        .filter(col("age_months") >= 0)
    )
    registrations = user_cohorts.withColumns(
        {"age_months": lit(0), "joined": lit(True)}
    )
    monthly_metrics = (
        union_by_name([monthly_spend, registrations])
        .groupBy("country", "cohort_month", "age_months")
        .agg(
            count("joined").alias("joined"),
            count("amount").alias("paying_users"),
            sum_money("amount").alias("revenue"),
        )
    )
    # Each window partition holds only one row per month of cohort age.
    cumulative_window = Window.partitionBy("country", "cohort_month").orderBy(
        "age_months"
    )
    cohort_size = F.sum("joined").over(cumulative_window)
    return monthly_metrics.select(
        "country",
        "cohort_month",
        "age_months",
        cohort_size.alias("users"),
        "paying_users",
        "revenue",
        ratio(F.sum("revenue").over(cumulative_window), cohort_size).alias(
            "value_per_user"
        ),
    )


def _sum_by_month(
    payments: DataFrame, key: str, time_col: str, amount_col: str
) -> DataFrame:
    return (
        payments.filter(col(time_col).isNotNull() & col(amount_col).isNotNull())
        .groupBy(key, to_month_start(time_col).alias("month"))
        .agg(F.sum(amount_col).alias("amount"))
    )
