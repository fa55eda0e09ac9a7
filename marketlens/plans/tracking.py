"""Clickstream tracking coverage and gaps.

The tracker has at-least-once delivery, so rows with the same event id count as one event.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from marketlens.functions.numbers import percent
from marketlens.functions.times import to_week_start
from marketlens.operators.ordering import with_row_number
from marketlens.operators.reshape import unpivot
from marketlens.plans.onboarding import user_journey
from marketlens.plans.rules import (
    DISCOUNT_USED,
    PRODUCT_STEPS,
    PROFILE_CREATED,
    REGISTERED,
)
from marketlens.sources.schema import DISCOUNTS, EVENTS, PROFILES, USERS
from marketlens.sources.tables import Source, read_table, read_tables


def registration_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether every user has a registration event, which all funnels start from."""
    return count_registrations(user_journey(spark, source))


def count_registrations(journeys: DataFrame) -> DataFrame:
    """Compute `registration_audit` from the output of `user_journey`."""
    missing_count = count_if(col(REGISTERED) == 0)
    return journeys.agg(
        count("*").alias("users"),
        count_if(col(REGISTERED) == 1).alias("registered_users"),
        missing_count.alias("missing_users"),
        (missing_count == 0).alias("complete"),
    )


def event_type_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct event types in the clickstream, numbered in code point order."""
    event_types = (
        read_table(spark, source, EVENTS).select("event_type").dropna().distinct()
    )
    return with_row_number(event_types, ["event_type"], "position").withColumn(
        "position", col("position").cast("int")
    )


def event_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the record count and the percentage of all users covered for each event type."""
    events, users = read_tables(spark, source, EVENTS, USERS)
    user_event_counts = events.groupBy("user_id", "event_type").agg(
        count_distinct("event_id").alias("records")
    )
    known_users = users.select("user_id", lit(True).alias("known"))
    return (
        user_event_counts.join(known_users, "user_id", "left")
        .groupBy("event_type")
        .agg(F.sum("records").alias("records"), count("known").alias("users"))
        .withColumn("coverage_pct", percent("users", users.agg(count("*")).scalar()))
    )


def tracking_gaps(
    spark: SparkSession, source: Source, steps: Sequence[str] = PRODUCT_STEPS
) -> DataFrame:
    """Report whether each product step is tracked in the clickstream."""
    event_type = col("event_type")
    counts = (
        read_table(spark, source, EVENTS)
        .filter(event_type.isin(*steps))
        .select("event_id", "event_type")
        .distinct()
        .agg(*(count_if(event_type == step).alias(step) for step in steps))
    )
    rows = (
        {
            "step_no": step_no,
            "step": step,
            "records": col(step),
            "tracked": col(step) > 0,
        }
        for step_no, step in enumerate(steps, start=1)
    )
    return unpivot(counts, rows)


def approx_event_reach(
    spark: SparkSession, source: Source, precision: int = 14
) -> DataFrame:
    """Estimate distinct users per event type, weekly and overall (null `week_start`).

    Theta sketches retain 2**`precision` hashes. Counts are exact up to that many users, with
    about 0.8% error beyond that at the default precision. Weekly sketches are merged for the
    overall estimate, so user ids are never shuffled.
    """
    weekly_sketches = (
        read_table(spark, source, EVENTS)
        .dropna(subset=["user_id", "event_type", "event_ts"])
        .groupBy("event_type", to_week_start("event_ts").alias("week"))
        .agg(theta_sketch_agg("user_id", precision).alias("sketch"))
    )
    approx_users = theta_sketch_estimate(theta_union_agg("sketch", precision))
    return (
        weekly_sketches.groupingSets(
            [["event_type", "week"], ["event_type"]], "event_type", "week"
        )
        .agg(approx_users.alias("approx_users"))
        .withColumnRenamed("week", "week_start")
    )


def event_log_from_state(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the onboarding event log from the state tables, numbered by user and then by step.

    Every user gets a registration event. The profile event comes from the user's first profile
    row, if its `has_pet_profile` is true, and the discount event from the first discount row.
    """
    users, profiles, discounts = read_tables(spark, source, USERS, PROFILES, DISCOUNTS)
    first_profiles = profiles.groupBy("user_id").agg(
        min_by("has_pet_profile", "profile_id").alias("has_profile"),
        min_by("updated_at", "profile_id").alias("profile_at"),
    )
    first_discounts = discounts.groupBy("user_id").agg(
        lit(True).alias("has_discount"),
        min_by("used_at", "discount_id").alias("discount_at"),
    )
    state = users.join(first_profiles, "user_id", "left").join(
        first_discounts, "user_id", "left"
    )
    steps = (
        (REGISTERED, lit(True), "registered_at"),
        (PROFILE_CREATED, col("has_profile"), "profile_at"),
        (DISCOUNT_USED, col("has_discount"), "discount_at"),
    )
    rows = (
        {
            "step_no": step_no,
            "event_type": step,
            "event_ts": col(ts_col),
            "happened": condition,
        }
        for step_no, (step, condition, ts_col) in enumerate(steps)
    )
    events = unpivot(state, rows, keep=["user_id"]).filter("happened").drop("happened")
    return with_row_number(events, ["user_id", "step_no"], "event_id").select(
        EVENTS.columns
    )
