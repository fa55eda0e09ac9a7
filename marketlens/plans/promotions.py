"""Effectiveness metrics for paid listing promotions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    count_if,
    isnull,
    lead,
    struct,
    when,
)

from marketlens.functions.numbers import sum_money, percent, ratio, total
from marketlens.functions.statistics import proportion_test
from marketlens.functions.times import hours, to_month_start
from marketlens.operators.ordering import top_n_rows
from marketlens.plans.rollups import flag_booked, flag_paid, with_demand_metrics
from marketlens.plans.rules import is_paid, max_timestamp
from marketlens.sources.schema import BOOKINGS, DEALS, LISTINGS, PROMOTIONS, TRIALS
from marketlens.sources.tables import Source, read_table, read_tables


def promotion_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare views, bookings and deals for promoted and unpromoted listings."""
    listings, promotions, bookings, deals = read_tables(
        spark, source, LISTINGS, PROMOTIONS, BOOKINGS, DEALS
    )
    return demand_by_promotion(
        with_demand_metrics(listings, bookings, deals), promotions
    )


def demand_by_promotion(listings: DataFrame, promotions: DataFrame) -> DataFrame:
    """Compute `promotion_segment` from listings with `bookings` and `deals` columns."""
    return (
        flag_paid(listings, promotions)
        .groupBy(when(col("paid"), "paid").otherwise("unpaid").alias("segment"))
        .agg(
            F.count("*").alias("listings"),
            avg("view_count").alias("mean_views"),
            total("bookings").alias("bookings"),
            total("deals").alias("deals"),
        )
        .withColumn("booking_pct", percent("bookings", "listings"))
        .withColumn("liquidity_pct", percent("deals", "listings"))
    )


def promotion_adjusted_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each promotion type's booking rate with the expected rate without promotion.

    The baseline is the booking rate of unpromoted listings in the same city and category.
    Stratifying avoids overstating the effect of promotions bought in high-demand segments.
    Listings in strata without controls are excluded.
    """
    listings, promotions, bookings = read_tables(
        spark, source, LISTINGS, PROMOTIONS, BOOKINGS
    )
    purchases = (
        promotions.filter(is_paid())
        .groupBy("listing_id", "promo_type")
        .agg(F.sum("amount_paid").alias("spend"))
    )
    stratum_stats = (
        flag_booked(listings, bookings)
        .join(purchases, "listing_id", "left")
        .groupBy(
            "city_id", "category_id", "promo_type", isnull("spend").alias("control")
        )
        .agg(
            F.count("*").alias("size"),
            count_if("booked").alias("booked"),
            F.sum("spend").alias("spend"),
        )
    )
    # Window partitions stay small: one row per promotion type rather than per listing.
    baseline = F.max(when(col("control"), ratio("booked", "size"))).over(
        Window.partitionBy("city_id", "category_id")
    )
    return (
        stratum_stats.withColumn("expected", baseline * col("size"))
        .filter(~col("control") & col("expected").isNotNull())
        .groupBy("promo_type")
        .agg(
            F.sum("size").alias("listings"),
            sum_money("spend").alias("spend"),
            percent(F.sum("booked"), F.sum("size")).alias("booked_pct"),
            percent(F.sum("expected"), F.sum("size")).alias("expected_pct"),
        )
        .withColumn("lift", ratio("booked_pct", "expected_pct"))
    )


def promotion_trial_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the booking rate uplift from free placement in the randomized trial, by category.

    This is an intention-to-treat analysis: a listing stays in its first assigned arm regardless of
    later purchases, and only bookings timestamped at or after assignment count. Unlike the
    observational comparisons of paid listings, it therefore estimates a causal effect.
    """
    listings, trials, bookings = read_tables(spark, source, LISTINGS, TRIALS, BOOKINGS)
    first_assignment = F.min(struct("assigned_at", "trial_id", "treated")).alias("lot")
    last_bookings = bookings.groupBy("listing_id").agg(
        F.max("booked_at").alias("last_booked_at")
    )
    treated = col("lot.treated")
    booked = col("last_booked_at") >= col("lot.assigned_at")
    count_conditions = {
        "treated_listings": treated,
        "treated_booked": treated & booked,
        "control_listings": ~treated,
        "control_booked": ~treated & booked,
    }
    z_test = proportion_test(
        "treated_booked", "treated_listings", "control_booked", "control_listings"
    )
    return (
        listings.join(trials.groupBy("listing_id").agg(first_assignment), "listing_id")
        .join(last_bookings, "listing_id", "left")
        .groupBy("category_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .select(
            "*",
            (100 * z_test.rate_a).alias("treated_pct"),
            (100 * z_test.rate_b).alias("control_pct"),
            (100 * (z_test.rate_a - z_test.rate_b)).alias("uplift_points"),
            z_test.z.alias("z"),
            z_test.significant.alias("significant"),
        )
    )


def promotion_seller_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly churn for paying and non-paying sellers.

    A seller churns if they create no listings in the following month. The latest two months are
    excluded because their outcome is not yet known.
    """
    listings, promotions = read_tables(spark, source, LISTINGS, PROMOTIONS)
    month = col("listing_month")
    # Each window partition has one row per month, regardless of the seller's listing count.
    next_active_month = lead(month).over(Window.partitionBy("seller_id").orderBy(month))
    return (
        flag_paid(listings, promotions)
        .groupBy("seller_id", to_month_start("created_at").alias("listing_month"))
        .agg(bool_or("paid").alias("paid"))
        .withColumn("churned", ~next_active_month.eqNullSafe(add_months(month, 1)))
        .filter(
            month
            < add_months(to_month_start(max_timestamp(listings, "created_at")), -1)
        )
        .groupBy("listing_month", "paid")
        .agg(
            F.count("*").alias("sellers"), count_if("churned").alias("churned_sellers")
        )
        .withColumn("churn_pct", percent("churned_sellers", "sellers"))
    )


def first_listings(
    spark: SparkSession, source: Source, count: int = 400, delay_hours: int = 2
) -> DataFrame:
    """Select the `count` listings with the lowest IDs for a promotion offer and add `offer_at`."""
    return top_n_rows(
        read_table(spark, source, LISTINGS), ["listing_id"], count
    ).select(
        "listing_id",
        "position",
        "seller_id",
        "created_at",
        (col("created_at") + hours(delay_hours)).alias("offer_at"),
    )
