"""Listing liquidity metrics by city.

Liquidity is deals per 100 listings of any status, counting deals across all bookings of a listing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from marketlens.functions.numbers import percent, total
from marketlens.operators.bootstrap import (
    REPLICATES,
    SEED,
    percentile_interval,
    resample_totals,
)
from marketlens.operators.percentiles import aggregate_with_percentiles
from marketlens.operators.reshape import union_by_name
from marketlens.plans.rollups import (
    deals_with_listing,
    flag_duplicate_titles,
    with_sales,
)
from marketlens.plans.rules import is_dead
from marketlens.sources.schema import BOOKINGS, CITIES, DEALS, LISTINGS, USERS
from marketlens.sources.tables import Source, read_tables
from marketlens.workspace import checkpoint


def city_liquidity(spark: SparkSession, source: Source) -> DataFrame:
    """Return users, listings, dead listing share, liquidity and median days to deal per city.

    Users, listings and deals are aggregated separately before joining to avoid fan-out.
    """
    cities, users, listings, bookings, deals = read_tables(
        spark, source, CITIES, USERS, LISTINGS, BOOKINGS, DEALS
    )
    user_counts = users.groupBy("city_id").agg(count("*").alias("users"))
    deal_durations = deals_with_listing(listings, bookings, deals).select(
        "city_id", "days"
    )
    deal_stats = aggregate_with_percentiles(
        deal_durations,
        ["city_id"],
        {"median": ("days", 0.5)},
        count("*").alias("deals"),
    )
    return (
        cities.join(user_counts, "city_id", "left")
        .join(_supply_per_city(listings), "city_id", "left")
        .join(deal_stats, "city_id", "left")
        .fillna(0, ["users", "listings", "deals"])
        .select(
            *CITIES.columns,
            "users",
            "listings",
            percent("dead_listings", "listings").alias("dead_pct"),
            "deals",
            percent("deals", "listings").alias("liquidity_pct"),
            col("median").alias("median_days_to_deal"),
        )
    )


def time_to_deal(spark: SparkSession, source: Source) -> DataFrame:
    """Return the min, exact median and max days from listing to deal, per city and overall.

    The overall row has a null `city_id` and is returned even when there are no deals.
    """
    null_city_id = lit(None).cast("long")
    deal_durations = _read_closed_deals(spark, source).select(
        explode(array("city_id", null_city_id)).alias("city_id"), "days"
    )
    # A placeholder with null `days` guarantees the overall row without affecting the aggregates.
    placeholder = spark.range(1).select(null_city_id.alias("city_id"))
    return aggregate_with_percentiles(
        union_by_name([deal_durations, placeholder]),
        ["city_id"],
        {"median_days": ("days", 0.5)},
        count("days").alias("deals"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    ).select("city_id", "deals", "min_days", "median_days", "max_days")


def approx_time_to_deal(
    spark: SparkSession, source: Source, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 days to deal per category (relative rank error 1/`accuracy`)."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = percentile_approx("days", list(quantiles.values()), accuracy)
    return (
        _read_closed_deals(spark, source)
        .groupBy("category_id")
        .agg(
            count("*").alias("deals"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def dead_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of dead listings by city, by the city's country and overall."""
    listings, cities = read_tables(spark, source, LISTINGS, CITIES)
    supply = _supply_per_city(listings).join(cities, "city_id", "left")
    counts = [
        total("listings").alias("listings"),
        total("dead_listings").alias("dead_listings"),
    ]
    # Unlike a rollup, a global aggregate returns a row even when the input is empty.
    grains = {"city": ["country", "city_id"], "country": ["country"], "total": []}
    return union_by_name(
        supply.groupBy(*keys).agg(*counts, lit(grain).alias("grain"))
        for grain, keys in grains.items()
    ).select(
        "grain",
        "country",
        "city_id",
        "listings",
        "dead_listings",
        percent("dead_listings", "listings").alias("dead_pct"),
    )


def clean_catalog_liquidity(spark: SparkSession, source: Source) -> DataFrame:
    """Return liquidity per city before and after excluding dead and duplicate listings."""
    listings, bookings, deals = read_tables(spark, source, LISTINGS, BOOKINGS, DEALS)

    def build_aggs(prefix: str, condition: Column) -> list[Column]:
        listing_count = count_if(condition)
        deal_count = total(when(condition, col("deals")))
        return [
            listing_count.alias(f"{prefix}listings"),
            deal_count.alias(f"{prefix}deals"),
            percent(deal_count, listing_count).alias(f"{prefix}liquidity_pct"),
        ]

    return (
        with_sales(flag_duplicate_titles(listings), bookings, deals)
        .groupBy("city_id")
        .agg(
            *build_aggs("", lit(True)),
            *build_aggs("clean_", ~is_dead() & ~col("is_copy")),
        )
    )


def city_liquidity_bootstrap(
    spark: SparkSession, source: Source, replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Bootstrap each city's 95% liquidity confidence interval and probability of ranking first.

    `best_share` is the fraction of replicates in which the city ranks first, with ties broken by
    the lowest `city_id`.
    """
    listings = with_sales(*read_tables(spark, source, LISTINGS, BOOKINGS, DEALS))
    resampled = checkpoint(
        resample_totals(listings, "city_id", "deals", replicates, seed)
    )
    resampled = resampled.withColumn("pct", percent("total", "size"))
    top_rank_shares = (
        resampled.groupBy("replicate")
        .agg(min_by("city_id", struct(-col("pct"), "city_id")).alias("city_id"))
        .groupBy("city_id")
        .agg((count("*") / replicates).alias("best_share"))
    )
    return (
        resampled.groupBy("city_id")
        .agg(
            F.max("size").alias("listings"),
            F.max(percent("observed", "size")).alias("liquidity_pct"),
            *percentile_interval("pct"),
        )
        .join(top_rank_shares, "city_id", "left")
        .fillna({"best_share": 0.0})
    )


def _supply_per_city(listings: DataFrame) -> DataFrame:
    return listings.groupBy("city_id").agg(
        count("*").alias("listings"), count_if(is_dead()).alias("dead_listings")
    )


def _read_closed_deals(spark: SparkSession, source: Source) -> DataFrame:
    listings, bookings, deals = read_tables(spark, source, LISTINGS, BOOKINGS, DEALS)
    return deals_with_listing(
        listings, bookings, deals.filter(col("closed_at").isNotNull())
    )
