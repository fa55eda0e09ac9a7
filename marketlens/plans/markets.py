"""Market comparison metrics and bootstrap analysis of the difference in GMV per user.

Listings and their GMV are attributed to the seller's country.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from marketlens.functions.numbers import to_money, sum_money, percent, ratio, total
from marketlens.operators.bootstrap import (
    CONFIDENCE,
    REPLICATES,
    SEED,
    percentile_interval,
    resample_totals,
)
from marketlens.operators.histogram import histogram
from marketlens.operators.ordering import with_rank
from marketlens.plans.rollups import (
    flag_duplicate_titles,
    sales_per_listing,
    with_demand_metrics,
    with_sales,
    with_promotion_spend,
)
from marketlens.plans.rules import MARKETS, is_dead
from marketlens.sources.schema import BOOKINGS, DEALS, LISTINGS, PROMOTIONS, USERS
from marketlens.sources.tables import Source, read_tables
from marketlens.workspace import checkpoint


def market_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Return supply, conversion, GMV and average deal value for each market with listings."""
    users, listings, bookings, deals = read_tables(
        spark, source, USERS, LISTINGS, BOOKINGS, DEALS
    )
    return demand_by_market(with_demand_metrics(listings, bookings, deals), users)


def demand_by_market(listings: DataFrame, users: DataFrame) -> DataFrame:
    """Compute `market_comparison` from listings with `bookings`, `deals` and `gmv` columns."""
    totals = [
        total("bookings").alias("bookings"),
        total("deals").alias("deals"),
        sum_money("gmv").alias("gmv"),
    ]
    sellers = listings.groupBy(col("seller_id").alias("user_id")).agg(
        count("*").alias("listings"), *totals
    )
    return (
        users.join(sellers, "user_id", "left")
        .groupBy("country")
        .agg(count("*").alias("users"), total("listings").alias("listings"), *totals)
        .filter(col("listings") > 0)
        .select(
            "*",
            ratio("listings", "users").alias("listings_per_user"),
            percent("deals", "listings").alias("deal_pct"),
            ratio("gmv", "deals").alias("average_check"),
            ratio("gmv", "users").alias("gmv_per_user"),
        )
    )


def gmv_per_user(spark: SparkSession, source: Source) -> DataFrame:
    """Return seller GMV per user. Users without sales get zero to avoid inflating the mean."""
    users, listings, bookings, deals = read_tables(
        spark, source, USERS, LISTINGS, BOOKINGS, DEALS
    )
    return with_seller_gmv(
        users, listings.join(sales_per_listing(bookings, deals), "listing_id")
    )


def with_seller_gmv(users: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute `gmv_per_user` from listings with a `gmv` column."""
    sellers = listings.groupBy(col("seller_id").alias("user_id")).agg(
        F.sum("gmv").alias("gmv")
    )
    return users.join(sellers, "user_id", "left").select(
        "user_id", "country", to_money("gmv").alias("gmv")
    )


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each seller's catalog quality, sales, promotion spend and GMV rank in their market."""
    listings, users, bookings, deals, promotions = read_tables(
        spark, source, LISTINGS, USERS, BOOKINGS, DEALS, PROMOTIONS
    )
    sellers = (
        with_promotion_spend(
            with_sales(flag_duplicate_titles(listings), bookings, deals), promotions
        )
        .groupBy("seller_id")
        .agg(
            count("*").alias("listings"),
            count_if(is_dead()).alias("dead_listings"),
            count_if("is_copy").alias("copies"),
            total("deals").alias("deals"),
            sum_money("gmv").alias("gmv"),
            sum_money("promotion_spend").alias("promotion_spend"),
        )
    )
    countries = users.select(col("user_id").alias("seller_id"), "country")
    scorecards = sellers.join(countries, "seller_id", "left").select(
        *countries.columns, *sellers.columns[1:]
    )
    return with_rank(scorecards, ["country"], "gmv", "seller_id", "gmv_rank")


def bootstrap_replicates(
    spark: SparkSession,
    source: Source,
    markets: tuple[str, str] = MARKETS,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return the difference in GMV per user (first market minus second) for each replicate.

    All differences are null if either market has no users.
    """
    resampled = resample_markets(gmv_per_user(spark, source), markets, replicates, seed)
    indices = spark.range(1, replicates + 1).select(
        col("id").cast("int").alias("replicate")
    )
    return indices.join(resampled, "replicate", "left").select(
        "replicate", "difference"
    )


def bootstrap_interval(
    spark: SparkSession,
    source: Source,
    markets: tuple[str, str] = MARKETS,
    replicates: int = REPLICATES,
    seed: int = SEED,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return a bootstrap confidence interval for the difference in GMV per user between markets.

    If the interval contains zero, the difference is not statistically significant.
    """
    resampled = resample_markets(gmv_per_user(spark, source), markets, replicates, seed)
    return difference_interval(resampled, markets, confidence)


def bootstrap_histogram(
    spark: SparkSession,
    source: Source,
    markets: tuple[str, str] = MARKETS,
    replicates: int = REPLICATES,
    seed: int = SEED,
    bins: int = 10,
) -> DataFrame:
    """Return an equal-width histogram of the bootstrap differences, with confidence bounds."""
    resampled = resample_markets(gmv_per_user(spark, source), markets, replicates, seed)
    return difference_histogram(checkpoint(resampled), bins)


def difference_interval(
    resampled: DataFrame,
    markets: tuple[str, str] = MARKETS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Compute `bootstrap_interval` from the output of `resample_markets`."""
    first, second = (market.lower() for market in markets)
    return resampled.agg(
        coalesce(F.max("first_users"), lit(0)).alias(f"users_{first}"),
        coalesce(F.max("second_users"), lit(0)).alias(f"users_{second}"),
        F.max("observed_difference").alias("observed_difference"),
        *percentile_interval("difference", confidence),
    ).withColumn("contains_zero", lit(0).between(col("ci_low"), col("ci_high")))


def difference_histogram(resampled: DataFrame, bins: int = 10) -> DataFrame:
    """Compute `bootstrap_histogram` from the checkpointed output of `resample_markets`."""
    interval = resampled.agg(struct(*percentile_interval("difference"))).scalar()
    return (
        histogram(resampled, "difference", bins)
        .withColumns({"replicates": col("members"), "interval": interval})
        .select("bin_no", "bin_start", "bin_end", "replicates", "interval.*")
    )


def resample_markets(
    user_gmv: DataFrame,
    markets: tuple[str, str] = MARKETS,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Resample `gmv_per_user` rows and return each replicate's `difference` and observed values."""
    first, second = markets

    def get_market_value(market: str, value: Column) -> Column:
        return F.max(when(col("country") == market, value))

    def difference_of_means(cents_col: str) -> Column:
        mean = ratio(cents_col, col("size") * 100)
        return get_market_value(first, mean) - get_market_value(second, mean)

    cents = (col("gmv") * 100).cast("long")
    users = user_gmv.filter(col("country").isin(*markets)).withColumn("cents", cents)
    return (
        resample_totals(users, "country", "cents", replicates, seed)
        .groupBy("replicate")
        .agg(
            get_market_value(first, col("size")).alias("first_users"),
            get_market_value(second, col("size")).alias("second_users"),
            difference_of_means("observed").alias("observed_difference"),
            difference_of_means("total").alias("difference"),
        )
    )
