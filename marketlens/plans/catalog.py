"""Catalog quality: stale listings, penalty scores and samples for inspection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit

from marketlens.functions.numbers import percent
from marketlens.functions.times import elapsed_days
from marketlens.operators.joins import flag_matches
from marketlens.operators.sampling import sample_by_id
from marketlens.plans.rollups import flag_booked, flag_duplicate_titles
from marketlens.plans.rules import (
    STALE_AFTER_DAYS,
    is_active,
    is_inactive,
    is_stale_candidate,
    is_open,
    is_unviewed,
    max_timestamp,
)
from marketlens.sources.schema import BOOKINGS, COMPLAINTS, LISTINGS
from marketlens.sources.tables import Source, read_table, read_tables

# Points deducted from a listing's score for each catalog problem.
MAX_SCORE = 100
PENALTIES = {
    "duplicate": 40,
    "inactive": 25,
    "no_views": 20,
    "open_complaint": 20,
    "stale": 15,
}


def stale_listings(
    spark: SparkSession, source: Source, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return active, never-booked listings past the age threshold, as of the latest listing."""
    listings, bookings = read_tables(spark, source, LISTINGS, BOOKINGS)
    as_of = max_timestamp(listings, "created_at")
    return (
        listings.filter(is_stale_candidate(as_of, stale_after_days))
        .join(bookings.select("listing_id").distinct(), "listing_id", "left_anti")
        .select(
            "listing_id",
            "seller_id",
            "created_at",
            elapsed_days("created_at", as_of).alias("age_days"),
        )
    )


def listing_quality_score(
    spark: SparkSession,
    source: Source,
    penalties: Mapping[str, int] = PENALTIES,
    stale_after_days: int = STALE_AFTER_DAYS,
    max_views: int = 0,
) -> DataFrame:
    """Return five problem flags per listing and a score of 100 minus the applicable penalties."""
    listings, bookings, complaints = read_tables(
        spark, source, LISTINGS, BOOKINGS, COMPLAINTS
    )
    flagged = flag_booked(flag_duplicate_titles(listings), bookings)
    flagged = flag_matches(
        flagged, complaints.filter(is_open()), "listing_id", "open_complaint"
    )
    is_stale = is_stale_candidate(
        max_timestamp(listings, "created_at"), stale_after_days
    ) & ~col("booked")
    penalty = sum(
        col(problem).cast("int") * points for problem, points in penalties.items()
    )
    return flagged.select(
        "listing_id",
        col("is_copy").alias("duplicate"),
        is_inactive().alias("inactive"),
        is_unviewed(max_views).alias("no_views"),
        "open_complaint",
        coalesce(is_stale, lit(False)).alias("stale"),
    ).withColumn("score", lit(MAX_SCORE) - penalty)


def catalog_problem_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of listings with each quality problem, and with any."""
    return summarize_problems(listing_quality_score(spark, source))


def summarize_problems(scores: DataFrame) -> DataFrame:
    """Count scored listings per problem flag. Problems overlap, so `any` is not their sum."""
    counts = scores.agg(
        count("*").alias("catalog"),
        *(count_if(problem).alias(problem) for problem in PENALTIES),
        count_if(greatest(*PENALTIES)).alias("any"),
    )
    return counts.unpivot("catalog", None, "problem", "listings").select(
        "problem", "listings", percent("listings", "catalog").alias("share_pct")
    )


def active_listing_sample(
    spark: SparkSession, source: Source, fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of active listings for experiments or manual review."""
    active_listings = read_table(spark, source, LISTINGS).filter(is_active())
    return sample_by_id(active_listings, "listing_id", fraction, seed).select(
        "listing_id", "seller_id", "category_id", "city_id"
    )
