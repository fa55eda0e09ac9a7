"""Complaint and moderation backlog metrics. Redelivered complaints are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    when,
)

from marketlens.functions.numbers import percent, total
from marketlens.operators.joins import flag_matches
from marketlens.operators.ordering import with_row_number
from marketlens.plans.rollups import flag_duplicate_titles, with_complaints
from marketlens.plans.rules import is_open
from marketlens.sources.schema import COMPLAINTS, LISTINGS
from marketlens.sources.tables import Source, read_table, read_tables


def moderation_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and unresolved complaints by reason."""
    return (
        read_table(spark, source, COMPLAINTS)
        .select("log_id", "flag_reason", "resolved")
        .distinct()
        .groupBy("flag_reason")
        .agg(count("*").alias("complaints"), count_if(is_open()).alias("unresolved"))
        .withColumn("unresolved_pct", percent("unresolved", "complaints"))
    )


def moderation_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of listings with at least one complaint."""
    listings, complaints = read_tables(spark, source, LISTINGS, COMPLAINTS)
    return (
        flag_matches(listings, complaints, "listing_id", "moderated")
        .agg(
            count("*").alias("listings"),
            count_if("moderated").alias("moderated_listings"),
        )
        .withColumn("coverage_pct", percent("moderated_listings", "listings"))
    )


def complaints_by_duplicate(spark: SparkSession, source: Source) -> DataFrame:
    """Compare complaint rates for duplicate and non-duplicate listings.

    Equal rates suggest that duplicates go unnoticed.
    """
    listings, complaints = read_tables(spark, source, LISTINGS, COMPLAINTS)
    return complaint_rates(flag_duplicate_titles(listings), complaints)


def complaint_rates(flagged_listings: DataFrame, complaints: DataFrame) -> DataFrame:
    """Compute complaint counts and rates, grouped by the listings' existing `is_copy` flag."""
    return (
        with_complaints(flagged_listings, complaints)
        .groupBy("is_copy")
        .agg(
            count("*").alias("listings"),
            count_if(col("complaints") > 0).alias("complained_listings"),
            total("complaints").alias("complaints"),
        )
        .withColumn("complained_pct", percent("complained_listings", "listings"))
    )


def moderation_priority_queue(
    spark: SparkSession, source: Source, urgent_reason: str = "SCAM_RISK"
) -> DataFrame:
    """Rank listings with open complaints: `urgent_reason` first, then by oldest complaint."""
    listings, complaints = read_tables(spark, source, LISTINGS, COMPLAINTS)
    priority = when(col("flag_reason") == urgent_reason, 1).otherwise(2)
    backlog = (
        complaints.filter(is_open())
        .groupBy("listing_id")
        .agg(
            count_distinct("log_id").alias("open_complaints"),
            F.min(priority).alias("priority"),
            F.min("flagged_at").alias("oldest_flagged_at"),
        )
    )
    return with_row_number(
        listings.select("listing_id", "seller_id").join(backlog, "listing_id"),
        ["priority", asc_nulls_last("oldest_flagged_at"), "listing_id"],
        "queue_position",
    )
