"""Partition the catalog into searchable, archived and removed listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from marketlens.operators.duplicates import with_original_id
from marketlens.plans.rollups import flag_booked
from marketlens.plans.rules import (
    STALE_AFTER_DAYS,
    is_inactive,
    is_stale_candidate,
    max_timestamp,
    title_key,
)
from marketlens.sources.schema import BOOKINGS, LISTINGS
from marketlens.sources.store import TableStore, open_store
from marketlens.sources.tables import Source, read_tables

CLEANED_CATALOG = "cleaned_catalog"
SEARCH_CATALOG = "search_catalog"
ARCHIVE = "archive"
REMOVED = "removed"


def catalog_cleanup(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Write the search catalog, archive and removed listings, and return each listing's action.

    The three outputs are partitions of one table, so they are written in a single pass and replaced
    atomically on a rerun. Readers always see each listing in exactly one partition.
    """
    listings, bookings = read_tables(spark, source, LISTINGS, BOOKINGS)
    action = col("action")
    output = (
        when(action == "keep", SEARCH_CATALOG)
        .when(action == "archive", ARCHIVE)
        .otherwise(REMOVED)
    )
    classified = with_cleanup_action(listings, bookings, stale_after_days)
    target = open_store(spark, store)
    target.replace(
        CLEANED_CATALOG,
        classified.withColumn("output", output),
        partition_by=["output"],
    )
    return target.read(CLEANED_CATALOG).select("listing_id", "action", "original_id")


def read_output(store: TableStore, output: str) -> DataFrame:
    """Read one cleanup output with all listing columns. Partition pruning skips the others."""
    return store.read(CLEANED_CATALOG).filter(col("output") == output).drop("output")


def with_cleanup_action(
    listings: DataFrame, bookings: DataFrame, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Add the first `action` that applies: remove, drop_copy (with `original_id`), archive, keep.

    Inactive listings are excluded before deduplication, so a repost of a withdrawn listing
    stays in the catalog.
    """
    active_listings = listings.filter(~is_inactive()).select(
        "listing_id", "title", "created_at"
    )
    duplicates = (
        with_original_id(active_listings, title_key(), "listing_id", "created_at")
        .filter(col("original_id") != col("listing_id"))
        .select("listing_id", "original_id")
    )
    is_stale = is_stale_candidate(
        max_timestamp(listings, "created_at"), stale_after_days
    ) & ~col("booked")
    action = (
        when(is_inactive(), "remove")
        .when(col("original_id").isNotNull(), "drop_copy")
        .when(is_stale, "archive")
        .otherwise("keep")
    )
    return flag_booked(
        listings.join(duplicates, "listing_id", "left"), bookings
    ).select(*listings.columns, action.alias("action"), "original_id")
