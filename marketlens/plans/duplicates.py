"""Duplicate listing detection.

Text is matched after normalizing case and whitespace. The earliest listing in a group is the
original, with ties broken by lowest id, and every other listing counts as one duplicate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from marketlens.functions.text import fingerprint, has_content, normalize_text
from marketlens.operators.components import connected_components
from marketlens.operators.duplicates import earliest_id, with_original_id
from marketlens.operators.joins import skew_join
from marketlens.operators.reshape import union_by_name
from marketlens.plans.rules import is_active, title_key
from marketlens.sources.schema import LISTINGS
from marketlens.sources.tables import Source, read_table
from marketlens.workspace import materialize


def duplicate_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Map each listing to the original with the same title and flag the duplicates."""
    listings = read_table(spark, source, LISTINGS).select(
        "listing_id", "title", "created_at"
    )
    return with_original_id(listings, title_key(), "listing_id", "created_at").select(
        "listing_id",
        "original_id",
        (col("original_id") != col("listing_id")).alias("is_copy"),
    )


def duplicate_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicates and sellers per repeated title to distinguish spam from shared templates."""
    active_flag = coalesce(is_active().cast("int"), lit(0))
    original = F.min(struct("created_at", "listing_id", active_flag.alias("active")))
    return (
        read_table(spark, source, LISTINGS)
        .groupBy(normalize_text("title").alias("normalized_title"))
        .agg(
            original["listing_id"].alias("original_id"),
            count("*").alias("listings"),
            (count("*") - 1).alias("copies"),
            count_distinct("seller_id").alias("sellers"),
            (F.sum(active_flag) - original["active"]).alias("active_copies"),
        )
        .filter(col("copies") > 0)
    )


def duplicate_source_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Trace reposts and template copies to their source listing using connected components.

    Listings are linked transitively by matching title or description, so a repost is found even
    if both were edited in turn. Blank text never matches, and unlinked listings are omitted.
    """
    listings = read_table(spark, source, LISTINGS)
    edges = materialize(_build_shared_text_edges(listings))
    components = connected_components(edges.select("node", "other_node"))
    members = materialize(
        edges.join(components, "node", "left").select(
            "listing_id",
            "seller_id",
            "created_at",
            coalesce("component", "node").alias("group"),
        )
    )
    groups = members.groupBy("group").agg(
        earliest_id("listing_id", "created_at").alias("source_id"),
        count("*").alias("group_size"),
        count_distinct("seller_id").alias("group_sellers"),
    )
    return skew_join(members, groups, "group", "listing_id", "inner").select(
        "listing_id", "source_id", "group_size", "group_sellers"
    )


def _build_shared_text_edges(listings: DataFrame) -> DataFrame:
    """Return one row per listing with shared text, with the one or two graph nodes it links.

    Each shared text is a single node, identified by its lowest listing id. This avoids pairwise
    edges for a template with millions of copies: only listings with two shared texts connect nodes.
    """
    fingerprints = materialize(
        union_by_name(
            listings.filter(has_content(field)).select(
                "listing_id",
                "seller_id",
                "created_at",
                lit(index).alias("field"),
                fingerprint(field).alias("text"),
            )
            for index, field in enumerate(("title", "description"))
        )
    )
    shared_texts = (
        fingerprints.groupBy("text", "field")
        .agg(F.min("listing_id").alias("node"), count("*").alias("uses"))
        .filter(col("uses") > 1)
    )
    return (
        skew_join(fingerprints, shared_texts, ["text", "field"], "listing_id", "inner")
        .groupBy("listing_id", "seller_id", "created_at")
        .agg(F.min("node").alias("node"), F.max("node").alias("other_node"))
    )
