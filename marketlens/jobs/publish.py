"""Publish the listing fact table used by downstream metrics."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.facts import listing_summary
from marketlens.sources.schema import LISTINGS
from marketlens.sources.store import open_store
from marketlens.sources.tables import Source, read_table

LISTING_FACT = "listing_fact"


class GrainError(ValueError):
    """Raised when a table violates its grain of one row per listing."""


def listing_fact_publish(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Publish one row per listing with its bookings, deals, spend and complaints.

    The existing table is replaced only if the new row count matches the number of listings. Join
    fan-out from a duplicate user, city or category would otherwise inflate downstream metrics.
    """
    expected_count = read_table(spark, source, LISTINGS).count()

    def check_grain(staged_df: DataFrame) -> None:
        if (actual_count := staged_df.count()) != expected_count:
            raise GrainError(
                f"{LISTING_FACT} has {actual_count} rows for {expected_count} listings"
            )

    target = open_store(spark, store)
    target.replace(LISTING_FACT, listing_summary(spark, source), audit=check_grain)
    return target.read(LISTING_FACT)
