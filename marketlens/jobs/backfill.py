"""Backfill missing clickstream events from the state tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from marketlens.operators.ordering import with_row_number
from marketlens.operators.reshape import union_by_name
from marketlens.plans.rules import (
    DISCOUNT_USED,
    ONBOARDING_STEPS,
    PROFILE_CREATED,
    REGISTERED,
)
from marketlens.sources.schema import DISCOUNTS, EVENTS, PROFILES, USERS
from marketlens.sources.store import new_batch_id, open_store
from marketlens.sources.tables import Source, read_table, read_tables


def event_log_backfill(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Backfill missing onboarding events from the state tables and return the added events.

    If the store has no event log, it is seeded with the deduplicated source log. The job is
    idempotent and never modifies existing events. Backfilled events get negative ids, which
    identifies them and avoids collisions with future tracker ids.
    """
    target = open_store(spark, store)
    batch = new_batch_id()
    target.seed(EVENTS.name, read_table(spark, source, EVENTS).distinct(), EVENTS.key)
    version = target.version(EVENTS.name)
    event_log = target.read(EVENTS.name)
    missing = _find_missing_events(
        *read_tables(spark, source, USERS, PROFILES, DISCOUNTS), event_log
    )
    min_event_id = event_log.agg(least(F.min("event_id"), lit(0))).scalar()
    numbered = with_row_number(missing, ["user_id", "event_type"], "position")
    backfilled = numbered.withColumn("event_id", min_event_id - col("position"))
    target.append(EVENTS.name, backfilled, batch, since=version)
    return target.read_batch(EVENTS.name, batch).select(*missing.columns, "event_id")


def _find_missing_events(
    users: DataFrame, profiles: DataFrame, discounts: DataFrame, event_log: DataFrame
) -> DataFrame:
    """Return known users' unlogged onboarding events with their earliest state-table timestamps."""
    event_sources = (
        (REGISTERED, users, "registered_at"),
        (PROFILE_CREATED, profiles.filter("has_pet_profile"), "updated_at"),
        (DISCOUNT_USED, discounts, "used_at"),
    )
    expected_events = [
        df.select(
            "user_id", lit(step).alias("event_type"), col(ts_column).alias("event_ts")
        )
        for step, df, ts_column in event_sources
    ]
    logged_events = event_log.filter(col("event_type").isin(*ONBOARDING_STEPS)).select(
        "user_id", "event_type", lit(True).alias("logged")
    )
    return (
        union_by_name([*expected_events, logged_events])
        .groupBy("user_id", "event_type")
        .agg(F.min("event_ts").alias("event_ts"), count("logged").alias("logged"))
        .filter(col("event_ts").isNotNull() & (col("logged") == 0))
        .join(users.select("user_id"), "user_id")
        .drop("logged")
    )
