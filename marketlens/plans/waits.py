"""Moderation response times and booking cancellation timing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from marketlens.functions.numbers import to_money, sum_money, percent
from marketlens.functions.times import elapsed_hours
from marketlens.operators.percentiles import aggregate_with_percentiles
from marketlens.operators.reshape import unpivot
from marketlens.plans.rules import is_cancelled, is_confirmed, is_open, max_timestamp
from marketlens.sources.schema import BOOKINGS, COMPLAINTS, RESOLUTIONS, STATUS_CHANGES
from marketlens.sources.tables import Source, read_tables

# Cancellation delay buckets and their exclusive upper bounds, in hours.
_DELAY_BUCKETS = {
    "before_booking": 0,
    "under_1h": 1,
    "1h_to_6h": 6,
    "6h_to_24h": 24,
    "24h_to_72h": 72,
    "72h_or_more": float("inf"),
}


def moderation_response_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return wait times by complaint reason, to show whether suspected fraud is handled sooner.

    A resolved complaint's wait ends at its first resolution at or after `flagged_at`; without
    one it counts as untimed. Open complaints are aged as of the latest timestamp in the data and
    included in the `within_24h_pct` denominator, so that a reason whose complaints are never
    resolved does not appear fast.
    """
    complaints, resolutions = read_tables(spark, source, COMPLAINTS, RESOLUTIONS)
    as_of = greatest(
        max_timestamp(complaints, "flagged_at"),
        max_timestamp(resolutions, "resolved_at"),
    )
    complaints = complaints.drop("listing_id").distinct()
    first_resolutions = (
        resolutions.join(complaints.filter(~is_open()), "log_id")
        .filter(col("resolved_at") >= col("flagged_at"))
        .groupBy("log_id")
        .agg(F.min("resolved_at").alias("closed_at"))
    )
    wait_times = complaints.join(first_resolutions, "log_id", "left").select(
        "flag_reason",
        is_open().alias("open"),
        elapsed_hours("flagged_at", "closed_at").alias("wait"),
        when(is_open(), elapsed_hours("flagged_at", as_of)).alias("age"),
    )
    counts = {
        "complaints": F.count("*"),
        "open_complaints": count_if("open"),
        "untimed_complaints": count_if(~col("open") & isnull("wait")),
        "timed_complaints": F.count("wait"),
    }
    wait_percentiles = {
        "median_wait_hours": ("wait", 0.5),
        "p90_wait_hours": ("wait", 0.9),
    }
    return aggregate_with_percentiles(
        wait_times,
        ["flag_reason"],
        {**wait_percentiles, "median_open_hours": ("age", 0.5)},
        *(count.alias(name) for name, count in counts.items()),
        percent(count_if(col("wait") <= 24), F.count("*")).alias("within_24h_pct"),
    ).select(
        "flag_reason", *counts, *wait_percentiles, "within_24h_pct", "median_open_hours"
    )


def booking_cancellation_timing(spark: SparkSession, source: Source) -> DataFrame:
    """Bucket cancelled bookings by hours from booking to last cancellation, with a total row.

    Quick cancellations suggest form entry errors, while those after confirmation suggest that
    the seller or buyer backed out. All eight rows are returned, even for empty buckets.
    """
    bookings, status_changes = read_tables(spark, source, BOOKINGS, STATUS_CHANGES)
    status_times = status_changes.groupBy("booking_id").agg(
        F.max(when(is_cancelled(), col("status_changed_at"))).alias("cancelled_at"),
        F.min(when(is_confirmed(), col("status_changed_at"))).alias("confirmed_at"),
    )
    delay = elapsed_hours("booked_at", "cancelled_at")
    bucket_cases = (
        when(col("delay") < limit, name) for name, limit in _DELAY_BUCKETS.items()
    )
    bucket_and_total = array(coalesce(*bucket_cases, lit("unknown")), lit("all"))
    cancellations = (
        bookings.filter(is_cancelled())
        .join(status_times, "booking_id", "left")
        .select(
            "booking_fee",
            delay.alias("delay"),
            expr("confirmed_at < cancelled_at AS late"),
        )
        .withColumn("bucket", explode(bucket_and_total))
    )
    bucket_stats = aggregate_with_percentiles(
        cancellations,
        ["bucket"],
        {"median_hours": ("delay", 0.5)},
        F.count("*").alias("cancellations"),
        count_if("late").alias("after_confirmation"),
        sum_money("booking_fee").alias("fees"),
    )
    names = enumerate([*_DELAY_BUCKETS, "unknown", "all"], start=1)
    buckets = unpivot(
        spark.range(1), ({"bucket_no": i, "bucket": name} for i, name in names)
    )
    # The window covers only the eight output rows, of which the total has the largest count.
    total_cancellations = F.max("cancellations").over(Window.orderBy(desc("bucket_no")))
    return (
        buckets.join(bucket_stats, "bucket", "left")
        .fillna(0, ["cancellations", "after_confirmation"])
        .select(
            "bucket_no",
            "bucket",
            "cancellations",
            percent("cancellations", total_cancellations).alias("share_pct"),
            "after_confirmation",
            to_money("fees").alias("fees"),
            "median_hours",
        )
    )
