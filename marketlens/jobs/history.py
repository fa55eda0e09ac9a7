"""Maintain booking status history (SCD Type 2) from a change feed with late and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from marketlens.operators.constraints import first_violation
from marketlens.operators.ordering import with_row_number
from marketlens.operators.reshape import union_by_name
from marketlens.sources.pruning import build_key_filter
from marketlens.sources.schema import BOOKINGS, STATUS_CHANGES
from marketlens.sources.store import (
    TableStore,
    new_batch_id,
    open_store,
    quarantine_table_name,
)
from marketlens.sources.tables import Source, read_tables
from marketlens.workspace import materialize

PERIODS_TABLE = "booking_status_periods"
_PERIOD_SCHEMA = (
    "booking_id long, period_no long, status string, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, period_key string"
)


def booking_status_history(
    spark: SparkSession, source: Source, store: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge status changes into the stored history and return every booking's status periods.

    The feed is split into `loads` batches by the hash of `change_id`. On a booking's latest
    period, `matches_booking` indicates whether its status matches the bookings table.
    """
    feed, bookings = read_tables(spark, source, STATUS_CHANGES, BOOKINGS)
    target = open_store(spark, store)
    for batch_index in range(loads):
        batch_changes = feed.filter(
            pmod(xxhash64("change_id"), lit(loads)) == batch_index
        )
        merge_status_changes(batch_changes, target, new_batch_id())
    periods = read_periods(target)
    status_matches = when(isnull("valid_to"), col("status").eqNullSafe(col("current")))
    current_statuses = bookings.select("booking_id", col("status").alias("current"))
    return periods.join(current_statuses, "booking_id", "left").select(
        *periods.columns, status_matches.alias("matches_booking")
    )


def merge_status_changes(feed: DataFrame, store: TableStore, batch: str) -> None:
    """Recompute periods for bookings with new changes and upsert the periods that differ.

    Changes with no status or timestamp are quarantined. The change log is written last, so a
    partially failed merge can be completed by retrying with the same or a new batch id.
    """
    log_table = STATUS_CHANGES.name
    quarantine_table = quarantine_table_name(STATUS_CHANGES.name)
    store.create(log_table, STATUS_CHANGES.struct, STATUS_CHANGES.key)
    store.create(quarantine_table, STATUS_CHANGES.struct.add("reject_reason", "string"))
    store.create(PERIODS_TABLE, StructType.fromDDL(_PERIOD_SCHEMA), "period_key")
    log_version = store.version(log_table)
    periods_version = store.version(PERIODS_TABLE)

    change_filter = build_key_filter(feed, "change_id")
    seen_ids = change_filter(
        union_by_name([store.read(log_table), store.read(quarantine_table)]).select(
            "change_id"
        )
    )
    new_changes = materialize(feed.distinct().join(seen_ids, "change_id", "left_anti"))
    new_changes = new_changes.withColumn(
        "reject_reason", first_violation(STATUS_CHANGES)
    )
    valid = new_changes.filter(isnull("reject_reason"))

    booking_filter = build_key_filter(valid, "booking_id")
    new_periods = build_status_periods(
        union_by_name([store.read(log_table, narrow=booking_filter), valid])
    )
    existing_periods = store.read(PERIODS_TABLE, narrow=booking_filter).select(
        new_periods.columns
    )
    # A late change can merge periods. Obsolete period numbers are stored as null-status tombstones.
    key_columns = ["booking_id", "period_no"]
    changed_periods = (
        new_periods.select(
            *key_columns, struct("status", "valid_from", "valid_to").alias("now")
        )
        .join(existing_periods, key_columns, "full")
        .filter(~col("now").eqNullSafe(struct("status", "valid_from", "valid_to")))
        .select(*key_columns, "now.*", concat_ws("/", *key_columns).alias("period_key"))
    )
    store.upsert(PERIODS_TABLE, changed_periods, batch, periods_version)
    store.append_checked(log_table, new_changes, batch, log_version)


def read_periods(store: TableStore) -> DataFrame:
    """Read stored periods, skipping tombstones. Each gives a booking's status over a time range."""
    return (
        store.read(PERIODS_TABLE).filter(col("status").isNotNull()).drop("period_key")
    )


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Collapse each booking's consecutive changes with the same status into periods.

    Timestamp ties are broken by the highest `change_id`. Adjacent rows are found by a self-join on
    row number instead of a window, so a heavily skewed booking is not processed by a single task.
    """
    sort_columns = ["booking_id", "valid_from"]
    deduplicated = changes.groupBy(
        "booking_id", col("status_changed_at").alias("valid_from")
    ).agg(max_by("status", "change_id").alias("status"))
    deduplicated = with_row_number(deduplicated, sort_columns, "position")
    previous = deduplicated.select(
        "booking_id", "status", (col("position") + 1).alias("position")
    )
    starts = deduplicated.join(
        previous, ["position", "booking_id", "status"], "left_anti"
    )
    starts = with_row_number(starts.drop("position"), sort_columns, "position")

    ends = starts.selectExpr(
        "booking_id", "position - 1 AS position", "valid_from AS valid_to"
    )
    min_positions = materialize(
        starts.groupBy("booking_id").agg(F.min("position").alias("first"))
    )
    period_no = (col("position") - col("first") + 1).alias("period_no")
    return (
        starts.join(ends, ["position", "booking_id"], "left")
        .join(min_positions, "booking_id")
        .select("booking_id", period_no, "status", "valid_from", "valid_to")
    )
