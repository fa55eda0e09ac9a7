"""Streaming ingestion of the clickstream into a validated event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct, when

from marketlens.functions.times import to_day
from marketlens.operators.constraints import first_violation
from marketlens.operators.reshape import union_by_name
from marketlens.sources.schema import EVENTS
from marketlens.sources.store import TableStore, open_store, quarantine_table_name
from marketlens.sources.tables import Source
from marketlens.streaming.job import StreamJob, cached

EVENTS_TABLE = EVENTS.name
QUARANTINE_TABLE = quarantine_table_name(EVENTS_TABLE)


class ClickstreamIngestJob(StreamJob):
    """Deduplicates events by ID, stores the valid ones and quarantines the rest.

    The state holds a delivery count per event, seeded from the events already stored. An event is
    new if all its deliveries are in the current micro-batch. Unlike `dropDuplicates`, this uses
    partial aggregation, so a heavily redelivered event does not cause task skew.
    """

    name = "clickstream_ingest"
    inputs = (EVENTS,)

    def __init__(self, store: TableStore):
        super().__init__(store)
        store.create(EVENTS_TABLE, EVENTS.struct, EVENTS.key)
        store.create(QUARANTINE_TABLE, EVENTS.struct.add("reject_reason", "string"))

    def transform(self, events: DataFrame) -> DataFrame:
        def read_stored_ids() -> DataFrame:
            return union_by_name(
                [self.store.read(EVENTS_TABLE), self.store.read(QUARANTINE_TABLE)]
            ).select("event_id")

        delivery_counts = (
            union_by_name([self.initial_state(read_stored_ids), events])
            .groupBy("event_id")
            .count()
        )
        return union_by_name(
            [delivery_counts, events.select("event_id", struct("*").alias("event"))]
        )

    def write_batch(self, rows: DataFrame, batch: str) -> None:
        is_new = F.max("count") == count("event")
        new_events = (
            rows.groupBy("event_id")
            .agg(when(is_new, F.max("event")).alias("event"))
            .dropna()
        )
        with cached(new_events.select("event.*")) as events:
            validated_events = events.withColumn(
                "reject_reason", first_violation(EVENTS)
            )
            self.store.append_checked(
                EVENTS_TABLE, validated_events, batch, self.store.version(EVENTS_TABLE)
            )

    def result(self) -> DataFrame:
        return (
            self.store.read(EVENTS_TABLE)
            .groupBy(to_day("event_ts").alias("event_date"), "event_type")
            .agg(
                count("*").alias("events"),
                count_distinct("user_id").alias("users"),
                F.min("event_ts").alias("first_ts"),
                F.max("event_ts").alias("last_ts"),
            )
        )


def stream_clickstream_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the clickstream through the ingest job and count stored events by day and type."""
    return ClickstreamIngestJob(open_store(spark)).replay(source)
