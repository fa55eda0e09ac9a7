"""Streaming detection of duplicate listing titles at submission time, before users report them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StructType

from marketlens.functions.text import fingerprint
from marketlens.operators.duplicates import earliest_id
from marketlens.operators.reshape import union_by_name
from marketlens.sources.files import HadoopFileSystem
from marketlens.sources.pruning import build_key_filter
from marketlens.sources.schema import IMPORTS, LISTINGS, TIMESTAMP, LONG, Field, Table
from marketlens.sources.store import TableStore, open_store
from marketlens.sources.tables import Source, read_table
from marketlens.streaming.job import StreamJob, cached

VERDICTS_TABLE = "duplicate_gate_verdicts"
_VERDICT_SCHEMA = (
    "import_id long, listing_id long, verdict string, original_id long, "
    "title_key binary, title_hash long"
)

# Staging table written by the first streaming query and read by the second.
_SUBMISSIONS = Table(
    "submissions",
    (
        Field("import_id", LONG),
        Field("listing_id", LONG),
        Field("sent_at", TIMESTAMP),
        Field("title_key", BinaryType()),
    ),
)


class DuplicateDetectionJob(StreamJob):
    """Classifies each new listing submission as `accepted`, `catalog_copy` or `import_copy`.

    Spark allows one streaming aggregation per query, and this job needs two. The first query keeps
    catalog IDs in state and filters out edits to those listings. It stages the remaining rows in
    the store for `_TitleDeduplicationJob`. The catalog is read only once, on the first run.
    """

    name = "duplicate_gate"
    inputs = (IMPORTS,)

    def __init__(self, store: TableStore, catalog: DataFrame):
        super().__init__(store)
        self._catalog_ids = catalog.select("listing_id", lit(True).alias("in_catalog"))
        self._verdicts = _TitleDeduplicationJob(store, catalog)
        self._handover = f"{store.root}/_streams/{self.name}_handover"
        HadoopFileSystem(self.spark, self._handover).make_folder(_SUBMISSIONS.name)

    def transform(self, imports: DataFrame) -> DataFrame:
        incoming_df = imports.dropna(subset=["title", "listing_id"]).select(
            "import_id",
            "listing_id",
            "sent_at",
            fingerprint("title").alias("title_key"),
        )
        catalog_flags = (
            union_by_name([self.initial_state(lambda: self._catalog_ids), incoming_df])
            .groupBy("listing_id")
            .agg(F.max("in_catalog").alias("in_catalog"))
        )
        return union_by_name([catalog_flags, incoming_df])

    def write_batch(self, rows: DataFrame, batch: str) -> None:
        with cached(rows):
            existing_ids = rows.filter("in_catalog").select("listing_id")
            incoming_df = rows.filter(col("title_key").isNotNull()).select(
                _SUBMISSIONS.columns
            )
            # A retried batch stages its rows twice, but the duplicates do not affect any verdict.
            submissions = incoming_df.join(
                existing_ids, "listing_id", "left_anti"
            ).distinct()
            submissions.write.parquet(
                f"{self._handover}/{_SUBMISSIONS.name}", mode="append"
            )

    def start(
        self, inbox: str, files_per_batch: int = 1000, **trigger_options: object
    ) -> list[StreamingQuery]:
        upstream_queries = super().start(inbox, files_per_batch, **trigger_options)
        return upstream_queries + self._verdicts.start(
            self._handover, files_per_batch, **trigger_options
        )

    def catch_up(self, inbox: str, files_per_batch: int = 1000) -> None:
        super().catch_up(inbox, files_per_batch)
        self._verdicts.catch_up(self._handover, files_per_batch)

    def result(self) -> DataFrame:
        return self._verdicts.result()


class _TitleDeduplicationJob(StreamJob):
    """Tracks each title's owner in state: its first catalog listing, else its earliest submission.

    If a late-arriving submission predates the owning submission, it becomes the new owner, and
    only that title's stored verdicts are read and recomputed.
    """

    name = "duplicate_gate_titles"
    inputs = (_SUBMISSIONS,)

    def __init__(self, store: TableStore, catalog: DataFrame):
        super().__init__(store)
        store.create(
            VERDICTS_TABLE,
            StructType.fromDDL(_VERDICT_SCHEMA),
            "import_id",
            "title_hash",
        )
        self._catalog_owners = catalog.groupBy(
            fingerprint("title").alias("title_key")
        ).agg(earliest_id("listing_id", "created_at").alias("listing_id"))

    def transform(self, submissions: DataFrame) -> DataFrame:
        # Catalog listings have a null `sent_at`. Nulls sort first, so they precede all submissions.
        owners = (
            union_by_name(
                [self.initial_state(lambda: self._catalog_owners), submissions]
            )
            .groupBy("title_key")
            .agg(
                F.min(_submission_sort_key()).alias("owner"), count("*").alias("claims")
            )
        )
        return union_by_name([owners, submissions])

    def write_batch(self, rows: DataFrame, batch: str) -> None:
        with cached(rows.withColumn("title_hash", xxhash64("title_key"))) as rows:
            owners = rows.filter(col("claims").isNotNull()).select("title_key", "owner")
            is_incoming = col("claims").isNull()
            reassigned_titles = (
                rows.groupBy("title_key", "title_hash")
                .agg(
                    (
                        F.min("owner")
                        == F.min(when(is_incoming, _submission_sort_key()))
                    ).alias("owner_arrived"),
                    (F.max("claims") > count_if(is_incoming)).alias("had_claims"),
                )
                .filter("owner_arrived AND had_claims")
            )
            stale_verdicts = self.store.read(
                VERDICTS_TABLE, narrow=build_key_filter(reassigned_titles, "title_hash")
            )
            columns = ["import_id", "listing_id", "title_key", "title_hash"]
            submissions = stale_verdicts.select(columns).union(
                rows.filter(is_incoming).select(columns)
            )
            self.store.upsert(
                VERDICTS_TABLE, _with_verdict(submissions.distinct(), owners), batch
            )

    def result(self) -> DataFrame:
        return self.store.read(VERDICTS_TABLE).drop("title_key", "title_hash")


def stream_duplicate_gate(spark: SparkSession, source: Source) -> DataFrame:
    """Replay listing imports through the job and return each submission's final verdict."""
    return DuplicateDetectionJob(
        open_store(spark), read_table(spark, source, LISTINGS)
    ).replay(source)


def _submission_sort_key() -> Column:
    return struct("sent_at", "import_id", "listing_id")


def _with_verdict(submissions: DataFrame, owners: DataFrame) -> DataFrame:
    original_id = col("owner.listing_id")
    verdict = (
        when(isnull("owner.import_id"), "catalog_copy")
        .when(original_id == col("listing_id"), "accepted")
        .otherwise("import_copy")
    )
    joined_df = submissions.join(owners, "title_key")
    return joined_df.withColumns({"verdict": verdict, "original_id": original_id})
