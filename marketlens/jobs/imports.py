"""Upsert the raw feed of new and updated listings into the stored catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when
from pyspark.sql.types import StructType

from marketlens.operators.constraints import conform, first_violation, split_rejects
from marketlens.sources.schema import IMPORTS, LISTINGS
from marketlens.sources.store import (
    TableStore,
    new_batch_id,
    open_store,
    quarantine_table_name,
)
from marketlens.sources.tables import Source, read_tables
from marketlens.workspace import materialize

# Tracks each listing's last applied feed version, so a late, older version cannot overwrite it.
VERSIONS_TABLE = "listing_versions"
_VERSION_SCHEMA = (
    "listing_id long, sent_at timestamp_ntz, import_id long, merge_action string"
)


def listing_import_upsert(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Upsert the feed into the stored catalog and return the catalog with a `merge_action` column.

    A listing is `inserted` or `updated` if its stored version came from this feed, and `kept`
    otherwise. If the store has no catalog, it is seeded from the source. Pass a `batch` id so that
    a retry resumes the same merge after a failure.
    """
    listings, feed = read_tables(spark, source, LISTINGS, IMPORTS)
    target = open_store(spark, store)
    target.seed(LISTINGS.name, listings, LISTINGS.key)
    merge_imports(feed, target, batch or new_batch_id())
    feed_versions = target.read(VERSIONS_TABLE).join(
        feed.select("import_id").distinct(), "import_id"
    )
    actions = feed_versions.select("listing_id", "merge_action")
    catalog = target.read(LISTINGS.name)
    return catalog.join(actions, "listing_id", "left").fillna({"merge_action": "kept"})


def merge_imports(feed: DataFrame, store: TableStore, batch: str) -> None:
    """Upsert each listing's latest valid version and quarantine invalid rows in their raw form.

    An update overwrites every column except the view count. Only changed listings are written,
    and replaying an already merged version is a no-op regardless of the batch id.
    """
    conformed = conform(feed.withColumn("raw", struct("*")), LISTINGS)
    valid, invalid = split_rejects(
        conformed.withColumn(
            "reject_reason", coalesce("reject_reason", first_violation(LISTINGS))
        )
    )
    rejects = invalid.select("raw.*", "reject_reason")
    quarantine_table = quarantine_table_name(IMPORTS.name)
    store.create(quarantine_table, rejects.schema)
    store.append(
        quarantine_table,
        rejects.distinct().join(store.read(quarantine_table), "import_id", "left_anti"),
        batch,
    )

    store.create(VERSIONS_TABLE, StructType.fromDDL(_VERSION_SCHEMA), "listing_id")
    read_versions = {
        name: store.version(name) for name in (LISTINGS.name, VERSIONS_TABLE)
    }
    changes = materialize(
        _compute_changes(
            valid,
            store.read(LISTINGS.name, before=batch),
            store.read(VERSIONS_TABLE, before=batch),
        )
    )
    for name, version in read_versions.items():
        store.upsert(name, changes, batch, version)


def _compute_changes(
    valid: DataFrame, catalog: DataFrame, versions: DataFrame
) -> DataFrame:
    version = struct("sent_at", "import_id")
    record = struct("sent_at", "import_id", *LISTINGS.columns[1:])
    existing_listings = catalog.select(
        "listing_id", col("view_count").alias("stored_views"), lit(True).alias("known")
    )
    is_existing = col("known")
    view_count = when(is_existing, col("stored_views")).otherwise(col("view_count"))
    return (
        valid.groupBy("listing_id")
        .agg(max_by(record, version).alias("newest"))
        .select("listing_id", "newest.*")
        .join(
            versions.select("listing_id", version.alias("applied")),
            "listing_id",
            "left",
        )
        .filter(isnull("applied") | (version > col("applied")))
        .join(existing_listings, "listing_id", "left")
        .withColumn("view_count", view_count)
        .withColumn("merge_action", when(is_existing, "updated").otherwise("inserted"))
        .drop("applied", "stored_views", "known")
    )
