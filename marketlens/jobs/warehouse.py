"""Load raw extracts into a typed warehouse, enforcing unique keys and referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from marketlens.jobs.parallel import run_parents_first
from marketlens.jobs.repeats import NewRows, without_repeats
from marketlens.operators.constraints import (
    LENGTH,
    NULL,
    ORPHAN,
    first_violation,
    reason,
)
from marketlens.operators.joins import flag_matches
from marketlens.operators.reshape import union_by_name, sum_by_key
from marketlens.sources.schema import TABLES, Field, Table
from marketlens.sources.store import (
    TableStore,
    new_batch_id,
    open_store,
    quarantine_table_name,
)
from marketlens.sources.tables import Source, read_table
from marketlens.workspace import materialize


def warehouse_load(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Append the eleven tables to a warehouse, parents first, and return reconciliation counts.

    A row is quarantined for its first violation: a null in a required column, a string that is too
    long, or a foreign key without a loaded parent, so rejections cascade. Values are never changed.
    Rows already in the warehouse count as duplicates, and conflicting rows with the same key abort
    the load before that table is written. Pass a `batch` id to make reruns idempotent: they skip
    committed writes and report the same counts as a first run.
    """
    target, batch = open_store(spark, store), batch or new_batch_id()
    deduplicated: dict[Table, tuple[int, NewRows]] = {}

    def deduplicate_table(table: Table) -> None:
        raw_df = read_table(spark, source, table)
        target.create(table.name, table.struct, table.key)
        version = target.version(table.name)
        existing_df = target.read(table.name, before=batch) if version else None
        deduplicated[table] = version, without_repeats(raw_df, table, existing_df)

    def load_table(table: Table) -> DataFrame:
        version, new_rows = deduplicated[table]
        if not target.has_batch(table.name, batch):
            checked_df = _with_reject_reason(new_rows, table, target)
            target.append_checked(table.name, checked_df, batch, version)
        return _build_load_metrics(new_rows, table, target, batch)

    return sum_by_key(
        "table_name", *run_parents_first(spark, load_table, deduplicate_table)
    )


def _with_reject_reason(
    new_rows: NewRows, table: Table, store: TableStore
) -> DataFrame:
    """Add a `reject_reason` column with each row's first constraint violation.

    Orphaned foreign keys are computed from the key columns alone and materialized. The result is
    usually small enough to broadcast, which avoids shuffling the wide rows.
    """

    def find_orphan_keys(field: Field) -> DataFrame:
        parent_keys_df = (
            store.read(field.parent).select(TABLES[field.parent].key).toDF(field.name)
        )
        in_range_df = parent_keys_df.filter(
            col(field.name).between(*new_rows.ranges[field.name])
        )
        child_keys_df = flag_matches(
            new_rows.rows.select(field.name).distinct(),
            in_range_df,
            field.name,
            "found",
        )
        return child_keys_df.filter("NOT found").drop("found")

    checked_df = new_rows.rows.withColumn("reject_reason", first_violation(table))
    if not table.foreign_keys:
        return checked_df
    orphan_keys_df = materialize(
        union_by_name(map(find_orphan_keys, table.foreign_keys))
    )
    for field in table.foreign_keys:
        orphan_flags_df = orphan_keys_df.select(
            field.name, lit(True).alias("is_orphan")
        )
        reject_reason = coalesce(
            "reject_reason", reason(ORPHAN, field, col("is_orphan"))
        )
        checked_df = checked_df.join(orphan_flags_df, field.name, "left").select(
            *table.columns, reject_reason.alias("reject_reason")
        )
    return checked_df


def _build_load_metrics(
    new_rows: NewRows, table: Table, store: TableStore, batch: str
) -> DataFrame:
    """Return the partial counts that are summed into a table's row of the load report."""
    rejection_flags = (
        col("reject_reason").startswith(violation).alias(f"rejected_{violation}")
        for violation in (NULL, LENGTH, ORPHAN)
    )
    metric_dfs = [
        store.spark.range(0, 1, numPartitions=1).select(
            lit(new_rows.read).alias("rows_read"),
            lit(new_rows.repeated).alias("rows_repeated"),
        ),
        store.read_batch(quarantine_table_name(table.name), batch).select(
            *rejection_flags
        ),
        store.read_batch(table.name, batch).select(lit(1).alias("rows_loaded")),
    ]
    return union_by_name(metric_dfs).withColumn("table_name", lit(table.name))
