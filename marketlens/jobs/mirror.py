"""Resumable load that copies raw extracts into a table store without transforming them."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlens.jobs.repeats import without_repeats
from marketlens.operators.reshape import unpivot, union_by_name
from marketlens.sources.schema import LISTINGS, WAREHOUSE_TABLES, Table
from marketlens.sources.store import TableStore, open_store
from marketlens.sources.tables import Source, read_table


class LoadCancelledError(Exception):
    """Raised when a load is cancelled before the current table is committed."""


def mirror_tables(
    source: Source,
    store: TableStore,
    batch: str,
    audit: Callable[[Table, DataFrame], None] | None = None,
) -> None:
    """Deduplicate and append each warehouse table in order, without rejecting or modifying rows.

    Tables already committed for `batch` are skipped without being read. `audit` is called on each
    table's written rows before the commit, and can abort the load by raising.
    """
    for table in WAREHOUSE_TABLES:
        store.create(table.name, table.struct, table.key)
    for table in WAREHOUSE_TABLES:
        if store.has_batch(table.name, batch):
            continue
        version = store.version(table.name)
        existing_df = store.read(table.name) if version else None
        new_rows = without_repeats(
            read_table(store.spark, source, table), table, existing_df, unique=False
        )
        store.append(
            table.name, new_rows.rows, batch, audit and partial(audit, table), version
        )


def warehouse_load_resume(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    stop_in: str = LISTINGS.name,
) -> DataFrame:
    """Simulate failure recovery on a file system: cancel a load, resume it, then rerun it.

    The first run is cancelled with the files of `stop_in` written but not committed. Returns each
    table's committed row count after each of the three runs, and the run that loaded it.
    """
    root = open_store(spark, store).root
    batch = "rehearsal"

    def cancel_before_commit(table: Table, staged_df: DataFrame) -> None:
        if table.name == stop_in:
            raise LoadCancelledError(table.name)

    runs = {
        "rows_after_stop": cancel_before_commit,
        "rows_after_resume": None,
        "rows_after_repeat": None,
    }
    loaded_in_run, row_counts = {}, {}
    for run_number, (column, audit) in enumerate(runs.items(), start=1):
        # Reopen the store so that each run sees only the state persisted by earlier runs.
        target = TableStore(spark, root)
        with suppress(LoadCancelledError):
            mirror_tables(source, target, batch, audit)
        row_counts[column] = _get_row_counts(target)
        for table in WAREHOUSE_TABLES:
            if target.has_batch(table.name, batch):
                loaded_in_run.setdefault(table.name, run_number)

    rows = (
        {
            "table_name": table.name,
            "load_order": load_order,
            "loaded_in_run": loaded_in_run[table.name],
            **{
                column: lit(row_counts[column].get(table.name, 0)).cast("long")
                for column in runs
            },
        }
        for load_order, table in enumerate(WAREHOUSE_TABLES, start=1)
    )
    return unpivot(spark.range(1), rows)


def _get_row_counts(store: TableStore) -> dict[str, int]:
    """Return the committed row count of each non-empty table."""
    name_dfs = (
        store.read(table.name).select(lit(table.name).alias("name"))
        for table in WAREHOUSE_TABLES
    )
    return dict(union_by_name(name_dfs).groupBy("name").count().collect())
