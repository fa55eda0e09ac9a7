"""Load an extract whose column names may differ from the declared schema."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from marketlens.sources.schema import Table
from marketlens.sources.store import TableStore, new_batch_id
from marketlens.sources.tables import ColumnMappedSource, Source, read_raw, read_table


def load_extract(
    source: Source,
    table: Table,
    store: TableStore,
    column_mapping: Mapping[str, str] | None = None,
    target_table: str | None = None,
    batch: str | None = None,
) -> None:
    """Append source rows unchanged to `target_table`, using the declared column names.

    `column_mapping` maps source column names to declared names, and `target_table` defaults to
    `table.name`. Missing optional columns get their default values. A missing required column
    raises `MissingColumnError` before anything is written.
    """
    df = read_table(
        store.spark,
        ColumnMappedSource(store.spark, source, {table.name: column_mapping or {}}),
        table,
    )
    store.create(target_table or table.name, table.struct, table.key)
    store.append(target_table or table.name, df, batch or new_batch_id())


def resolve_column_mapping(
    spark: SparkSession,
    source: Source,
    table: Table,
    column_mapping: Mapping[str, str] | None = None,
) -> dict[str, str | None]:
    """Map each declared column to the source column that `load_extract` would read it from."""
    column_mapping = column_mapping or {}
    columns = sorted(
        read_raw(spark, source, table.name).columns, key=column_mapping.__contains__
    )
    target_to_source = {
        column_mapping.get(column, column).lower(): column for column in columns
    }
    return {column: target_to_source.get(column) for column in table.columns}
