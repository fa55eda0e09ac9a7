"""Readers for a query's input tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlens.sources.files import HadoopFileSystem
from marketlens.sources.schema import Table


class TableProvider(Protocol):
    """Any object that maps table names to DataFrames, such as a dict, a store or a database."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


# A query's data source. A path points to a folder containing `<table>.parquet` for each table.
Source = str | Path | TableProvider


class MissingColumnError(ValueError):
    """A source table is missing a required column."""


@dataclass(frozen=True)
class ColumnMappedSource:
    """Renames a source's columns. For each table, `names` maps source names to schema names."""

    spark: SparkSession
    source: Source
    names: Mapping[str, Mapping[str, str]]

    def __getitem__(self, name: str) -> DataFrame:
        df, column_mapping = read_raw(self.spark, self.source, name), self.names.get(
            name, {}
        )
        if missing_columns := sorted(set(column_mapping) - set(df.columns)):
            raise MissingColumnError(
                f"{name} has no column {', '.join(missing_columns)} to rename"
            )
        # Drop existing columns that would collide with a renamed column.
        df = df.drop(*(set(column_mapping.values()) - set(column_mapping)))
        return df.toDF(*(column_mapping.get(column, column) for column in df.columns))


def read_raw(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table as is, without enforcing a schema."""
    if isinstance(source, str | Path):
        return spark.read.parquet(f"{source}/{name}.parquet")
    return source[name]


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table with its declared schema, matching columns by name. No inference job runs.

    A missing required column raises `MissingColumnError`; a missing optional one gets its default.
    """
    if isinstance(source, str | Path):
        path = f"{table.name}.parquet"
        df = spark.read.schema(table.struct).parquet(f"{source}/{path}")
        source_columns = (
            HadoopFileSystem(spark, str(source)).parquet_columns(path) or table.columns
        )
    else:
        df = source[table.name]
        source_columns = df.columns
    missing_fields = [
        field
        for field in table.fields
        if field.name not in map(str.lower, source_columns)
    ]
    if missing_required := [field.name for field in missing_fields if field.required]:
        raise MissingColumnError(
            f"{table.name} lacks the required column {', '.join(missing_required)}"
        )
    if missing_fields:
        df = df.withColumns(
            {
                field.name: lit(field.default).cast(field.type)
                for field in missing_fields
            }
        )
    return (
        df if df.schema == table.struct else df.select(table.columns).to(table.struct)
    )


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, source, table) for table in tables]
