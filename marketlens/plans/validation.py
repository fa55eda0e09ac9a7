"""Validation of raw tables against the declared constraints before a load.

Files do not enforce key, not-null or length constraints, so each constraint type has its own
report. The listing feed is validated against the constraints of its target table, `listings`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, length, lit, when

from marketlens.functions.numbers import total
from marketlens.functions.parsing import parse_money
from marketlens.operators.constraints import conform, too_long
from marketlens.operators.reshape import (
    aggregate_and_unpivot,
    union_by_name,
    sum_by_key,
)
from marketlens.sources.schema import IMPORTS, LISTINGS, WAREHOUSE_TABLES, Table
from marketlens.sources.tables import Source, read_table
from marketlens.workspace import checkpoint

# Pairs of (table to validate, target table whose constraints apply).
_TABLES_TO_VALIDATE = (
    *((table, table) for table in WAREHOUSE_TABLES),
    (IMPORTS, LISTINGS),
)


def primary_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count null keys, duplicate keys and duplicate keys with conflicting rows in each table.

    The first pass reads only the key columns. Full rows are compared only for tables with
    duplicate keys, which avoids an unnecessary full scan and shuffle of wide tables.
    """
    keyed_dfs = {
        table.name: read_table(spark, source, table).withColumnRenamed(
            target.key, "key"
        )
        for table, target in _TABLES_TO_VALIDATE
    }
    has_key = col("key").isNotNull()
    row_count = col("count")
    summary = checkpoint(
        union_by_name(
            keyed_dfs[table.name]
            .groupBy("key")
            .count()
            .agg(
                lit(table.name).alias("table_name"),
                lit(target.key).alias("key_column"),
                total(row_count).alias("row_count"),
                total(when(~has_key, row_count)).alias("null_keys"),
                count_if(has_key & (row_count > 1)).alias("repeated_keys"),
                total(when(has_key, row_count - 1)).alias("surplus_rows"),
            )
            for table, target in _TABLES_TO_VALIDATE
        )
    )
    conflicts = lit(0).cast("long")
    for row in summary.filter(col("repeated_keys") > 0).take(len(_TABLES_TO_VALIDATE)):
        version_counts = (
            keyed_dfs[row.table_name].filter(has_key).distinct().groupBy("key").count()
        )
        conflict_count = version_counts.agg(count_if(row_count > 1)).scalar()
        conflicts = when(col("table_name") == row.table_name, conflict_count).otherwise(
            conflicts
        )
    return summary.withColumn("conflicting_keys", conflicts)


def foreign_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphan rows and distinct orphan values for each foreign key.

    All foreign keys referencing the same parent are checked in a single pre-aggregated shuffle.
    """
    parents = {
        field.parent for table in WAREHOUSE_TABLES for field in table.foreign_keys
    }
    return union_by_name(
        _count_orphans(spark, source, table)
        for table in WAREHOUSE_TABLES
        if table.name in parents
    )


def not_null_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in every required column, in one pass per table."""

    def count_nulls(table: Table, target: Table) -> DataFrame:
        rows = (
            {
                "table_name": table.name,
                "column_name": field.name,
                "row_count": count("*"),
                "null_rows": count_if(isnull(field.name)),
            }
            for field in target.required_fields
        )
        return aggregate_and_unpivot(read_table(spark, source, table), rows)

    report = union_by_name(
        count_nulls(table, target) for table, target in _TABLES_TO_VALIDATE
    )
    return report.withColumn("passed", col("null_rows") == 0)


def type_bounds_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count strings over their maximum length and feed prices that do not fit the money type."""

    def count_violations(table: Table, target: Table) -> DataFrame:
        violations = {field.name: too_long(field) for field in target.bounded_fields}
        if table is IMPORTS:
            violations["price"] = (
                col("price").isNotNull() & parse_money("price").isNull()
            )
        rows = (
            {
                "table_name": table.name,
                "column_name": name,
                "checked_values": count(name),
                "violations": count_if(condition),
                "max_length": F.max(length(name)),
            }
            for name, condition in violations.items()
        )
        return aggregate_and_unpivot(read_table(spark, source, table), rows)

    return union_by_name(
        count_violations(table, target)
        for table, target in _TABLES_TO_VALIDATE
        if target.bounded_fields
    )


def conform_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Cast the listing feed to the `listings` schema and flag rows that cannot be parsed.

    Exact duplicates are removed, and no row is rejected.
    """
    return conform(read_table(spark, source, IMPORTS).distinct(), LISTINGS).select(
        "import_id",
        *LISTINGS.columns,
        col("reject_reason").isNotNull().alias("unreadable"),
    )


def _count_orphans(spark: SparkSession, source: Source, parent: Table) -> DataFrame:
    def read_keys_with_counter(table: Table, column: str, count_col: str) -> DataFrame:
        keys = read_table(spark, source, table).select(col(column).alias("key"))
        return keys.filter(col("key").isNotNull()).withColumn(count_col, lit(1))

    def orphan_count(count_col: str) -> Column:
        return when(col("parents") == 0, col(count_col))

    foreign_keys = {
        f"{table.name}_{field.name}": (table, field.name)
        for table in WAREHOUSE_TABLES
        for field in table.foreign_keys
        if field.parent == parent.name
    }
    key_counts = sum_by_key(
        "key",
        read_keys_with_counter(parent, parent.key, "parents"),
        *(
            read_keys_with_counter(table, column, count_col)
            for count_col, (table, column) in foreign_keys.items()
        ),
    )
    rows = (
        {
            "table_name": table.name,
            "column_name": column,
            "parent_table": parent.name,
            "checked_rows": total(count_col),
            "orphan_rows": total(orphan_count(count_col)),
            "orphan_keys": count_if(orphan_count(count_col) > 0),
        }
        for count_col, (table, column) in foreign_keys.items()
    )
    return aggregate_and_unpivot(key_counts, rows)
