"""Bucketed warehouse tables in the Spark metastore, for data that is queried repeatedly."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schema import BOOKINGS, LISTINGS, USERS, WAREHOUSE_TABLES
from marketlens.sources.tables import Source, read_table

# Large parent tables that are joined on their primary key. Child tables are not bucketed: they
# are aggregated before joins, and a hot foreign key would skew a single bucket.
_BUCKETED_TABLES = (USERS, LISTINGS, BOOKINGS)


class Metastore:
    """A query source backed by one database in the session's metastore."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def load(self, source: Source, buckets: int) -> None:
        """Load a snapshot of the warehouse tables, which must not already exist in the database.

        Users, listings and bookings are bucketed here, so later joins by id do not shuffle them.
        """
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": self.database}
        )
        for table in WAREHOUSE_TABLES:
            df = read_table(self.spark, source, table)
            writer = df.write
            if table in _BUCKETED_TABLES:
                writer = df.repartition(buckets, table.key).write.bucketBy(
                    buckets, table.key
                )
            writer.saveAsTable(f"{self.database}.{table.name}", format="parquet")
