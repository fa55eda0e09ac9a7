"""Intermediate data, stored in the cluster's shared folder so that it survives executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="marketlens-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet for column pruning and accurate size statistics."""
    folder = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_by(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Materialize `rows` bucketed by `key`. Results with equal `buckets` join without a shuffle."""
    spark = rows.sparkSession
    table_name = f"marketlens_{uuid.uuid4().hex}"
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    # Bucketing requires a table. This one is external, so its files remain after DROP TABLE.
    rows.write.bucketBy(buckets, key).saveAsTable(
        table_name, "parquet", path=scratch_folder(spark, "rows"), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
