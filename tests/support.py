"""Test helpers for creating small DataFrames and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.operators.joins import ROWS_PER_SALT_BUCKET_KEY
from marketlens.sources.schema import TABLES

# Force large-data plans on small tables: no auto broadcast, no partition coalescing, salted keys.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_SALT_BUCKET_KEY: "5",
}

_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


@contextmanager
def session_settings(spark, settings):
    """Apply Spark SQL settings and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def measured(spark):
    """Yield a dict populated on exit with the block's job count, rows read and bytes shuffled."""
    scala_sc = spark.sparkContext._jsc.sc()
    metrics = {}
    first_job_id = scala_sc.dagScheduler().numTotalJobs()
    yield metrics
    scala_sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = range(first_job_id, scala_sc.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job in map(tracker.getJobInfo, job_ids)
        if job
        for stage_id in job.stageIds
    }
    stages = []
    for stage_id in stage_ids:
        try:
            stages.append(scala_sc.statusStore().lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            # In long sessions Spark evicts skipped stages first, even recent ones. They did no work.
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise
    metrics["jobs"] = len(job_ids)
    metrics["rows_read"] = sum(stage.inputRecords() for stage in stages)
    metrics["bytes_shuffled"] = sum(stage.shuffleWriteBytes() for stage in stages)


def create_df(spark, schema, rows):
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_physical_plan(df):
    """Return the formatted physical plan of a DataFrame."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def collect_by_key(df, key):
    """Collect rows into a dict indexed by the `key` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is repeated"
    return rows_by_key


def collect_rows(df, *columns):
    """Collect rows as sorted tuples, optionally selecting only `columns`."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    """Sort rows with nulls last. Floats only break ties, as they are subject to rounding error."""

    def sort_key(row):
        exact_values = [None if isinstance(value, float) else value for value in row]
        return [(value is None, value) for value in (*exact_values, *row)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match `sql` run in DuckDB over `data_dir`."""
    with duckdb.connect() as conn:
        for name in {
            *TABLES,
            *(path.stem for path in Path(data_dir).glob("*.parquet")),
        }:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected_schema = [
            column[:2] for column in conn.execute(f"DESCRIBE {sql}").fetchall()
        ]
        expected_rows = conn.execute(sql).fetchall()
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    assert_same_rows(df.collect(), expected_rows)


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
