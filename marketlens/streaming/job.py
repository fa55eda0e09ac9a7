"""Base class for streaming jobs: file sources, checkpointing and exactly-once writes."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from marketlens.sources.files import HadoopFileSystem
from marketlens.sources.schema import Table
from marketlens.sources.store import TableStore, new_batch_id
from marketlens.sources.tables import Source, read_table
from marketlens.workspace import checkpoint, scratch_folder


class StreamJob(ABC):
    """A job that reads Parquet files as they land in `<inbox>/<table>/` and updates a store.

    Spark may retry a micro-batch after a failure. The retry uses the same batch ID, so the store
    skips writes that were already committed. The checkpoint is kept inside the store because
    neither is valid without the other.
    """

    name: str
    inputs: tuple[Table, ...]

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark
        self._checkpoint = f"{store.root}/_streams/{self.name}"

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from one stream per input table."""

    @abstractmethod
    def write_batch(self, rows: DataFrame, batch: str) -> None:
        """Apply one micro-batch of the plan's output to the store."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the store."""

    def start(
        self, inbox: str, files_per_batch: int = 1000, **trigger_options: object
    ) -> list[StreamingQuery]:
        """Start the job's queries from their checkpoints with the given trigger options."""
        streams = (
            self._reader(table.struct)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{inbox}/{table.name}")
            for table in self.inputs
        )
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(
                lambda rows, batch_id: self.write_batch(rows, f"{self.name}-{batch_id}")
            )
        )
        return [
            (writer.trigger(**trigger_options) if trigger_options else writer).start()
        ]

    def catch_up(self, inbox: str, files_per_batch: int = 1000) -> None:
        """Process all files that have landed since the last run, then stop."""
        (query,) = StreamJob.start(self, inbox, files_per_batch, availableNow=True)
        query.awaitTermination()

    def replay(self, source: Source, num_splits: int = 3) -> DataFrame:
        """Replay full tables through the job and return the result. Requires a fresh store.

        Rows are split round-robin, so they arrive far out of order and duplicates land in
        different splits. The job is stopped and restarted between splits. Use this to reconcile
        a stream with a batch extract.
        """
        if HadoopFileSystem(self.spark, self._checkpoint).exists("offsets"):
            raise ValueError(
                f"{self.name} has run in this store, so a replay would count twice"
            )
        inbox = scratch_folder(self.spark, "inbox")
        split_expr = monotonically_increasing_id() % num_splits
        input_dfs = {
            table.name: checkpoint(
                read_table(self.spark, source, table).withColumn("_turn", split_expr)
            )
            for table in self.inputs
        }
        for split_index in range(num_splits):
            for name, df in input_dfs.items():
                split_df = df.filter(col("_turn") == split_index).drop("_turn")
                split_df.write.parquet(f"{inbox}/{name}", mode="append")
            self.catch_up(inbox)
        return self.result()

    def initial_state(self, read_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return a stream whose first batch is a snapshot of `read_fn()` from the job's first run.

        This seeds the state store with a static table, which later batches look up by key.
        """
        fs = HadoopFileSystem(self.spark, self._checkpoint)
        if not fs.exists("initial"):
            df = read_fn()
            folder = f"initial-{new_batch_id()}"
            df.write.parquet(f"{self._checkpoint}/{folder}")
            fs.write_text("initial", json.dumps([folder, df.schema.jsonValue()]))
        folder, schema = json.loads(fs.read_text("initial"))
        return self._reader(StructType.fromJson(schema)).parquet(
            f"{self._checkpoint}/{folder}"
        )

    def _reader(self, schema: StructType) -> DataStreamReader:
        # The default `maxFileAge` would ignore files last modified more than a week earlier.
        return self.spark.readStream.schema(schema).option("maxFileAge", "36500d")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within a micro-batch.

    The cache is materialized eagerly and in full. This commits the streaming state even if the
    write is then skipped, and gives the optimizer size statistics.
    """
    # Spark cannot cache a sorted micro-batch directly, but it can cache a projection of it.
    cached_df = rows.withColumn("_held", lit(True)).persist()
    try:
        cached_df.write.format("noop").mode("append").save()
        yield cached_df.drop("_held")
    finally:
        cached_df.unpersist()
