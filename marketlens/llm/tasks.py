"""Stream rows through Python tasks with memory use independent of partition and group size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.functions.columns import ColumnLike

BatchProcessor = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Reads rows as dicts and yields rows as tuples.
RowProcessor = Callable[[Iterator[dict]], Iterable[tuple]]

_ROWS_PER_BATCH = 256

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    Each batch is copied several times off-heap, so Spark's default of 64 MB exceeds the executor
    memory overhead when rows contain whole documents.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batches(df: DataFrame, func: BatchProcessor, schema: str) -> DataFrame:
    """Call `func` once per partition with an iterator of size-limited Arrow batches."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_python_values(values: pa.Array | pa.RecordBatch) -> Iterator:
    """Yield Arrow array values or batch rows as Python objects, converting in small chunks."""
    for start in range(0, len(values), _ROWS_PER_BATCH):
        yield from values.slice(start, _ROWS_PER_BATCH).to_pylist()


def map_rows(df: DataFrame, func: RowProcessor, schema: str) -> DataFrame:
    """Call `func` once per partition with an iterator of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(
            func(row for batch in batches for row in iter_python_values(batch))
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    func: RowProcessor,
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows through `func` without loading the group into memory."""
    get_key = itemgetter(*keys)

    def process_partition(partition: Iterator[dict]) -> Iterator[tuple]:
        for _, group in groupby(partition, get_key):
            yield from func(group)

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def split_batch_by_size(
    batch: pa.RecordBatch, row_sizes: Iterable[int], target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks, ending each once its summed `row_sizes` reach `target_size`."""
    start = chunk_size = 0
    for end, row_size in enumerate(row_sizes, start=1):
        chunk_size += row_size
        if chunk_size >= target_size or end == len(batch):
            yield batch.slice(start, end - start)
            start, chunk_size = end, 0


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `target_bytes` of `text`, which must not be null."""
    for batch in batches:
        yield from split_batch_by_size(
            batch, pc.binary_length(batch["text"]).to_pylist(), target_bytes
        )
