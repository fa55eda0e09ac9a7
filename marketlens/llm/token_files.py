"""Read and write token ids as compressed files that support random access.

Ids are Huffman-coded with a single corpus-wide code. The bit strings are stored in Parquet, so
Spark's output committer makes the write tolerant of executor loss on any file system:

    <path>/documents/shard=<n>/     sorted by ascending `doc_id`, within and across shards
        doc_id, start       `start` is the total number of ids in all preceding documents
        n_tokens, bits      the number of ids, and their Huffman codes
        checkpoints         the bit offset of each block of `BLOCK_TOKENS` ids
        checksum            CRC-32 of the ids as little-endian unsigned 32-bit integers
    <path>/code/            `id` and `length` of the canonical code; written last
"""

import math
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit

from marketlens.llm.huffman import CanonicalCode, compute_code_lengths
from marketlens.llm.packing import ID_LIMIT, PACKED_EMPTY_IDS, pack, packed_size, unpack
from marketlens.llm.tasks import map_batches, split_batch_by_size
from marketlens.operators.ordering import with_running_total
from marketlens.workspace import materialize

BLOCK_TOKENS = 256

_MIN_SHARD_TOKENS = 2**16
_TOKENS_PER_BATCH = 500_000
_ENCODED_SCHEMA = (
    "doc_id long, n_tokens long, bits binary, checkpoints array<long>, checksum long"
)


def write_token_files(
    tokens: DataFrame, path: str, max_code_bits: int = 20, max_shard_tokens: int = 2**27
) -> None:
    """Write each row's `doc_id` and `ids` to `path`, which must not already contain token files.

    `ids` may be an array or packed binary. Writes one shard per shuffle partition, or more if they
    would exceed `max_shard_tokens`. Null `ids` are treated as an empty document, a null `doc_id`
    sorts first, and rows with a duplicate `doc_id` are all written, shortest first. Raises before
    writing to `path` if any id is null, negative or at least `ID_LIMIT`. Other columns are ignored.
    """
    tokens = materialize(_to_packed_tokens(tokens))
    spark = tokens.sparkSession
    symbols, counts = _count_ids(tokens)
    code_lengths = compute_code_lengths(counts, max_code_bits)
    tokens_per_partition = math.ceil(
        counts.sum() / int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    shard_plan = _plan_shards(
        tokens, min(max(tokens_per_partition, _MIN_SHARD_TOKENS), max_shard_tokens)
    )
    broadcast_metadata = spark.sparkContext.broadcast(
        (symbols, code_lengths, *shard_plan)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *code_args, first_doc_ids, shard_starts = broadcast_metadata.value
        code = CanonicalCode(*code_args)
        for chunk in _split_batches(batches):
            doc_ids = chunk["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            shard_ids = np.searchsorted(first_doc_ids, doc_ids, side="right") - 1
            encoded = _encode(chunk, code).append_column("shard", pa.array(shard_ids))
            yield encoded.append_column(
                "shard_start", pa.array(shard_starts[shard_ids])
            )

    shard_window = Window.partitionBy("shard").orderBy("doc_id", "n_tokens", "bits")
    running_total = F.sum("n_tokens").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    (
        map_batches(
            tokens, encode_partition, f"{_ENCODED_SCHEMA}, shard long, shard_start long"
        )
        .withColumn("start", col("shard_start") + running_total - col("n_tokens"))
        .drop("shard_start")
        .write.parquet(f"{path}/documents", partitionBy="shard", compression="none")
    )
    code_table = pa.table({"id": symbols, "length": code_lengths.astype(np.int32)})
    spark.createDataFrame(code_table).coalesce(1).write.parquet(f"{path}/code")


def read_token_files(
    spark: SparkSession, path: str, start_offset: int = 0, end_offset: int | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, the decoded `ids` and their `ids_crc32` for each document in `path`.

    Only ids at corpus positions in [`start_offset`, `end_offset`) are returned. Files outside that
    range are skipped, only overlapping blocks are decoded, and `start` is the position of the first
    id returned. Raises if a fully read document fails checksum validation.
    """
    end_offset = 2**62 if end_offset is None else end_offset
    code_table = (
        spark.read.schema("id int, length int").parquet(f"{path}/code").toArrow()
    )
    broadcast_code = spark.sparkContext.broadcast(
        (code_table["id"].to_numpy(), code_table["length"].to_numpy())
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(*broadcast_code.value)
        return (
            _decode_batch(chunk, code, start_offset, end_offset)
            for chunk in _split_batches(batches)
        )

    doc_start = col("start")
    overlapping_df = (
        spark.read.schema(f"{_ENCODED_SCHEMA}, start long")
        .parquet(f"{path}/documents")
        .filter(
            (doc_start < end_offset)
            & (
                (doc_start >= start_offset)
                | (doc_start + col("n_tokens") > start_offset)
            )
        )
        # No array is longer than 2**31, so predicate pushdown can skip much earlier row groups.
        .filter(doc_start > start_offset - 2**31)
    )
    return map_batches(
        overlapping_df,
        decode_partition,
        "doc_id long, start long, ids array<int>, ids_crc32 long",
    )


def _to_packed_tokens(tokens: DataFrame) -> DataFrame:
    """Normalize the input to `doc_id`, packed `ids` and `n_tokens`."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.set_column(1, "ids", pack(batch["ids"])) for batch in batches)

    doc_id = col("doc_id").cast("long")
    if dict(tokens.dtypes)["ids"] != "binary":
        ids_array = coalesce(col("ids").cast("array<long>"), array()).alias("ids")
        tokens = map_batches(
            tokens.select(doc_id, ids_array), pack_batches, "doc_id long, ids binary"
        )
    return tokens.select(
        doc_id, coalesce("ids", lit(PACKED_EMPTY_IDS)).alias("ids")
    ).withColumn("n_tokens", packed_size("ids"))


def _count_ids(tokens: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token ids in ascending order and their counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ID_LIMIT, np.int64)
        for chunk in _split_batches(batches):
            chunk_counts = np.bincount(unpack(chunk["ids"]))
            counts[: len(chunk_counts)] += chunk_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(tokens, count_partition, "id long, count long")
    totals = partial_counts.groupBy(col("id").cast("int")).agg(
        F.sum("count").alias("count")
    )
    table = totals.toArrow().sort_by("id")
    return table["id"].to_numpy(), table["count"].to_numpy()


def _plan_shards(
    tokens: DataFrame, tokens_per_shard: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shard's first `doc_id` and starting token offset, using only token counts."""
    doc_id = coalesce("doc_id", lit(np.iinfo(np.int64).min)).alias("doc_id")
    doc_sizes = tokens.groupBy(doc_id).agg(F.sum("n_tokens").alias("n_tokens"))
    table = (
        with_running_total(doc_sizes, ["doc_id"], "n_tokens", "start")
        .groupBy(expr(f"start DIV {tokens_per_shard}"))
        .agg(F.min("doc_id").alias("first_id"), F.min("start").alias("first_start"))
        .toArrow()
        .sort_by("first_id")
    )
    return table["first_id"].to_numpy(), table["first_start"].to_numpy()


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batch_by_size(
            batch, batch["n_tokens"].to_pylist(), _TOKENS_PER_BATCH
        )


def _encode(docs: pa.RecordBatch, code: CanonicalCode) -> pa.RecordBatch:
    ids = unpack(docs["ids"])
    doc_sizes = docs["n_tokens"].to_numpy()
    doc_offsets = _sizes_to_offsets(doc_sizes)
    data, byte_offsets, bit_offsets = code.encode(ids, doc_offsets)
    block_offsets, doc_indices, block_starts = _compute_block_layout(doc_sizes)
    checkpoints = (
        bit_offsets[doc_offsets[doc_indices] + block_starts]
        - 8 * byte_offsets[doc_indices]
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": doc_sizes,
            "bits": [data[start:end] for start, end in pairwise(byte_offsets)],
            "checkpoints": pa.ListArray.from_arrays(
                block_offsets.astype(np.int32), checkpoints
            ),
            "checksum": _compute_checksums(ids, doc_offsets),
        }
    )


def _decode_batch(
    docs: pa.RecordBatch, code: CanonicalCode, start_offset: int, end_offset: int
) -> pa.RecordBatch:
    doc_starts = docs["start"].to_numpy()
    doc_sizes = docs["n_tokens"].to_numpy()
    _, doc_indices, block_starts = _compute_block_layout(doc_sizes)
    byte_offsets = _sizes_to_offsets(pc.binary_length(docs["bits"]).to_numpy())
    bit_offsets = (
        8 * byte_offsets[doc_indices] + docs["checkpoints"].flatten().to_numpy()
    )

    # Clip the requested range to [`low`, `high`) within each block.
    block_sizes = np.minimum(doc_sizes[doc_indices] - block_starts, BLOCK_TOKENS)
    low, high = (
        np.clip(offset - doc_starts[doc_indices] - block_starts, 0, block_sizes)
        for offset in (start_offset, end_offset)
    )
    in_range = low < high
    low, high = low[in_range], high[in_range]
    ids = code.decode(b"".join(docs["bits"].to_pylist()), bit_offsets[in_range], high)
    if low.any():
        ids = ids[
            np.arange(len(ids)) >= np.repeat(_sizes_to_offsets(high)[:-1] + low, high)
        ]

    output_sizes = np.clip(end_offset - doc_starts, 0, doc_sizes) - np.clip(
        start_offset - doc_starts, 0, doc_sizes
    )
    doc_offsets = _sizes_to_offsets(output_sizes)
    checksums = _compute_checksums(ids, doc_offsets)
    corrupt_indices = np.flatnonzero(
        (output_sizes == doc_sizes) & (checksums != docs["checksum"].to_numpy())
    )
    if len(corrupt_indices):
        raise ValueError(
            f"the ids of document {docs['doc_id'][corrupt_indices[0]]} are damaged"
        )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "start": np.maximum(doc_starts, start_offset),
            "ids": pa.ListArray.from_arrays(doc_offsets.astype(np.int32), ids),
            "ids_crc32": checksums,
        }
    )


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def _compute_block_layout(
    doc_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-document block offsets, and each block's document index and start within it."""
    block_counts = -(-doc_sizes // BLOCK_TOKENS)
    block_offsets = _sizes_to_offsets(block_counts)
    doc_indices = np.repeat(np.arange(len(doc_sizes)), block_counts)
    return (
        block_offsets,
        doc_indices,
        BLOCK_TOKENS * (np.arange(len(doc_indices)) - block_offsets[doc_indices]),
    )


def _compute_checksums(ids: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
    ids_uint32 = ids.astype("<u4")
    return np.array(
        [zlib.crc32(ids_uint32[start:end]) for start, end in pairwise(doc_offsets)],
        np.int64,
    )
