"""Aggregate hash counts across all slices of a corpus and return the global totals per slice.

There is roughly one hash per word, so hashes are shuffled as packed arrays, not individual rows.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, first, sort_array, struct

from marketlens.llm.packed_numbers import (
    SORTED_COLUMNS,
    pack_varints,
    pack_sorted,
    unpack_varints,
    unpack_sorted,
)
from marketlens.llm.tasks import map_batches, iter_python_values

# Approximate number of hashes aggregated at a time.
_HASHES_PER_BUCKET = 1_000_000

_BUCKETED_COUNTS_SCHEMA = (
    f"bucket long, slice long, note binary, {SORTED_COLUMNS}, amounts binary"
)
_BUCKET_TOTALS_SCHEMA = (
    "bucket long, slice long, note binary, totals binary, repeats long"
)


class Counts(NamedTuple):
    """Distinct unsigned 64-bit `hashes` in ascending order, with their counts in `amounts`."""

    hashes: np.ndarray
    amounts: np.ndarray

    @classmethod
    def summed(cls, hashes: np.ndarray, counts: np.ndarray) -> "Counts":
        """Sum `counts` by hash."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse, counts).astype(np.int64))

    @classmethod
    def merged(cls, partial_counts: Iterable["Counts"]) -> "Counts":
        """Merge zero or more partial counts."""
        empty = cls(np.zeros(0, np.uint64), np.zeros(0, np.int64))
        return cls.summed(*map(np.concatenate, zip(empty, *partial_counts)))


def aggregate_hash_counts(
    slices: DataFrame,
    count_fn: Callable[[dict], tuple[Counts, bytes | None]],
    estimated_hashes: int,
    num_partitions: int,
    bits: int = 64,
) -> DataFrame:
    """Return the global `totals` of each `slice`'s hashes, and in `repeats` how many exceed 1.

    `count_fn` returns a slice's local counts and a `note` payload that is passed through to the
    output. `estimated_hashes` is the approximate total number of hashes, each `bits` bits wide.
    They are aggregated in equal-width range buckets, one bucket at a time. Read `totals` with
    `look_up_totals`. Slices without hashes are omitted. The result is partitioned by slice into
    `num_partitions` partitions.
    """
    num_buckets = max(
        estimated_hashes // _HASHES_PER_BUCKET,
        slices.sparkSession.sparkContext.defaultParallelism,
    )
    bucket_width = np.uint64(max((2**bits - 1) // num_buckets, 1))

    def bucketize_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in iter_python_values(batch)):
            (hashes, counts), note = count_fn(row)
            if not len(hashes):
                continue
            bucket_ids, remainders = np.divmod(hashes, bucket_width)
            starts = np.flatnonzero(np.append(True, bucket_ids[1:] != bucket_ids[:-1]))
            # Only one row needs to carry the note. Vary its bucket by slice to avoid skew.
            notes = [None] * len(starts)
            notes[hash((row["slice"],)) % len(starts)] = note
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[starts].astype(np.int64),
                    "slice": np.full(len(starts), row["slice"], np.int64),
                    "note": pa.array(notes, pa.binary()),
                    **pack_sorted(remainders, starts),
                    "amounts": pack_varints(counts, starts),
                }
            )

    bucketed_df = map_batches(
        slices, bucketize_counts, _BUCKETED_COUNTS_SCHEMA
    ).repartition(num_partitions, "bucket")
    totals_df = (
        bucketed_df.groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _BUCKET_TOTALS_SCHEMA)
        .repartition(num_partitions, "slice")
    )
    ordered_totals = sort_array(collect_list(struct("bucket", "totals")))["totals"]
    return totals_df.groupBy("slice").agg(
        ordered_totals.alias("totals"),
        F.sum("repeats").alias("repeats"),
        first("note", ignorenulls=True).alias("note"),
    )


def look_up_totals(hashes: np.ndarray, totals: list[bytes] | None) -> np.ndarray:
    """Return the global total for each hash.

    `hashes` must contain exactly the hashes the slice counted, in any order, duplicates allowed.
    """
    return unpack_varints(totals or [])[np.unique(hashes, return_inverse=True)[1]]


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    hashes, starts = unpack_sorted(bucket)
    _, inverse = np.unique(hashes, return_inverse=True)
    totals = np.bincount(inverse, unpack_varints(bucket["amounts"].to_pylist()))[
        inverse
    ]
    result = bucket.select(["bucket", "slice", "note"])
    result = result.append_column("totals", pack_varints(totals, starts))
    return result.append_column(
        "repeats", [np.add.reduceat(totals > 1, starts, dtype=np.int64)]
    )
