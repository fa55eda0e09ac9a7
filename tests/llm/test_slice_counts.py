"""Test integer packing round trips and hash count aggregation across slices."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm.packed_numbers import (
    pack_varints,
    pack_sorted,
    unpack_varints,
    unpack_sorted,
)
from marketlens.llm.slice_counts import Counts, aggregate_hash_counts, look_up_totals


def test_varints_round_trip():
    values = np.array([0, 1, 127, 128, 0, 16_383, 16_384, 2**62, 1])
    packed = pack_varints(values, np.array([0, 3, 4])).to_pylist()
    assert unpack_varints(packed).tolist() == values.tolist()
    assert unpack_varints(packed[1:2]).tolist() == [128]
    assert unpack_varints([]).tolist() == []


@pytest.mark.parametrize("count", [1, 9, 5000])
def test_sorted_integers_round_trip_at_every_bit_width(count):
    rng = np.random.default_rng(count)
    offsets = np.arange(0, count, 7)
    arrays = [np.sort(rng.integers(0, 2**bits, count, np.uint64)) for bits in range(65)]
    arrays.append(np.full(count, 2**64 - 1, np.uint64))
    packed = pa.concat_tables(pa.table(pack_sorted(array, offsets)) for array in arrays)
    values, actual_offsets = unpack_sorted(packed)
    assert values.tolist() == np.concatenate(arrays).tolist()
    assert actual_offsets.tolist() == [
        i * count + offset for i in range(len(arrays)) for offset in offsets
    ]


@pytest.mark.parametrize(("bits", "size"), [(6, 0), (64, 0), (64, 300_000_000)])
def test_returns_global_hash_counts_for_each_slice(spark, bits, size):
    rng = np.random.default_rng(bits)
    hash_pool = np.append(
        rng.integers(0, 2**bits, 500, np.uint64), np.uint64([0, 2**bits - 1])
    )
    slice_counts = [
        Counts.summed(
            rng.choice(hash_pool, sample_size), rng.integers(0, 200, sample_size)
        )
        for sample_size in (0, 1, 300, 300, 5000)
    ]
    expected = Counter()
    for hashes, counts in slice_counts:
        expected.update(dict(zip(hashes.tolist(), counts.tolist())))

    def get_slice_counts(row):
        return slice_counts[row["slice"]], bytes([row["slice"]])

    actual = aggregate_hash_counts(
        spark.range(len(slice_counts)).toDF("slice"), get_slice_counts, size, 3, bits
    ).collect()
    assert sorted(row.slice for row in actual) == [1, 2, 3, 4]
    for row in actual:
        hashes = slice_counts[row.slice].hashes
        totals = [expected[hash_value] for hash_value in hashes.tolist()]
        assert look_up_totals(hashes, row.totals).tolist() == totals
        assert row.repeats == sum(total > 1 for total in totals)
        assert row.note == bytes([row.slice])
