"""Compact binary encodings for integer arrays that shuffles would not compress.

Encoding and decoding are vectorized over all rows of a batch. `starts` holds each row's start
offset in the flattened array. Rows must not be empty.
"""

import numpy as np
import pyarrow as pa

SORTED_COLUMNS = "low_bits byte, lows binary, highs binary"

# This many bits fit in one 8-byte read, whatever their bit offset within the first byte.
_MAX_LOW_BITS = 56


def pack_varints(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Encode values as varints, with seven data bits and one continuation bit per byte."""
    shifts = np.arange(0, max(int(values.max()).bit_length(), 1), 7, dtype=np.uint64)
    shifted = values.astype(np.uint64) >> shifts[:, None]
    is_used = shifted > 0
    encoded = shifted.astype(np.uint8) & 127
    is_used[0] = True
    encoded[:-1] |= is_used[1:] * np.uint8(128)
    return _to_binary_array(
        encoded.T[is_used.T], np.add.reduceat(is_used.sum(axis=0), starts)
    )


def unpack_varints(rows: list[bytes]) -> np.ndarray:
    """Decode rows produced by `pack_varints` into one flat array."""
    encoded, _ = _concat_row_bytes(rows)
    last_idx = np.flatnonzero(encoded < 128)
    values = encoded[last_idx].astype(np.int64)
    widths = np.diff(last_idx, prepend=-1)
    for offset in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset)
        values[pending] = (values[pending] << 7) | (
            encoded[last_idx[pending] - offset] & 127
        )
    return values


def pack_sorted(values: np.ndarray, starts: np.ndarray) -> dict[str, pa.Array]:
    """Encode uint64 values, sorted ascending within each row, as `SORTED_COLUMNS`.

    Uses Elias-Fano encoding: low bits are stored verbatim and high bits as gaps in a bitmap. Each
    value takes about two bits more than the mean delta between consecutive values does.
    """
    sizes, row_idx, positions = _get_row_positions(starts, len(values))
    last_idx = starts + sizes - 1
    mean_delta = values[last_idx].sum(dtype=float) / len(values)
    low_bits = min(int(mean_delta / 2).bit_length(), _MAX_LOW_BITS)

    as_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    lows = np.unpackbits(as_bytes, axis=1, count=low_bits, bitorder="little").ravel()
    lows = np.insert(
        lows, np.repeat((last_idx + 1) * low_bits, -sizes * low_bits % 8), 0
    )

    set_bits = (values >> np.uint64(low_bits)).astype(np.int64) + positions
    lengths = set_bits[last_idx] // 8 + 1
    highs = np.zeros(8 * lengths.sum(), bool)
    highs[set_bits + 8 * (np.cumsum(lengths) - lengths)[row_idx]] = True
    return {
        "low_bits": pa.array(np.full(len(starts), low_bits, np.int8)),
        "lows": _to_binary_array(
            np.packbits(lows, bitorder="little"), (sizes * low_bits + 7) // 8
        ),
        "highs": _to_binary_array(np.packbits(highs), lengths),
    }


def unpack_sorted(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode rows produced by `pack_sorted`, returning the flattened values and their `starts`."""
    highs, offsets = _concat_row_bytes(rows["highs"].to_pylist())
    set_bits = np.flatnonzero(np.unpackbits(highs).view(bool))
    starts = np.searchsorted(set_bits, 8 * offsets)
    _, row_idx, positions = _get_row_positions(starts, len(set_bits))
    high = set_bits - 8 * offsets[row_idx] - positions

    lows, offsets = _concat_row_bytes([*rows["lows"].to_pylist(), bytes(8)])
    low_bits = rows["low_bits"].to_numpy().astype(np.int64)[row_idx]
    bit_offsets = 8 * offsets[row_idx] + positions * low_bits
    unaligned_view = np.ndarray(len(lows) - 7, "<i8", lows, strides=(1,))
    low = (unaligned_view[bit_offsets >> 3] >> (bit_offsets & 7)) & (
        (1 << low_bits) - 1
    )
    return ((high << low_bits) | low).view(np.uint64), starts


def _get_row_positions(
    starts: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row sizes, each value's row index and its position within that row."""
    sizes = np.diff(starts, append=count)
    row_idx = np.repeat(np.arange(len(starts)), sizes)
    return sizes, row_idx, np.arange(count) - starts[row_idx]


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _concat_row_bytes(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all rows and each row's start offset."""
    lengths = np.fromiter(map(len, rows), np.int64)
    return np.frombuffer(b"".join(rows), np.uint8), np.cumsum(lengths) - lengths
