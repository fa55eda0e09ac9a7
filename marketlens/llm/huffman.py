"""Vectorized, length-limited canonical Huffman coding.

A canonical code is fully determined by each symbol's code length: codes are assigned in ascending
order of length, then of symbol. Bits are written most significant first.
"""

import numpy as np

# Decoding uses a lookup table with one entry for every bit pattern of the maximum code length.
MAX_TABLE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` from symbol counts.

    Uses package-merge (Larmore and Hirschberg, 1990). A single symbol gets a one-bit code.
    """
    if not 1 <= max_bits <= MAX_TABLE_BITS or len(counts) > 2**max_bits:
        raise ValueError(f"{len(counts)} symbols cannot have codes of {max_bits} bits")
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    items, is_leaf = leaves[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        weight_order = np.argsort(merged, kind="stable")
        items = merged[weight_order]
        is_leaf.append(weight_order < len(leaves))

    # A leaf's code length is the number of levels at which it is selected.
    lengths = np.zeros(len(leaves), np.int64)
    num_selected = 2 * len(leaves) - 2
    for level in reversed(is_leaf):
        num_selected_leaves = int(level[:num_selected].sum())
        lengths[order[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code for non-negative integer `symbols` with the given code `lengths`."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        symbols = symbols[order].astype(np.int32)
        lengths = lengths[order].astype(np.uint8)
        max_length = int(lengths.max(initial=1))
        self._unused_bits = np.uint64(64 - max_length)
        # Each code fills the table entries of all `max_length`-bit patterns it is a prefix of.
        pattern_counts = 1 << (max_length - lengths.astype(np.int64))
        self._symbol_at = np.repeat(symbols, pattern_counts)
        self._length_of = np.zeros(symbols.max(initial=0) + 1, np.uint8)
        self._length_of[symbols] = lengths
        self._code_of = np.zeros(len(self._length_of), np.uint64)
        first_patterns = (np.cumsum(pattern_counts) - pattern_counts).astype(np.uint64)
        self._code_of[symbols] = first_patterns << self._unused_bits

    def encode(
        self, symbols: np.ndarray, record_offsets: np.ndarray
    ) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Encode the records delimited by `record_offsets`, aligning each to a byte boundary.

        Returns the encoded bytes, the records' byte offsets and each symbol's bit offset.
        """
        unpadded_offsets = np.append(
            0, np.cumsum(self._length_of[symbols], dtype=np.int64)
        )
        byte_offsets = np.append(
            0, np.cumsum((np.diff(unpadded_offsets[record_offsets]) + 7) // 8)
        )
        padding = 8 * byte_offsets[:-1] - unpadded_offsets[record_offsets[:-1]]
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            padding, np.diff(record_offsets)
        )

        # A code may span two consecutive 32-bit words.
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        word_indices = bit_offsets >> 5
        group_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        shifted_codes = self._code_of[symbols] >> (bit_offsets & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(shifted_codes, group_starts)
        words[word_indices[group_starts]] = word_pairs >> np.uint64(32)
        words[word_indices[group_starts] + 1] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: byte_offsets[-1]],
            byte_offsets,
            bit_offsets,
        )

    def decode(
        self, data: bytes, start_bits: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks that begin at `start_bits` and contain `block_sizes` symbols.

        Blocks are independent, so they are decoded in lockstep, with one table lookup per step.
        """
        num_steps = int(block_sizes.max(initial=0))
        # Shorter blocks read past their end; the extra symbols are discarded.
        words = np.frombuffer(
            data + bytes(4 * num_steps + 8 + -len(data) % 4), ">u4"
        ).astype(np.uint64)
        word_pairs = words[:-1] << np.uint64(32) | words[1:]
        bit_offsets = start_bits.astype(np.int64)
        decoded = np.empty((num_steps, len(start_bits)), np.int32)
        for step in range(num_steps):
            lookahead = (
                word_pairs[bit_offsets >> 5]
                << (bit_offsets & 31).view(np.uint64)
                >> self._unused_bits
            )
            decoded[step] = self._symbol_at.take(lookahead.view(np.int64), mode="clip")
            bit_offsets += self._length_of[decoded[step]]
        return decoded.T[np.arange(num_steps) < block_sizes[:, None]]
