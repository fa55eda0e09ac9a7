"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures to estimate it.

The probability Jaccard similarity of two weighted sets (Moulton and Jiang, 2018) reduces to the
standard Jaccard similarity when all weights are equal. Each register of a ProbMinHash signature
(Ertl, 2020) collides for two sets with exactly that probability.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

# SplitMix64 generator constants.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)

# The low bits of a random number select a register; the rest determine the inter-arrival time.
_REGISTER_BITS = 24

# Similarities are floating-point sums; one exactly at a threshold must pass despite rounding error.
_ROUNDING_TOLERANCE = 1e-9


class Shingles(NamedTuple):
    """The hashes of a text's distinct shingles in ascending order, and their weights."""

    hashes: np.ndarray
    weights: np.ndarray


def extract_shingles(text: str | None, words_per_shingle: int) -> Shingles:
    """Extract lowercase word shingles, weighting one that occurs n times by 1 + ln(n).

    A text shorter than `words_per_shingle`, including a null or empty one, yields a single shingle.
    """
    words = (text or "").lower().encode().split() or [b""]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = min(words_per_shingle, len(words))
    rolling = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        rolling = (
            rolling * _HASH_INCREMENT + word_hashes[offset : offset + len(rolling)]
        )
    hashes, counts = np.unique(rolling, return_counts=True)
    return Shingles(hashes, 1 + np.log(counts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map uint64 values to pseudorandom ones using the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * _FIRST_MIX
    values = (values ^ values >> np.uint64(27)) * _SECOND_MIX
    return values ^ values >> np.uint64(31)


def compute_signature(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute the ProbMinHash signature: the hash of the earliest-arriving shingle per register.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose
    arrivals are assigned to random registers. A process stops once its time exceeds every
    register's minimum, since it can no longer update any. A long text therefore costs about one
    arrival per shingle rather than one per shingle and register.
    """
    hashes, weights = shingles
    min_times = np.full(n_registers, np.inf)
    signature = np.zeros(n_registers, np.uint64)
    last_arrivals, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        batch_size = 1 + 4 * n_registers // len(hashes)
        counters = np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)
        bits = mix64(hashes + _HASH_INCREMENT * counters[:, None])
        uniform = ((bits >> np.uint64(_REGISTER_BITS)) + 0.5) / 2.0 ** (
            64 - _REGISTER_BITS
        )
        arrivals = last_arrivals - np.cumsum(np.log(uniform), axis=0) / weights
        register_idx = (
            bits.view(np.int64) & 2**_REGISTER_BITS - 1
        ) * n_registers >> _REGISTER_BITS
        np.minimum.at(min_times, register_idx.ravel(), arrivals.ravel())
        min_idx = np.flatnonzero(arrivals == min_times[register_idx])
        signature[register_idx.ravel()[min_idx]] = hashes[min_idx % len(hashes)]
        active = arrivals[-1] < min_times.max()
        hashes = hashes[active]
        weights = weights[active]
        last_arrivals = arrivals[-1][active]
        n_drawn += batch_size
    return signature


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact probability Jaccard similarity in O(n log n).

    This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i). With
    shingles sorted by x / y, the maximum is the y term for j before i and the x term for j after i.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    x = left.weights[left_idx]
    y = right.weights[right_idx]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = left.weights.sum() - np.cumsum(x)
    y_prefix_sum = right.weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def meets_threshold(
    similarity: float | np.ndarray, threshold: float
) -> bool | np.ndarray:
    """Return whether a similarity is at least the threshold, allowing for rounding error."""
    return similarity >= threshold - _ROUNDING_TOLERANCE


class ShingleIndex:
    """An inverted index from shingles to documents, for comparing a query with all of them at once."""

    def __init__(self, docs: Sequence[Shingles]):
        hashes = np.concatenate([doc.hashes for doc in docs])
        order = np.argsort(hashes)
        self._size = len(docs)
        self._hashes = hashes[order]
        self._owners = np.repeat(
            np.arange(len(docs)), [len(doc.hashes) for doc in docs]
        )[order]
        self._shares = np.concatenate(
            [doc.weights / doc.weights.sum() for doc in docs]
        )[order]

    def upper_bounds(self, query: Shingles) -> np.ndarray:
        """Return an upper bound on each indexed document's similarity to `query`.

        The bound treats all shared shingles as a single shingle, and is exact for equal weights.
        """
        starts = np.searchsorted(self._hashes, query.hashes, side="left")
        n_docs = np.searchsorted(self._hashes, query.hashes, side="right") - starts
        matches = np.arange(n_docs.sum()) + np.repeat(
            starts - np.cumsum(n_docs) + n_docs, n_docs
        )
        doc_idx = self._owners[matches]
        doc_overlap = np.bincount(doc_idx, self._shares[matches], self._size)
        query_overlap = np.bincount(
            doc_idx, np.repeat(query.weights, n_docs), self._size
        )
        query_overlap = query_overlap / query.weights.sum()
        return (
            doc_overlap
            * query_overlap
            / np.maximum(
                doc_overlap + query_overlap - doc_overlap * query_overlap,
                _ROUNDING_TOLERANCE,
            )
        )
