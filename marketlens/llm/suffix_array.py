"""Find substrings shared by multiple token streams using a generalized suffix array."""

from collections.abc import Sequence

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) array of `tokens`.

    Each LCP value compares a suffix with its predecessor. The last token must be unique. Prefix
    doubling ranks suffixes by their first 1, 2, 4, ... tokens until all ranks are distinct (Manber
    and Myers, 1993), and each pass sorts only the suffixes that are still tied (Larsson and
    Sadakane, 2007). The ranks from each pass then determine one bit of the LCP values.
    """
    num_tokens = len(tokens)
    suffix_array = np.argsort(tokens)
    tied = np.arange(num_tokens)
    keys = tokens[suffix_array]
    rank, passes = np.empty(num_tokens, np.int32), []
    while not (is_group_start := np.append(True, keys[1:] != keys[:-1])).all():
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        prefix_len = 2 ** len(passes)
        passes.append((prefix_len, rank.copy(), tied[~is_group_start].astype(np.int32)))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        starts = suffix_array[tied]
        keys = rank[starts].astype(np.int64) * num_tokens + rank[starts + prefix_len]
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = starts[sort_order], keys[sort_order]
    lcp = np.zeros(num_tokens, np.int32)
    for prefix_len, rank, tied_with_prev in reversed(passes):
        matched_len = lcp[tied_with_prev]
        lcp[tied_with_prev] += prefix_len * (
            rank[suffix_array[tied_with_prev - 1] + matched_len]
            == rank[suffix_array[tied_with_prev] + matched_len]
        )
    return suffix_array, lcp


class Repeats:
    """Index of substrings of at least `min_tokens` tokens that occur in multiple `streams`.

    Tokens are non-negative integers. The streams are concatenated, each followed by a unique
    separator so that no repeat crosses a stream boundary. `starts` holds each stream's offset.
    """

    def __init__(self, streams: Sequence[np.ndarray], min_tokens: int):
        lengths = [len(stream) + 1 for stream in streams]
        self.starts = np.cumsum(lengths) - lengths
        self._min_tokens = min_tokens
        self._order, lcp = build_suffix_array(
            np.concatenate(
                [np.append(stream, -1 - i) for i, stream in enumerate(streams)]
            )
        )
        # Suffixes sharing a prefix of `min_tokens` tokens are adjacent and get the same run id.
        self._runs = np.cumsum(lcp < min_tokens) - 1
        stream_ids = np.repeat(np.arange(len(streams)), lengths)[self._order]
        run_stream_keys = np.sort(self._runs * len(streams) + stream_ids)
        self._visited_runs, self._visitors = np.divmod(
            run_stream_keys[np.diff(run_stream_keys, prepend=-1) > 0], len(streams)
        )

    def holders(self, stream_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one start offset per run and how many streams in `stream_mask` contain the run."""
        starts = self._order[np.diff(self._runs, prepend=-1) > 0]
        return starts, np.bincount(self._visited_runs, stream_mask[self._visitors])

    def covered(self, stream_mask: np.ndarray, min_streams: float) -> np.ndarray:
        """Flag tokens in a repeat shared by at least `min_streams` streams in `stream_mask`."""
        stream_counts = np.bincount(self._visited_runs, stream_mask[self._visitors])
        start_flags = np.zeros(len(self._order), np.int32)
        start_flags[self._order] = stream_counts[self._runs] >= min_streams
        return flag_covered_tokens(start_flags, self._min_tokens)


def flag_covered_tokens(start_flags: np.ndarray, span_length: int) -> np.ndarray:
    """Flag tokens within any span of `span_length` tokens whose start is set in `start_flags`."""
    cumulative_starts = np.cumsum(start_flags)
    return (
        cumulative_starts
        > np.pad(cumulative_starts, (span_length, 0))[: len(cumulative_starts)]
    )
