"""Token runs (n-grams of words and tags) in a slice of pages, hashed consistently across slices.

A run's hash includes its host, so runs from different hosts do not match.
"""

import io
from collections.abc import Iterable, Sequence
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import xxhash
import zstandard

from marketlens.llm.html_blocks import Block
from marketlens.llm.slice_counts import Counts, look_up_totals
from marketlens.llm.suffix_array import Repeats, flag_covered_tokens

# Two opening tags and one closing tag per block, so even a lone "Advertisement" forms a long run.
TAGS_PER_BLOCK = 3

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Outline(NamedTuple):
    """Slice metadata without the text: page hosts, and block sizes and tags."""

    # Per-page arrays: the host hash, and whether the page has a host.
    hosts: np.ndarray
    has_host: np.ndarray
    # Per-block arrays.
    page_of: np.ndarray
    words: np.ndarray
    is_plain: np.ndarray
    section_hashes: np.ndarray
    tag_hashes: np.ndarray

    @classmethod
    def of(cls, hosts: Sequence[str], pages: Sequence[Sequence[Block]]) -> "Outline":
        """Build an outline from parsed pages. An empty string in `hosts` means no host."""
        blocks = list(chain.from_iterable(pages))
        return cls(
            hosts=_hashes(map(str.encode, hosts)),
            has_host=np.array([bool(host) for host in hosts]),
            page_of=np.repeat(
                np.arange(len(pages), dtype=np.int32), [len(page) for page in pages]
            ),
            words=np.array([block.text.count(" ") + 1 for block in blocks], np.int32),
            is_plain=np.array([not block.is_furniture for block in blocks], bool),
            section_hashes=_hashes(
                f"<{block.element.section.names} ".encode() for block in blocks
            ),
            tag_hashes=_hashes(f"<{block.element.tag} ".encode() for block in blocks),
        )

    @classmethod
    def unpack(cls, packed: bytes) -> "Outline":
        """Deserialize an outline produced by `pack`."""
        return cls(**np.load(io.BytesIO(zstandard.decompress(packed))))

    def pack(self) -> bytes:
        """Serialize the outline to compressed bytes."""
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return zstandard.compress(buffer.getvalue())

    @property
    def plain_words(self) -> np.ndarray:
        """The word count of each block, or 0 for boilerplate (`is_furniture`) blocks."""
        return self.words * self.is_plain


class TokenRuns:
    """The runs of `min_tokens` tokens in a slice, with its pages concatenated as in `Repeats`.

    `text` has one line per block of `outline`. Pages without a host have no runs. If `places`, a
    bitmap of run starts, is given, only those runs are listed and only their blocks' words are hashed.
    """

    def __init__(
        self,
        outline: Outline,
        text: bytes,
        min_tokens: int,
        places: bytes | None = None,
    ):
        self.outline = outline
        self._min_tokens = min_tokens
        block_sizes = outline.words + TAGS_PER_BLOCK
        num_pages = len(outline.hosts)
        page_lengths = (
            np.bincount(outline.page_of, block_sizes, num_pages).astype(np.int64) + 1
        )
        self._ends = np.cumsum(page_lengths) - 1
        token_pages = np.repeat(np.arange(num_pages), page_lengths)
        self._first_word = np.cumsum(block_sizes) - block_sizes + outline.page_of + 2

        self._tokens = tokens = np.zeros(len(token_pages), np.uint64)
        tokens[self._first_word - 2] = outline.section_hashes
        tokens[self._first_word - 1] = outline.tag_hashes
        tokens[self._first_word + outline.words] = _hashes([b"> "])

        word_counts = outline.words
        if places is None:
            fits_in_page = (
                np.arange(len(tokens)) + min_tokens <= self._ends[token_pages]
            )
            self._starts = np.flatnonzero(fits_in_page & outline.has_host[token_pages])
        else:
            bitmap = np.frombuffer(places and zstandard.decompress(places), np.uint8)
            self._starts = np.flatnonzero(np.unpackbits(bitmap).view(bool))
            is_needed = self.covered_words() > 0
            word_counts = word_counts * is_needed
            text = b" ".join(compress(text.split(b"\n"), is_needed))
        offsets = np.repeat(
            self._first_word - (np.cumsum(word_counts) - word_counts), word_counts
        )
        tokens[np.arange(len(offsets)) + offsets] = _hashes(text.split())

        self.pages = token_pages[self._starts]
        self.hashes = outline.hosts[self.pages]
        for step in range(min_tokens):
            self.hashes += tokens[step:][self._starts]
            self.hashes *= _HASH_MULTIPLIER
            self.hashes ^= self.hashes >> np.uint64(32)

    def rough_holders(self, page_mask: np.ndarray, bits: int) -> Counts:
        """Approximate `holders` with a suffix array over the slice, keyed by each hash's top `bits`."""
        streams = [
            ((tokens[:-1] ^ host) >> np.uint64(1)).astype(np.int64)
            for tokens, host in zip(
                np.split(self._tokens, self._ends + 1), self.outline.hosts
            )
        ]
        starts, page_counts = Repeats(streams, self._min_tokens).holders(page_mask)
        counts_by_position = np.zeros(len(self._tokens))
        counts_by_position[starts] = page_counts
        return Counts.summed(
            self.hashes >> np.uint64(64 - bits), counts_by_position[self._starts]
        )

    def holders(self, page_mask: np.ndarray) -> Counts:
        """Count the pages in `page_mask` containing each run. Zeros are kept to request their totals."""
        hashes, run_ids = np.unique(self.hashes, return_inverse=True)
        run_page_keys = np.sort(
            (run_ids * len(page_mask) + self.pages)[page_mask[self.pages]]
        )
        counted_run_ids = run_page_keys[np.diff(run_page_keys, prepend=-1) > 0] // len(
            page_mask
        )
        return Counts(hashes, np.bincount(counted_run_ids, minlength=len(hashes)))

    def keep_repeats(self, totals: list[bytes] | None, bits: int = 64) -> None:
        """Drop runs found in fewer than two pages, based on the page `totals` across all slices."""
        repeated_indices = np.flatnonzero(
            look_up_totals(self.hashes >> np.uint64(64 - bits), totals) > 1
        )
        self._starts = self._starts[repeated_indices]
        self.pages, self.hashes = (
            self.pages[repeated_indices],
            self.hashes[repeated_indices],
        )

    def places(self) -> bytes:
        """Return the run start positions as a compressed bitmap. Empty bytes also mean no runs."""
        return zstandard.compress(np.packbits(self._opens(True)).tobytes())

    def covered_words(self, run_mask: np.ndarray | bool = True) -> np.ndarray:
        """Count the words in each block that are covered by the runs in `run_mask`."""
        prefix_sums = np.append(
            0, np.cumsum(flag_covered_tokens(self._opens(run_mask), self._min_tokens))
        )
        return (
            prefix_sums[self._first_word + self.outline.words]
            - prefix_sums[self._first_word]
        )

    def _opens(self, run_mask: np.ndarray | bool) -> np.ndarray:
        is_run_start = np.zeros(len(self._tokens), bool)
        is_run_start[self._starts] = run_mask
        return is_run_start


def _hashes(texts: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64)
