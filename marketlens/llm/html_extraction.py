"""Extract the main text of web pages by removing content repeated across their host.

Pages are tokenized, and a suffix array over the concatenated token streams finds long substrings
shared by many distinct pages of a host. Blocks covered by those substrings are classified as
template, regardless of markup. Comments and rotating ads never repeat, and a single page has
nothing to be compared with, so the remaining unique content is also filtered by its markup.

Pages are processed in slices, each with its own suffix array, so task size is independent of host
size. Slicing does not affect the result: the page count of each token run (n-gram) is aggregated
over the whole host, keyed by a 64-bit hash of the run, before any block is classified. Each page is
parsed once and its blocks are materialized; only hashes and their counts are shuffled.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from marketlens.llm.expressions import text_or_empty
from marketlens.llm.html_article import select_article_blocks
from marketlens.llm.html_blocks import Block, layout_of, read_blocks, restore_blocks
from marketlens.llm.html_runs import TAGS_PER_BLOCK, Outline, TokenRuns
from marketlens.llm.slice_counts import Counts, aggregate_hash_counts, look_up_totals
from marketlens.llm.tasks import map_batches, map_rows, split_batch_by_size
from marketlens.llm.urls import extract_host
from marketlens.workspace import materialize_by

# A block is repeated if shared runs cover this fraction of its words; the rest may be a date or name.
_MIN_COVERAGE_RATIO = 0.7

# A page is distinct if more than this fraction of its words is in blocks unique to it.
# Near-duplicates of an article are not distinct, so they cannot make it look like a template.
_UNIQUE_CONTENT_RATIO = 0.1

# Minimum page count for a repeated block within a page's own content to be classified as template.
# Inside a declared article the minimum is higher, and nearly all pages must contain the block.
_MIN_PAGES = 3
_ARTICLE_MIN_PAGES = 8
_ARTICLE_PAGE_SHARE = 0.9

# Soft limit on HTML bytes per slice; the page that reaches it is still included.
_BYTES_PER_SLICE = 2_000_000

# Truncated hashes use this many bits more than are needed to index the tokens of all pages.
_EXTRA_HASH_BITS = 6

_SLICE_SCHEMA = (
    "text binary, outline binary, layouts binary, tokens long, hosts long, "
    "contents array<struct<content binary, markup binary>>"
)
_OUTPUT_SCHEMA = "page_id long, url string, text string, template_blocks int, other_removed_blocks int"


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 6,
    page_share: float = 0.5,
    pages_per_slice: int = 200,
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of the full `html` for each row of `pages`.

    The text has one line per block, in page order. A block is template if it is covered by runs of
    `min_tokens` words and tags shared by two distinct pages of the host. Articles also quote each
    other, so the threshold rises to `page_share` of the pages within a page's own content, and to
    nearly all pages inside a declared article. `template_blocks` counts those blocks, and
    `other_removed_blocks` counts the unique blocks that the markup places outside the article.

    Null or empty pages produce empty text. Pages without a host are filtered by markup alone.
    Duplicate pages are counted once, and each keeps its text. Other columns are ignored.
    `pages_per_slice` sets the size of each unit of work and does not affect the result.
    """
    host = coalesce(extract_host("url"), lit("")).alias("host")
    pages_with_host = pages.select(
        col("page_id").cast("long"), "url", text_or_empty("html"), host
    )
    num_partitions = max(
        pages_with_host.rdd.getNumPartitions(),
        pages.sparkSession.sparkContext.defaultParallelism,
    )
    materialize_slices = partial(materialize_by, key="slice", buckets=num_partitions)
    parsed = map_batches(
        pages_with_host,
        partial(_parse_slices, pages_per_slice=pages_per_slice),
        _SLICE_SCHEMA,
    )
    slices = materialize_slices(
        parsed.withColumn("slice", monotonically_increasing_id())
    )
    enriched = _merge_join_slices(
        slices.drop("contents"),
        materialize_slices(_find_original_pages(slices, num_partitions)),
    )
    total_tokens = _sum_column(slices, "tokens")

    def aggregate_counts(
        rows: DataFrame, count_fn: Callable, num_hashes: int, bits: int = 64
    ) -> DataFrame:
        count_fn = partial(count_fn, min_tokens=min_tokens)
        return materialize_slices(
            aggregate_hash_counts(
                rows.drop("layouts"), count_fn, num_hashes, num_partitions, bits
            )
        )

    # Most runs occur on only one page, and truncated hashes filter those out cheaply. Runs whose
    # truncated hashes collide remain candidates and are then distinguished by their full hashes.
    bits = min(total_tokens.bit_length() + _EXTRA_HASH_BITS, 64)
    approx_counts = aggregate_counts(
        enriched, partial(_count_runs_approx, bits=bits), total_tokens, bits
    )
    candidates = _merge_join_slices(
        enriched, approx_counts.selectExpr("slice", "totals AS at_most")
    )
    exact_counts = aggregate_counts(
        candidates,
        partial(_count_runs_in_originals, bits=bits),
        _sum_column(approx_counts, "repeats"),
    )
    enriched = _merge_join_slices(
        enriched,
        exact_counts.selectExpr("slice", "totals AS in_originals", "note AS places"),
    )

    # Whether a page is distinct depends on the whole host, so this needs a separate aggregation.
    distinct_counts = aggregate_counts(
        enriched,
        _count_distinct_pages,
        _sum_column(exact_counts, "repeats") + _sum_column(slices, "hosts"),
    )
    enriched = _merge_join_slices(
        enriched, distinct_counts.selectExpr("slice", "totals AS in_distinct")
    )
    extract = partial(_extract_page_texts, min_tokens=min_tokens, page_share=page_share)
    return map_rows(enriched, extract, _OUTPUT_SCHEMA)


def _merge_join_slices(slices: DataFrame, other: DataFrame) -> DataFrame:
    """Left join on `slice`. Both sides are bucketed by it, so use sort-merge instead of broadcast."""
    return slices.join(other.hint("merge"), "slice", "left")


def _sum_column(rows: DataFrame, column: str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _parse_slices(
    batches: Iterator[pa.RecordBatch], pages_per_slice: int
) -> Iterator[pa.RecordBatch]:
    """Yield one compressed row per slice of consecutive pages, regardless of host."""
    for batch in batches:
        for start in range(0, len(batch), pages_per_slice):
            chunk = batch.slice(start, pages_per_slice)
            sizes = pc.binary_length(chunk["html"]).to_pylist()
            yield from map(
                _parse_slice, split_batch_by_size(chunk, sizes, _BYTES_PER_SLICE)
            )


def _parse_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
    ids, urls, htmls, hosts = batch.to_pydict().values()
    pages = list(map(partial(read_blocks, start_tags={}), htmls))
    outline = Outline.of(hosts, pages)
    text = "\n".join(block.text for block in chain.from_iterable(pages))
    layouts = json.dumps(list(zip(ids, urls, map(layout_of, pages))))
    row = {
        "text": zstandard.compress(text.encode()),
        "outline": outline.pack(),
        "layouts": zstandard.compress(layouts.encode()),
        "tokens": int(outline.words.sum()) + TAGS_PER_BLOCK * len(outline.words),
        "hosts": len(set(hosts)),
        "contents": list(map(_compute_page_digests, hosts, pages)),
    }
    return pa.RecordBatch.from_pylist([row])


def _compute_page_digests(host: str, blocks: Sequence[Block]) -> dict[str, bytes]:
    """Hash a page's content (the deduplication key) and its markup, which may vary among duplicates."""
    content = "\n".join(
        [
            host,
            *(
                f"{block.element.tag} {block.in_article} {block.text}"
                for block in blocks
            ),
        ]
    )
    markup = repr([block.element.section.names for block in blocks])
    return {
        "content": xxhash.xxh3_128_digest(content.encode()),
        "markup": xxhash.xxh3_64_digest(markup.encode()),
    }


def _find_original_pages(slices: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate pages within each host and return the indices of each slice's retained originals."""
    pages = slices.select("slice", posexplode("contents").alias("place", "page"))
    first_page = F.min(struct("page.markup", "slice", "place")).alias("first")
    originals = (
        pages.groupBy("page.content")
        .agg(first_page)
        .select("first.*")
        .repartition(num_partitions, "slice")
    )
    return originals.groupBy("slice").agg(collect_list("place").alias("originals"))


def _runs(row: dict, min_tokens: int, start_bitmap: bytes | None = None) -> TokenRuns:
    text = zstandard.decompress(row["text"])
    return TokenRuns(Outline.unpack(row["outline"]), text, min_tokens, start_bitmap)


def _is_original(row: dict, outline: Outline) -> np.ndarray:
    return np.isin(np.arange(len(outline.hosts)), row["originals"] or [])


def _count_runs_approx(row: dict, min_tokens: int, bits: int) -> tuple[Counts, None]:
    runs = _runs(row, min_tokens)
    return runs.rough_holders(_is_original(row, runs.outline), bits), None


def _count_runs_in_originals(
    row: dict, min_tokens: int, bits: int
) -> tuple[Counts, bytes]:
    """Return original-page counts and start positions for the runs that pass the approximate count."""
    runs = _runs(row, min_tokens)
    runs.keep_repeats(row["at_most"], bits)
    return runs.holders(_is_original(row, runs.outline)), runs.places()


def _get_shared_runs(row: dict, min_tokens: int) -> TokenRuns:
    """Return the slice's runs that occur in at least two original pages."""
    runs = _runs(row, min_tokens, row["places"] or b"")
    runs.keep_repeats(row["in_originals"])
    return runs


def _count_unshared_words(shared_runs: TokenRuns) -> np.ndarray:
    """Return each block's word count, or 0 if it is boilerplate or also on another page of the host."""
    outline = shared_runs.outline
    return outline.plain_words * (
        shared_runs.covered_words() < _MIN_COVERAGE_RATIO * outline.words
    )


def _count_distinct_pages(row: dict, min_tokens: int) -> tuple[Counts, None]:
    """Count distinct pages per shared run and per host, keyed by run hash and host hash."""
    shared_runs = _get_shared_runs(row, min_tokens)
    outline = shared_runs.outline
    sum_per_page = partial(np.bincount, outline.page_of, minlength=len(outline.hosts))
    unshared_words = sum_per_page(_count_unshared_words(shared_runs))
    plain_words = sum_per_page(outline.plain_words)
    is_distinct = _is_original(row, outline) & (
        unshared_words > _UNIQUE_CONTENT_RATIO * plain_words
    )
    return (
        Counts.merged(
            [
                shared_runs.holders(is_distinct),
                Counts.summed(outline.hosts, is_distinct),
            ]
        ),
        None,
    )


def _flag_template_blocks(
    shared_runs: TokenRuns,
    distinct_totals: list[bytes],
    pages: Sequence[Sequence[Block]],
    page_share: float,
) -> list[np.ndarray]:
    """Return a mask for each page in the slice, marking the blocks in its host's template."""
    outline = shared_runs.outline
    page_ends = np.cumsum([len(page) for page in pages])
    totals = look_up_totals(
        np.concatenate([outline.hosts, shared_runs.hashes]), distinct_totals
    )
    host_page_counts, run_page_counts = np.split(totals, [len(pages)])

    def flag_repeated(min_pages: int, min_share: float) -> np.ndarray:
        thresholds = np.maximum(min_pages, min_share * host_page_counts)[
            shared_runs.pages
        ]
        return (
            shared_runs.covered_words(run_page_counts >= thresholds)
            >= _MIN_COVERAGE_RATIO * outline.words
        )

    is_own = _count_unshared_words(shared_runs) > 0
    isolated_masks = map(_flag_isolated_blocks, pages, np.split(is_own, page_ends[:-1]))
    is_template = flag_repeated(2, 0) & np.fromiter(
        chain.from_iterable(isolated_masks), bool
    )
    is_template |= np.where(
        np.array([block.in_article for block in chain.from_iterable(pages)], bool),
        flag_repeated(_ARTICLE_MIN_PAGES, _ARTICLE_PAGE_SHARE),
        flag_repeated(_MIN_PAGES, page_share),
    )
    return np.split(is_template, page_ends[:-1])


def _flag_isolated_blocks(blocks: Sequence[Block], is_own: np.ndarray) -> list[bool]:
    """Flag blocks that are not siblings of the page's unique text, headline or largest text group.

    Lists and quotations inside a declared article are not isolated unless their element is named.
    """
    text_lengths = Counter()
    for block in blocks:
        if not block.is_furniture:
            text_lengths[block.element.parent, block.element.names] += len(block.text)
    content_groups = {group for group, _ in text_lengths.most_common(1)}
    for block, is_unique, previous in zip(blocks, is_own, [None, *blocks]):
        if is_unique or "h1" in (block.element.tag, previous and previous.element.tag):
            content_groups.add((block.element.parent, block.element.names))
    content_groups |= {(parent, "") for parent, _ in content_groups}
    return [
        (block.element.parent, block.element.names) not in content_groups
        and (bool(block.element.names) or not block.in_article)
        for block in blocks
    ]


def _extract_page_texts(
    rows: Iterator[dict], min_tokens: int, page_share: float
) -> Iterator[tuple]:
    for row in rows:
        ids, urls, layouts = zip(*json.loads(zstandard.decompress(row["layouts"])))
        texts = iter(zstandard.decompress(row["text"]).decode().split("\n"))
        pages = [restore_blocks(layout, texts) for layout in layouts]
        shared_runs = _get_shared_runs(row, min_tokens)
        template_masks = _flag_template_blocks(
            shared_runs, row["in_distinct"], pages, page_share
        )
        for page_id, url, blocks, is_template in zip(ids, urls, pages, template_masks):
            article_blocks, template_count = select_article_blocks(
                blocks, is_template
            ), int(is_template.sum())
            text = "\n".join(block.text for block in article_blocks)
            yield page_id, url, text, template_count, len(
                blocks
            ) - template_count - len(article_blocks)
