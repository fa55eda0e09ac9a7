"""Tests for HTML main text extraction. All sites and pages are synthetic."""

import json
import os

import numpy as np
import pytest

from marketlens.llm.html_article import select_article_blocks
from marketlens.llm.html_blocks import layout_of, read_blocks, restore_blocks
from marketlens.llm.html_extraction import extract_main_text
from marketlens.llm.suffix_array import Repeats, build_suffix_array
from tests.llm.prose import prose, with_conflicting_columns
from tests.support import create_df, measured, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def extract(spark, pages, **options):
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(i, *page) for i, page in enumerate(pages)]
    )
    return [
        text
        for _, text in collect_rows(
            extract_main_text(pages_df, **options), "page_id", "text"
        )
    ]


@pytest.mark.parametrize("letters", [1, 2, 20])
def test_suffix_array_matches_naive_sort(letters):
    tokens = [*np.random.default_rng(letters).integers(0, letters, 300).tolist(), -1]
    suffix_array, lcp = build_suffix_array(np.array(tokens))
    assert suffix_array.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([tokens[a:], tokens[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]


def test_repeats_count_distinct_streams_not_occurrences():
    streams = [
        np.array([1, 2, 3, 7, 8, 9, 7, 8, 9]),
        np.array([5, 1, 2, 3]),
        np.array([], int),
    ]
    repeat_mask = Repeats(streams, min_tokens=3).covered(np.ones(3, bool), 2)
    assert np.flatnonzero(repeat_mask).tolist() == [0, 1, 2, 11, 12, 13]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a &amp;\n\t b&nbsp;&#x1F43E;</p><P>c<b>d</b> <i>e", ["a & b 🐾", "cd e"]),
        (
            "<title>t</title><script>'</p>'</SCRIPT><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<ul><li>a<li>b</ul></div>c<br>d<td>e", ["a", "b", "c", "d", "e"]),
        (
            "<p title='>'>1 < 2 &lt;b&gt;</p><div hidden>x</div><a href=\"cut",
            ["1 < 2 <b>"],
        ),
        (
            "<p style='display: none'>x<p>y<svg><text>z</text></svg><![odd]><script>never",
            ["y"],
        ),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"]),
    ],
    ids=range(6),
)
def test_read_blocks_handles_malformed_html(html, texts):
    assert [block.text for block in read_blocks(html)] == texts


@pytest.mark.parametrize("pages_per_slice", [15, 200])
def test_removes_boilerplate_without_semantic_markup(spark, pages_per_slice):
    quote = prose("quoted by a few", 60)
    articles = [[prose((i, j), 30) for j in range(3)] for i in range(40)]
    for paragraphs in articles[::10]:
        paragraphs.append(quote)
    articles += [articles[1]] * 20 + [[]]

    def make_page(index, paragraphs):
        body = "<div>Advertisement</div>".join(
            f"<div>{text}</div>" for text in paragraphs
        )
        footer = f"All rights belong to the owners of this site, seen {index} times"
        return (
            "http://site.test/",
            f"<div>Home News About</div>{body}<div>{footer}</div>",
        )

    pages = [make_page(i, paragraphs) for i, paragraphs in enumerate(articles)]
    actual = extract(spark, pages, pages_per_slice=pages_per_slice)
    assert actual == ["\n".join(paragraphs) for paragraphs in articles]


def test_removes_rotating_blocks_but_keeps_cross_host_and_near_duplicate_text(spark):
    rotating_pages = [
        (
            "http://a.test/",
            f"<div class=x1>{prose(i % 5, 12)}</div><div><p>{prose(i + 9)}</div>",
        )
        for i in range(20)
    ]
    shared_text = prose("shared")
    other_text = prose("other")
    near_duplicates = [
        ("http://b.test/", shared_text),
        ("http://b.test/", f"{shared_text} Too."),
    ]
    other_host_pages = [("http://c.test/", f"<p>{shared_text}<p>{other_text}")]
    assert extract(spark, rotating_pages + near_duplicates + other_host_pages) == [
        *(prose(i + 9) for i in range(20)),
        shared_text,
        f"{shared_text} Too.",
        f"{shared_text}\n{other_text}",
    ]


def test_single_page_host_uses_markup_heuristics(spark):
    body, comment = prose("body"), prose("talk", 20)
    article = f"<h1>Title</h1><p>{body}</p><p>Again.</p><p>Again.</p>"
    layouts = [
        f"<header><h1>Site</h1></header><nav>Menu</nav><article>{article}<aside>Also</aside>"
        f"<article>{comment}</article></article><article>Teaser</article><footer>Foot</footer>",
        f"<form><div class='sidebar-layout'><div id=cookieNotice>Agree</div><div>{article}"
        f"<div class='ad-slot'>Buy</div></div><ol class=comments><li>{comment}</ol></div></form>",
        f"<div class=a><a href=/>Home</a> <a href=/n>News</a></div><div class=b>{article}</div>"
        f"<div class=c><p>Someone wrote</p><p>{comment}</p></div>",
        f"Skip<main><header><h1>Title</h1>By us</header>{article[14:]}<form>Mail</form></main>",
    ]
    pages = [(f"http://{i}.test/", html) for i, html in enumerate(layouts)]
    assert extract(spark, pages) == [f"Title\n{body}\nAgain.\nAgain."] * len(layouts)


def test_returns_one_row_per_edge_case_input(spark):
    paragraphs = [prose(i) for i in range(9000)]
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://x.test", "<br>"),
        (None, None, "plain"),
    ]
    rows += [(4, "::", "<p>twice")] * 2 + [(5, "http://y.test", "<p>".join(paragraphs))]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, rows), "text", "host", "_slice"
    )
    actual = [
        text for _, text in collect_rows(extract_main_text(pages_df), "page_id", "text")
    ]
    assert actual == ["", "", "", "twice", "twice", "\n".join(paragraphs), "plain"]
    assert extract(spark, []) == []


def test_excludes_unique_comments_after_boilerplate(spark):
    def make_page(seed):
        article = f"<h1>{prose(seed, 5)}</h1><p>{prose(seed + 100)}<ul><li>{prose(seed + 200, 9)}</ul>"
        comments = (
            f"<h3>What others say</h3><p>{prose(seed + 300)}<p>{prose(seed + 400)}"
        )
        return (
            "http://site.test/",
            f"<table><tr><td>{article}<tr><td>{comments}</table>",
        )

    expected = [
        f"{prose(i, 5)}\n{prose(i + 100)}\n{prose(i + 200, 9)}" for i in range(6)
    ]
    assert extract(spark, map(make_page, range(6))) == expected


def make_page_with_unlabeled_block(seed, block=None, host="site.test", script=""):
    """Build an article page with an optional block that has no semantic markup."""
    block = f"<div class=box7>{block}</div>" if block else ""
    return (
        f"http://{host}/",
        f"<script>{script}</script><article><p>{prose(seed)}{block}</article>",
    )


@pytest.mark.parametrize("pages_per_slice", [1, 200])
def test_counts_repeats_across_all_pages_of_host(spark, pages_per_slice):
    notice = prose("notice", 15)
    aside = prose("aside", 15)
    pages = [
        make_page_with_unlabeled_block(i, notice if i in (0, 39) else None)
        for i in range(40)
    ]
    pages += [
        make_page_with_unlabeled_block(0, notice),
        make_page_with_unlabeled_block(40, notice, "other.test"),
        *[make_page_with_unlabeled_block(41, aside)] * 3,
    ]
    expected = [*map(prose, range(40)), prose(0), f"{prose(40)}\n{notice}"]
    expected += [f"{prose(41)}\n{aside}"] * 3
    assert extract(spark, pages, pages_per_slice=pages_per_slice) == expected


def test_detects_repeats_across_very_large_pages(spark):
    pages = [
        make_page_with_unlabeled_block(i, prose("notice", 15), script="x" * 2_100_000)
        for i in range(2)
    ]
    assert extract(spark, pages) == [prose(0), prose(1)]


def test_shuffles_hashes_instead_of_text(spark, large_data_plans):
    # Long random words are incompressible and produce few n-grams.
    rng = np.random.default_rng(0)
    articles = [rng.bytes(50_000).hex(" ", 500) for _ in range(40)]
    pages = [
        ("http://site.test/", f"<div>Home News</div><p>{text}") for text in articles
    ]
    tables_before = spark.catalog.listTables()
    with measured(spark) as metrics:
        assert extract(spark, pages) == articles
    assert 0 < metrics["bytes_shuffled"] < sum(map(len, articles)) / 20
    assert spark.catalog.listTables() == tables_before


def test_deeply_nested_blocks_round_trip_through_serialization():
    article = "<article><h1>Title</h1><p>Body<article>Talk</article></article>"
    parsed = read_blocks(
        f"<nav>Menu</nav>{'<div>' * 50_000}{article}<p><a href=/>More</a>"
    )
    layout = json.loads(json.dumps(layout_of(parsed)))
    restored = restore_blocks(layout, (block.text for block in parsed))
    assert layout_of(restored) == layout_of(parsed)
    assert [block.text for block in select_article_blocks(restored, [False] * 5)] == [
        "Title",
        "Body",
    ]
