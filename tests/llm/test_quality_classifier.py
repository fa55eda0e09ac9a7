import numpy as np
import pytest

from marketlens.llm.quality_classifier import estimate_prior_strength, score_quality
from marketlens.llm.urls import extract_host, extract_section
from tests.llm.prose import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import collect_by_key, create_df, collect_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_extracts_host_and_section_from_urls(spark):
    expected = {
        "https://user@WWW.Example.org:8080/news/1?x=/y/": ("example.org", "news"),
        "http://[::1]:80/a b/%zz": ("[::1]", "a b"),
        "example.org/page.html#a/b": ("example.org", ""),
        "": ("", ""),
        None: (None, None),
    }
    urls_df = create_df(spark, "url string", [(url,) for url in expected])
    actual = urls_df.select(
        "url", extract_host("url"), extract_section("url")
    ).collect()
    assert {url: tuple(site) for url, *site in actual} == expected


def test_site_prior_decides_only_borderline_texts(spark, large_data_plans):
    def make_spam(seed):
        return prose(seed).replace(" ", "### ")

    borderline_text = prose(0).replace(" ", "### ", 24)
    rows = [(prose(seed), f"http://good{seed % 3}.test/a/", 1) for seed in range(150)]
    rows += [
        (make_spam(seed), f"http://spam{seed % 3}.test/a/", 0) for seed in range(150)
    ]
    rows += [(prose(seed), "http://mixed.test/news/", None) for seed in range(200, 240)]
    rows += [
        (make_spam(seed), "http://mixed.test/tags/", None) for seed in range(200, 240)
    ]
    rows += [
        (prose(seed).replace(" ", "### ", 24), None, seed % 2)
        for seed in range(300, 340)
    ]
    cases = {
        "good host": (borderline_text, "http://good0.test/new/"),
        "spam host": (borderline_text, "http://spam0.test/new/"),
        "good path": (borderline_text, "http://mixed.test/news/"),
        "spam path": (borderline_text, "http://mixed.test/tags/"),
        "new host": (borderline_text, "http://new.test/"),
        "prose among spam": (prose(999), "http://mixed.test/tags/"),
        "junk among prose": (make_spam(999), "http://mixed.test/news/"),
    }
    rows = [(*row, None) for row in cases.values()] + rows
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    df = create_df(
        spark, "doc_id long, text string, url string, quality int", rows_with_ids
    )
    scores = collect_by_key(
        score_quality(df, df, extract_host("url"), extract_section("url")), "doc_id"
    )
    results = {name: scores[i] for i, name in enumerate(cases)}
    assert [name for name in cases if results[name].kept and name != "new host"] == [
        "good host",
        "good path",
        "prose among spam",
    ]
    assert results["new host"].score == pytest.approx(results["new host"].text_score)
    unlabelled = [(i, "###" not in row[0]) for i, row in enumerate(rows)][307:387]
    assert all(scores[i].kept == is_prose for i, is_prose in unlabelled)


@pytest.mark.parametrize("strength", [5, 40])
def test_estimates_prior_strength_from_between_site_variance(spark, strength):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 3000)
    positives = rng.binomial(
        sizes, rng.beta(0.7 * strength, 0.3 * strength, len(sizes))
    )
    site_stats_df = create_df(
        spark,
        "n long, total double, squares double",
        zip(sizes, 1.0 * positives, 1.0 * positives),
    )
    assert estimate_prior_strength(site_stats_df, []) == pytest.approx(
        strength, rel=0.15
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (0, None), (None, 1), (10, 1), (10, 0), (99, 1)]]
)
def test_scores_all_edge_case_rows(spark, labels):
    rows = [
        *EDGE_CASE_TEXTS,
        prose(1),
        *[{"doc_id": None, "source": None, "lang": None}] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "host", "score", "label", "features", "n"
    )
    scores = collect_rows(
        score_quality(docs, create_df(spark, LABEL_SCHEMA, labels), "source", "lang"),
        "score",
    )
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 if labels else score == 0.5 for (score,) in scores)


def test_empty_input_returns_no_scores(spark):
    labels = create_df(spark, LABEL_SCHEMA, [(1, 1)])
    assert score_quality(documents(spark, []), labels, "source", "lang").count() == 0
