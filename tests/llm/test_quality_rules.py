import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import sketches
from marketlens.llm.quality_rules import apply_quality_rules
from marketlens.llm.signals import text_counts
from tests.llm.prose import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import create_df, get_physical_plan, collect_rows


def reference_text_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_counts_match_reference_without_python_udfs(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "b ", "a\n", "#| ", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "x " * 8, "x " * 9, "ab c d e f g h i a bc d e f g h i"]
    counts_df = text_counts(documents(spark, texts), ["doc_id"])
    expected = [
        (doc_id, *reference_text_stats(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert collect_rows(counts_df, *counts_df.columns[:6]) == expected
    assert not re.search("Python|InArrow|InPandas", get_physical_plan(counts_df))


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 2000) * (np.arange(2000) % 10 > 0)
    df = create_df(
        spark, "part long, value double", [(i % 7, x) for i, x in enumerate(values)]
    )
    merged_df = sketches.merge(sketches.sketch(df, ["part"], "value"), [])
    assert collect_rows(merged_df) == collect_rows(sketches.sketch(df, [], "value"))
    quantiles = {"low": 0.05, "middle": 0.5, "top": 1.0}
    count, *estimates = sketches.estimate_quantiles(merged_df, [], quantiles).first()
    exact = np.quantile(values, list(quantiles.values()), method="lower")
    assert count == 2000 and estimates == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_thresholds_are_per_source_with_fallback_for_sparse_groups(
    spark, large_data_plans
):
    def make_markup_text(seed):
        return prose(seed).replace(" ", " <> ")

    rows = [prose(seed) for seed in range(300)]
    rows += [{"text": make_markup_text(seed), "source": "forum"} for seed in range(60)]
    cases = [
        {"text": make_markup_text(1)},
        {"text": make_markup_text(1), "source": "tiny"},
        {"text": make_markup_text(1), "source": None, "lang": None},
        {"text": prose(1).upper()},
        {"text": prose(1), "source": None, "lang": None},
    ]
    result_df = apply_quality_rules(documents(spark, rows + cases))
    actual = collect_rows(result_df, "doc_id", "kept", "failed_rules")
    assert all(kept for _, kept, _ in actual[:360])
    symbol_failure = (False, ["symbols_per_word", "non_letter_share"])
    expected = [
        symbol_failure,
        symbol_failure,
        symbol_failure,
        (False, ["capital_share"]),
        (True, []),
    ]
    assert [row[1:] for row in actual[360:]] == expected


def test_base_rules_handle_boundaries_and_edge_case_rows(spark):
    def make_repetitive_text(num_words):
        return " ".join(
            [*"abcdefghi", *"abcdefghi", *(f"w{i}" for i in range(num_words - 18))]
        )

    rows = [
        prose(1, 19),
        prose(1, 20),
        make_repetitive_text(59),
        make_repetitive_text(60),
        None,
        "",
    ]
    rows += [{"doc_id": None, "text": prose(2)}] * 2
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "group", "words", "n_words", "bounds"
    )
    actual = collect_rows(apply_quality_rules(docs), "doc_id", "base_failed", "kept")
    assert [failed for _, failed, _ in actual] == [1, 0, 1, 0, 1, 1, 0, 0]
    assert not any(failed and kept for _, failed, kept in actual)


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_handles_corpus_without_valid_documents(spark, texts):
    assert collect_rows(apply_quality_rules(documents(spark, texts)), "kept") == [
        (False,)
    ] * len(texts)
