import random
from itertools import combinations

import numpy as np
import pytest

from marketlens.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from marketlens.llm.probminhash import (
    ShingleIndex,
    Shingles,
    extract_shingles,
    compute_signature,
    probability_jaccard,
)
from tests.llm.prose import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import collect_rows


def make_weighted_pair(seed):
    """Return two random weighted sets over 60 elements, as weight vectors and as shingles."""
    rng = np.random.default_rng(seed)
    hashes = np.sort(rng.integers(0, 2**63, 60).astype(np.uint64))
    weights = (
        rng.integers(1, 9, (2, 60)) * (rng.random((2, 60)) < 0.5 + seed / 10) * 1.0
    )
    return weights, [Shingles(hashes[row > 0], row[row > 0]) for row in weights]


@pytest.mark.parametrize("seed", range(5))
def test_probability_jaccard_upper_bound_and_estimate_agree_with_definition(seed):
    (x, y), (first, second) = make_weighted_pair(seed)
    expected = sum(1 / np.maximum(x / a, y / b).sum() for a, b in zip(x, y) if a and b)
    assert probability_jaccard(first, second) == pytest.approx(expected)
    assert ShingleIndex([second, first]).upper_bounds(second)[1] >= expected
    estimate = np.mean(
        compute_signature(first, 20_000) == compute_signature(second, 20_000)
    )
    assert estimate == pytest.approx(expected, abs=0.015)


def perturb_text(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("shingles_per_block", [6000, 250_000])
def test_clusters_match_all_pairs_comparison(
    spark, large_data_plans, shingles_per_block
):
    rng = random.Random(0)
    template = prose("template", 150)
    passage = prose("passage", 200)
    texts = [perturb_text(template, rng.randint(1, 4), rng) for _ in range(90)]
    texts += [f"{passage} {prose(seed, rng.randint(15, 60))}" for seed in range(60)]
    texts += [prose("copied")] * 70 + [prose(seed) for seed in range(40)]
    for _ in range(15):
        texts.append(perturb_text(texts[-1], 1, rng))
    rng.shuffle(texts)

    shingles, labels = [extract_shingles(text, 5) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), shingles_per_block=shingles_per_block
    )
    assert collect_rows(clusters_df) == [
        (key, label, key == label) for key, label in enumerate(labels)
    ]


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    words = [f"w{i}" for i in range(105)]
    at_threshold = [" ".join(words[:84]), " ".join(words[:104])]
    below_threshold = [" ".join(words[:-84:-1]), " ".join(words[::-1])]
    rows = [
        *EDGE_CASE_TEXTS,
        "A\n",
        EDGE_CASE_TEXTS[-1] + " more",
        *at_threshold,
        *below_threshold,
    ]
    rows += [{"doc_id": 50, "text": "twice"}] * 2 + [{"doc_id": None, "text": "a"}]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "class_id", "label", "_slice"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [key for (key,) in collect_rows(deduplicated_df, "doc_id")] == [
        0,
        *range(3, 10),
        12,
        14,
        15,
        50,
        None,
    ]


def test_empty_input_returns_no_clusters_and_invalid_threshold_raises(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(documents(spark, []), threshold=0)
