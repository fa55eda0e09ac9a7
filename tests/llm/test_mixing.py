import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import array, col, lit

from marketlens.llm.flow import allocate_quotas
from marketlens.llm.mixing import cycling_weights, mix_sources, allocate_by_weight
from tests.llm.prose import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import create_df, collect_rows


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed():
    weights = cycling_weights([None, "b", "é", "B", "a"])
    assert list(weights.items()) == [("B", 5), ("a", 2), ("b", 1), ("é", 5), (None, 2)]
    limits = {"B": 10, "a": 30, "b": 900, "é": 0, None: 900, "unweighted": 50}
    assert list(allocate_by_weight(100, weights, limits).values()) == [
        10,
        30,
        20,
        0,
        40,
        0,
    ]


@pytest.mark.parametrize("seed", range(25))
def test_quota_allocation_is_min_cost_max_flow(seed):
    rng = random.Random(seed)
    pools = {pattern: rng.randint(1, 2) for pattern in [("a", "b"), ("b", "c"), ("a",)]}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pool, source) for pool in pools for source in pool]

    def objective(flows):
        outflow, inflow = Counter(), Counter()
        for (pool, source), flow in zip(arcs, flows):
            outflow[pool] += flow
            inflow[source] += flow
        if any(outflow[p] > 2 * pools[p] for p in pools) or inflow - Counter(quotas):
            return -1, 0
        cost = sum(
            unit / pools[pool] for pool in pools for unit in range(1, outflow[pool] + 1)
        )
        return sum(flows), -cost

    allocations = allocate_quotas(pools, quotas, max_passes=2)
    actual = [allocations[source].get(pool, 0) for pool, source in arcs]
    assert objective(actual) == max(map(objective, product(range(5), repeat=len(arcs))))


def test_shared_documents_are_allocated_to_minimize_repeats(spark):
    patterns = [["web"]] * 60 + [["wiki", "web"]] * 10 + [["web", "wiki", "web"]] * 10
    patterns += [["wiki"]] * 20
    docs = create_df(spark, "doc_id long, tags array<string>", enumerate(patterns))
    mix = mix_sources(docs, {"web": 3, "wiki": 2}, sources=col("tags"), size=lit(10))
    assert mix.drawn == {
        "web": {("web",): 600},
        "wiki": {("web", "wiki"): 200, ("wiki",): 200},
    }
    assert collect_rows(mix.repeated(), "doc_id", "copy") == [
        (key, 1) for key in range(100)
    ]


def test_sources_meet_targets_and_sampling_is_deterministic_per_seed(
    spark, large_data_plans
):
    rng = random.Random(0)
    names = ["a"] * 12 + ["b"] * 400 + ["c"] * 100 + [None] * 100
    docs = documents(
        spark, [{"text": "w " * rng.randint(1, 200), "source": name} for name in names]
    )
    mix = mix_sources(docs, cycling_weights)
    sample = collect_rows(mix.documents, "doc_id", "source", "size", "copies")
    assert mix.targets["a"] == 3 * mix.sizes["a"]
    assert sum(mix.targets.values()) == pytest.approx(sum(mix.sizes.values()))
    for name, target in mix.targets.items():
        source_rows = [
            (size, copies) for _, source, size, copies in sample if source == name
        ]
        assert sum(size * copies for size, copies in source_rows) == pytest.approx(
            target, rel=0.01
        )
        copy_counts = {copies for _, copies in source_rows}
        assert max(copy_counts) <= min(min(copy_counts) + 1, 3)

    def resample(seed):
        new_mix = mix_sources(docs.repartition(7), cycling_weights, seed=seed)
        return collect_rows(new_mix.documents, "doc_id", "source", "size", "copies")

    assert resample(0) == sample != resample(1)


@pytest.mark.parametrize("seed", range(3))
def test_short_documents_fill_quota_when_oversized_document_is_skipped(spark, seed):
    docs = create_df(
        spark, "doc_id long, words long", enumerate([1_000_000] + [10, 7] * 500)
    )
    mix = mix_sources(
        docs, {"web": 1}, array(lit("web")), col("words"), budget=0.008, seed=seed
    )
    sampled_size = sum(
        size for _, size in collect_rows(mix.repeated(), "doc_id", "size")
    )
    assert sampled_size == pytest.approx(mix.targets["web"], abs=3.5)


def test_preserves_edge_case_rows(spark):
    rows = [*EDGE_CASE_TEXTS, {"source": "wordless"}]
    rows += [{"doc_id": None, "text": "a b", "source": None}] * 2
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "copies", "pool", "draw", "_mix_rule"
    )
    mix = mix_sources(docs, cycling_weights)
    actual = collect_rows(mix.documents, "doc_id", "size", "copies", "pool")
    assert len(actual) == len(rows)
    assert actual[-3:] == [(10, 0, 0, "clash"), *[(None, 2, 3, "clash")] * 2]
    assert (mix.targets["wordless"], mix.targets[None]) == (0, 12)
    assert mix_sources(documents(spark, []), cycling_weights).repeated().count() == 0
