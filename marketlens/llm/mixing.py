"""Mix sources to target weights, where a document may belong to several sources.

Documents are grouped into pools by their set of sources. A minimum-cost flow over the pools
determines how many words each contributes (see `flow`), and a seeded ordering determines which
documents are sampled. The result is one small rule per pool, so applying it shuffles no text.
"""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketlens.llm.expressions import text_or_empty, split_words
from marketlens.llm.flow import Pattern, SourceName, allocate_quotas
from marketlens.operators.ordering import with_running_total
from marketlens.workspace import materialize

Weights = Mapping[SourceName, float]

# The flow is solved on the driver and its rules are broadcast, so the pool count is checked first.
MAX_POOLS = 200_000


@dataclass(frozen=True)
class MixResult:
    """A mixing plan and the documents, each annotated with its `size` and number of `copies`."""

    sizes: dict[SourceName, int]
    targets: dict[SourceName, float]
    drawn: dict[SourceName, dict[Pattern, int]]
    documents: DataFrame

    def repeated(self) -> DataFrame:
        """Return one row per copy of each selected document, with a 1-based `copy` number."""
        selected = self.documents.filter(col("copies") > 0)
        return selected.withColumn("copy", explode(sequence(lit(1), "copies")))


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Collection[SourceName]], Weights],
    sources: Column | None = None,
    size: Column | None = None,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents, splitting `budget` times the corpus size among sources by `weights`.

    `sources` is an array of names and defaults to just the `source` column. `size` defaults to the
    word count of `text`, or 0 if it is null. `weights` may be a function of the source names in the
    data; a source without a weight gets no allocation. Null is treated as a regular source name.

    No document is sampled more than `max_copies` times, and any resulting shortfall in a source is
    redistributed to the others. Each copy counts toward only one source, so overlapping sources may
    fall short of their targets; see `MixResult.drawn`. A pool deviates from its quota by at most half
    its smallest remaining document. The selection depends only on the seed, ids and sizes. Rows that
    share a `doc_id`, including null, are all counted and are selected together. All rows and columns
    are returned, but existing `size` and `copies` columns are replaced.
    """
    sources = array("source") if sources is None else sources
    pool = array_sort(array_distinct(coalesce(sources.cast("array<string>"), array())))
    size = (
        F.size(split_words(text_or_empty())) if size is None else coalesce(size, lit(0))
    )
    sample_key = xxhash64(lit(seed), "doc_id")
    sampling_units = materialize(
        docs.select(pool.alias("pool"), sample_key.alias("draw"), size.alias("size"))
        .groupBy("pool", "draw")
        .agg(F.sum("size").alias("size"))
    )
    pool_rows = (
        sampling_units.groupBy("pool").sum("size").orderBy("pool").take(MAX_POOLS + 1)
    )
    if len(pool_rows) > MAX_POOLS:
        raise ValueError(
            f"the documents have more than {MAX_POOLS} combinations of sources"
        )
    pool_sizes = {tuple(pattern): word_count for pattern, word_count in pool_rows}

    source_sizes = Counter()
    for pattern, word_count in pool_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, word_count))
    weights = weights(source_sizes) if callable(weights) else weights
    limits = {
        source: max_copies * word_count for source, word_count in source_sizes.items()
    }
    targets = allocate_by_weight(budget * sum(pool_sizes.values()), weights, limits)
    allocations = allocate_quotas(
        pool_sizes,
        {source: round(target) for source, target in targets.items()},
        max_copies,
    )

    rules = broadcast(_build_selection_rules(sampling_units, pool_sizes, allocations))
    rule = col(rules.columns[0])
    has_extra_copy = (sample_key < rule["cut"]) | array_contains(
        rule["fillers"], sample_key
    )
    copies = rule["passes"] + when(has_extra_copy, 1).otherwise(0)
    documents = docs.drop(*rules.columns).join(rules, pool == rule["pool"], "left")
    documents = documents.withColumns(
        {"size": size.cast("long"), "copies": copies.cast("int")}
    )
    return MixResult(
        dict(source_sizes), targets, allocations, documents.drop(*rules.columns)
    )


def cycling_weights(
    sources: Collection[SourceName], pattern: Sequence[float] = (5, 2, 1)
) -> dict[SourceName, float]:
    """Assign the weights in `pattern` cyclically to the sources, sorted by code point with null last."""
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return dict(zip(sorted_sources, cycle(pattern)))


def allocate_by_weight(
    total: float, weights: Weights, limits: Mapping[SourceName, int]
) -> dict[SourceName, float]:
    """Split `total` by weight, capping each share at its limit and redistributing the excess."""
    if total < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the budget and the weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in limits if weights.get(source)
    }
    shares = dict.fromkeys(limits, 0.0)
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: limits[source] / active_weights[source]
    ):
        share = min(
            remaining * active_weights[source] / remaining_weight, limits[source]
        )
        shares[source], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - active_weights[source],
        )
    return shares


def _build_selection_rules(
    sampling_units: DataFrame,
    pool_sizes: Mapping[Pattern, int],
    allocations: Mapping[SourceName, Mapping[Pattern, int]],
) -> DataFrame:
    """Build each pool's rule: the number of full `passes` and the sampling units with an extra copy.

    Those are the units whose sample key is below `cut`, plus the `fillers` for the remaining gap.
    """
    pool_quotas = Counter()
    for words_by_pool in allocations.values():
        pool_quotas.update(words_by_pool)
    quota_splits = [
        divmod(pool_quotas[pattern], word_count or 1)
        for pattern, word_count in pool_sizes.items()
    ]
    offsets = accumulate(pool_sizes.values(), initial=0)
    plan = pa.table(
        {
            "pool": pa.array(pool_sizes, pa.list_(pa.string())),
            "passes": pa.array((passes for passes, _ in quota_splits), pa.int64()),
            "goal": pa.array(
                (
                    offset + remainder
                    for offset, (_, remainder) in zip(offsets, quota_splits)
                ),
                pa.int64(),
            ),
        }
    )
    plan = sampling_units.sparkSession.createDataFrame(plan)

    gap = col("goal") - col("start")
    cutoffs = materialize(
        with_running_total(sampling_units, ["pool", "draw"], "size", "start")
        .join(broadcast(plan), "pool")
        .filter((gap >= 0) & (gap < col("size")))
        .select("pool", col("draw").alias("cut"), gap.alias("gap"))
    )
    rule = struct("pool", "passes", "cut", "fillers").alias("_mix_rule")
    rules = plan.join(cutoffs, "pool", "left").join(
        _select_fillers(sampling_units, cutoffs), "pool", "left"
    )
    return materialize(rules.select(rule))


def _select_fillers(sampling_units: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Select the sample keys that fill each pool's gap, from all units at or after its cutoff.

    Units of equal size are interchangeable, so the selection needs only the unit count per size.
    """
    candidates = sampling_units.join(broadcast(cutoffs), "pool")
    candidates = candidates.filter((col("draw") >= col("cut")) & (col("size") > 0))
    required_counts = materialize(
        candidates.groupBy("pool", "gap", "size")
        .agg(F.count("*").alias("lots"))
        .groupBy("pool", "gap")
        .agg(collect_list(struct("size", "lots")).alias("stock"))
        .select("pool", inline(_fill_gap(col("gap"), col("stock"))))
        .groupBy("pool", "size")
        .agg(F.sum("lots").alias("lots"))
    )
    # A constant rank limit lets each task discard surplus rows before the shuffle.
    max_rank = required_counts.agg(F.max("lots")).first()[0] or 0
    rank = row_number().over(Window.partitionBy("pool", "size").orderBy("draw"))
    return (
        candidates.join(broadcast(required_counts), ["pool", "size"])
        .withColumn("turn", rank)
        .filter((col("turn") <= max_rank) & (col("turn") <= col("lots")))
        .groupBy("pool")
        .agg(collect_list("draw").alias("fillers"))
    )


def _fill_gap(gap: Column, size_counts: Column) -> Column:
    """Return the number of units (`lots`) of each `size` that greedily fill the gap, largest first.

    One more unit is added if overshooting gets closer to the target.
    """

    def make_state(
        remaining: Column, selected: Column, smallest_unused: Column
    ) -> Column:
        return struct(
            remaining.alias("left"),
            selected.alias("taken"),
            smallest_unused.alias("unused"),
        )

    def append_selection(acc: Column, size: Column, count: Column) -> Column:
        appended = array_append(
            acc["taken"], struct(size.alias("size"), count.alias("lots"))
        )
        return when(count > 0, appended).otherwise(acc["taken"])

    def merge(acc: Column, entry: Column) -> Column:
        size = entry["size"]
        count = least(entry["lots"], floor(acc["left"] / size))
        smallest_unused = when(count < entry["lots"], size).otherwise(acc["unused"])
        return make_state(
            acc["left"] - count * size,
            append_selection(acc, size, count),
            smallest_unused,
        )

    def finish(acc: Column) -> Column:
        return append_selection(
            acc, acc["unused"], (acc["unused"] < 2 * acc["left"]).cast("long")
        )

    initial_state = make_state(gap, F.slice(size_counts, 1, 0), lit(None).cast("long"))
    return aggregate(sort_array(size_counts, asc=False), initial_state, merge, finish)
