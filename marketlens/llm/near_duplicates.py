"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

1. Deduplicate documents with identical shingles.
2. Split signatures into bands. Documents that match in a band share a bucket.
3. Verify each bucket member against the bucket's leader (its smallest `doc_id`). This takes linear
   time and already links almost all of a near-duplicate cluster, however large.
4. If a bucket still contains several clusters, split its members into blocks of bounded size.
   Prefilter block pairs by estimated similarity, and verify only the texts of members with a
   candidate match. The bucket's largest cluster is not compared with itself again.

Bucket sizes are not capped and candidate pairs are never materialized: a task emits only edges that
merge two clusters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from marketlens.llm.id_filter import flag_candidate_ids
from marketlens.llm.probminhash import (
    ShingleIndex,
    mix64,
    meets_threshold,
    extract_shingles,
    compute_signature,
    probability_jaccard,
)
from marketlens.llm.tasks import map_groups, map_rows
from marketlens.operators.components import connected_components
from marketlens.operators.joins import HotKeys, skew_join
from marketlens.workspace import materialize

# Maximum probability that a pair exactly at the threshold shares no bucket (a false negative).
MISS_PROBABILITY = 1e-4

# The prefilter accepts pairs whose estimate is up to this many standard errors below the threshold.
_PREFILTER_STD_ERRORS = 4.2

# A document's load, used to size blocks, is its shingle count with this lower bound.
_MIN_LOAD = 1000

_SKETCH_SCHEMA = (
    "doc_id long, fingerprint binary, load long, buckets array<long>, registers binary"
)
_COMPARISON_SCHEMA = "comparison long, is_probe boolean, doc_id long, label long"


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    words_per_shingle: int = 5,
    shingles_per_block: int = 250_000,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `class_id` and `kept` for each input row.

    Two documents are linked if the probability Jaccard similarity of their full texts' weighted
    shingles is at least `threshold`. Clusters are the connected components of that graph.
    `class_id` is the cluster's smallest `doc_id`, and that document is marked `kept`.
    `shingles_per_block` only controls the size of each unit of work.

    Matching ignores case and whitespace. Texts shorter than a shingle are linked only if they have
    the same words, so null and empty texts form one cluster. Duplicate rows get the same result.
    Rows with a null id are left unclustered and kept. Other columns are ignored.
    """
    lsh = _MinHashLSH(threshold, words_per_shingle)
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(map_rows(docs, lsh.sketch, _SKETCH_SCHEMA))
    canonical_docs = materialize(
        sketches.filter(col("doc_id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    deduped = sketches.join(
        canonical_docs, ["doc_id", "fingerprint"], "left_semi"
    ).dropDuplicates(["doc_id", "fingerprint"])

    members, hot_buckets = _get_bucket_members(deduped)
    texts = materialize(
        flag_candidate_ids(docs, members, "wanted")
        .filter("wanted")
        .join(members.select("doc_id").distinct(), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )

    def find_edges(comparisons: DataFrame) -> DataFrame:
        rows = comparisons.join(texts, "doc_id")
        return map_groups(
            rows, ["comparison"], ["is_probe"], lsh.verify, "a long, b long"
        )

    labels = connected_components(
        find_edges(_build_leader_comparisons(members, shingles_per_block))
    )
    blocks = _build_cross_cluster_comparisons(
        members, hot_buckets, labels, deduped, shingles_per_block
    )
    candidates = map_groups(blocks, ["comparison"], [], lsh.screen, _COMPARISON_SCHEMA)
    labels = connected_components(labels.union(find_edges(candidates)))

    min_ids = labels.groupBy("component").agg(F.min("node").alias("first_id"))
    linked = skew_join(labels, min_ids, "component", "node").withColumnRenamed(
        "node", "doc_id"
    )
    clusters = canonical_docs.join(linked, "doc_id", "left").select(
        "fingerprint", coalesce("first_id", "doc_id").alias("class_id")
    )
    hot_fingerprints = HotKeys(canonical_docs, "fingerprint", size=col("copies"))
    class_id = when(col("doc_id").isNotNull(), col("class_id"))
    return skew_join(
        sketches, clusters, "fingerprint", "doc_id", hot=hot_fingerprints
    ).select(
        "doc_id",
        class_id.alias("class_id"),
        class_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs: float) -> DataFrame:
    """Return the rows of `docs` kept by `cluster_near_duplicates`, deduplicated by `doc_id`."""
    duplicate_ids = materialize(
        cluster_near_duplicates(docs, **kwargs)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
    )
    temp_col = "_" * (1 + max(map(len, docs.columns)))
    flagged = flag_candidate_ids(docs, duplicate_ids, temp_col)
    # The join also partitions and sorts by doc_id, so the window adds no extra shuffle.
    deduped = (
        flagged.filter(col(temp_col))
        .withColumn(
            temp_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .filter(col(temp_col) == 1)
        .join(
            duplicate_ids.filter(~col("kept")).select("doc_id"), "doc_id", "left_anti"
        )
    )
    return (
        flagged.filter(~col(temp_col))
        .drop(temp_col)
        .unionByName(deduped.drop(temp_col))
    )


def _get_bucket_members(sketches: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return members of non-singleton buckets with `leader` and `size`, and the hot bucket keys."""
    entries = sketches.select("doc_id", "load", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    hot = HotKeys(shared_buckets, "bucket", size=col("size"))
    return (
        materialize(
            skew_join(entries, shared_buckets, "bucket", "doc_id", "inner", hot)
        ),
        hot,
    )


def _build_leader_comparisons(members: DataFrame, block_load: int) -> DataFrame:
    """Group each leader with its followers for comparison, salting leaders with many followers."""
    non_leaders = members.filter(col("doc_id") != col("leader"))
    followers = materialize(non_leaders.select("leader", "doc_id", "load").distinct())
    salted = HotKeys(followers, "leader", col("load"), block_load).deal(
        followers, "doc_id"
    )
    sides = posexplode(array("leader", "doc_id")).alias("side", "doc_id")
    return (
        salted.select(xxhash64("leader", "_slice").alias("comparison"), sides)
        .distinct()
        .selectExpr("comparison", "side = 1 AS is_probe", "doc_id", "doc_id AS label")
    )


def _build_cross_cluster_comparisons(
    members: DataFrame,
    hot: HotKeys,
    labels: DataFrame,
    sketches: DataFrame,
    block_load: int,
) -> DataFrame:
    """Build block comparisons covering every cross-cluster pair of followers in each bucket."""
    followers = materialize(
        members.filter((col("size") > 2) & (col("doc_id") != col("leader")))
        .join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "bucket", "doc_id", "load", coalesce("component", "doc_id").alias("label")
        )
    )
    block_layout = (
        followers.groupBy("bucket", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "label"))["label"].alias("largest"),
            ceil(F.max("load") / block_load).alias("inner_blocks"),
            ceil((F.sum("load") - F.max("load")) / block_load).alias("outer_blocks"),
        )
        .filter(col("outer_blocks") > 0)
    )
    # Outer blocks (those outside the largest cluster) are numbered first. Each is compared with
    # itself and with all later blocks.
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    doc_hash = xxhash64("doc_id")
    is_inner = col("label") == col("largest")
    block = when(is_inner, n_outer + pmod(doc_hash, n_inner)).otherwise(
        pmod(doc_hash, n_outer)
    )

    def make_assignment(
        build_block: Column, probe_block: Column, is_probe: bool
    ) -> Column:
        comparison_id = xxhash64("bucket", build_block, probe_block)
        return struct(
            comparison_id.alias("comparison"), lit(is_probe).alias("is_probe")
        )

    earlier_blocks = sequence(lit(0).cast("long"), least(block, n_outer - 1))
    as_probe = transform(
        earlier_blocks, lambda other: make_assignment(other, block, True)
    )
    later_blocks = sequence(block, n_outer + n_inner - 1)
    as_build = transform(
        later_blocks, lambda other: make_assignment(block, other, False)
    )
    assignments = when(is_inner, as_probe).otherwise(concat(as_probe, as_build))
    return (
        skew_join(followers, block_layout, "bucket", "doc_id", "inner", hot)
        .join(sketches.select("doc_id", "buckets", "registers"), "doc_id")
        .select(
            "bucket", "doc_id", "label", "buckets", "registers", inline(assignments)
        )
    )


@dataclass(frozen=True)
class _MinHashLSH:
    """LSH banding parameters for a threshold, and the steps that run in Python workers."""

    threshold: float
    words_per_shingle: int

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.words_per_shingle < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle at least one word"
            )

    @property
    def band_shape(self) -> tuple[int, int]:
        """The number of bands and the number of registers per band.

        Bands are as wide as possible while a pair at the threshold still matches in about a third
        of them.
        """
        widths = (width for width in range(1, 11) if self.threshold**width >= 0.32)
        width = max(widths, default=1)
        mismatch_prob = max(1 - self.threshold**width, 0.5)
        return math.ceil(math.log(MISS_PROBABILITY) / math.log(mismatch_prob)), width

    def sketch(self, docs: Iterator[dict]) -> Iterator[tuple]:
        """Yield each document's id, fingerprint, load, bucket per band and one byte per register."""
        n_bands, width = self.band_shape
        salts = mix64(np.arange(1, n_bands * width + 1, dtype=np.uint64))
        for doc in docs:
            shingles = extract_shingles(doc["text"], self.words_per_shingle)
            fingerprint = xxhash.xxh3_128_digest(
                b"".join(part.tobytes() for part in shingles)
            )
            registers = mix64(compute_signature(shingles, len(salts)) + salts)
            buckets = registers.reshape(n_bands, width).sum(axis=1).view(np.int64)
            load = max(len(shingles.hashes), _MIN_LOAD)
            yield doc["doc_id"], fingerprint, load, buckets, registers.astype(
                np.uint8
            ).tobytes()

    def screen(self, comparison: Iterator[dict]) -> Iterator[tuple]:
        """Yield rows with a candidate match on the other side, ignoring pairs from earlier bands."""
        rows = list(comparison)
        is_probe = np.array([row["is_probe"] for row in rows])
        labels = np.array([row["label"] for row in rows])
        registers = np.array(
            [np.frombuffer(row["registers"], np.uint8) for row in rows]
        )
        band = rows[0]["buckets"].index(rows[0]["bucket"])
        earlier_buckets = np.array([row["buckets"][:band] for row in rows], np.int64)
        std_error = math.sqrt(
            self.threshold * (1 - self.threshold) / registers.shape[1]
        )

        def pairwise_eq(values: np.ndarray) -> np.ndarray:
            return values[~is_probe][:, None] == values[is_probe][None, :]

        candidates = (
            pairwise_eq(registers).mean(axis=2)
            >= self.threshold - _PREFILTER_STD_ERRORS * std_error
        )
        candidates &= ~pairwise_eq(labels) & ~pairwise_eq(earlier_buckets).any(axis=2)
        keep_mask = np.zeros(len(rows), bool)
        keep_mask[~is_probe], keep_mask[is_probe] = candidates.any(
            axis=1
        ), candidates.any(axis=0)
        for i in np.flatnonzero(keep_mask):
            yield itemgetter("comparison", "is_probe", "doc_id", "label")(rows[i])

    def verify(self, comparison: Iterator[dict]) -> Iterator[tuple]:
        """Yield edges between the labels of texts whose exact similarity meets the threshold.

        The build side is indexed in memory and the probe side is streamed.
        """
        build_side, parents = [], {}

        def find_root(label: int) -> int:
            while label in parents:
                label = parents[label]
            return label

        for is_probe, rows in groupby(comparison, itemgetter("is_probe")):
            labelled_shingles = (
                (row["label"], extract_shingles(row["text"], self.words_per_shingle))
                for row in rows
            )
            if not is_probe:
                build_side = list(labelled_shingles)
                index = ShingleIndex([shingles for _, shingles in build_side])
                continue
            for label, shingles in labelled_shingles if build_side else ():
                for i in np.flatnonzero(
                    meets_threshold(index.upper_bounds(shingles), self.threshold)
                ):
                    probe_root = find_root(label)
                    build_root = find_root(build_side[i][0])
                    if probe_root != build_root and meets_threshold(
                        probability_jaccard(shingles, build_side[i][1]), self.threshold
                    ):
                        parents[probe_root] = build_root
                        yield probe_root, build_root
