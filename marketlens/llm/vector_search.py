"""Exact top-k search over integer vectors, pruned by segment statistics.

When two vectors are split into segments, their squared distance is at least the sum over segments
of `length * ((difference of means)**2 + (difference of standard deviations)**2)`. Finer segments
give a tighter bound (Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear
embedding", 2012). Since the vector norms are known, this also gives an upper bound on the inner
product. Candidates are pruned from coarse to fine, and the remaining ones are scored exactly.

Queries and candidates are hashed by id into blocks of bounded size, and each pair of blocks is one
unit of work. Nothing is broadcast, and duplicate vectors do not cause skew.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from marketlens.functions.columns import ColumnLike
from marketlens.workspace import materialize

METRICS = ("inner_product", "euclidean")

# Segment length shrinks by this factor at each resolution. It is also the minimum segment length.
_REFINEMENT_FACTOR = 4

# Bounds are relaxed by this fraction of the squared norms to allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-9

# Queries per matrix multiplication. A candidate is pruned only if it is ruled out for all of them.
_QUERIES_PER_BATCH = 16

_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: ColumnLike, scale: int) -> Column:
    """Quantize each element to `floor(scale * x)`. Null and non-finite elements become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    skip_same_id: bool = True,
    queries_per_block: int = 1024,
    candidates_per_block: int = 8192,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. The score is the
    inner product or the negative squared distance, clamped to the range of a long. Ranks start at
    1, and ties are broken by the smaller id.

    Rows with a null id, vector or vector element are dropped. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    query_df, query_blocks = _assign_blocks(queries, "query_block", queries_per_block)
    candidate_df, candidate_blocks = _assign_blocks(
        candidates, "candidate_block", candidates_per_block
    )
    # Block pairs are small but compute-heavy, so their partitions must not be coalesced.
    shuffle_partitions = int(
        queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(shuffle_partitions, 2 * query_blocks * candidate_blocks)
    block_keys = ["query_block", "candidate_block"]

    def replicate(df: DataFrame, block_col: str, num_blocks: int) -> DataFrame:
        block_id = explode(sequence(lit(0), lit(num_blocks - 1)))
        return df.withColumn(block_col, block_id).repartition(
            num_partitions, *block_keys
        )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table, k, metric, skip_same_id)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        replicate(query_df, "candidate_block", candidate_blocks)
        .groupBy(*block_keys)
        .cogroup(
            replicate(candidate_df, "query_block", query_blocks).groupBy(*block_keys)
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


class VectorBlock:
    """A matrix of integer row vectors and their segment statistics, from coarse to fine."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.real = vectors.astype(np.float64)
        self.squared_lengths = np.square(self.real).sum(axis=1)
        segment_lengths = [_REFINEMENT_FACTOR]
        while segment_lengths[0] * _REFINEMENT_FACTOR < vectors.shape[1]:
            segment_lengths.insert(0, segment_lengths[0] * _REFINEMENT_FACTOR)
        self.statistics = [
            _segment_statistics(self.real, length) for length in segment_lengths
        ]

    def survivors(self, queries: "VectorBlock", k: int, metric: str) -> np.ndarray:
        """Return the indices of rows whose upper bound could put them in any query's top `k`."""
        indices = np.arange(len(self.vectors))
        thresholds = -math.inf
        for candidate_stats, query_stats in zip(self.statistics, queries.statistics):
            if len(indices) <= 2 * k:
                break
            squared_norm_sums = (
                self.squared_lengths[indices] + queries.squared_lengths[:, None]
            )
            bounds = query_stats @ candidate_stats[indices].T
            if metric == "euclidean":
                bounds = 2 * bounds - squared_norm_sums
            bounds = np.maximum(
                bounds + _ROUNDING_TOLERANCE * squared_norm_sums, _INT64_INFO.min
            )
            # The k-th best exact score of any subset is a lower bound on a query's top-k scores.
            shortlist = np.unique(np.argpartition(bounds, -2 * k)[:, -2 * k :])
            exact_scores = self.scores(indices[shortlist], queries, metric)
            thresholds = np.maximum(
                thresholds, np.partition(exact_scores, -k)[:, -k, None]
            )
            indices = indices[(bounds >= thresholds).any(axis=0)]
        return indices

    def scores(
        self, indices: np.ndarray, queries: "VectorBlock", metric: str
    ) -> np.ndarray:
        """Compute the exact score of each query against the rows at `indices`."""
        vecs = self.real[indices]
        query_vecs = queries.real
        # Fall back to Python integers when results may be too large for float64 to hold exactly.
        if self.squared_lengths.max(initial=0) + queries.squared_lengths.max() > 2**51:
            vecs = self.vectors[indices].astype(object)
            query_vecs = queries.vectors.astype(object)
        scores = query_vecs @ vecs.T
        if metric == "euclidean":
            scores = (
                2 * scores
                - np.square(vecs).sum(axis=1)
                - np.square(query_vecs).sum(axis=1)[:, None]
            )
        return np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute each segment's mean and standard deviation, scaled to preserve the vector's norm."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % segment_length)))
    segments = padded.reshape(
        len(vectors), padded.shape[1] // segment_length, segment_length
    )
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def _assign_blocks(
    df: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    vector = col("vector").cast("array<long>")
    valid_df = materialize(
        df.filter(col("vec_id").isNotNull() & forall(vector, lambda x: x.isNotNull()))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
    )
    num_blocks = max(1, math.ceil(valid_df.count() / block_size))
    return (
        valid_df.withColumn(block_col, pmod(F.hash("vec_id"), lit(num_blocks))),
        num_blocks,
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, metric: str, skip_same_id: bool
) -> pa.Table:
    query_matrix, candidate_matrix = _to_matrices(
        queries["vector"], candidates["vector"]
    )
    block = VectorBlock(candidate_matrix)
    ids = candidates["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_pylist()
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(query_matrix), _QUERIES_PER_BATCH):
        query_batch = VectorBlock(query_matrix[start : start + _QUERIES_PER_BATCH])
        # Request k + 1 candidates, since the top results may include the query itself.
        indices = block.survivors(query_batch, k + 1, metric)
        for query_id, scores in zip(
            query_ids[start:], block.scores(indices, query_batch, metric)
        ):
            threshold = (
                np.partition(scores, -k - 1)[-k - 1]
                if len(indices) > k
                else _INT64_INFO.min
            )
            top = np.flatnonzero(scores >= threshold)
            top = top[ids[indices[top]] != query_id] if skip_same_id else top
            top = top[np.lexsort((ids[indices[top]], ~scores[top]))[:k]]
            results.append(
                np.stack([np.full(len(top), query_id), ids[indices[top]], scores[top]])
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to the same width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(row_lengths.max(initial=1) for row_lengths in lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    return matrices
