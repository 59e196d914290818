"""Exact top-k maximum inner product search using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware". Candidates and queries
are partitioned into blocks. A task sorts one candidate block along each dimension and searches it
for one query block; Spark then merges the per-block results. Nothing is broadcast or collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from postlake.llm.arrays import from_list_array, places
from postlake.llm.batches import to_table
from postlake.schemas import LONG, record
from postlake.session import get_shuffle_partitions
from postlake.workspace import materialize_with_metrics

BLOCK_ROWS = 16_384

_MATCH = record(query_id=LONG, vec_id=LONG, score=LONG)
# Queries scan the sorted lists in batches so their random accesses become one matrix product.
_QUERY_BATCH_SIZE = 256
_NO_SCORE = np.iinfo(np.int64).min
# Below this squared norm, every inner product fits in a signed 64-bit integer.
_MAX_SQUARED_LENGTH = 2.0**62


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x).

    The result is null if the vector is null, contains a null or non-finite component, or has a norm
    so large that its scores could overflow a 64-bit integer.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(
        squared_norm < _MAX_SQUARED_LENGTH, transform(scaled, lambda x: floor(x))
    )


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 math when no rounding can occur."""
    left = queries.astype(float)
    right = candidates.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2.0**53:
        return (left @ right.T).astype(np.int64)
    return queries @ candidates.T


class SortedListIndex:
    """Index of integer vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._ascending = np.argsort(vectors, axis=0)
        # The number of inner products computed so far.
        self.n_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, candidate ids and scores of each query's top ``k`` non-self matches.

        Each list is scanned to increasing depth, in the direction given by the sign of the query
        component. A query stops once its k-th score exceeds the upper bound for unseen vectors. A
        tie is not enough, because an unseen vector might have a smaller id.
        """
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        unseen = np.ones(len(self._ids), bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and unseen.any():
            start = depth
            depth = min(2 * depth + k, len(self._ids))
            rows = self._sorted_access(queries[active], start, depth)
            rows = rows[unseen[rows]]
            unseen[rows] = False
            new_scores = _inner_products(queries[active], self._vectors[rows])
            new_scores[query_ids[active, None] == self._ids[rows]] = _NO_SCORE
            self.n_scored += new_scores.size
            scores[active], ids[active] = _merge_top_k(
                scores[active], ids[active], new_scores, self._ids[rows]
            )
            active = active[
                scores[active, -1] <= self._threshold(queries[active], depth)
            ]
        has_match = scores != _NO_SCORE
        return query_ids[np.nonzero(has_match)[0]], ids[has_match], scores[has_match]

    def _sorted_access(self, queries: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the distinct row indices at depths [start, end) of the lists any query scans."""
        lowest = self._ascending[start:end, (queries < 0).any(axis=0)]
        highest = self._ascending[::-1][start:end, (queries >= 0).any(axis=0)]
        return np.flatnonzero(np.bincount(np.append(lowest, highest)))

    def _threshold(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return an upper bound on scores beyond ``depth``, with a margin for rounding error."""
        dimensions = np.arange(queries.shape[1])
        low, high = self._vectors[
            self._ascending[[depth - 1, -depth]], dimensions
        ].astype(float)
        terms = queries * np.where(queries < 0, low, high)
        return terms.sum(axis=1) + 1e-9 * np.abs(terms).sum(axis=1)


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into each query's top k, by descending score and then ascending id."""
    n_queries, k = scores.shape
    scores = np.hstack([scores, new_scores])
    ids = np.hstack([ids, np.broadcast_to(new_ids, new_scores.shape)])
    meets_cutoff = scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    scores = scores[meets_cutoff]
    ids = ids[meets_cutoff]
    order = np.lexsort((ids, ~scores, np.nonzero(meets_cutoff)[0]))
    top_indices = order[places(meets_cutoff.sum(axis=1)) < k].reshape(n_queries, k)
    return scores[top_indices], ids[top_indices]


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    values, bounds = from_list_array(table["vector"].combine_chunks())
    matrix = np.zeros((len(table), n_dims), np.int64)
    matrix[np.arange(n_dims) < np.diff(bounds)[:, None]] = values
    return matrix


def _search_blocks(
    queries: pa.Table, candidates: pa.Table, n_dims: int, k: int
) -> Iterator:
    index = SortedListIndex(candidates["id"].to_numpy(), _to_matrix(candidates, n_dims))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        yield to_table(
            _MATCH, *index.search(batch["id"].to_numpy(), _to_matrix(batch, n_dims), k)
        )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    renamed = df.toDF("id", "vector")
    return renamed.select(
        col("id").cast("long"), col("vector").cast("array<long>")
    ).dropna()


def _assign_and_replicate_blocks(
    df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other: int
) -> DataFrame:
    """Hash each row to a block and replicate it for every block on the other side of the join."""
    return df.withColumn(
        block_col, pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    ).withColumn(other_col, explode(sequence(lit(0), lit(n_other - 1))))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs have two columns: an id and an integer vector, e.g. from :func:`quantize`.
    Candidates with the query's own id are skipped, and ties go to the smaller id. Rows with a null
    id or vector are dropped, and shorter vectors are zero-padded. Queries are deduplicated by id,
    keeping the greatest vector; candidates are not deduplicated. A query returns fewer than ``k``
    rows, or none, only if there are not enough candidates.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    max_dims = F.max(size("vector"))
    distinct_queries = (
        _select_valid_vectors(queries)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    queries, query_metrics = materialize_with_metrics(distinct_queries, width=max_dims)
    candidates, candidate_metrics = materialize_with_metrics(
        _select_valid_vectors(candidates), width=max_dims
    )
    n_dims = max(query_metrics["width"] or 1, candidate_metrics["width"] or 1)
    query_side = ("query_block", query_metrics["n_rows"] // block_rows + 1)
    candidate_side = ("candidate_block", candidate_metrics["n_rows"] // block_rows + 1)
    block_keys = (query_side[0], candidate_side[0])
    # Block pairs are CPU-heavy for their size, so Spark must not coalesce their partitions.
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    left = _assign_and_replicate_blocks(
        queries, *query_side, *candidate_side
    ).repartition(n_partitions, *block_keys)
    right = _assign_and_replicate_blocks(
        candidates, *candidate_side, *query_side
    ).repartition(n_partitions, *block_keys)

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        matches = _search_blocks(query_block, candidate_block, n_dims, k)
        return pa.concat_tables([to_table(_MATCH, [], [], []), *matches])

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        left.groupBy(*block_keys)
        .cogroup(right.groupBy(*block_keys))
        .applyInArrow(search_block_pair, _MATCH)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
