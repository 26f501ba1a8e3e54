"""Exact top-k inner product search using precomputed pivot distances (Micó et al., "LAESA", 1994).

By the triangle inequality, the distance between a query and a candidate is at least the difference between their
distances to any pivot. The largest difference gives a lower bound on the distance, and therefore an upper bound on the
inner product, (|q|² + |x|² - distance²) / 2. Candidates are scored in descending order of upper bound until all
remaining bounds are below the k-th best score. Vectors are integer-valued, so scores and ties are exact.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twotrack.operators.groups import top_per_group
from twotrack.runtime import materialize, ship_package, repartition_by_keys

# Below this squared norm, all scores and squared distances fit in 64 bits.
_MAX_SQUARED_NORM = float(1 << 60)
# Relative tolerance used to loosen the bounds, well above any floating-point rounding error.
_BOUND_TOLERANCE = 1e-9
_INITIAL_BATCH_SIZE = 32
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class PivotIndex:
    """A ``pivots`` matrix (one per row) and a materialized ``table`` of ``id``, ``vector`` and pivot ``distances``."""

    pivots: np.ndarray
    table: DataFrame


def quantize(vector: Column | str, scale: float = 256) -> Column:
    """Quantize each component x to floor(``scale`` * x). Non-finite components become null."""
    return F.transform(
        vector,
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)),
    )


def build_index(
    vectors: DataFrame,
    n_pivots: int = 32,
    sample_size: int = 1024,
    id_column: str = "vec_id",
    vector: str = "vector",
) -> PivotIndex:
    """Index integer vectors by their distances to pivots selected farthest-first from ``sample_size`` sampled rows.

    Pivot selection affects only search speed. Rows are dropped if the id, the vector or any component is null, or if
    the norm is large enough (2^30) for scores to overflow. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Vectors of different dimensions, including empty ones, are zero-padded for comparison.
    """
    valid_df = _filter_valid_vectors(vectors, id_column, vector)
    sample = valid_df.orderBy(F.xxhash64("id")).limit(sample_size).toArrow()
    pivots = _select_farthest_pivots(_to_padded_matrix(sample["vector"]), n_pivots)
    return PivotIndex(
        pivots, materialize(_with_pivot_distances(valid_df, pivots), "pivot-table")
    )


def top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int = 5,
    exclude_own_id: bool = True,
    block_rows: int = 8192,
    id_column: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Ties are broken by ascending id. Queries are validated and deduplicated as in ``build_index``. The result is empty
    if there are no queries or no candidates. Both sides are hash-partitioned into blocks of about ``block_rows`` rows,
    and each task searches one index block for one query block, so neither side has to fit in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_df = materialize(
        _with_pivot_distances(
            _filter_valid_vectors(queries, id_column, vector), index.pivots
        ),
        "queries",
    )
    n_blocks = {
        "query_block": ceil(query_df.count() / block_rows),
        "index_block": ceil(index.table.count() / block_rows),
    }

    def assign_tiles(df: DataFrame, block_col: str, other_col: str) -> DataFrame:
        bucketed_df = df.withColumn(
            block_col,
            F.pmod(F.xxhash64("id"), F.lit(max(n_blocks[block_col], 1))).cast("int"),
        )
        return repartition_by_keys(
            bucketed_df.withColumn(
                other_col,
                F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_col] - 1))),
            ),
            *n_blocks
        )

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return _search_block(query_block, index_block, k, exclude_own_id)

    query_tiles = assign_tiles(query_df, "query_block", "index_block").groupBy(
        *n_blocks
    )
    index_tiles = assign_tiles(index.table, "index_block", "query_block").groupBy(
        *n_blocks
    )
    matches_df = query_tiles.cogroup(index_tiles).applyInArrow(
        search_tile, _MATCH_SCHEMA
    )
    top_matches_df = top_per_group(
        matches_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_matches_df.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.filter(F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    ship_package(vectors.sparkSession.sparkContext)

    @F.arrow_udf("array<double>")
    def pivot_distances(batch: pa.Array) -> pa.Array:
        distances = _distances(_to_padded_matrix(batch), pivots)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(pivots), distances.ravel()
        )

    return (
        vectors.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("distances", pivot_distances("vector"))
    )


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_dims = min(left.shape[1], right.shape[1])
    dot_products = left[:, :n_dims] @ right[:, :n_dims].T
    return np.sqrt(
        _squared_norms(left)[:, None] + _squared_norms(right) - 2 * dot_products
    )


def _select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, with the origin as the first pivot."""
    pivots = np.zeros((1, sample.shape[1]), np.int64)
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(n_pivots - 1, len(sample))):
        min_distances = np.minimum(min_distances, _distances(sample, pivots[-1:])[:, 0])
        pivots = np.vstack([pivots, sample[min_distances.argmax()]])
    return pivots


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    matches = [np.empty((0, 3), np.int64)]
    if len(candidates):
        block = PivotBlock(
            candidates["id"].to_numpy(),
            _to_padded_matrix(candidates["vector"]),
            _to_padded_matrix(candidates["distances"]),
        )
        query_rows = zip(
            queries["id"].to_numpy(),
            _to_padded_matrix(queries["vector"]),
            _to_padded_matrix(queries["distances"]),
        )
        for query_id, query, distances in query_rows:
            ids, scores = block.search(
                query, distances, k, query_id if exclude_own_id else None
            )
            matches.append(np.column_stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.vstack(matches).T), names=["query_id", "vec_id", "score"])


class PivotBlock:
    """An in-memory index block searched by one task. ``n_scored`` counts the candidates that were not pruned."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._norms = _squared_norms(vectors)
        self._distances = np.ascontiguousarray(distances.T)
        self._gaps = np.empty_like(self._distances)
        self._farthest = distances.max()
        self.n_scored = 0

    def search(
        self,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        excluded_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates, given a query and its pivot ``distances``."""
        upper_bounds = self._score_bounds(query, distances)
        remaining = np.argsort(-upper_bounds)
        if excluded_id is not None:
            remaining = remaining[self._ids[remaining] != excluded_id]
        n_dims = min(len(query), self._vectors.shape[1])
        ids = scores = np.empty(0, np.int64)
        batch_size = max(k, _INITIAL_BATCH_SIZE)
        while len(remaining):
            batch = remaining[:batch_size]
            remaining = remaining[batch_size:]
            batch_scores = self._vectors[batch, :n_dims] @ query[:n_dims]
            meets_cutoff = batch_scores >= scores[-1] if len(scores) else slice(None)
            ids = np.append(ids, self._ids[batch[meets_cutoff]])
            scores = np.append(scores, batch_scores[meets_cutoff])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            # A candidate whose upper bound equals the k-th score may still win the tie-break.
            remaining = remaining[upper_bounds[remaining] >= scores[-1]]
            self.n_scored += len(batch)
            batch_size *= 2
        return ids, scores

    def _score_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        abs_diffs = np.abs(
            np.subtract(self._distances, distances[:, None], out=self._gaps),
            out=self._gaps,
        )
        min_distances = np.maximum(
            abs_diffs.max(axis=0)
            - _BOUND_TOLERANCE * (self._farthest + distances.max()),
            0,
        )
        return (
            (self._norms + query @ query) * (1 + _BOUND_TOLERANCE) - min_distances**2
        ) / 2
