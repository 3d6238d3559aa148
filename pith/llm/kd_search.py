"""Maximum inner product search within one shard, based on Sun et al., "SRS" (VLDB 2015).

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller
distance. A Gaussian (2-stable) projection to ``m`` dimensions multiplies each squared distance by a
chi-square variable with ``m`` degrees of freedom. A kd-tree over the projections yields leaves in
order of projected distance, and their vectors are scored exactly. The search terminates early once
the next leaf is so distant that it is unlikely to contain a vector better than the k-th best.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LEAF_SCHEMA = (
    "shard long, radius double, low array<double>, high array<double>, "
    "ids array<long>, vectors binary"
)
NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"

_QUERY_VALUES_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-12


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile (inverse CDF). ``degrees_of_freedom`` must be even."""

    def cdf(x):
        terms = (
            (x / 2) ** i / math.factorial(i) for i in range(degrees_of_freedom // 2)
        )
        return 1 - math.exp(-x / 2) * sum(terms)

    low, high = 0.0, 100.0 + 10 * degrees_of_freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class Projection:
    """The random projection shared by an index and its queries, plus the kd-tree leaf size."""

    n_dimensions: int = 8
    leaf_size: int = 128
    seed: int = 0

    def __post_init__(self):
        if self.n_dimensions < 2 or self.n_dimensions % 2 or self.leaf_size < 1:
            raise ValueError(
                f"n_dimensions must be even, and both sizes positive: {self}"
            )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Lift vectors from the unit ball onto the unit sphere, then apply the random projection."""
        extra_coordinate = np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1), 0))
        shape = (vectors.shape[1] + 1, self.n_dimensions)
        projection_matrix = np.random.RandomState(self.seed).standard_normal(shape)
        return np.column_stack([vectors, extra_coordinate]) @ projection_matrix

    def build_leaves(self, shard: pa.Table) -> pa.Table:
        """Build kd-tree leaves (``LEAF_SCHEMA``) from the (shard, id, vector) rows of one shard."""
        ids, vectors = _extract_ids_and_vectors(shard.sort_by("id"))
        radius = np.linalg.norm(vectors, axis=1).max()
        points = self.apply(vectors / radius)
        leaves = [
            {
                "shard": shard["shard"][0].as_py(),
                "radius": radius,
                "low": points[rows].min(axis=0),
                "high": points[rows].max(axis=0),
                "ids": ids[rows],
                "vectors": vectors[rows].tobytes(),
            }
            for rows in self._split(points, np.arange(len(ids)))
        ]
        return pa.Table.from_pylist(leaves)

    def _split(self, points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Split rows at the median of their highest-variance axis until each part fits in a leaf."""
        if len(rows) <= self.leaf_size:
            yield rows
            return
        order = np.argsort(
            points[rows, points[rows].var(axis=0).argmax()], kind="stable"
        )
        for half in np.array_split(rows[order], 2):
            yield from self._split(points, half)


class ShardSearch:
    """Batched top-k search over the kd-tree leaves of one shard."""

    def __init__(
        self, leaves: pa.Table, projection: Projection, k: int, confidence: float
    ):
        rows = sorted(leaves.to_pylist(), key=lambda leaf: leaf["ids"][0])
        self._projection, self._k = projection, k
        self._quantile = chi_square_quantile(confidence, projection.n_dimensions)
        self._radius = rows[0]["radius"]
        self._low, self._high = (
            np.array([leaf[bound] for leaf in rows]) for bound in ("low", "high")
        )
        self._ids = [np.array(leaf["ids"]) for leaf in rows]
        self._vectors = [
            np.frombuffer(leaf["vectors"]).reshape(len(leaf["ids"]), -1)
            for leaf in rows
        ]
        self.n_verified = 0

    def neighbours(self, queries: pa.Table) -> pa.Table:
        """Return the top-k ``NEIGHBOUR_SCHEMA`` rows per (id, vector) query, excluding self-matches."""
        ids, vectors = _extract_ids_and_vectors(queries)
        batch_size = max(_QUERY_VALUES_PER_BATCH // vectors.shape[1], 1)
        results = []
        for start in range(0, len(ids), batch_size):
            top_k = _Best(
                ids[start : start + batch_size],
                vectors[start : start + batch_size],
                self._k,
            )
            self._search(top_k)
            results.append(top_k.table())
        return pa.concat_tables(results)

    def _search(self, top_k: "_Best") -> None:
        norms = np.linalg.norm(top_k.queries, axis=1)
        scale = norms * self._radius
        squared_distances = self._squared_gaps(
            self._projection.apply(top_k.queries / norms[:, None])
        )
        # Each query visits its nearest leaf, then the next two, four and so on. Queries visiting
        # the same leaf in the same round are scored in one matrix multiplication.
        rounds = np.log2(
            1 + squared_distances.argsort(axis=1, kind="stable").argsort(axis=1)
        ).astype(int)
        for round_idx in range(rounds.max() + 1):
            for leaf_idx, (ids, vectors) in enumerate(zip(self._ids, self._vectors)):
                kth_squared_distance = (
                    2 + _ROUNDING_TOLERANCE - 2 * top_k.scores[:, -1] / scale
                )
                within_bound = (
                    squared_distances[:, leaf_idx]
                    <= self._quantile * kth_squared_distance
                )
                if (
                    query_idx := np.flatnonzero(
                        within_bound & (rounds[:, leaf_idx] == round_idx)
                    )
                ).size:
                    top_k.verify(
                        query_idx, ids, vectors, _ROUNDING_TOLERANCE * scale[query_idx]
                    )
                    self.n_verified += len(query_idx) * len(ids)

    def _squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each projected query to each leaf's bounding box."""
        return sum(
            (np.clip(coordinates[:, None], low, high) - coordinates[:, None]) ** 2
            for coordinates, low, high in zip(points.T, self._low.T, self._high.T)
        )


class _Best:
    """Running top-k candidates per query, ordered by descending score, then ascending id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self.queries = queries
        self._k = k
        self._ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)

    def verify(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        tolerance: np.ndarray,
    ):
        """Score candidates against the selected queries and update their top-k results."""
        meets_threshold = (
            self.queries[query_idx] @ vectors.T
            >= (self.scores[query_idx, -1] - tolerance)[:, None]
        )
        rows, columns = np.nonzero(
            meets_threshold & (self._query_ids[query_idx, None] != ids)
        )
        rows = query_idx[rows]
        # Matmul rounding depends on position. Sum sequentially so identical vectors tie exactly.
        exact_scores = (self.queries[rows] * vectors[columns]).cumsum(axis=1)[:, -1]
        updated_rows = np.unique(rows)
        query_rows = np.concatenate([np.repeat(updated_rows, self._k), rows])
        scores = np.concatenate([self.scores[updated_rows].ravel(), exact_scores])
        candidate_ids = np.concatenate([self._ids[updated_rows].ravel(), ids[columns]])
        order = np.lexsort((candidate_ids, -scores, query_rows))
        top_k_idx = order[
            np.searchsorted(query_rows[order], updated_rows)[:, None]
            + np.arange(self._k)
        ]
        self.scores[updated_rows], self._ids[updated_rows] = (
            scores[top_k_idx],
            candidate_ids[top_k_idx],
        )

    def table(self) -> pa.Table:
        """Return the current candidates as a table with ``NEIGHBOUR_SCHEMA``."""
        is_filled = self.scores > -np.inf
        columns = [
            self._query_ids[is_filled.nonzero()[0]],
            self._ids[is_filled],
            self.scores[is_filled],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), values.reshape(len(table), -1)
