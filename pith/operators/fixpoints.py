"""Partition-local fixpoint loops that eliminate most shuffles in the iterative operators.

Spark expressions cannot iterate, so a cascade would cost one job per step. These ``mapInArrow``
functions propagate it within one partition, whose size the caller has bounded. Propagation across
partitions is left to the caller's joins and aggregates.
"""

import sys
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]


class _SupportGraph:
    """Weighted arcs through which sources support targets, and each vertex's remaining totals."""

    def __init__(self, sources, targets, weights, totals):
        order = np.argsort(sources)
        self._takers = targets[order]
        self._weights = weights[order]
        self._starts = np.searchsorted(sources[order], np.arange(len(totals) + 1))
        self.totals = totals
        self.standing = np.ones(len(totals), dtype=bool)

    def strike(self, frontier: np.ndarray, minimum: int) -> np.ndarray:
        """Remove ``frontier`` and return its remaining neighbours with a total below ``minimum``."""
        self.standing[frontier] = False
        end_offsets = self._starts[frontier + 1]
        counts = end_offsets - self._starts[frontier]
        arcs = np.repeat(end_offsets - counts.cumsum(), counts) + np.arange(
            counts.sum()
        )
        arcs = arcs[self.standing[self._takers[arcs]]]
        affected = self._takers[arcs]
        for totals, weights in zip(self.totals.T, self._weights.T):
            np.subtract.at(totals, affected, weights[arcs])
        return np.unique(affected[(self.totals[affected] < minimum).any(axis=1)])

    def topple(self, frontier: np.ndarray, minimum: int) -> list[np.ndarray]:
        """Remove ``frontier``, cascade to totals below ``minimum``, and return each round's removals."""
        frontiers = []
        while frontier.size:
            frontiers.append(frontier)
            frontier = self.strike(frontier, minimum)
        return frontiers


def _ranks(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and each row's index into them."""
    encoded = column.combine_chunks().dictionary_encode()
    values, ranks = np.unique(np.asarray(encoded.dictionary), return_inverse=True)
    return values, ranks[encoded.indices.to_numpy()]


def index_vertices(edges: pa.Table, scope: Sequence[str]):
    """Return the distinct (scope, id) rows in ascending order, and each edge's two indices into them."""
    sides = [
        edges.select([*scope, end]).rename_columns([*scope, "id"])
        for end in ("src", "dst")
    ]
    endpoints = pa.concat_tables(sides, promote_options="default")
    indices = None
    for column in endpoints.flatten().columns:
        values, codes = _ranks(column)
        if indices is not None:
            _, codes = _ranks(pa.chunked_array([indices * len(values) + codes]))
        indices = codes
    rows = np.empty(indices.max() + 1, dtype=np.int64)
    rows[indices] = np.arange(len(indices))
    return endpoints.take(rows), *np.split(indices, 2)


def _find_component_roots(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    parent = np.arange(n_vertices)
    while src.size:
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def merge_labels(batches: Batches, scope: Sequence[str]) -> Batches:
    """Map (scope, src, dst) rows to (scope, id, component) rows, labelled by lowest reachable id."""
    if not (batches := list(batches)):
        return
    vertices, src, dst = index_vertices(pa.Table.from_batches(batches), scope)
    labels = vertices["id"].take(_find_component_roots(len(vertices), src, dst))
    yield from vertices.append_column("component", labels).to_batches()


def label_cores(batches: Batches, scope: Sequence[str]) -> Batches:
    """Compute core members from the (scope, src, dst, weight, minimum) rows of complete scopes.

    The output schema is (scope, id, degree, component).
    """
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    vertices, src, dst = index_vertices(edges, scope)
    targets = np.concatenate([src, dst])
    weights = np.tile(edges["weight"].to_numpy(), 2)
    minimum = np.empty(len(vertices), dtype=np.int64)
    minimum[src] = minimum[dst] = edges["minimum"].to_numpy()
    slack = -minimum
    np.add.at(slack, targets, weights)
    support = _SupportGraph(
        np.concatenate([dst, src]), targets, weights[:, None], slack[:, None]
    )
    support.topple(np.flatnonzero(slack < 0), 0)
    in_core = support.standing[src] & support.standing[dst]
    labels = vertices["id"].take(
        _find_component_roots(len(vertices), src[in_core], dst[in_core])
    )
    members = vertices.append_column("degree", [slack + minimum]).append_column(
        "component", labels
    )
    yield from members.filter(support.standing).to_batches()


def follow_cascade(
    batches: Batches, scope: Sequence[str], quotas: Sequence[str]
) -> Batches:
    """Find the additional vertices peeled as a result of removing those with negative slack.

    For each constraint in ``quotas`` and each endpoint, an edge row holds its contribution in
    ``<end>_<quota>`` and the endpoint's slack in ``<end>_<quota>_slack``. The output schema is
    (scope, id).
    """
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    vertices, src, dst = index_vertices(edges, scope)

    def stack_endpoint_cols(suffix):
        columns = [
            [edges[f"{e}_{q}{suffix}"].to_numpy() for e in ("src", "dst")]
            for q in quotas
        ]
        return np.block(columns).T

    targets = np.concatenate([src, dst])
    slack = np.empty((len(vertices), len(quotas)), dtype=np.int64)
    slack[targets] = stack_endpoint_cols("_slack")
    support = _SupportGraph(
        np.concatenate([dst, src]), targets, stack_endpoint_cols(""), slack
    )
    is_seed = (slack < 0).any(axis=1)
    support.topple(np.flatnonzero(is_seed), 0)
    yield from vertices.filter(~support.standing & ~is_seed).to_batches()


def time_falls(batches: Batches, scope: Sequence[str]) -> Batches:
    """Compute vertex removal rounds from their incoming (scope, src, dst, weight, slack, wave) arcs.

    ``dst`` starts with ``slack`` and loses ``weight`` of it when ``src`` is removed. For an arc from
    outside the partition, ``wave`` gives the round in which that happens instead. The output is
    (scope, id, wave, slack) for the removed vertices, with their remaining slack.
    """
    if not (batches := list(batches)):
        return
    arcs = pa.Table.from_batches(batches)
    vertices, src, dst = index_vertices(arcs, scope)
    # Merge all external neighbours removed in the same round into one virtual vertex.
    external_rounds, virtual_offsets = _ranks(arcs["wave"].drop_null())
    src[arcs["wave"].is_valid().to_numpy()] = len(vertices) + virtual_offsets
    slack = np.zeros(len(vertices) + len(external_rounds), dtype=np.int64)
    slack[dst] = arcs["slack"].to_numpy()
    support = _SupportGraph(
        src, dst, arcs["weight"].to_numpy()[:, None], slack[:, None]
    )
    removal_rounds = np.zeros(len(vertices), dtype=np.int64)
    frontier = np.zeros(0, dtype=np.int64)
    for virtual_vertex, (current_round, next_external_round) in enumerate(
        pairwise([*external_rounds, np.inf]), len(vertices)
    ):
        frontier = np.append(frontier, virtual_vertex)
        while frontier.size and current_round < next_external_round:
            frontier = support.strike(frontier, 0)
            current_round = current_round + 1
            removal_rounds[frontier] = current_round
    result = vertices.append_column("wave", [removal_rounds]).append_column(
        "slack", [slack[: len(removal_rounds)]]
    )
    yield from result.filter(removal_rounds > 0).to_batches()


def lower_bounds(batches: Batches, levels: Sequence[int] | None = None) -> Batches:
    """Tighten the upper bounds on core numbers as far as one partition's data allows.

    The input is (id, neighbour, bound, weight). A row with ``neighbour = id`` holds a vertex's own
    bound and degree. The other rows list each edge once, from the endpoint with the higher bound,
    with the neighbour's bound. Neighbours that are null or have no row here keep their bounds. The
    output is (id, degree, core_number, previous), the last two being the new and the old bound.
    With ascending ``levels``, bounds are rounded down to a level.
    """
    if not (batches := list(batches)):
        return
    rows = pa.Table.from_batches(batches)
    is_vertex = pc.equal(rows["id"], rows["neighbour"]).fill_null(False)
    vertices = rows.filter(is_vertex)
    edges = rows.filter(pc.invert(is_vertex))
    ids = vertices["id"].combine_chunks()
    targets, sources = (
        pc.index_in(edges[end], ids).fill_null(-1).to_numpy().copy()
        for end in ("id", "neighbour")
    )

    # Merge all neighbours with the same fixed bound into one virtual vertex, removed at that level.
    is_fixed = sources < 0
    fixed_bounds, virtual_offsets = _ranks(edges["bound"].filter(is_fixed))
    sources[is_fixed] = len(ids) + virtual_offsets

    bounds, totals = (
        np.concatenate([vertices[c].to_numpy(), fixed_bounds])
        for c in ("bound", "weight")
    )
    arcs = np.stack([sources, targets, edges["weight"].to_numpy()])
    sources, targets, weights = np.hstack([arcs, arcs[:, ~is_fixed][[1, 0, 2]]])
    support = _SupportGraph(sources, targets, weights[:, None], totals[:, None])
    while support.standing[: len(ids)].any():
        remaining = np.flatnonzero(support.standing)
        effective_bounds = np.minimum(bounds[remaining], totals[remaining])
        level = effective_bounds.min()
        next_level = effective_bounds.min() + 1
        if levels:
            next_index = bisect_right(levels, level)
            level = levels[next_index - 1]
            next_level = levels[next_index]
        for frontier in support.topple(
            remaining[effective_bounds < next_level], next_level
        ):
            bounds[frontier] = level
    columns = [ids, vertices["weight"], bounds[: len(ids)], vertices["bound"]]
    yield from pa.table(
        columns, ["id", "degree", "core_number", "previous"]
    ).to_batches()
