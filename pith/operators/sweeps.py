"""Executor-side logic for one shard in a Louvain sweep (see ``communities``).

A sweep takes three supersteps: aggregate each community's degrees in the owner shard that its label
hashes to, send the scheduled vertices their neighbours' communities and those totals, then move the
vertices. A hub may be adjacent to any number of communities, so its candidate moves are scored in
the owner shards, and it receives only the best one from each.

The state holds each vertex's ``leader`` (its community label), ``degree`` (0 if it does not
participate) and ``turns`` (a schedule bitmask with one bit per remaining sweep).
"""

import sys
from functools import partial

import numpy as np
from pyspark import cloudpickle

from pith.operators.signals import (
    FIRST_FREE_KIND,
    FOR_HUBS,
    Columns,
    Shard,
    Step,
    concat_parts,
    aggregate_by_key,
    where,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHARES, _TIES, _TOTALS = range(FIRST_FREE_KIND, FIRST_FREE_KIND + 3)
_MESSAGE_COLUMNS = ("leader", "total")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_sweep_steps(n_sweeps: int, n_ends: int) -> list[Step]:
    """Build the supersteps for ``n_sweeps`` sweeps over a graph whose degrees sum to ``n_ends``."""
    steps: list[Step] = [_send_partial_totals]
    for n_remaining in reversed(range(n_sweeps)):
        move = partial(_move_vertices, n_ends=n_ends, is_last=not n_remaining)
        steps += [
            partial(_merge_partial_totals, n_ends=n_ends),
            _notify_neighbours,
            move,
        ]
    return steps


def _partition_by_owner(labels: np.ndarray, n_shards: int) -> list[np.ndarray]:
    """Hash-partition community labels and return the indices that each shard owns."""
    owners = (labels.astype(np.uint64) * _HASH_MULTIPLIER >> 33).astype(
        np.int32
    ) % n_shards
    splits = np.bincount(owners, minlength=n_shards).cumsum()
    return np.split(np.argsort(owners, kind="stable"), splits[:-1])


def _sum_community_degrees(
    columns: Columns,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct labels, their degree sums and each row's index into them."""
    labels, inverse = np.unique(columns["leader"], return_inverse=True)
    return labels, np.bincount(inverse, columns["degree"]).astype(np.int64), inverse


def _is_mover_arc(state: Columns, arcs: Columns) -> np.ndarray:
    return (state["moves"][arcs["taker"]] > 0) & (arcs["taker"] != arcs["giver"])


def _send_partial_totals(shard: Shard) -> None:
    """Send partial degree sums and hub-to-community edge weights to each community's owner."""
    state = shard.state
    state["moves"], state["turns"] = state["turns"] & 1, state["turns"] >> 1
    is_replica = shard.vertices()["is_hub"].to_numpy() & (shard.name != shard.names[0])
    labels, degrees, _ = _sum_community_degrees(
        state | {"degree": state["degree"] * ~is_replica}
    )
    for owner, indices in zip(
        shard.names, _partition_by_owner(labels, len(shard.names))
    ):
        shard.send(
            _SHARES, {"leader": labels[indices], "degree": degrees[indices]}, owner
        )

    hub_arcs = shard.heard_within(
        "to_hubs", ["leader", "degree"], partial(_is_mover_arc, state)
    )
    is_participant = hub_arcs.pop("degree") > 0
    hub_arcs = aggregate_by_key(where(hub_arcs, is_participant), ["taker", "leader"])
    for owner, indices in zip(
        shard.names, _partition_by_owner(hub_arcs["leader"], len(shard.names))
    ):
        if indices.size:
            shard.send(
                _TIES,
                {name: values[indices] for name, values in hub_arcs.items()},
                owner,
            )


def _merge_partial_totals(shard: Shard, n_ends: int) -> None:
    """Reply to partial sums with their totals, and request neighbour state for scheduled vertices."""
    partial_sums = shard.opened(_SHARES)
    labels, totals, inverse = _sum_community_degrees(
        concat_parts(partial_sums, ["leader", "degree"])
    )
    splits = np.cumsum([len(message["leader"]) for message in partial_sums])
    for sender, requested in zip(shard.names, np.split(inverse, splits)):
        shard.send(_TOTALS, {"total": totals[requested]}, sender)
    if hub_arcs := shard.opened(_TIES):
        candidates = concat_parts(hub_arcs, hub_arcs[0])
        candidates["total"] = totals[np.searchsorted(labels, candidates["leader"])]
        shard.send(
            FOR_HUBS, _select_best_moves(candidates, shard.state, n_ends), *shard.names
        )
    shard.signal(["moves"])


def _notify_neighbours(shard: Shard) -> None:
    labels, totals, inverse = _sum_community_degrees(shard.state)
    reply_order = np.concatenate(_partition_by_owner(labels, len(shard.names)))
    totals[reply_order] = concat_parts(shard.opened(_TOTALS), ["total"])["total"]
    shard.state["total"] = totals[inverse] * (shard.state["degree"] > 0)
    shard.signal(_MESSAGE_COLUMNS, shard.heard_across(["moves"])["moves"] > 0)
    if candidates := shard.opened(FOR_HUBS):
        shard.send(FOR_HUBS, concat_parts(candidates, candidates[0]), shard.name)


def _move_vertices(shard: Shard, n_ends: int, is_last: bool) -> None:
    state = shard.state
    scheduled = np.flatnonzero(shard.state["moves"])
    current = {"taker": scheduled, "weight": 0 * scheduled} | {
        n: state[n][scheduled] for n in _MESSAGE_COLUMNS
    }
    remote = shard.heard_across(
        _MESSAGE_COLUMNS, state["moves"][shard.remote["taker"]] > 0
    )
    local = shard.heard_within("local", _MESSAGE_COLUMNS, partial(_is_mover_arc, state))
    candidates = concat_parts(
        [current, remote, local, *shard.opened(FOR_HUBS)], current
    )
    best = _select_best_moves(where(candidates, candidates["total"] > 0), state, n_ends)
    state["leader"][best["taker"]] = best["leader"]
    del state["total"]
    if not is_last:
        _send_partial_totals(shard)


def _select_best_moves(candidates: Columns, state: Columns, n_ends: int) -> Columns:
    """Select the candidate with the highest modularity gain for each vertex.

    Ties are broken in favour of the current community, then the highest label.
    """
    candidates = aggregate_by_key(candidates, ["taker", *_MESSAGE_COLUMNS])
    degree = state["degree"][candidates["taker"]]
    is_current = (state["leader"][candidates["taker"]] == candidates["leader"]).astype(
        np.int8
    )
    gain = candidates["weight"] - degree * (
        (candidates["total"] - degree * is_current) / n_ends
    )
    indices = np.arange(len(gain))
    for criterion in (gain, is_current, candidates["leader"]):
        vertex_idx = candidates["taker"][indices]
        maxima = np.full(len(state["degree"]), criterion.min(initial=0))
        np.maximum.at(maxima, vertex_idx, criterion[indices])
        indices = indices[criterion[indices] == maxima[vertex_idx]]
    return {name: values[indices] for name, values in candidates.items()}
