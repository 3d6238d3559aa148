"""Vertex programs for message passing on a sharded graph."""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark import cloudpickle

from pith.operators.signals import VertexProgram, where

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The maximum possible label, so sending it never changes the recipient's label.
_NO_MESSAGE = np.iinfo(np.int64).max

# So many bounds decrease in the first supersteps that every vertex sends its bound unconditionally.
_INITIAL_STEPS = 4
_ROUND_TRIP_STEPS = 2

# Enough supersteps for a few labels to reach most of a well-connected graph.
WARMUP_STEPS = 6


class LowerBounds(VertexProgram):
    """Reduce each ``core_number`` bound to the h-index of the neighbouring bounds.

    The h-index is the largest h such that h edges lead to bounds of at least h. Bounds are
    initialised from the ``first_bound`` column and rounded down to one of the ascending ``levels``,
    if given.

    Each vertex tracks its slack (surplus supporting edges), so it only needs to be notified of
    decreases. When its slack is negative, it immediately lowers its bound by one level. Its
    neighbours reply with their bounds, from which it recomputes its own.
    """

    told = ("core_number", "_drop")

    def __init__(
        self, levels: Sequence[int] | None = None, first_bound: str = "core_number"
    ):
        self._levels = np.array([0, *levels]) if levels else None
        self._first_bound = first_bound

    def speakers(self, state):
        return state["_speaks"] > 0

    def start(self, vertices, state):
        bounds = self._rounded(vertices[self._first_bound].to_numpy())
        counters = dict.fromkeys(["_drop", "_spare", "_wait"], np.zeros_like(bounds))
        return counters | {"core_number": bounds, "_speaks": np.ones_like(bounds)}

    def step(self, state, messages, number):
        bounds = state["core_number"]
        slack = state["_spare"]
        wait_steps = state["_wait"]
        prev_bounds = bounds.copy()
        should_send = np.full(len(bounds), number < _INITIAL_STEPS)
        if number <= _INITIAL_STEPS:
            self._recount(state, messages, np.full(len(bounds), True))
        else:
            decreases = where(messages, messages["_drop"] > 0)
            should_send[decreases["taker"]] = True
            gap = bounds[decreases["taker"]] - decreases["core_number"]
            np.subtract.at(
                slack,
                *_select_targets_and_weights(
                    decreases, (gap > 0) & (gap <= decreases["_drop"])
                ),
            )
            lacks_support = (slack < 0) & (wait_steps == 0)
            has_replies = wait_steps == 1
            self._recount(
                state, where(messages, has_replies[messages["taker"]]), has_replies
            )
            wait_steps -= wait_steps > 0
            bounds[lacks_support], wait_steps[lacks_support] = (
                self._rounded(bounds[lacks_support] - 1),
                _ROUND_TRIP_STEPS,
            )
        state["_drop"], state["_speaks"] = prev_bounds - bounds, should_send | (
            bounds < prev_bounds
        )
        return np.count_nonzero(state["_drop"] | wait_steps)

    def _recount(self, state, messages, update_mask):
        """Recompute bounds and slack for the vertices in ``update_mask``, given all their arcs."""
        bounds = state["core_number"]
        slack = state["_spare"]
        np.copyto(slack, _compute_support(messages, bounds) - bounds, where=update_mask)
        lacks_support = update_mask & (slack < 0)
        arcs = where(messages, lacks_support.take(messages["taker"]))
        neighbour_bounds = np.minimum(arcs["core_number"], bounds[arcs["taker"]])
        order = np.argsort(
            arcs["taker"] * (neighbour_bounds.max(initial=0) + 1) - neighbour_bounds
        )
        targets = arcs["taker"][order]
        weights = arcs["weight"][order]
        cumulative_weights = weights.cumsum()
        cumulative_weights -= (cumulative_weights - weights)[
            np.searchsorted(targets, targets)
        ]
        bounds[lacks_support] = 0
        np.maximum.at(
            bounds, targets, np.minimum(neighbour_bounds[order], cumulative_weights)
        )
        bounds[lacks_support] = self._rounded(bounds[lacks_support])
        np.copyto(slack, _compute_support(arcs, bounds) - bounds, where=lacks_support)

    def _rounded(self, bounds):
        if self._levels is None:
            return bounds
        return self._levels[np.searchsorted(self._levels, bounds, "right") - 1]


class LowerTopBounds(LowerBounds):
    """Run ``LowerBounds`` until the highest bounds converge; smaller bounds cannot affect them.

    Each shard reports twice its maximum bound, plus one if a vertex that had that bound has not
    yet converged.
    """

    def step(self, state, messages, number):
        max_bound = int(state["core_number"].max(initial=0))
        has_max_bound = state["core_number"] == max_bound
        super().step(state, messages, number)
        return 2 * max_bound + int(
            (state["_drop"] | state["_wait"])[has_max_bound].any()
        )

    def is_done(self, activity):
        return activity % 2 == 0


def _compute_support(arcs, bounds):
    """Sum each vertex's arc weights from neighbours whose bound is at least its own."""
    targets = arcs["taker"].astype(np.intp)
    weights = arcs["weight"] * (arcs["core_number"] >= bounds[targets])
    return np.bincount(targets, weights, len(bounds)).astype(np.int64)


class Cascade(VertexProgram):
    """Remove each vertex that is not ``pinned`` once any of its ``<quota>_slack`` is negative.

    A removal subtracts the arc's ``<quota>`` weight from each remaining neighbour's slack. ``wave``
    is the 1-based removal round, or 0 for a vertex that has not been removed.
    """

    told = ("falls",)

    def __init__(self, quotas: Sequence[str]):
        self._slacks = {quota: f"{quota}_slack" for quota in quotas}

    def speakers(self, state):
        return state["falls"] > 0

    def start(self, vertices, state):
        state = self._slacks_and_pins(vertices)
        state["wave"] = np.zeros(len(vertices), dtype=np.int64)
        self._fell(state, 1)
        return state

    def step(self, state, messages, number):
        decrements = where(messages, state["wave"][messages["taker"]] == 0)
        for quota, slack_col in self._slacks.items():
            np.subtract.at(state[slack_col], decrements["taker"], decrements[quota])
        return self._fell(state, number + 1)

    def _slacks_and_pins(self, vertices):
        return {
            name: vertices[name].to_numpy()
            for name in (*self._slacks.values(), "pinned")
        }

    def _fell(self, state, removal_round):
        violates_quota = np.any(
            [state[slack_col] < 0 for slack_col in self._slacks.values()], axis=0
        )
        state["falls"] = violates_quota & (state["wave"] == 0) & (state["pinned"] == 0)
        state["wave"][state["falls"]] = removal_round
        return np.count_nonzero(state["falls"])


class CascadeFromDegrees(Cascade):
    """A ``Cascade`` initialised from the degrees aggregated in the shards, with no pinned vertices."""

    def __init__(self, min_degrees: Mapping[str, int]):
        super().__init__(list(min_degrees))
        self._minimums = min_degrees

    def _slacks_and_pins(self, vertices):
        slacks = {
            slack_col: vertices[f"{quota}_total"].to_numpy() - self._minimums[quota]
            for quota, slack_col in self._slacks.items()
        }
        return slacks | {"pinned": np.full(len(vertices), False)}


class PeelShells(VertexProgram):
    """Compute the round (``wave``) in which each vertex is peeled from its highest core.

    Must run after ``LowerBounds``.
    """

    told = ("shell",)

    def start(self, vertices, state):
        core_numbers = state["core_number"]
        return state | {
            "shell": core_numbers,
            "slack": -core_numbers - 1,
            "wave": np.zeros_like(core_numbers),
        }

    def step(self, state, messages, number):
        core_numbers = state["core_number"]
        arcs = where(messages, messages["shell"] > 0)
        # All vertices send their shell in the first superstep; later, only newly removed ones do.
        if number == 1:
            np.add.at(
                state["slack"],
                *_select_targets_and_weights(
                    arcs, arcs["shell"] >= core_numbers[arcs["taker"]]
                ),
            )
        else:
            np.subtract.at(
                state["slack"],
                *_select_targets_and_weights(
                    arcs, arcs["shell"] == core_numbers[arcs["taker"]]
                ),
            )
        should_remove = (state["slack"] < 0) & (state["wave"] == 0)
        state["wave"][should_remove], state["shell"] = (
            number,
            core_numbers * should_remove,
        )
        state["slack"][state["wave"] > 0] = 0
        return np.count_nonzero(should_remove)


def _select_targets_and_weights(arcs, mask):
    return arcs["taker"][mask], arcs["weight"][mask]


class PropagateLabels(VertexProgram):
    """Propagate the minimum ``leader`` label, skipping vertices removed by a prior ``Cascade``.

    If ``along`` names a weight, labels propagate only over edges where that weight is positive.

    Each shard's minimum label (per value of the ``told`` column, if any) is sent ``WARMUP_STEPS``
    supersteps before the others, so most labels are overwritten before they are ever sent.
    """

    offered = ("leader",)

    def __init__(self, first_label: str = "id", along: str | None = None):
        self._first_label = first_label
        self._along = along

    def speakers(self, state):
        return state["_speaks"] > 0

    def sends_along(self, arcs):
        return arcs[self._along] > 0 if self._along else None

    def start(self, vertices, state):
        is_remaining = state.get("wave", 0) == 0
        labels = np.where(
            is_remaining, vertices[self._first_label].to_numpy(), _NO_MESSAGE
        )
        groups = state[self.told[0]] if self.told else np.zeros_like(labels)
        is_min = _is_group_min(labels, groups)
        return state | {
            "leader": labels,
            "_speaks": is_remaining & is_min,
            "_held": is_remaining & ~is_min,
        }

    def step(self, state, messages, number):
        labels = state["leader"]
        prev_labels = state["leader"].copy()
        candidates = where(
            messages, messages["leader"] < labels.take(messages["taker"])
        )
        is_eligible = self._may_take(state, candidates)
        np.minimum.at(
            labels, candidates["taker"][is_eligible], candidates["leader"][is_eligible]
        )
        has_changed = labels < prev_labels
        is_pending = has_changed | (state["_held"] > 0)
        state["_speaks"] = has_changed if number < WARMUP_STEPS else is_pending
        state["_held"] = is_pending & ~state["_speaks"]
        return np.count_nonzero(is_pending)

    def _may_take(self, state, candidates):
        return (
            state["wave"][candidates["taker"]] == 0 if "wave" in state else slice(None)
        )


def _is_group_min(labels, groups):
    unique_groups, group_indices = np.unique(groups, return_inverse=True)
    min_labels = np.full(len(unique_groups), _NO_MESSAGE)
    np.minimum.at(min_labels, group_indices, labels)
    return labels == min_labels[group_indices]


class PropagateFromHigherCores(PropagateLabels):
    """Accept ``leader`` labels only from neighbours with an equal or higher core number.

    Must run after ``LowerBounds``.
    """

    told = ("core_number",)

    def _may_take(self, state, candidates):
        return candidates["core_number"] >= state["core_number"][candidates["taker"]]


class PropagateWithinCommunity(PropagateLabels):
    """Propagate ``leader`` labels only between ``member`` vertices of the same ``community``."""

    told = ("community",)

    def start(self, vertices, state):
        return super().start(vertices, state | {"wave": 1 - state["member"]})

    def _may_take(self, state, candidates):
        is_same_community = (
            candidates["community"] == state["community"][candidates["taker"]]
        )
        return is_same_community & super()._may_take(state, candidates)
