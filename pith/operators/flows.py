"""Vertex programs that propagate influence between members of a sharded core (see ``influence``)."""

import math
import sys

import numpy as np
from pyspark import cloudpickle

from pith.operators.signals import Columns, VertexProgram

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Quantization keeps a double's sign, exponent and top four mantissa bits.
_DROPPED_BITS = 48


class CountDirectedDegrees(VertexProgram):
    """Compute each ``member``'s in-degree and out-degree among members in one superstep.

    ``received`` is the part of an arc's ``weight`` that is directed at its target (``taker``).
    """

    told = ("member",)

    def start(self, vertices, state):
        return state

    def step(self, state, messages, number):
        counts = {
            "in_degree": messages["received"],
            "out_degree": messages["weight"] - messages["received"],
        }
        for name, weights in counts.items():
            totals = np.bincount(
                messages["taker"], weights * messages["member"], len(state["member"])
            )
            state[name] = totals.astype(np.int64) * state["member"]
        return 0


class PropagateInfluence(VertexProgram):
    """Solve ``score = base + damping * inflow`` to relative ``error``, after ``CountDirectedDegrees``.

    A vertex sends only its score delta, quantized to a two-byte message (``gift``) per edge. The
    residual stays in ``unsent`` and is carried into a later message, so it is never lost. The run
    converges when no residual exceeds a small threshold. Another run resumes from the last state.
    """

    told = ("gift",)

    def __init__(self, damping: float, error: float):
        self._damping = damping
        # Integer amounts compress well but add a rounding error of up to 2 per vertex per step. A
        # quarter of the threshold covers that for enough steps to shrink any delta by e ** 128.
        self._trifle = math.ceil(1024 / (1 - damping))
        self._base = float(math.ceil(1.25 * self._trifle / error))

    def sends_along(self, arcs):
        return arcs["weight"] > arcs["received"]

    def hears_along(self, arcs):
        return arcs["received"] > 0

    def start(self, vertices, state):
        if "score" not in state:
            base = self._base * state["member"]
            _emit_score_deltas(
                state, base / (1 - self._damping), score=base, unsent=base
            )
        return state

    def step(self, state, messages, number):
        score_delta = np.trunc(
            self._damping
            * _sum_inflow(messages, len(state["member"]))
            * state["member"]
        )
        unsent = state["unsent"] + score_delta
        outflow = np.where(np.abs(unsent) > self._trifle, unsent, 0.0)
        return _emit_score_deltas(state, outflow, state["score"] + score_delta, unsent)

    def fold(self, arcs):
        """Combine each hub's messages into one with value 1, weighted by the total inflow."""
        inflow = _sum_inflow(arcs, 0)
        hubs = np.arange(len(inflow))
        ones = _quantize(np.ones(len(inflow)))
        return {"taker": hubs, "weight": 0 * hubs, "received": inflow, "gift": ones}


def _emit_score_deltas(
    state: Columns, outflow: np.ndarray, score: np.ndarray, unsent: np.ndarray
) -> int:
    """Send ``outflow`` quantized, store the scores and residuals, and return the number of senders."""
    out_degree = state["out_degree"]
    state["gift"] = _quantize(outflow / np.maximum(out_degree, 1)) * (out_degree > 0)
    state["score"] = _to_int_if_safe(score)
    state["unsent"] = _to_int_if_safe(
        (unsent - _dequantize(state["gift"]) * out_degree) * (out_degree > 0)
    )
    return np.count_nonzero(state["gift"])


def _sum_inflow(arcs: Columns, n_vertices: int) -> np.ndarray:
    return np.bincount(
        arcs["taker"], arcs["received"] * _dequantize(arcs["gift"]), n_vertices
    )


def _quantize(amounts: np.ndarray) -> np.ndarray:
    return amounts.view(np.int64) >> _DROPPED_BITS


def _dequantize(quantized: np.ndarray) -> np.ndarray:
    return (quantized.astype(np.int64) << _DROPPED_BITS).view(np.float64)


def _to_int_if_safe(amounts: np.ndarray) -> np.ndarray:
    """Cast to int64, unless a very tight tolerance has made the amounts large enough to overflow."""
    return (
        amounts.astype(np.int64) if np.abs(amounts).max(initial=0) < 2**62 else amounts
    )
