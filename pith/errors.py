"""Exceptions and validation helpers for job input."""

from numbers import Integral


class GraphInputError(ValueError):
    """The input cannot be used as a graph."""


class MalformedInputError(GraphInputError):
    """A vertex or edge file cannot be parsed."""


class MultigraphError(GraphInputError):
    """The graph has more than one edge for the same unordered vertex pair."""


def require_positive(**kwargs: object) -> None:
    """Raise ``ValueError`` unless every keyword argument is a positive integer."""
    for name, value in kwargs.items():
        if isinstance(value, bool) or not isinstance(value, Integral) or value < 1:
            raise ValueError(f"{name} must be an integer of at least 1, got {value!r}")
