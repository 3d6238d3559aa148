"""Approximations with stated error bounds, for sizing a run or when exact results take too long."""

import math
from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from pith.errors import require_positive
from pith.operators.core_numbers import iterate_upper_bounds
from pith.operators.degrees import compute_degrees
from pith.operators.edges import canonicalize_edges, get_induced_edges
from pith.operators.peeling import Peeling, DegreeConstraint
from pith.plans.scratch import Saved, replace_saved, save, short_lived_scratch
from pith.plans.sizing import broadcast_if_small

# 2**16 registers give a standard error of 0.4%, and exact counts for small sets.
_SKETCH_BITS = 16

_MIN_APPROX_FACTOR = 1.05
_DEGREE_UPPER_BOUND = 2**48


def approx_k_core(edges: DataFrame, k: int, tolerance: float = 0.01) -> DataFrame:
    """Return a superset of the k-core, as (id, degree) with exact degrees within the set.

    Each pass removes only the vertices of degree below ``k``, until they are at most the fraction
    ``tolerance`` of the set. The result is deterministic for a given graph and parameters.
    """
    require_positive(k=k)
    if not 0 <= tolerance < 1:
        raise ValueError(f"tolerance must be at least 0 and below 1, got {tolerance!r}")
    peeling = Peeling(edges, [DegreeConstraint("degree", k)])
    states = peeling.passes(peeling.all_standing(), look_ahead=not tolerance)
    final_state = next(
        state
        for state in states
        if state.measures["n_short"] <= tolerance * state.n_rows
    )
    return final_state.frame.select("id", "degree")


def compute_core_levels(factor: float) -> list[int]:
    """Return levels from 1, each covering integers up to at most ``factor`` squared times itself."""
    if not factor >= _MIN_APPROX_FACTOR:
        raise ValueError(
            f"factor must be at least {_MIN_APPROX_FACTOR}, got {factor!r}"
        )
    levels = [1]
    while levels[-1] < _DEGREE_UPPER_BOUND:
        levels.append(min(math.floor(levels[-1] * factor**2) + 1, _DEGREE_UPPER_BOUND))
    return levels


def approx_core_numbers(edges: DataFrame, factor: float = 1.5) -> DataFrame:
    """Return (id, degree, core_estimate) per endpoint, within ``factor`` of the core number either way.

    The exact decomposition spends most of its passes separating adjacent core numbers. This one finds
    exact cores only at the levels from ``compute_core_levels``, and estimates from the innermost that
    contains a vertex. The result is deterministic for a given graph and factor.
    """
    state = deque(
        iterate_upper_bounds(edges, levels=compute_core_levels(factor)), maxlen=1
    ).pop()
    estimate = least(col("core_number") * float(factor), col("degree"))
    return state.frame.select("id", "degree", estimate.alias("core_estimate"))


def approx_densest_subgraph(edges: DataFrame, epsilon: float = 0.1) -> DataFrame:
    """Return a vertex set that approximately maximizes edges per vertex, as (id, degree, density).

    Each pass drops every vertex whose degree is below 2 * (1 + ``epsilon``) times the best density
    so far, so the number of passes is logarithmic, and the best density is below the highest
    core number by at most that factor (Bahmani, Kumar and Vassilvitskii, "Densest subgraph in
    streaming and MapReduce", 2012).
    """
    if not epsilon > 0:
        raise ValueError(f"epsilon must be positive, got {epsilon!r}")

    def save_degrees(subgraph_edges: DataFrame) -> Saved:
        return save(
            compute_degrees(subgraph_edges),
            density=avg("degree") / 2,
            max_degree=F.max("degree"),
        )

    edges = edges.select("src", "dst")
    induced_edges = None
    with short_lived_scratch() as keep:
        best = current = save_degrees(edges)
        while current.n_rows:
            best = max(
                best, current, key=lambda candidate: candidate.measures["density"]
            )
            threshold = 2 * (1 + epsilon) * best.measures["density"]
            if current.measures["max_degree"] < threshold:
                break
            remaining_vertices = broadcast_if_small(
                current.frame.where(col("degree") >= threshold), current.n_rows
            )
            induced_edges = replace_saved(
                induced_edges, save(get_induced_edges(edges, remaining_vertices))
            )
            edges, current = induced_edges.frame, save_degrees(induced_edges.frame)
        keep(best)
    return best.frame.withColumn(
        "density", lit(best.measures["density"]).cast("double")
    )


def approx_graph_size(edges: DataFrame) -> DataFrame:
    """Return exact ``n_rows`` and HyperLogLog ``approx_vertices`` and ``approx_pairs`` per relation."""

    def build_sketch(values: Column) -> Column:
        return hll_sketch_agg(values, _SKETCH_BITS)

    src, dst = col("src"), col("dst")
    relations = canonicalize_edges(edges).fillna({"rel": ""}).groupBy("rel")
    return relations.agg(
        count("*").alias("n_rows"),
        hll_sketch_estimate(hll_union(build_sketch(src), build_sketch(dst))).alias(
            "approx_vertices"
        ),
        hll_sketch_estimate(build_sketch(xxhash64(src, dst))).alias("approx_pairs"),
    )


def approx_degree_quantiles(
    edges: DataFrame, permilles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return (permille, degree) rows over the endpoints, with relative rank error <= 1 / ``accuracy``."""
    probabilities = [permille / 1000 for permille in permilles]
    quantiles = compute_degrees(edges).agg(
        percentile_approx("degree", probabilities, accuracy).alias("degree")
    )
    labelled = quantiles.withColumn(
        "permille", lit(list(permilles)).cast("array<long>")
    )
    return labelled.select(inline(arrays_zip("permille", "degree")))
