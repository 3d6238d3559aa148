"""Influence within a core: PageRank with a relative error bound for every vertex.

The scores are proportional to the solution of ``score = base + damping * inflow`` for any positive
base. If one more iteration changes no score by more than e * base, every score is within relative
error e of the solution. This convergence criterion makes small scores as accurate as those of hubs.

For a graph too large for one task, the scores are propagated in the ``shards`` used to find the
core, so the edges are shuffled once per job rather than once per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pith.operators.cores import largest_core_edges
from pith.operators.flows import CountDirectedDegrees, PropagateInfluence
from pith.operators.sharded_cores import should_shard_edges, find_largest_core_in_shards
from pith.plans.joins import join_end
from pith.plans.scratch import Saved, replace_saved, save, short_lived_scratch
from pith.plans.sizing import broadcast_if_small

_STEPS_PER_PASS = 8


def core_influence(
    edges: DataFrame, k: int, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return (id, in_degree, out_degree, score) for each member of the largest connected k-core.

    Each edge row in the core passes influence from ``src`` to ``dst``; dangling vertices distribute
    theirs uniformly. The scores sum to 1, and each has a relative error of at most ``tolerance``.
    """
    if not (0 <= damping < 1 and 0 < tolerance < 1):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance between 0 and 1"
        )
    solve = (
        _compute_scores_in_shards
        if should_shard_edges(edges)
        else _compute_scores_with_joins
    )
    # Normalizing can double the error, and the tolerance is relative to the exact score.
    state = solve(edges, k, damping, error=tolerance / (2 + tolerance))
    score = col("score") / lit(state.measures["total"]).cast("double")
    return state.frame.select("id", "in_degree", "out_degree", score.alias("score"))


def _compute_scores_in_shards(
    edges: DataFrame, k: int, damping: float, error: float
) -> Saved:
    with short_lived_scratch() as keep:
        directed = edges.selectExpr(
            "src", "dst", "0L AS src_received", "1L AS dst_received"
        )
        members, shards = find_largest_core_in_shards(directed, k, "received")
        shards.assign(members.frame.selectExpr("id", "1 AS member"))
        shards.run(CountDirectedDegrees(), most_steps=1)
        converged = False
        while not converged:
            converged = shards.run(PropagateInfluence(damping, error))
        vertices = shards.vertices(
            "member", "in_degree", "out_degree", doubles=["score"]
        )
        scores = vertices.where("member = 1").select(
            "id", "in_degree", "out_degree", "score"
        )
        return keep(save(scores, total=F.sum("score")))


def _compute_scores_with_joins(
    edges: DataFrame, k: int, damping: float, error: float
) -> Saved:
    _, core_edges = largest_core_edges(edges, k)
    pairs = save(core_edges.groupBy("src", "dst").count()).frame
    endpoints = pairs.selectExpr(
        "stack(2, dst, count, 0L, src, 0L, count) AS (id, received, sent)"
    )
    degree_aggs = F.sum("received").alias("in_degree"), F.sum("sent").alias(
        "out_degree"
    )
    vertices = save(endpoints.groupBy("id").agg(*degree_aggs))
    with_out_degree = join_end(pairs, vertices.lookup("id", "out_degree"), "src")
    weight = (damping * col("count") / col("src_out_degree")).alias("share")
    transitions = save(with_out_degree.select("src", "dst", weight)).frame

    state = _save_scores(
        vertices.frame.withColumns({"score": lit(1.0), "change": lit(1.0)})
    )
    base = 0.0
    while state.n_rows and state.measures["change"] > base * error:
        # This base keeps the total score constant, so only its distribution has to converge.
        base = (
            state.measures["total"] - damping * state.measures["passed_on"]
        ) / state.n_rows
        state = replace_saved(state, _save_scores(_steps(transitions, state, base)))
    return state


def _save_scores(scores: DataFrame) -> Saved:
    return save(
        scores,
        total=F.sum("score"),
        passed_on=expr("sum(IF(out_degree > 0, score, 0))"),
        change=expr("max(abs(change))"),
    )


def _steps(transitions: DataFrame, state: Saved, base: float) -> DataFrame:
    """Chain several iterations in one plan, propagating the latest ``change`` like the scores."""
    sums = [F.sum(name).alias(name) for name in state.frame.columns[1:]]
    scores = state.frame
    for step in range(_STEPS_PER_PASS):
        src_scores = broadcast_if_small(
            scores.select("id", "score", "change"), state.n_rows
        )
        change_col = "src_change" if step else "src_score"
        base_change = lit(0.0) if step else base - col("score")
        contributions = join_end(transitions, src_scores, "src").selectExpr(
            "dst", "0", "0", "share * src_score", f"share * {change_col}"
        )
        base_scores = state.frame.withColumns(
            {"score": lit(base), "change": base_change}
        )
        scores = base_scores.union(contributions).groupBy("id").agg(*sums)
    return scores
