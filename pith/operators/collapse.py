"""Collapse a k-core by repeatedly removing its most critical members.

An edge is *critical* for a member if losing it drops the member's degree below k. Members connected
by mutually critical edges form a *cluster* and are removed together, which also removes every
cluster with a critical edge to them. A member's score (``worth``) is 1 plus a penalty for weakening
its surviving neighbours. A cluster's score is the sum over its own members and those of the
clusters that directly depend on it.

Edges are shuffled only during initialization. Each removal then scans for the edges of the affected
members and uses them to update the scores and critical edges incrementally.
"""

from collections import Counter
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, desc, explode, expr, lit, when

from pith.operators.components import label_components
from pith.operators.cores import find_core_members
from pith.operators.edges import (
    to_arcs,
    collapse_edges,
    find_parallel_edges,
    to_arcs_with_endpoint_values,
)
from pith.operators.peeling import Peeling, DegreeConstraint
from pith.operators.shards import get_cascade_step_limit
from pith.plans.hubs import Hubs
from pith.plans.joins import join_both_ends
from pith.plans.scratch import (
    Saved,
    as_lookup,
    replace_saved,
    save,
    short_lived_scratch,
)
from pith.plans.sizing import (
    broadcast_if_small,
    get_small_group_threshold,
    get_max_task_rows,
)

# Consuming a fraction s of a neighbour's degree slack counts as this weight * s**2 removed members.
_STRAIN_WEIGHT = 0.5
# Fixed-point scores sum to the same value in any order, which keeps tie-breaking deterministic.
_MEMBER_SCORE_SCALE = 1_000_000
_UNREACHABLE = 1 << 62

_MEMBER_COLUMNS = ("id", "degree", "n_ends")


class _RemovalTrials(NamedTuple):
    """Removal counts per trial, and (trial, id, degree, lost, fallen) rows for affected members.

    A member may appear in several tables, each holding its cumulative degree loss at that point.
    """

    losses: Counter
    hits: list[Saved]


class ShrinkingCore:
    """The k-core of ``edges``, updated after each removal. Use within ``short_lived_scratch``."""

    def __init__(self, edges: DataFrame, k: int):
        self._k = k
        core = find_core_members(edges, k)
        self._hubs = Hubs.of(core)
        pairs = collapse_edges(edges.select("src", "dst").where("src != dst"))
        self._links = save(join_both_ends(pairs, core.lookup(), hubs=self._hubs))
        arcs = to_arcs_with_endpoint_values(
            self._links.frame, ["degree"], "multiplicity"
        )
        base_scores = core.frame.withColumn("worth", lit(_MEMBER_SCORE_SCALE))
        score_terms = base_scores.union(
            arcs.select("neighbour", lit(0), self._strain("degree"))
        )
        members = score_terms.groupBy("id").agg(
            *(F.sum(c).alias(c) for c in ("degree", "worth"))
        )
        # Edges to removed members are never deleted, so the initial degree bounds the edge count.
        self._members = save(members.withColumn("n_ends", col("degree")))
        self._fatal = save(self._fatal_among(arcs))
        core.discard()

    @property
    def n_members(self) -> int:
        """The number of remaining members."""
        return self._members.n_rows

    def remove_costliest(self, n_trials: int) -> int:
        """Remove the candidate cluster that causes the largest cascade and return its id.

        Simulates the ``n_trials`` highest-scoring clusters. Ties go to the higher-ranked candidate.
        """
        with short_lived_scratch() as keep:
            clusters = label_components(
                save(find_parallel_edges(self._fatal.frame)).frame
            )
            ranked = self._scores(clusters).orderBy(desc("score"), "id")
            ids = [row.id for row in ranked.take(n_trials)]
            removal_counts, affected = self._try_by_waves(
                ids, clusters
            ) or self._try_by_peeling(ids)
            best_id = max(ids, key=lambda trial: removal_counts[trial])
            changes = (
                reduce(DataFrame.union, (table.frame for table in affected))
                .where(col("trial") == best_id)
                .groupBy("id", col("degree").alias("before"))
                .agg(expr("IF(bool_or(fallen), NULL, min(degree - lost)) AS degree"))
            )
            members, critical_edges = self._after(save(changes))
            self._members = replace_saved(self._members, keep(members))
            self._fatal = replace_saved(self._fatal, keep(critical_edges))
        return best_id

    def _blow(self, degree_col: str) -> Column:
        """Return the fraction of a member's degree slack (degree - k + 1) lost with an edge."""
        return col("multiplicity") / (col(degree_col) - self._k + 1)

    def _strain(self, degree_col: str) -> Column:
        slack_used = self._blow(degree_col)
        penalty = (_STRAIN_WEIGHT * slack_used * slack_used).cast(
            "decimal(7, 6)"
        ) * _MEMBER_SCORE_SCALE
        return when(slack_used < 1, penalty.cast("long")).otherwise(0)

    def _fatal_among(self, arcs: DataFrame) -> DataFrame:
        """Return the critical (src, dst) edges, where removing ``src`` also removes ``dst``."""
        return arcs.where(self._blow("degree") >= 1).selectExpr(
            "neighbour AS src", "id AS dst"
        )

    def _scores(self, clusters: Saved) -> DataFrame:
        """Return one (id, score) row per cluster; ``clusters`` lists only multi-member clusters."""
        members = self._members.frame.select("id", "worth")
        labels = clusters.lookup("id", "component")
        cluster_totals = (
            members.join(labels, "id").groupBy("component").agg(F.sum("worth"))
        )
        base_scores = members.join(labels, "id", "left_anti").union(cluster_totals)
        cluster_edges = join_both_ends(
            self._fatal.frame, labels, how="left"
        ).selectExpr(
            "coalesce(src_component, src) AS culprit",
            "coalesce(dst_component, dst) AS id",
        )
        dependencies = broadcast_if_small(
            cluster_edges.where("culprit != id").distinct(), self._fatal.n_rows
        )
        return (
            base_scores.withColumn("stands", lit(True))
            .union(
                base_scores.join(dependencies, "id").selectExpr(
                    "culprit", "worth", "false"
                )
            )
            .groupBy("id")
            .agg(F.sum("worth").alias("score"), bool_or("stands").alias("stands"))
            .where("stands")
        )

    def _links_at(self, members: DataFrame) -> DataFrame:
        return self._hubs.join(
            to_arcs(self._links.frame, "multiplicity"), members, "id"
        )

    def _try_by_waves(self, ids: list[int], clusters: Saved) -> _RemovalTrials | None:
        """Simulate removing each of ``ids`` step by step, tracking only the affected members.

        Returns None to fall back to peeling if all trials fit in one task, or if a cascade exceeds
        the step limit.
        """
        if len(ids) * self._links.n_rows <= get_max_task_rows(
            clusters.frame.sparkSession
        ):
            return None
        candidates = clusters.frame.where(col("component").isin(ids)).select(
            "id", "component"
        )
        labelled = self._members.frame.join(
            as_lookup(candidates, clusters.n_rows), "id", "left"
        )
        initial = labelled.selectExpr(
            "coalesce(component, id) AS trial", *_MEMBER_COLUMNS, "0L AS lost"
        )
        seeds = initial.where(col("trial").isin(ids)).withColumn("fallen", lit(True))
        measures = {
            "n_blows": expr("sum(IF(falls, n_ends, 0))"),
            **_removal_count_aggregates(ids),
        }
        current = save(seeds.withColumn("falls", lit(True)), **measures)
        history = []
        removal_counts = _get_removal_counts(current, ids)
        for _ in range(get_cascade_step_limit(self._links.n_rows)):
            carryover = current.frame
            # Set aside large results to avoid rewriting them in the smaller steps that follow.
            if current.n_rows > get_small_group_threshold(carryover.sparkSession):
                history = [*history, current]
                carryover = carryover.limit(0)
            current = save(self._next_wave(current, carryover, history), **measures)
            removal_counts += _get_removal_counts(current, ids)
            if not current.measures["n_blows"]:
                return _RemovalTrials(removal_counts, [*history, current])
        return None

    def _next_wave(
        self, current: Saved, carryover: DataFrame, history: list[Saved]
    ) -> DataFrame:
        """Propagate the ``current`` removals to their neighbours and merge with ``carryover``."""
        n_decrements = current.measures["n_blows"]
        frontier = broadcast_if_small(
            current.frame.where("falls").select("trial", "id"), n_decrements // self._k
        )
        decrements = self._links_at(frontier).selectExpr(
            "trial", "neighbour AS id", "multiplicity"
        )
        states = self._members.frame.selectExpr(
            "bigint(NULL) AS seen_in", *_MEMBER_COLUMNS, "0L", "false"
        )
        for table in history:
            states = states.union(table.frame.drop("falls"))
        affected = (
            states.toDF("seen_in", *_MEMBER_COLUMNS, "lost", "fallen")
            .join(broadcast_if_small(decrements, n_decrements), "id")
            .where("seen_in IS NULL OR seen_in = trial")
            .selectExpr(
                "trial",
                *_MEMBER_COLUMNS,
                "lost",
                "fallen",
                "IF(seen_in IS NULL, multiplicity, 0)",
            )
        )
        return (
            carryover.drop("falls")
            .withColumn("blow", lit(0))
            .union(affected)
            .groupBy("trial", *_MEMBER_COLUMNS)
            .agg(
                expr("max(lost) + sum(blow) AS lost"), bool_or("fallen").alias("fallen")
            )
            .withColumn("falls", expr(f"NOT fallen AND degree - lost < {self._k}"))
            .withColumn("fallen", expr("fallen OR falls"))
        )

    def _try_by_peeling(self, ids: list[int]) -> _RemovalTrials:
        """Simulate removal cascades of any length, at the cost of one copy of the core per trial.

        All trials share one peeling run. Each forces out its id with an unreachable minimum degree.
        """
        trial = explode(lit(ids).cast("array<long>")).alias("trial")
        min_degree = when(col("id") == col("trial"), _UNREACHABLE).otherwise(self._k)
        constraint = DegreeConstraint(
            "degree", min_degree, col("multiplicity"), col("multiplicity")
        )
        peeling = Peeling(
            self._links.frame.select("*", trial), [constraint], scope=["trial"]
        )
        before = self._members.frame.select(trial, "id", "degree")
        after = peeling.finish(before.withColumn("pinned", lit(False)))
        remaining = after.lookup("trial", "id", col("degree").alias("kept"))
        changed = before.join(remaining, ["trial", "id"], "left").where(
            "NOT kept <=> degree"
        )
        deltas = changed.selectExpr(
            "*", "degree - kept AS lost", "kept IS NULL AS fallen"
        )
        affected = save(
            deltas.withColumn("falls", col("fallen")), **_removal_count_aggregates(ids)
        )
        return _RemovalTrials(_get_removal_counts(affected, ids), [affected])

    def _after(self, changes: Saved) -> tuple[Saved, Saved]:
        """Return the members and critical edges after applying (id, before, degree) changes.

        A null ``degree`` marks a removed member.
        """
        arcs = save(self._links_at(changes.lookup()))
        score_delta = self._strain("degree") - self._strain("before")
        deltas = (
            changes.frame.selectExpr(
                "id", "before - coalesce(degree, 0) AS lost", "0L AS added"
            )
            .union(arcs.frame.select("neighbour", lit(0), score_delta))
            .groupBy("id")
            .agg(F.sum("lost").alias("lost"), F.sum("added").alias("added"))
        )
        n_deltas = changes.n_rows + arcs.n_rows
        with_deltas = self._members.frame.join(
            broadcast_if_small(deltas, n_deltas), "id", "left"
        )
        members = with_deltas.fillna(0, ["lost", "added"]).selectExpr(
            "id", "degree - lost AS degree", "worth + added AS worth", "n_ends"
        )
        unchanged = self._fatal.frame.join(
            changes.lookup("id").toDF("dst"), "dst", "left_anti"
        )
        critical_edges = self._fatal_among(arcs.frame).unionByName(unchanged)
        return save(members.where("degree > 0")), save(critical_edges)


def _removal_count_aggregates(ids: list[int]) -> dict[str, Column]:
    conditions = [col("falls") & (col("trial") == trial) for trial in ids]
    return {
        f"n_falling_{n}": count_if(condition) for n, condition in enumerate(conditions)
    }


def _get_removal_counts(affected: Saved, ids: list[int]) -> Counter:
    return Counter(
        {trial: affected.measures[f"n_falling_{n}"] for n, trial in enumerate(ids)}
    )
