"""Tests for the classification and clustering models, using holdout data and model invariants."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pith.ml.churn import score_churn, train_churn_model
from pith.ml.classifier import fit_classifier, roc_area, with_probability
from pith.ml.features import STRUCTURAL_FEATURES
from pith.ml.forecast import forecast_core_membership
from pith.ml.roles import structural_roles
from pith.sources.tables import load_events, load_graph, load_table
from tests import brute_force
from tests.helpers import (
    MINUTES_PER_WEEK,
    multiset,
    collect_by_id,
    clique,
    make_event,
    event_frame,
    frame,
    make_graph,
    path,
    rows,
    random_multigraph,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_churn_scores_are_calibrated_and_holdout_auc_is_comparable_to_baseline(
    spark, data_dir, tmp_path
):
    labels = load_table(spark, data_dir, "vertex_labels")
    result = train_churn_model(
        load_graph(spark, data_dir), labels, str(tmp_path / "model")
    )
    labelled_scores = result.scores.join(labels.dropna(), "id").toPandas()
    train = labelled_scores[~labelled_scores.holdout]
    holdout = labelled_scores[labelled_scores.holdout]
    assert train.probability.mean() == pytest.approx(train.churned.mean(), abs=0.005)
    auc = brute_force.roc_area(holdout.probability, holdout.churned)
    assert result.holdout_roc_area == pytest.approx(auc)
    assert auc >= brute_force.roc_area(-holdout.degree, holdout.churned) - 0.01


def test_training_ignores_holdout_labels_and_saved_model_scores_new_graphs(
    spark, tmp_path
):
    edges = random_multigraph(seed=5)
    model_path = str(tmp_path / "model")
    degrees = brute_force.degrees(edges)
    # Holdout labels are the majority and are inverted relative to the training labels.
    labels = [(v, int((d < 4) == (v % 3 == 0)), v % 3 != 0) for v, d in degrees.items()]
    labels_df = frame(spark, labels, "id long, churned int, holdout boolean")
    result = train_churn_model(
        make_graph(spark, edges, [(999, "alone")]), labels_df, model_path
    )
    assert result.holdout_roc_area < 0.2
    assert collect_by_id(result.scores, "core_number") == {
        **brute_force.core_numbers(edges),
        999: 0,
    }

    new_scores = collect_by_id(
        score_churn(make_graph(spark, [(1, 2)]), model_path), "probability"
    )
    assert new_scores[1] == pytest.approx(
        collect_by_id(result.scores, "probability")[600]
    )


def test_classifier_handles_single_class_training_data(spark):
    examples = frame(spark, [(1, 1), (5, 1)], "degree long, churned int")
    scored = with_probability(
        examples, ["degree"], fit_classifier(examples, ["degree"], "churned")
    )
    assert all(0.97 < row.probability <= 1 for row in scored.collect())
    assert roc_area(scored, "churned") is None


def test_forecast_beats_persistence_baseline_without_target_leakage(spark, data_dir):
    events = load_events(spark, data_dir)
    forecast = forecast_core_membership(events, 3)
    scores = forecast.scores.toPandas()
    auc = brute_force.roc_area(scores.probability, scores.in_core)
    assert forecast.roc_area == pytest.approx(auc)
    assert auc > brute_force.roc_area(scores.was_in_core, scores.in_core)

    weekly_edges = {}
    for row in events.where("op = 'add'").dropna().collect():
        week_start = row.event_time.date() - timedelta(days=row.event_time.weekday())
        weekly_edges.setdefault(week_start, set()).add(
            (min(row.src, row.dst), max(row.src, row.dst))
        )
    target_edges = weekly_edges[max(weekly_edges)]
    prev_edges = weekly_edges[max(weekly_edges) - timedelta(days=7)]
    assert sorted(scores.id) == sorted(brute_force.degrees(prev_edges))
    assert set(scores.id[scores.was_in_core]) == brute_force.core(prev_edges, 3).keys()
    assert set(scores.id[scores.in_core]) == brute_force.core(
        target_edges, 3
    ).keys() & set(scores.id)

    before_target_week = col("event_time").cast("date") < max(weekly_edges)
    sampled_forecast = forecast_core_membership(
        events.where(before_target_week | expr("event_id % 2 = 0")), 3
    )
    assert collect_by_id(sampled_forecast.scores, "probability") == pytest.approx(
        collect_by_id(forecast.scores, "probability"), abs=1e-4
    )


def test_forecast_predicts_persistent_clique_stays_in_core(spark):
    events = []
    for week in range(5):
        transient_ids = range(100 * (week + 1), 100 * (week + 1) + 3)
        changes = [
            ("add", *edge) for edge in clique(range(4)) + path(transient_ids) + [(1, 0)]
        ]
        changes += [("add", None, 1), ("ADD", 7, 8), ("remove", 0, 1)]
        events += [
            make_event(100 * week + n, *c, minute=week * MINUTES_PER_WEEK)
            for n, c in enumerate(changes)
        ]
    forecast = forecast_core_membership(event_frame(spark, events * 2), 3)
    assert rows(
        forecast.scores.withColumn("probability", F.round("probability"))
    ) == multiset(
        *((vertex, True, True, 1) for vertex in range(4)),
        *((vertex, False, False, 0) for vertex in range(400, 403)),
    )
    assert forecast.roc_area == 1


def test_structural_roles_assign_each_vertex_to_nearest_centroid(spark, data_dir):
    roles = structural_roles(load_graph(spark, data_dir), 5)
    vertices = roles.assignments.toPandas()
    features = np.log1p(vertices[STRUCTURAL_FEATURES].to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[vertices.role_id == role].mean(axis=0) for role in range(5)]
    )
    nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == vertices.role_id).all()

    summary = np.array(roles.summary.orderBy("role_id").collect())
    assert summary[:, 1].tolist() == np.bincount(vertices.role_id).tolist()
    assert summary[:, 2:] == pytest.approx(centroids)


@pytest.mark.parametrize(
    "edges, n_points",
    [
        (path([1, 2, 3]), 2),
        (path([1, 2, 3]) + path([4, 5, 6, 7]) + clique([10, 11, 12]), 5),
    ],
)
def test_one_role_per_distinct_point_when_enough_clusters(spark, edges, n_points):
    assignments = structural_roles(make_graph(spark, edges), 5).assignments
    points = assignments.drop("id").distinct().collect()
    assert sorted(point.role_id for point in points) == list(range(n_points))
