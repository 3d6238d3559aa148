"""Predict account churn from structural graph features."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from pith.graph import Graph
from pith.ml.classifier import fit_classifier, roc_area, with_probability
from pith.ml.features import STRUCTURAL_FEATURES, compute_structural_features

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChurnScores:
    """Per-vertex features and churn ``probability``, with the ROC AUC on the holdout set."""

    scores: DataFrame
    holdout_roc_area: float | None


def train_churn_model(graph: Graph, labels: DataFrame, model_path: str) -> ChurnScores:
    """Train on (id, churned, holdout) rows, save the model and score every vertex.

    Holdout rows are used only to compute the ROC AUC. ``model_path`` must not exist yet.
    """
    features = compute_structural_features(graph)
    labelled = features.join(labels.where("churned IN (0, 1)"), "id")
    model = fit_classifier(
        labelled.where("NOT holdout"), STRUCTURAL_FEATURES, "churned"
    )
    model.save(model_path)
    auc = roc_area(
        with_probability(labelled.where("holdout"), STRUCTURAL_FEATURES, model),
        "churned",
    )
    _log.info("churn model saved to %s; holdout ROC area %s", model_path, auc)
    return ChurnScores(with_probability(features, STRUCTURAL_FEATURES, model), auc)


def score_churn(graph: Graph, model_path: str) -> DataFrame:
    """Score the vertices of any graph with a model saved by ``train_churn_model``."""
    model = LogisticRegressionModel.load(model_path)
    return with_probability(
        compute_structural_features(graph), STRUCTURAL_FEATURES, model
    )
