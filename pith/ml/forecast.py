"""Forecast next week's k-core membership."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, lit, unix_date

from pith.errors import require_positive
from pith.ml.classifier import fit_classifier, roc_area, with_probability
from pith.operators.cores import find_core_members
from pith.operators.degrees import compute_degrees
from pith.operators.weekly import WEEK_KEY, get_weekly_edges
from pith.plans.scratch import save

_log = logging.getLogger(__name__)

_FEATURES = ["core_now", "degree", "core_degree", "recent_core_weeks", "recent_degree"]


@dataclass(frozen=True)
class Forecast:
    """Predictions as (id, was_in_core, in_core, probability) rows, with their ROC AUC."""

    scores: DataFrame
    roc_area: float | None


def forecast_core_membership(events: DataFrame, k: int) -> Forecast:
    """Predict and evaluate the latest week's k-core membership for vertices active the week before.

    The model is trained on all earlier pairs of consecutive weeks. The latest week provides only
    the ``in_core`` label used for evaluation.
    """
    require_positive(k=k)
    edges = get_weekly_edges(events)
    history = save(_build_weekly_features(edges.frame, k)).frame
    cutoff_week = date_sub(lit(edges.measures["last_week"]).cast("date"), 7)
    model = fit_classifier(
        history.where(col("week_start") < cutoff_week), _FEATURES, "in_core"
    )
    predictions = with_probability(
        history.where(col("week_start") == cutoff_week), _FEATURES, model
    )
    auc = roc_area(predictions, "in_core")
    _log.info(
        "forecast for the week of %s: ROC area %s", edges.measures["last_week"], auc
    )
    return Forecast(
        predictions.selectExpr(
            "id", "core_now = 1 AS was_in_core", "in_core", "probability"
        ),
        auc,
    )


def _build_weekly_features(edges: DataFrame, k: int) -> DataFrame:
    """Build current and lagged features, and next week's label, per week and active vertex."""
    core = find_core_members(edges, k, WEEK_KEY).lookup(
        *WEEK_KEY, "id", col("degree").alias("core_degree")
    )
    activity = (
        compute_degrees(edges, WEEK_KEY)
        .join(core, [*WEEK_KEY, "id"], "left")
        .fillna(0, ["core_degree"])
        .withColumn("core_now", expr("int(core_degree > 0)"))
    )
    # A vertex has at most one row per calendar week, so window partitions stay small.
    vertex_window = Window.partitionBy("id").orderBy(unix_date("week_start"))
    previous_two_weeks = vertex_window.rangeBetween(-14, -7)
    next_week = vertex_window.rangeBetween(7, 7)
    return activity.withColumns(
        {
            "recent_core_weeks": F.sum("core_now").over(previous_two_weeks),
            "recent_degree": F.sum("degree").over(previous_two_weeks),
            "in_core": F.max("core_now").over(next_week).eqNullSafe(1),
        }
    ).fillna(0, _FEATURES)
