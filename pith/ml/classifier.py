"""Logistic regression on count features.

Counts such as degrees have low cardinality, so rows are first aggregated into distinct weighted
examples. Each solver iteration then scans a small table, regardless of the size of the graph.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, log1p

from pith.plans.scratch import save

# A weak prior for each class keeps the fit defined when the training set is single-class or empty.
_PRIOR_WEIGHT = 0.001
_REGULARISATION = 0.001


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LogisticRegressionModel:
    """Fit a model that predicts the 0/1 or boolean ``label_col`` from log1p of ``feature_cols``."""
    example_counts = examples.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).count()
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        *("0" for _ in feature_cols), "double(id)", f"{_PRIOR_WEIGHT}D"
    )
    features = array_to_vector(array(*map(log1p, feature_cols))).alias("features")
    weighted_examples = save(example_counts.union(prior)).frame.select(
        features, "label", "count"
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=_REGULARISATION, family="binomial"
    )
    return estimator.fit(weighted_examples)


def with_probability(
    df: DataFrame, feature_cols: Sequence[str], model: LogisticRegressionModel
) -> DataFrame:
    """Add the positive-class ``probability``, computed as a native column expression.

    ``model.transform`` would send the training summary to the executors. The summary references the
    session, which Spark cannot serialise once it has observed a metric.
    """
    terms = (
        log1p(feature) * float(weight)
        for feature, weight in zip(feature_cols, model.coefficients)
    )
    return df.withColumn(
        "probability", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )


def roc_area(predictions: DataFrame, label_col: str) -> float | None:
    """Return the exact ROC AUC of ``probability`` (ties count half), or None if a class is missing."""
    score_counts = save(
        predictions.groupBy(
            "probability", col(label_col).cast("double").alias("label")
        ).count(),
        both_outcomes=expr("min(label) < max(label)"),
    )
    if not score_counts.measures["both_outcomes"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="count", numBins=0
    )
    return evaluator.evaluate(score_counts.frame)
