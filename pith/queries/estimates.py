"""Approximate queries and ML predictions for the stored graph and its change log."""

from pyspark.sql import DataFrame, SparkSession

from pith.ml import churn, forecast, roles
from pith.operators import estimates
from pith.plans.scratch import create_output_folder
from pith.sources.reports import build_metrics_row, write_report
from pith.sources.tables import load_edges, load_events, load_graph, load_table


def approx_k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a superset of the 5-core in which at most 1% of the vertices have degree below 5."""
    return estimates.approx_k_core(load_edges(spark, data_dir), k=5, tolerance=0.01)


def approx_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each endpoint's core number to within a factor of 1.5."""
    return estimates.approx_core_numbers(load_edges(spark, data_dir), factor=1.5)


def approx_densest_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a vertex set whose density (edges per vertex) is within a factor of 2.2 of optimal."""
    return estimates.approx_densest_subgraph(load_edges(spark, data_dir), epsilon=0.1)


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct vertices and pairs per relation in a single scan."""
    return estimates.approx_graph_size(load_table(spark, data_dir, "graph_edges"))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper-tail quantiles of the degree distribution."""
    permilles = [250, 500, 750, 900, 990, 999]
    return estimates.approx_degree_quantiles(load_edges(spark, data_dir), permilles)


def churn_from_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on graph features and return each vertex's churn probability.

    The model and its holdout ROC AUC are written to an output directory.
    """
    labels = load_table(spark, data_dir, "vertex_labels")
    output_dir = create_output_folder(spark, "churn")
    result = churn.train_churn_model(
        load_graph(spark, data_dir), labels, f"{output_dir}/model"
    )
    write_report(
        build_metrics_row(spark, holdout_roc_area=result.holdout_roc_area),
        f"{output_dir}/report",
    )
    return result.scores


def core_membership_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week's 3-core from earlier weeks and return predictions with actuals.

    The ROC AUC is written to an output directory.
    """
    backtest = forecast.forecast_core_membership(load_events(spark, data_dir), k=3)
    output_dir = create_output_folder(spark, "forecast")
    write_report(
        build_metrics_row(spark, roc_area=backtest.roc_area), f"{output_dir}/report"
    )
    return backtest.scores


def structural_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vertices into five roles by degree, core number and component size.

    Each role's size and centroid are written to an output directory.
    """
    result = roles.structural_roles(load_graph(spark, data_dir), n_roles=5)
    write_report(result.summary, f"{create_output_folder(spark, 'roles')}/report")
    return result.assignments
