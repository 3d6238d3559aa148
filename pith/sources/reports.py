"""Small reports that a job writes alongside its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def build_metrics_row(spark: SparkSession, **metrics: float | None) -> DataFrame:
    """Build a single-row DataFrame with one double column per metric."""
    columns = (lit(value).cast("double").alias(name) for name, value in metrics.items())
    return spark.range(1).select(*columns)


def write_report(df: DataFrame, path: str) -> None:
    """Write a small DataFrame as a single JSON Lines file in the new folder ``path``."""
    df.repartition(1).write.json(path, ignoreNullFields=False)
