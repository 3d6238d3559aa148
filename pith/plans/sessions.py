"""Run a job with its own Spark config without modifying the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Clone the session within the same application and apply ``conf_overrides`` to the clone."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in conf_overrides.items():
        cloned_session.conf.set(key, value)
    return cloned_session
