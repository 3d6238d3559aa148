"""Pass rows to Python workers in size-limited Arrow batches.

Spark's default batch is tens of megabytes of text, and the executor and its Python worker each hold
several copies in memory. Batches of a few megabytes give the same throughput.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit to ``BATCH_BYTES``, unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to size-limited batches using ``mapInArrow``."""
    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)
