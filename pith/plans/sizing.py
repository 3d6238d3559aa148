"""Join strategy and partitioning decisions based on two row-count thresholds.

Both thresholds are session configs and are only compared with row counts that a job has measured.
They affect the execution plan, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

BROADCAST_ROWS = "spark.pith.broadcastRows"
TASK_ROWS = "spark.pith.taskRows"

_DEFAULTS = {BROADCAST_ROWS: 2_000_000, TASK_ROWS: 2_000_000}
_MIN_ROWS_PER_TASK = 20_000


def _get_limit(spark: SparkSession, conf_key: str) -> int:
    return int(spark.conf.get(conf_key, str(_DEFAULTS[conf_key])))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of edges of one connected subproblem a task may hold in memory."""
    return _get_limit(spark, TASK_ROWS)


def get_small_group_threshold(spark: SparkSession) -> int:
    """Return the maximum size at which groups can share tasks without causing skew."""
    return math.ceil(get_max_task_rows(spark) / 10)


def can_broadcast(spark: SparkSession, n_rows: int) -> bool:
    """Return whether ``n_rows`` fixed-width rows are within the broadcast threshold."""
    return n_rows <= _get_limit(spark, BROADCAST_ROWS)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Choose a join hint for a lookup table of at most ``n_rows`` fixed-width rows.

    The table is broadcast if it is within the broadcast threshold. Otherwise the join shuffles, and
    adaptive query execution splits skewed partitions. If the rows per partition are within the
    threshold, a shuffle hash join is used to avoid sorting the other side.
    """
    spark = df.sparkSession
    threshold = _get_limit(spark, BROADCAST_ROWS)
    if n_rows <= threshold:
        return df.hint("broadcast")
    if n_rows <= threshold * int(spark.conf.get("spark.sql.shuffle.partitions")):
        return df.hint("shuffle_hash")
    return df


def partition_by_keys(df: DataFrame, n_rows: int, keys: Sequence[str]) -> DataFrame:
    """Repartition ``n_rows`` rows so that rows with equal ``keys`` are in the same partition.

    The caller must ensure that no such group exceeds ``get_max_task_rows``.
    """
    spark = df.sparkSession
    max_task_rows = get_max_task_rows(spark)
    if not keys:
        if n_rows > max_task_rows:
            raise ValueError(
                f"{n_rows} rows exceed the {max_task_rows} that {TASK_ROWS} allows in a task"
            )
        return df.repartition(1)
    return df.repartition(get_partition_count(spark, n_rows), *keys)


def get_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of hash partitions for ``n_rows`` rows that tasks will hold in memory."""
    # Hash partitions are uneven, so target half the row limit, or less if CPU cores would be idle.
    min_partitions = math.ceil(2 * n_rows / get_max_task_rows(spark))
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK + 1
    )
    return max(min_partitions, target_parallelism)
