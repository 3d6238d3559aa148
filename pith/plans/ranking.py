"""Global row numbering for large tables without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from pith.plans.scratch import Saved, save


def with_row_number(table: Saved, order_by: list[Column], output_col: str) -> DataFrame:
    """Add a 1-based row number as ``output_col``, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned and numbered within each partition. Only the partition counts, one
    row per shuffle partition, are accumulated in a single task and broadcast as offsets.
    """
    partitioned = table.frame.repartitionByRange(*order_by).withColumn(
        "range", spark_partition_id()
    )
    materialized = save(partitioned).frame
    rows_before = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        materialized.groupBy("range")
        .count()
        .select("range", rows_before.alias("offset"))
    )
    local_row_number = row_number().over(Window.partitionBy("range").orderBy(*order_by))
    return materialized.join(broadcast(offsets), "range").select(
        *table.frame.columns, (col("offset") + local_row_number).alias(output_col)
    )
