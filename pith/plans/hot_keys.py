"""Skew-aware joins of per-key totals back to their source rows.

Adaptive query execution splits a skewed partition only above a byte threshold, and never if the
next operator relies on the join's partitioning. The totals already identify the hot keys, so these
joins salt them: a hot key's rows are spread across tasks, and its total is replicated to each.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pith.plans.scratch import Saved, save
from pith.plans.sizing import can_broadcast, broadcast_if_small

# Salted keys may hash to the same partition, so each gets a fraction of the average partition load.
SALTS_PER_SHARE = 4


@dataclass(frozen=True)
class SkewAwareJoin:
    """An inner or left join to a lookup table with one fixed-width row per ``key``.

    The lookup table must include every potentially hot key, and its ``load`` column must grow with
    the key's row count. ``spread`` names the left-side columns that distinguish rows within a key.
    """

    key: Sequence[str]
    load: str
    spread: Sequence[str]
    how: str = "inner"

    def stored(self, df: DataFrame, totals: Saved) -> DataFrame:
        """Join materialized totals, using a broadcast if small and a salted shuffle otherwise."""
        spark, join_key = df.sparkSession, list(self.key)
        if can_broadcast(spark, totals.n_rows):
            return df.join(totals.lookup(), join_key, self.how)
        hot_keys = self._hot_keys(totals.frame)
        n_salts = expr("coalesce(n_salts, 1)")
        salt = pmod(xxhash64(*self.spread), n_salts)
        salted = (
            df.join(hot_keys, join_key, "left").withColumn("salt", salt).drop("n_salts")
        )
        all_salts = explode(sequence(lit(0), n_salts - 1))
        replicated = (
            totals.frame.join(hot_keys, join_key, "left")
            .withColumn("salt", all_salts)
            .drop("n_salts")
        )
        return salted.join(
            broadcast_if_small(replicated, totals.n_rows), [*join_key, "salt"], self.how
        ).drop("salt")

    def computed(self, df: DataFrame, totals: DataFrame, at_most: int) -> DataFrame:
        """Join up to ``at_most`` totals, materializing them if that is too many to broadcast."""
        if can_broadcast(df.sparkSession, at_most):
            return df.join(
                broadcast_if_small(totals, at_most), list(self.key), self.how
            )
        return self.stored(df, save(totals))

    def _hot_keys(self, totals: DataFrame) -> DataFrame:
        """Return (key, n_salts) for keys that exceed the average partition load.

        There are fewer such keys than partitions, so the result is safe to broadcast.
        """
        n_partitions = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        load = col(self.load)
        partition_load = (totals.agg(F.sum(load)).first()[0] or 1) / n_partitions
        n_salts = ceil(SALTS_PER_SHARE * load / partition_load).alias("n_salts")
        return (
            totals.where(load > partition_load)
            .select(*self.key, n_salts)
            .hint("broadcast")
        )
