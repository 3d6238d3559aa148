"""Key salting for high-degree vertices (hubs) in shuffle joins.

Loops that join edges to a per-vertex table have already computed degrees, so the hubs are known.
A hub's edges are salted by their other endpoint, and its lookup row is replicated for each salt.
Salting affects only partitioning, never the join result, so a stale list of hubs is harmless.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pith.plans.hot_keys import SALTS_PER_SHARE
from pith.plans.scratch import Saved
from pith.plans.sizing import can_broadcast

_VERTEX_COLUMNS = ("src", "dst", "id", "neighbour")


@dataclass(frozen=True)
class Hubs:
    """The number of salts for each hub, keyed by a hash of its scope and id."""

    n_salts: Mapping[int, int]

    @classmethod
    def of(
        cls, vertices: Saved, scope: Sequence[str] = (), degree: str | Column = "degree"
    ) -> "Hubs":
        """Find the vertices whose degree exceeds the average number of edges per partition.

        There are fewer than two per partition. A table small enough to broadcast has no hubs,
        because joining it never shuffles the edges.
        """
        if can_broadcast(vertices.frame.sparkSession, vertices.n_rows):
            return NO_HUBS
        return cls.among(vertices.frame, scope, degree)

    @classmethod
    def among(
        cls, vertices: DataFrame, scope: Sequence[str], degree: str | Column
    ) -> "Hubs":
        """Find hubs as in ``of``, for a vertex table known to be too large to broadcast."""
        spark = vertices.sparkSession
        loads = vertices.select(xxhash64(*scope, "id"), degree).toDF("digest", "load")
        n_edges = (loads.agg(F.sum("load")).first()[0] or 1) / 2
        partition_load = n_edges / int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_salts = ceil(SALTS_PER_SHARE * col("load") / partition_load)
        return cls(
            dict(
                loads.where(col("load") > partition_load)
                .select("digest", n_salts)
                .collect()
            )
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        endpoint: str,
        scope: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner, left, semi or anti join on ``scope`` and ``endpoint``, salting hub keys."""
        join_key = [*scope, endpoint]
        # Equal values of different types hash differently, so the salts would not match across sides.
        if (
            not self.n_salts
            or df.select(join_key).dtypes != lookup.select(join_key).dtypes
        ):
            return df.join(lookup, join_key, how)
        key_hash = xxhash64(*join_key)
        salt_counts = create_map(
            *(lit(n).cast("long") for n in chain(*self.n_salts.items()))
        )
        n_salts = when(key_hash.isin(*self.n_salts), salt_counts[key_hash]).otherwise(1)
        salt_cols = [column for column in _VERTEX_COLUMNS if column in df.columns]
        salted = df.withColumn("salt", pmod(xxhash64(endpoint, *salt_cols), n_salts))
        replicated = lookup.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
        return salted.join(replicated, [*join_key, "salt"], how).drop("salt")


NO_HUBS = Hubs({})
