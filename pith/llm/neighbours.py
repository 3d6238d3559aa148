"""Approximate nearest neighbour search by inner product, using sharded, projected kd-trees.

Vectors are hash-partitioned into shards by id, so clusters of similar vectors cannot cause skew.
Queries run against every shard in blocks, and only each shard's top k per query are shuffled.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, pmod, row_number, size, xxhash64

from pith.llm.kd_search import LEAF_SCHEMA, NEIGHBOUR_SCHEMA, Projection, ShardSearch
from pith.plans.scratch import save

BLOCK_VALUES = 4_000_000


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index, stored as the leaves of one kd-tree per shard.

    Input rows are (vec_id, embedding). Rows with a null id are ignored, as are vectors that are
    null, are all zeros, contain a null or non-finite component, or do not have the most common
    dimension. Rows that share an id are deduplicated, keeping the vector that sorts first.
    """

    leaves: DataFrame
    n_shards: int
    dimension: int
    projection: Projection

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        projection: Projection = Projection(),
        block_values: int = BLOCK_VALUES,
    ) -> "VectorIndex":
        """Build an index with up to roughly ``block_values`` vector components per shard."""
        vectors = _filter_valid_vectors(embeddings)
        dimension_counts = vectors.groupBy(size("vector").alias("length")).count()
        dimension, n_vectors = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
        n_shards = max(math.ceil(n_vectors * dimension / block_values), parallelism)
        sharded = _deduplicate_by_id(vectors, dimension).withColumn(
            "shard", _hash_bucket(n_shards)
        )
        leaves = sharded.groupBy("shard").applyInArrow(
            lambda shard: projection.build_leaves(shard), LEAF_SCHEMA
        )
        return cls(save(leaves).frame, n_shards, dimension, projection)

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 0.98,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return the top ``k`` neighbours of each query as (query_id, rank, vec_id, score).

        Ties go to the smaller id, and a query never matches its own id. ``score`` is the exact
        inner product in double precision, and each true neighbour is found with a probability of
        at least ``confidence``.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError("k must be at least 1, and confidence between 0 and 1")
        valid_queries = save(
            _deduplicate_by_id(_filter_valid_vectors(queries), self.dimension)
        )
        n_blocks = max(
            math.ceil(valid_queries.n_rows * self.dimension / block_values), 1
        )
        query_blocks = valid_queries.frame.withColumn("block", _hash_bucket(n_blocks))
        query_blocks = query_blocks.withColumn("shard", _explode_buckets(self.n_shards))
        shards = self.leaves.withColumn("block", _explode_buckets(n_blocks))
        projection = self.projection

        def search_shard(leaves: pa.Table, query_block: pa.Table) -> pa.Table:
            if not (len(leaves) and len(query_block)):
                return pa.table({})
            return ShardSearch(leaves, projection, k, confidence).neighbours(
                query_block
            )

        cogrouped = shards.groupBy("shard", "block").cogroup(
            query_blocks.groupBy("shard", "block")
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            cogrouped.applyInArrow(search_shard, NEIGHBOUR_SCHEMA)
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(col("rank") <= k)
        )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return vectors.where(
        f"id IS NOT NULL AND exists(vector, x -> x != 0) AND {is_finite}"
    )


def _deduplicate_by_id(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = vectors.where(size("vector") == dimension)
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _hash_bucket(n_buckets: int):
    return pmod(xxhash64("id"), n_buckets)


def _explode_buckets(n_buckets: int):
    return expr(f"explode(sequence(0L, {n_buckets - 1}L))")
