"""Packing the arcs of a large graph into batches for the shuffle to their shards."""

from collections import Counter

from pyspark.sql.pandas.types import to_arrow_schema

from pith.operators.degrees import compute_degrees
from pith.operators.shards import Shards
from pith.plans.parcels import pack_shard_batches, unpack_shard_batches
from pith.plans.scratch import short_lived_scratch
from pith.plans.sizing import TASK_ROWS
from tests.helpers import (
    frame,
    rows,
    settings,
    random_multigraph,
    random_hub_multigraph,
)


def test_pack_round_trip_preserves_rows_across_multiple_batches(spark):
    arcs = [
        (n % 3, *edge, [None, "", "é"][n % 7 % 3])
        for n, edge in enumerate(2 * random_multigraph(1))
    ]
    arcs_df = frame(
        spark, arcs, "shard long, id long, neighbour long, rel string"
    ).coalesce(1)
    with settings(
        spark, {TASK_ROWS: 50, "spark.sql.execution.arrow.maxRecordsPerBatch": 20}
    ):
        packed = pack_shard_batches(arcs_df).toArrow()
    actual = Counter()
    for shard, batch in zip(packed["shard"].to_pylist(), packed["parcel"]):
        unpacked = unpack_shard_batches(
            [batch], to_arrow_schema(arcs_df.schema)
        ).drop_columns(["shard"])
        actual.update((shard, *row.values()) for row in unpacked.to_pylist())
    assert len(packed) > 3
    assert actual == Counter(arcs)


def test_packed_arcs_average_under_eight_bytes(spark):
    arcs = spark.range(100_000, numPartitions=1).selectExpr(
        "id % 4 AS shard",
        "xxhash64(id % 10000) >> 24 AS id",
        "xxhash64(id) >> 24 AS neighbour",
    )
    assert (
        pack_shard_batches(arcs).selectExpr("sum(length(parcel))").first()[0]
        < 8 * 100_000
    )


def test_shard_degrees_match_group_by_with_hubs_and_null_endpoints(spark, small_limits):
    edges = [
        ("ab"[n % 5 == 0], *edge)
        for n, edge in enumerate(random_hub_multigraph(seed=2))
    ]
    hub = edges[-1][2]
    edges += [("a", hub, None), ("a", None, 300), ("b", 7000, None), (None, 1, 2)]
    edges_df = frame(spark, edges, "rel string, src long, dst long")
    with short_lived_scratch():
        assert rows(Shards(None, edges_df, ["rel"]).vertices()) == rows(
            compute_degrees(edges_df, ["rel"])
        )
