"""Tests that hubs are detected by degree and salted across tasks without changing join results."""

import pytest
from pyspark.sql.functions import spark_partition_id

from pith.operators.degrees import compute_degrees
from pith.plans.hubs import NO_HUBS, Hubs
from pith.plans.joins import join_both_ends, join_end
from pith.plans.scratch import save
from pith.plans.sizing import BROADCAST_ROWS
from tests.helpers import LOWEST_ID, edge_frame, frame, rows, settings

SHUFFLE_ONLY_CONF = {
    BROADCAST_ROWS: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.mark.parametrize("end", ["src", "dst"])
def test_salting_balances_skewed_join_without_aqe(spark, end):
    edges = spark.range(60_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS src", "IF(id % 3 = 1, 0, id) AS dst"
    )
    vertices = save(compute_degrees(edges))
    with settings(spark, SHUFFLE_ONLY_CONF):
        partition_sizes = {}
        for name, hubs in (("plain", NO_HUBS), ("split", Hubs.of(vertices))):
            joined = join_end(edges, vertices.lookup(), end, hubs=hubs)
            row_counts = (
                joined.select(spark_partition_id().alias("task"))
                .groupBy("task")
                .count()
            )
            partition_sizes[name] = [n_rows for _, n_rows in row_counts.collect()]
    assert sum(partition_sizes["split"]) == sum(partition_sizes["plain"]) == 60_000
    assert (
        max(partition_sizes["split"]) < 5_000 and max(partition_sizes["plain"]) > 20_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_hub_in_one_scope_preserves_join_results(spark, tiny_limits, how):
    hub_edges = [("a", LOWEST_ID, leaf % 50) for leaf in range(60)]
    corner_cases = [
        ("a", LOWEST_ID, LOWEST_ID),
        ("b", 1, LOWEST_ID),
        ("a", None, 2),
        (None, 3, 4),
    ]
    edges = frame(spark, hub_edges + corner_cases, "layer string, src long, dst long")
    vertices = save(compute_degrees(edges, ["layer"]))
    hubs = Hubs.of(vertices, ["layer"])
    assert len(hubs.n_salts) == 1
    for lookup in (vertices.frame.where("id % 2 = 0"), vertices.frame.where("id > 20")):
        unsalted = join_both_ends(edges, lookup, ["layer"], how)
        salted = join_both_ends(edges, lookup, ["layer"], how, hubs)
        assert (salted.columns, rows(salted)) == (unsalted.columns, rows(unsalted))


def test_small_lookup_is_broadcast_even_with_hubs(spark, tiny_limits, capsys):
    edges = edge_frame(spark, [(0, leaf) for leaf in range(1, 40)])
    hubs = Hubs.of(save(compute_degrees(edges)))
    join_both_ends(edges, save(spark.range(2)).lookup(), hubs=hubs).explain()
    assert hubs.n_salts and capsys.readouterr().out.count("BroadcastHashJoin") == 2


def test_salted_join_matches_int_and_long_keys(spark, tiny_limits):
    edges = edge_frame(spark, [(0, leaf) for leaf in range(1, 40)])
    int_ids = frame(spark, [(0,)], "id int")
    assert (
        join_end(
            edges, int_ids, "src", hubs=Hubs.of(save(compute_degrees(edges)))
        ).count()
        == 39
    )


def test_no_hubs_when_vertices_fit_broadcast_limit(spark):
    star = edge_frame(spark, [(0, leaf) for leaf in range(1, 40)])
    assert Hubs.of(save(compute_degrees(star))) == NO_HUBS
