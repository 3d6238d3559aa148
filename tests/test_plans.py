"""Scalability checks: scan pruning, broadcast limits, skew handling and scratch cleanup."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, spark_partition_id

from pith.operators import baskets
from pith.operators.components import label_components, with_component_size
from pith.operators.cores import find_core_members
from pith.operators.groups import deduplicate_memberships, find_edges_within_groups
from pith.plans.hot_keys import SkewAwareJoin
from pith.plans.joins import join_both_ends
from pith.plans.ranking import with_row_number
from pith.plans.scratch import (
    CHECKPOINT_DIR,
    save,
    create_scratch_folder,
    short_lived_scratch,
)
from pith.plans.sizing import BROADCAST_ROWS, partition_by_keys
from pith.queries import network
from pith.sources.tables import load_list
from pith.streaming.base import get_earliest_events
from tests.helpers import (
    multiset,
    clique,
    edge_frame,
    make_event,
    event_frame,
    frame,
    rows,
    settings,
    random_multigraph,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
SCALED_DOWN_CONF = {
    **NO_AUTO_BROADCAST_CONF,
    BROADCAST_ROWS: 0,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def folder_of(table):
    return Path(urlparse(table.frame.inputFiles()[0]).path).parent


def test_scans_prune_columns_and_push_down_filters(spark, data_root, plan_of):
    data_dir = str(data_root / "sf0.001")
    degrees_plan = plan_of(network.degrees(spark, data_dir))
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in degrees_plan
    assert "partial_count" in degrees_plan
    assert "EqualTo(list_name,active)" in plan_of(load_list(spark, data_dir, "active"))


@pytest.mark.parametrize("n_rows, broadcast", [(10, True), (11, False)])
def test_table_is_broadcast_only_within_row_limit(spark, plan_of, n_rows, broadcast):
    with settings(spark, {BROADCAST_ROWS: 10, **NO_AUTO_BROADCAST_CONF}):
        joined = join_both_ends(
            edge_frame(spark, [(1, 2)]), save(spark.range(n_rows)).lookup()
        )
        assert ("BroadcastExchange" in plan_of(joined)) == broadcast


def test_shuffle_join_handles_skew_on_both_endpoints(spark, plan_of):
    edges = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS src",
        "IF(id % 3 = 1, 0, id) AS dst",
        "md5(string(id)) AS rel",
    )
    with settings(spark, SCALED_DOWN_CONF):
        aggregated = join_both_ends(edges, save(spark.range(60_000)).lookup()).agg(
            F.max("rel")
        )
        aggregated.collect()
    assert (
        plan_of(aggregated).split("== Initial Plan ==")[0].count("Join(skew=true)") == 2
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_component_size_join_splits_giant_component_across_tasks(spark, adaptive):
    members = spark.range(90_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "IF(id % 3 = 0, id, 0) AS component"
    )
    # AQE would coalesce partitions this small into one task, even if they are balanced.
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark,
        SCALED_DOWN_CONF | no_coalesce_conf | {"spark.sql.adaptive.enabled": adaptive},
    ):
        joined = with_component_size(members).withColumn("task", spark_partition_id())
        task_stats = (
            joined.groupBy("task").agg(count("*"), F.max("component_size")).collect()
        )
    _, row_counts, max_sizes = zip(*task_stats)
    assert (sum(row_counts), max(max_sizes)) == (90_000, 60_001)
    assert max(row_counts) < 15_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, tiny_limits, how):
    records = (
        [(0, n % 40) for n in range(100)] + [(n, None) for n in range(20)] + [(None, 1)]
    )
    df = frame(spark, records, "key long, value long")
    key_counts = df.where("key < 15").groupBy("key").count()
    join = SkewAwareJoin(["key"], load="count", spread=["value"], how=how)
    for lookup_df in (key_counts, key_counts.limit(0)):
        assert rows(join.computed(df, lookup_df, at_most=15)) == rows(
            df.join(lookup_df, "key", how)
        )


def test_earliest_events_applies_partial_limit_before_shuffle(spark, plan_of):
    events = event_frame(
        spark, [make_event(event_id, "add", 1, 2) for event_id in range(20)]
    )
    assert "row_number(), 2, Partial" in plan_of(
        get_earliest_events(events.repartition(4), ["src"], 2)
    )


def test_single_partition_over_task_row_limit_raises(spark, tiny_limits):
    with pytest.raises(ValueError, match="exceed"):
        partition_by_keys(spark.range(13), 13, keys=[])


def test_vertex_in_every_group_does_not_cause_join_explosion(spark):
    """Checking every edge of the hub against every group would take ten billion comparisons."""
    leaves = spark.range(1, 100_001)
    members = leaves.selectExpr("id AS group_id", "explode(array(0L, id)) AS id")
    edges = leaves.selectExpr("0L AS src", "id AS dst")
    assert (
        find_edges_within_groups(edges, deduplicate_memberships(members)).n_rows
        == 100_000
    )


def test_large_basket_outside_result_is_not_expanded_into_pairs(spark):
    """Expanding the large basket would generate five billion pairs."""
    large_basket = spark.range(100_000).selectExpr("-1L AS basket", "-1 - id AS id")
    ring = spark.range(100_001).selectExpr(
        "id", "explode(array(id, (id + 1) % 100001))"
    )
    items = frame(spark, [], "id long, name string")
    core = baskets.largest_basket_core(large_basket.union(ring), ["basket"], items, 2)
    assert core.edges.count() == 100_001


def test_tiled_basket_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(baskets, "_ITEMS_PER_TILE", 4)
    basket_items = spark.range(30).selectExpr("1 AS basket", "id % 15 AS id")
    items = frame(spark, [], "id long, name string")
    core = baskets.largest_basket_core(basket_items, ["basket"], items, 3)
    assert rows(core.edges) == multiset(*clique(range(15)))


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    table = save(spark.range(1000).withColumn("size", col("id") % 2))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ranked = with_row_number(table, [desc("size"), asc("id")], "position")
    expected = [*range(1, 1000, 2), *range(0, 1000, 2)]
    assert rows(ranked.select("position", "id")) == multiset(
        *enumerate(expected, start=1)
    )


def test_iterative_operators_leave_only_results_in_checkpoint_dir(spark):
    scratch_dir = folder_of(save(spark.range(1))).parent
    assert scratch_dir.parent == Path(spark.conf.get(CHECKPOINT_DIR))
    before = set(scratch_dir.iterdir())
    edges = edge_frame(spark, random_multigraph(seed=6))
    results = find_core_members(edges, 4), label_components(edges)
    assert set(scratch_dir.iterdir()) - before == set(map(folder_of, results))


def test_retained_table_is_cleaned_up_by_enclosing_scratch_scope(spark):
    with short_lived_scratch():
        with short_lived_scratch() as keep:
            temp_dir = folder_of(save(spark.range(1)))
            retained_dir = folder_of(keep(save(spark.range(1))))
        assert retained_dir.exists() and not temp_dir.exists()
    assert not retained_dir.exists()


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(cluster_session, "output")
