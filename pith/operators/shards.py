"""Pregel-style iteration over graphs too large for one task, with a single shuffle of the edges.

Vertices are hash-partitioned into shards, and each shard is stored with its arcs in a bucketed
table. Each superstep shuffles only vertex state and messages, and cogroups them with that table.
Hubs (high-degree vertices) are replicated to every shard to co-locate them with their neighbours.
Messages to a hub are pre-aggregated and then sent to all its replicas.

A superstep propagates messages by one hop. This suits the wide, shallow cascades of well-connected
graphs, which cross block boundaries under any partitioning. If the step limit is reached, callers
fall back to their own passes, which are far more expensive but handle long chains.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from pith.operators import signals
from pith.operators.edges import to_arcs_with_endpoint_values
from pith.plans.parcels import pack_shard_batches, unpack_shard_batches
from pith.plans.scratch import Saved, replace_saved, save, save_in_buckets
from pith.plans.sizing import get_partition_count, get_max_task_rows

_ARC_KINDS = ["borders", "remote", "local", "to_hubs"]
_SHARD_SCHEMA = ", ".join(
    ["shard long", *(f"{name} binary" for name in ("vertices", *_ARC_KINDS))]
)
_MESSAGE_SCHEMA = "shard long, sender long, kind long, unrest long, body binary"

_STEPS_PER_JOB = 6
_MAX_STEPS = 400
_HUBS_PER_TASK = 8
_SAMPLES_PER_HUB = 100


def needs_shards(spark: SparkSession, n_ends: int | None) -> bool:
    """Return whether a graph whose degrees sum to ``n_ends`` is too large for one task."""
    return (n_ends or 0) > 2 * get_max_task_rows(spark)


def get_cascade_step_limit(n_edges: int) -> int:
    """Return the superstep limit for a cascade.

    The limit grows with the graph because the block-based fallback becomes more expensive.
    """
    return min(_MAX_STEPS, math.isqrt(n_edges) // 2 + 1)


class Shards:
    """A persisted graph for running vertex programs in sequence. Use within ``short_lived_scratch``.

    ``vertices`` has one (scope, id, ...) row per vertex; vertices with a null key column have no
    edges. Edges have ``src_<weight>`` and ``dst_<weight>`` columns for each of ``weights``. If no
    weights are given, every arc has a ``weight`` of 1.

    If ``vertices`` is None, they are derived from the edge endpoints, with a ``<weight>_total`` for
    each weight. Each shard aggregates these totals from its own arcs, which avoids shuffling both
    endpoints of every edge.
    """

    def __init__(
        self,
        vertices: DataFrame | None,
        edges: DataFrame,
        scope: Sequence[str] = (),
        weights: Sequence[str] = (),
    ):
        spark = edges.sparkSession
        key_cols = [*scope, "id"]
        raw_arcs = _build_weighted_arcs(edges, scope, weights)
        derive_vertices = vertices is None
        arcs = _build_type_aligned_arcs(
            raw_arcs if derive_vertices else vertices, edges, scope, weights
        )
        n_arcs = arcs.count()
        hub_hashes = _sample_hub_hashes(arcs.select(*key_cols))
        self._names = _choose_shard_ids(
            spark, get_partition_count(spark, max(1, n_arcs // 2))
        )
        self._most_steps = get_cascade_step_limit(n_arcs // 2)
        self._mail: Saved | None = None

        def is_hub(endpoint_col: str) -> Column:
            return xxhash64(*scope, endpoint_col).isin(hub_hashes)

        shard_ids = lit(self._names).cast("array<long>")

        def hash_to_shard(*columns: str) -> Column:
            return shard_ids[
                pmod(xxhash64(*columns), lit(len(self._names))).cast("int")
            ]

        # Two hubs can share any number of parallel edges, so aggregate their weights.
        is_hub_to_hub, weights = is_hub("id") & is_hub("neighbour"), list(weights) or [
            "weight"
        ]
        weight_sums = [F.sum(name).alias(name) for name in weights]
        hub_to_hub_arcs = (
            arcs.where(is_hub_to_hub).groupBy(*key_cols, "neighbour").agg(*weight_sums)
        )
        neighbour_shard = hash_to_shard(*scope, "neighbour")
        sharded_arcs = (
            arcs.where(~is_hub_to_hub)
            .unionByName(hub_to_hub_arcs)
            .withColumn(
                "shard",
                when(is_hub("id"), neighbour_shard).otherwise(hash_to_shard(*key_cols)),
            )
            .withColumn(
                "other",
                when(is_hub("neighbour"), col("shard")).otherwise(neighbour_shard),
            )
        )
        has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in key_cols))
        if derive_vertices:
            # Aggregate these separately: no shard has all of a hub's arcs or any with a null endpoint.
            hub_or_null_arcs = raw_arcs.where(
                is_hub("id") | has_null_key | col("neighbour").isNull()
            )
            totals = [F.sum(name).alias(f"{name}_total") for name in weights]
            vertices = save(hub_or_null_arcs.groupBy(*key_cols).agg(*totals)).frame
        self._keyless = vertices.where(has_null_key)
        self._homes = explode(
            when(is_hub("id"), shard_ids).otherwise(array(hash_to_shard(*key_cols)))
        )
        sharded_vertices = vertices.dropna(subset=key_cols).select(
            "*", is_hub("id").alias("is_hub"), self._homes.alias("shard")
        )
        build_shard = partial(
            signals.lay_out, scope=list(scope), weights=weights, adds_up=derive_vertices
        )
        shard_rows = _distribute_to_shards(
            sharded_vertices, sharded_arcs, build_shard, len(self._names)
        )
        self._stored = save_in_buckets(shard_rows, len(self._names), "shard").frame

    def run(self, rule: signals.VertexProgram, most_steps: int = _MAX_STEPS) -> bool:
        """Run the vertex program ``rule`` up to the step limit and return whether it converged."""
        last_superstep = min(most_steps, self._most_steps)
        for superstep in range(last_superstep + 1):
            if superstep:
                shard_table = self._stored.drop("vertices")
            else:
                shard_table = self._stored
                messages = self._latest_state()
            step = partial(signals.follow, rule=rule, number=superstep)
            messages = _run_superstep(shard_table, messages, step, self._names)
            if superstep == last_superstep or (
                superstep and superstep % _STEPS_PER_JOB == 0
            ):
                messages = self._store(messages)
                if rule.is_done(self._mail.measures["unrest"] or 0):
                    return True
        return False

    def take(self, steps: Sequence[signals.Step]) -> None:
        """Run ``steps`` in order, exposing only non-empty shards, since only those can respond."""
        shard_ids = sorted(row.shard for row in self._stored.select("shard").collect())
        messages = self._latest_state()
        for step_batch in batched(steps, _STEPS_PER_JOB):
            for step in step_batch:
                messages = _run_superstep(self._stored, messages, step, shard_ids)
            messages = self._store(messages)

    def assign(self, values: DataFrame) -> None:
        """Set an unscoped graph's state from integer (id, ...) rows; missing vertices get zeros."""
        sharded_values = values.withColumn("shard", self._homes).repartition(
            len(self._names), "shard"
        )
        shard_table = self._stored.select("shard", "vertices")
        self._store(
            _cogroup_by_shard(
                shard_table, sharded_values, signals.take_in, _MESSAGE_SCHEMA
            )
        )

    def tally(self, *state_cols: str) -> DataFrame:
        """Return partial ``n_ends`` sums by ``src_<col>`` and ``dst_<col>`` for ``state_cols``.

        Each edge contributes twice its ``weight``, in either direction or split between both. All
        endpoints must be present in the vertices. The result is valid until the next run.
        """
        shard_table = self._stored.drop("vertices")
        send_state = partial(signals.tell_tallier, told=state_cols)
        messages = _run_superstep(
            shard_table, self._latest_state(), send_state, self._names
        )
        columns = [
            *(
                f"{endpoint}_{name}"
                for endpoint in ("src", "dst")
                for name in state_cols
            ),
            "n_ends",
        ]
        schema = StructType([StructField(name, LongType()) for name in columns])
        count_endpoints = partial(signals.tally, told=state_cols, names=self._names)
        return _cogroup_by_shard(
            shard_table,
            messages,
            partial(count_endpoints, schema=to_arrow_schema(schema)),
            schema,
        )

    def vertices(self, *state_cols: str, doubles: Sequence[str] = ()) -> DataFrame:
        """Return the vertices with ``state_cols`` from the latest run, valid until the next run."""
        null_cols = {
            name: expr("bigint(NULL)")
            for name in state_cols
            if name not in self._keyless.columns
        }
        null_cols |= {name: expr("double(NULL)") for name in doubles}
        null_key_vertices = self._keyless.withColumns(null_cols)
        shard_table = self._stored.select("shard", "vertices")
        schema = to_arrow_schema(null_key_vertices.schema)
        read_vertices = partial(
            signals.read_out, schema=schema, hubs_from=self._names[0]
        )
        return _cogroup_by_shard(
            shard_table, self._latest_state(), read_vertices, null_key_vertices.schema
        ).union(null_key_vertices)

    def _store(self, messages: DataFrame) -> DataFrame:
        self._mail = replace_saved(
            self._mail, save(messages, "none", unrest=F.max("unrest"))
        )
        return self._mail.frame

    def _latest_state(self) -> DataFrame:
        if self._mail is None:
            return self._stored.sparkSession.createDataFrame([], _MESSAGE_SCHEMA).limit(
                0
            )
        return self._mail.frame.where(col("kind") == signals.STATE)


def _run_superstep(
    shard_table: DataFrame,
    messages: DataFrame,
    step: signals.Step,
    names: Sequence[int],
) -> DataFrame:
    return _cogroup_by_shard(
        shard_table,
        messages,
        partial(signals.exchange, step=step, names=names),
        _MESSAGE_SCHEMA,
    )


def _cogroup_by_shard(
    left: DataFrame, right: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Call ``func`` with each shard's id and its rows from ``left`` and ``right``."""
    # Assign new attribute ids to avoid self-join ambiguity, as both sides may share lineage.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy("shard") for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(
        lambda key, left_table, right_table: func(
            key[0].as_py(), left_table, right_table
        ),
        schema,
    )


def _distribute_to_shards(
    vertices: DataFrame, arcs: DataFrame, build_shard: Callable, n_shards: int
) -> DataFrame:
    """Shuffle rows in batches and call ``build_shard`` with each shard's id, vertices and arcs."""
    schemas = [to_arrow_schema(df.schema) for df in (vertices, arcs)]

    def unpack_and_build(key, batches):
        tables = [
            unpack_shard_batches(
                batches["parcel"].filter(batches["side"].to_numpy() == side), schema
            )
            for side, schema in enumerate(schemas)
        ]
        return build_shard(key[0].as_py(), *tables)

    vertex_batches, arc_batches = (
        pack_shard_batches(df).withColumn("side", lit(side))
        for side, df in enumerate([vertices, arcs])
    )
    by_shard = (
        vertex_batches.union(arc_batches)
        .repartition(n_shards, "shard")
        .groupBy("shard")
    )
    return by_shard.applyInArrow(unpack_and_build, _SHARD_SCHEMA)


def _build_type_aligned_arcs(
    vertices: DataFrame, edges: DataFrame, scope: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Build (scope, id, neighbour, weights) arcs, cast to the vertex key types so hashes match."""
    vertex_types = dict(vertices.dtypes)
    edge_types = dict(edges.dtypes)
    target_types = {name: vertex_types[name] for name in scope} | dict.fromkeys(
        ["src", "dst"], vertex_types["id"]
    )
    casts = {
        name: col(name).try_cast(dtype)
        for name, dtype in target_types.items()
        if dtype != edge_types[name]
    }
    return _build_weighted_arcs(
        edges.withColumns(casts).dropna(subset=list(target_types)), scope, weights
    )


def _build_weighted_arcs(
    edges: DataFrame, scope: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    arcs = to_arcs_with_endpoint_values(edges, weights, *scope)
    weight_exprs = [f"coalesce({name}, 0L) AS {name}" for name in weights] or [
        "1L AS weight"
    ]
    return arcs.selectExpr(*scope, "id", "neighbour", *weight_exprs)


def _sample_hub_hashes(endpoints: DataFrame) -> list[int]:
    """Return the key hashes of the few vertices whose arcs would use much of a task's capacity.

    Hubs are detected by sampling the endpoints. The sample affects only where arcs are placed,
    never which arcs are processed.
    """
    degree_threshold = max(
        get_max_task_rows(endpoints.sparkSession) // _HUBS_PER_TASK, _HUBS_PER_TASK
    )
    fraction = min(1.0, _SAMPLES_PER_HUB / degree_threshold)
    sample_counts = (
        endpoints.sample(fraction, seed=0).groupBy(xxhash64(*endpoints.columns)).count()
    )
    return [
        key_hash
        for key_hash, _ in sample_counts.where(
            col("count") > fraction * degree_threshold
        ).collect()
    ]


def _choose_shard_ids(spark: SparkSession, n_buckets: int) -> list[int]:
    """Return shard ids that Spark hashes to distinct buckets, so that no task gets two shards."""
    candidate_ids = spark.range(64 * n_buckets, numPartitions=1)
    min_id_per_bucket = candidate_ids.groupBy(pmod(F.hash("id"), lit(n_buckets))).agg(
        F.min("id")
    )
    return sorted(shard_id for _, shard_id in min_id_per_bucket.collect())
