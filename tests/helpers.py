"""Helpers for building small test inputs and comparing results."""

import random
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pith import Graph
from pith.sources.tables import EVENT_SCHEMA

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
MONDAY = datetime(2025, 3, 3)
MINUTES_PER_WEEK = 7 * 24 * 60


@contextmanager
def settings(spark, values):
    """Temporarily override session config values, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def arrow_table(records, schema):
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
    )


def frame(spark, records, schema):
    return spark.createDataFrame(arrow_table(records, schema), schema)


def edge_frame(spark, edges):
    return frame(spark, edges, "src long, dst long")


def id_frame(spark, ids):
    return frame(spark, [(vertex,) for vertex in ids], "id long")


def event_frame(spark, events):
    return frame(spark, events, EVENT_SCHEMA)


def make_graph(spark, edges, vertices=()):
    return Graph(
        frame(spark, vertices, "id long, name string"), edge_frame(spark, edges)
    )


def make_event(event_id, op, src, dst, minute=0, delay=0):
    """Build an event ``minute`` minutes after ``MONDAY``, logged ``delay`` minutes later."""
    event_time = MONDAY + timedelta(minutes=minute)
    return event_id, event_time, event_time + timedelta(minutes=delay), op, src, dst


def rows(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def multiset(*records):
    return Counter(records)


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def collect_by_id(df, column):
    """Collect one column into a dict keyed by ``id``, which must be unique."""
    pairs = df.select("id", column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def clique(ids):
    return list(combinations(ids, 2))


def path(ids):
    return list(pairwise(ids))


def cycle(ids):
    return path([*ids, ids[0]])


def strip(ids):
    """Build a triangle strip, which 3-core peeling removes one vertex at a time from a free end."""
    return path(ids) + list(zip(ids, ids[2:]))


def random_multigraph(seed, n_vertices=30, n_edges=55):
    """Generate a multigraph with self-loops, a hub, extreme IDs, a long chain and small components."""
    rng = random.Random(seed)
    ids = [LOWEST_ID, HIGHEST_ID, *rng.sample(range(-99, 100), n_vertices - 2)]
    rng.shuffle(ids)
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(n_edges)]
    edges += [(ids[0], neighbour) for neighbour in ids[::2]]
    edges += [edge[::-1] for edge in rng.sample(edges, 4)] + rng.sample(edges, 2)
    edges += strip([ids[0], ids[2], *range(200, 205)])
    return (
        edges
        + clique(range(300, 305))
        + cycle(range(400, 404))
        + [(500, 500), (600, 601)]
    )


def random_hub_multigraph(seed, n_vertices=1500, n_edges=5000):
    """Generate a ``random_multigraph`` plus a separate, well-connected multigraph with two hubs."""
    rng = random.Random(seed)
    ids = rng.sample(range(1000, 10**12), n_vertices)
    endpoints = rng.choices(
        ids, [(rank + 9) ** -0.8 for rank in range(n_vertices)], k=2 * n_edges
    )
    edges = (
        list(zip(endpoints[::2], endpoints[1::2]))
        + [(ids[0], ids[1])] * 7
        + [(ids[0], ids[0])]
    )
    return (
        random_multigraph(seed)
        + edges
        + [(ids[0], v) for v in ids[::3]]
        + [(v, ids[1]) for v in ids[::4]]
    )
