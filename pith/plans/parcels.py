"""Batching of narrow rows to reduce shuffle overhead.

Spark frames and sorts every row it shuffles to a grouped function. For a pair of ids, this overhead
exceeds the cost of the data. A ``parcel`` holds many rows for one shard as compressed Parquet.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from pith.plans.sizing import get_max_task_rows

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_shard_batches(df: DataFrame) -> DataFrame:
    """Pack (shard, id, ...) rows as (shard, parcel) rows, about ``get_max_task_rows`` at a time."""
    pack = partial(_pack, n_rows=get_max_task_rows(df.sparkSession))
    return df.mapInArrow(pack, "shard long, parcel binary")


def unpack_shard_batches(payloads: Iterable[pa.Scalar], schema: pa.Schema) -> pa.Table:
    """Deserialize Parquet payloads into one table. Row order is not guaranteed."""
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer())) for payload in payloads
    )
    tables = [file.read(use_threads=False).cast(schema) for file in files]
    return pa.concat_tables([schema.empty_table(), *tables])


def _pack(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= n_rows:
            yield _serialize_by_shard(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _serialize_by_shard(pa.Table.from_batches(buffer))


def _serialize_by_shard(table: pa.Table) -> pa.RecordBatch:
    """Serialize the rows into one Parquet payload per shard.

    Integer ids are sorted and delta-encoded so that repeated ids compress well.
    """
    id_cols = [
        f.name
        for f in table.schema
        if f.name in ("id", "neighbour") and f.type == pa.int64()
    ]
    shards = table["shard"].to_numpy()
    order = np.argsort(table["id"].to_numpy()) if id_cols else np.arange(len(table))
    order = order[
        np.argsort(
            shards.astype(np.min_scalar_type(shards.max()))[order], kind="stable"
        )
    ]
    shard_ids, counts = np.unique(shards, return_counts=True)
    table, payloads = table.take(order), []
    for start, count in zip(counts.cumsum() - counts, counts):
        sink = pa.BufferOutputStream()
        pq.write_table(
            table.slice(start, count),
            sink,
            compression="zstd",
            use_dictionary=[name for name in table.column_names if name not in id_cols],
            column_encoding=dict.fromkeys(id_cols, "DELTA_BINARY_PACKED"),
            write_statistics=False,
            store_schema=False,
        )
        payloads.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        [pa.array(shard_ids), pa.array(payloads)], ["shard", "parcel"]
    )
