"""Token sequences stored in training order as shuffled, fixed-stride binary shards.

Documents are tokenised once into numbered, fixed-length sequences. A keyed permutation maps each
sequence number to a slot (its position in training order), and consecutive slots form a shard. A
trainer reads the shards sequentially and can resume at any slot by computing its offset. Changing
the key reshuffles the same sequences for another epoch.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, spark_partition_id

from pith.llm.batches import BATCH_BYTES, map_batches
from pith.llm.corpus import select_id_and_text
from pith.llm.feistel import FeistelPermutation
from pith.llm.task_files import opened, published
from pith.llm.tokens import ENCODE_CHUNK_BYTES, Tokenizer
from pith.llm.words import iter_chunks
from pith.plans.scratch import Saved, save
from pith.plans.sessions import clone_session
from pith.sources.filesystem import Location

_SEQUENCE_SCHEMA = pa.schema(
    {
        "number": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "n_tokens": pa.int64(),
        "tokens": pa.binary(),
    }
)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class TokenShards:
    """A fully written directory of shards that can be read without Spark.

    ``shard-<n>.bin`` holds ``shard_sequences`` records of ``sequence_length`` little-endian ids and
    no metadata; only the last shard may hold fewer. ``index`` is a Parquet table that lists the
    documents in each slot. ``manifest.json`` is written last and stores the fields below.
    """

    uri: str
    key: str
    n_sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_document: int
    padding: int

    @classmethod
    def open(cls, uri: str) -> "TokenShards":
        """Load the manifest under a URI or absolute path. Fails if the write did not complete."""
        with opened(f"{uri}/manifest.json") as manifest:
            return cls(**json.loads(manifest.read()) | {"uri": uri})

    @property
    def stride(self) -> int:
        """The size of one record in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def n_shards(self) -> int:
        """The number of shard files."""
        return -(-self.n_sequences // self.shard_sequences)

    def shard_uri(self, shard: int) -> str:
        """Return the URI of the shard file that starts at slot ``shard * shard_sequences``."""
        return f"{self.uri}/shard-{shard:07d}.bin"

    def read(
        self, start: int = 0, stop: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (slot, token ids) in training order, from slot ``start`` to ``stop`` (exclusive)."""
        stop = self.n_sequences if stop is None else min(stop, self.n_sequences)
        batch_size = max(BATCH_BYTES // self.stride, 1)
        while start < stop:
            shard, record_offset = divmod(start, self.shard_sequences)
            end = min(stop, start - record_offset + self.shard_sequences)
            with opened(self.shard_uri(shard)) as file:
                file.seek(record_offset * self.stride)
                for slot in range(start, end, batch_size):
                    n_records = min(batch_size, end - slot)
                    if (
                        len(data := file.read(n_records * self.stride))
                        < n_records * self.stride
                    ):
                        raise EOFError(f"{self.shard_uri(shard)} is cut short")
                    yield from enumerate(
                        np.frombuffer(data, self.dtype).reshape(n_records, -1), slot
                    )
            start = end


@dataclass(frozen=True)
class Sequences:
    """Materialised token sequences, numbered from 0 within each partition (``part``)."""

    table: Saved
    length: int
    tokenizer: Tokenizer


def pack_sequences(
    documents: DataFrame, tokenizer: Tokenizer, length: int = 2048
) -> Sequences:
    """Pack each partition's documents into fixed-length sequences, with an end token per document.

    No shuffle is needed, and only a partition's last sequence is padded. All rows are packed,
    including duplicates and rows with a null id; a null or empty text produces only the end token.
    """
    if length < 1:
        raise ValueError(f"length must be at least 1, not {length}")
    schema = "number long, doc_ids array<long>, n_tokens long, tokens binary"
    packed = map_batches(
        select_id_and_text(documents),
        partial(_pack_partition, tokenizer, length),
        schema,
    )
    return Sequences(
        save(packed.withColumn("part", spark_partition_id()), "zstd"), length, tokenizer
    )


def write_shards(
    sequences: Sequences,
    path: str,
    key: str,
    shard_sequences: int = 4096,
    n_waves: int = 4,
) -> TokenShards:
    """Write the sequences to a new directory in the order determined by ``key``.

    Each shard is one range partition of the slots, written by one task. The write is split into
    ``n_waves`` jobs, so executor disks hold shuffle data for only one wave at a time.
    """
    if min(shard_sequences, n_waves) < 1:
        raise ValueError("shard_sequences and n_waves must be at least 1")
    spark = clone_session(sequences.table.frame.sparkSession, _SHUFFLE_CLEANUP_CONF)
    table = sequences.table.read_by(spark)
    tokenizer = sequences.tokenizer
    shards = TokenShards(
        uri=Location(spark, path).qualified(),
        key=key,
        n_sequences=table.n_rows,
        sequence_length=sequences.length,
        shard_sequences=shard_sequences,
        dtype=tokenizer.dtype.str,
        end_of_document=tokenizer.end_of_document,
        padding=tokenizer.padding,
    )
    sharded = _with_slots(table, key).withColumn(
        "shard", expr(f"slot DIV {shard_sequences}")
    )
    sharded.drop("tokens").write.parquet(f"{path}/index")
    shards_per_wave = max(math.ceil(shards.n_shards / n_waves), 1)
    for first_shard in range(0, shards.n_shards, shards_per_wave):
        wave = sharded.where(
            col("shard").between(first_shard, first_shard + shards_per_wave - 1)
        )
        partitioned = wave.repartitionById(
            shards_per_wave, (col("shard") - first_shard).cast("int")
        )
        records = partitioned.select("slot", "tokens").sortWithinPartitions("slot")
        map_batches(records, partial(_write_records, shards), "shard long").count()
    with published(f"{shards.uri}/manifest.json") as manifest:
        manifest.write(json.dumps(asdict(shards), indent=2).encode())
    return shards


def read_shards(spark: SparkSession, shards: TokenShards, start: int = 0) -> DataFrame:
    """Read (slot, tokens) records from slot ``start`` onwards, using one task per shard."""
    first_shard = start // shards.shard_sequences
    shard_ids = spark.range(
        first_shard,
        shards.n_shards,
        numPartitions=max(shards.n_shards - first_shard, 1),
    )
    return shard_ids.mapInArrow(
        partial(_read_records, shards, start), "slot long, tokens binary"
    )


def _with_slots(table: Saved, key: str) -> DataFrame:
    """Assign a slot to each sequence, returning (sequence, slot, doc_ids, n_tokens, tokens).

    Only the per-partition row counts are shuffled to a single task.
    """
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = save(
        table.frame.groupBy("part")
        .count()
        .select("part", partition_offset.alias("offset"))
    )
    permutation = FeistelPermutation(table.n_rows, key)

    @arrow_udf("long")
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequence_ids.to_numpy()))

    sequence_id = col("offset") + col("number")
    slot = compute_slots.asNondeterministic()(sequence_id)
    return table.frame.join(offsets.lookup(), "part").select(
        sequence_id.alias("sequence"),
        slot.alias("slot"),
        "doc_ids",
        "n_tokens",
        "tokens",
    )


def _pack_partition(
    tokenizer: Tokenizer, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([tokenizer.end_of_document], tokenizer.dtype).tobytes()
    stride = length * len(end_token)
    sequence_number = 0
    buffer, doc_ids = bytearray(), []
    for batch in batches:
        for chunk in iter_chunks(batch["text"], ENCODE_CHUNK_BYTES):
            tokens, offsets = tokenizer.encode(batch["text"][chunk])
            full_sequences = []
            for doc_id, token_ids in zip(
                batch["doc_id"][chunk].to_pylist(), np.split(tokens, offsets[1:])
            ):
                buffer += token_ids.tobytes() + end_token
                doc_ids.append(doc_id)
                while len(buffer) >= stride:
                    full_sequences.append(
                        (sequence_number, doc_ids, length, bytes(buffer[:stride]))
                    )
                    del buffer[:stride]
                    sequence_number = sequence_number + 1
                    doc_ids = [doc_id] if buffer else []
            yield _build_sequence_batch(full_sequences)
    if n_tokens := len(buffer) // len(end_token):
        padding = np.full(
            length - n_tokens, tokenizer.padding, tokenizer.dtype
        ).tobytes()
        yield _build_sequence_batch(
            [(sequence_number, doc_ids, n_tokens, bytes(buffer) + padding)]
        )


def _build_sequence_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_SEQUENCE_SCHEMA)))


def _write_records(
    shards: TokenShards, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (row for batch in batches for row in batch.to_pylist())
    for shard, rows in groupby(
        records, lambda row: row["slot"] // shards.shard_sequences
    ):
        with published(shards.shard_uri(shard)) as file:
            file.writelines(row["tokens"] for row in rows)
        yield pa.record_batch({"shard": [shard]})


def _read_records(
    shards: TokenShards, start: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_size = max(BATCH_BYTES // shards.stride, 1)
    for shard in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        first_slot = shard * shards.shard_sequences
        for records in batched(
            shards.read(max(first_slot, start), first_slot + shards.shard_sequences),
            batch_size,
        ):
            rows = [
                {"slot": slot, "tokens": tokens.tobytes()} for slot, tokens in records
            ]
            yield pa.RecordBatch.from_pylist(rows)
