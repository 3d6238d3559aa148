"""Read and write Zstandard-compressed web archives (``.warc.zst``).

Archives are divided at record boundaries into splits of bounded size, so even a single large file
is decoded in parallel. Splits are streamed, so task memory depends only on the largest record.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from pith.llm.batches import BATCH_BYTES, map_batches
from pith.llm.task_files import opened, published
from pith.llm.warc_records import format_record, parse_record
from pith.llm.zstd_frames import (
    ArchiveError,
    Frame,
    find_split_offsets,
    read_frames,
    start_archive,
)
from pith.plans.hot_keys import SkewAwareJoin
from pith.plans.scratch import save
from pith.sources.filesystem import Location

MAX_RECORD_BYTES = 256 << 20
MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 32 << 20

_SPLIT_SCHEMA = "archive string, start long, end long"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_SAMPLE_BYTES = 1 << 20
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into a DataFrame with one row per record.

    The columns are archive, offset (of the record's frame), record_type, target_uri, fields (keyed
    by lower-case name), http_header, payload and error. Checksums, fields, lengths and digests are
    validated. An invalid or oversized record fails the job if ``strict`` is set, and otherwise
    produces a row with only archive, offset and error. A folder without archives yields no rows.
    ``piece_bytes`` sets the target split size and does not affect the result.
    """
    if piece_bytes < 1:
        raise ValueError(f"piece_bytes must be at least 1, not {piece_bytes}")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    file_sizes = files.select("_metadata.file_path", "length")
    splits = file_sizes.mapInArrow(partial(_split_archives, piece_bytes), _SPLIT_SCHEMA)
    saved_splits = save(splits, n_bytes=expr("coalesce(sum(end - start), 0)"))
    n_tasks = max(
        saved_splits.measures["n_bytes"] // piece_bytes,
        spark.sparkContext.defaultParallelism,
    )
    partitioned_splits = saved_splits.frame.repartitionByRange(
        n_tasks, "archive", "start"
    )
    read_partition = partial(_read_splits, strict, max_record_bytes)
    return partitioned_splits.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write (page_id, url, html) rows as WARC records to a new folder, one archive per partition.

    The payload is the UTF-8 encoded html, or empty if html is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest page id is written as a response record and
    larger ids as revisit records, which keep only the HTTP header. Rows that repeat the smallest id
    or have a null id are also responses. Ids are stored in the ``Page-Id`` and ``Refers-To-Page-Id``
    fields, and a missing url defaults to ``about:blank``. The Parquet table ``_manifest`` lists the
    archives once all are complete.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    records = records.withColumn("digest", unhex(sha2("payload", 256)))
    original_id = F.min(when(F.length("payload") >= min_revisit_bytes, col("page_id")))
    digest_stats = records.groupBy("digest").agg(
        original_id.alias("original"), count("*").alias("n_pages")
    )
    digest_join = SkewAwareJoin(
        ["digest"], load="n_pages", spread=["page_id"], how="left"
    )
    joined = digest_join.stored(records, save(digest_stats.where("n_pages > 1")))
    output_records = joined.drop("n_pages").withColumn(
        "original", expr("IF(original < page_id, original, NULL)")
    )
    folder = Location(pages.sparkSession, path).qualified()
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_archive, folder, date)
    map_batches(
        output_records, write_partition, "archive string, bytes long"
    ).write.parquet(f"{path}/_manifest")


def _split_archives(
    piece_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for uri, length in (
        file.values() for batch in batches for file in batch.to_pylist()
    ):
        split_offsets = []
        if length > piece_bytes:
            with io.BufferedReader(opened(uri), BATCH_BYTES) as stream:
                split_offsets = list(find_split_offsets(stream, piece_bytes))
        bounds = pairwise([0, *split_offsets, length])
        yield pa.RecordBatch.from_pylist(
            [{"archive": uri, "start": start, "end": end} for start, end in bounds]
        )


def _read_splits(
    strict: bool, max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for uri, start, end in (
        split.values() for batch in batches for split in batch.to_pylist()
    ):
        with io.BufferedReader(opened(uri), BATCH_BYTES) as stream:
            for frame in read_frames(stream, max_record_bytes, start, end):
                row = {"archive": uri, "offset": frame.offset} | _parse_frame(frame)
                if strict and "error" in row:
                    raise ArchiveError(f"{uri} at byte {frame.offset}: {row['error']}")
                rows.append(row)
                n_bytes += len(frame.content or row["error"]) + len(uri)
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_frame(frame: Frame) -> dict:
    if frame.error:
        return {"error": frame.error}
    try:
        record = parse_record(frame.content)
    except ArchiveError as error:
        return {"error": str(error)}
    return record._asdict() | {
        "record_type": record.fields["warc-type"],
        "target_uri": record.fields.get("warc-target-uri"),
    }


def _write_archive(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _format_page_record(date, **page)
        for batch in batches
        for page in batch.to_pylist()
    )
    samples, n_bytes = [], 0
    while n_bytes < _SAMPLE_BYTES and (record := next(records, None)):
        samples.append(record)
        n_bytes += len(record)
    if not samples:
        return
    # The file name depends only on the partition id, so a retried task overwrites its earlier output.
    uri = f"{folder}/pages-{TaskContext.get().partitionId():07d}.warc.zst"
    with published(uri) as stream:
        compressor = start_archive(stream, samples)
        stream.writelines(map(compressor.compress, chain(samples, records)))
        size = stream.tell()
    yield pa.record_batch({"archive": [uri], "bytes": [size]})


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: int | None,
) -> bytes:
    def make_record_id(page_key):
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page_key} {digest.hex()}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(url if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-Id": page_id,
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original is None:
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "Refers-To-Page-Id": original,
    }
    return format_record(fields | revisit_fields, http_header)
