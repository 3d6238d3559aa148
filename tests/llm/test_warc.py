"""Test exact WARC round trips and the handling of deliberately corrupted archives."""

import base64
import hashlib
import io
import struct
from itertools import pairwise

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from pith.llm.warc import read_warc, write_warc
from pith.llm.warc_records import format_record, parse_record
from pith.llm.zstd_frames import (
    DICTIONARY_MAGIC,
    ArchiveError,
    find_split_offsets,
    read_frames,
    start_archive,
)
from tests.helpers import multiset, frame, rows, settings
from tests.llm.helpers import random_text, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2025-03-03T00:00:00Z",
    "WARC-Target-URI": "http://example.com/",
}
RECORDS = [format_record(FIELDS, random_text(n).encode()) for n in range(200)]


def parse_frames(data, *bounds):
    return list(read_frames(io.BytesIO(data), 1 << 20, *bounds))


@pytest.fixture(scope="module")
def whole_archive():
    stream = io.BytesIO()
    stream.writelines(map(start_archive(stream, RECORDS).compress, RECORDS))
    return stream.getvalue()


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_uses_leading_dictionary_and_ignores_other_skippable_frames(pack):
    dictionary = zstandard.train_dictionary(2000, RECORDS)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    contents = [*RECORDS, b"x" * 500_000]
    body = (struct.pack("<II", 0x184D2A50, 3) + b"abc").join(
        map(compressor.compress, contents)
    )
    dictionary_bytes = pack(dictionary.as_bytes())
    archive = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dictionary_bytes))
        + dictionary_bytes
        + body
    )
    assert [zstd_frame.content for zstd_frame in parse_frames(archive)] == contents
    assert all(zstd_frame.error for zstd_frame in parse_frames(body))


def test_corruption_is_isolated_per_frame_when_framing_is_intact():
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORDS[0])
    bad_checksum = valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])
    decompression_bomb = zstandard.compress(bytes(10**7))
    frames = parse_frames(
        valid_frame + bad_checksum + decompression_bomb + valid_frame + valid_frame[:20]
    )
    assert [zstd_frame.content for zstd_frame in frames] == [
        RECORDS[0],
        None,
        None,
        RECORDS[0],
        None,
    ]
    assert frames[1].offset == len(valid_frame) and "ends inside" in frames[-1].error
    assert "no Zstandard frame" in parse_frames(valid_frame + b"plain text")[-1].error


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (RECORDS[0].replace(b"WARC/1.1", b"WARC/9.9"), "version"),
        (RECORDS[0].replace(b"WARC-Date: 2", b"WARC-Date: x"), "warc-date"),
        (RECORDS[0].replace(b"WARC-Date:", b"WARC Date"), "malformed field"),
        (RECORDS[0].replace(b"WARC-Date", b"WARC-Type"), "repeated"),
        (RECORDS[0][:-5] + b"\r\n\r\n", "Content-Length"),
        (RECORDS[0] + RECORDS[1], "Content-Length"),
        (RECORDS[0][:30], "header does not end"),
        (format_record(FIELDS | {"WARC-Target-URI": None}, b""), "warc-target-uri"),
        (
            format_record(FIELDS | {"WARC-Block-Digest": "sha1:00"}, b""),
            "does not match",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_rejects_malformed_records(damaged, reason):
    with pytest.raises(ArchiveError, match=reason):
        parse_record(damaged)


def test_parses_folded_header_fields_and_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    extra_fields = {
        "Note": "a\r\n  b",
        "content-type": "application/http",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    record = parse_record(
        format_record(FIELDS | extra_fields, b"HTTP/1.0 200 OK\r\n\r\nbody")
    )
    assert (record.fields["note"], record.http_header, record.payload) == (
        "a b",
        "HTTP/1.0 200 OK",
        b"body",
    )


def test_pages_round_trip(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    output_dir = tmp_path / "crawl 1%"
    responses = [
        (n, f"http://example.com/{n}", random_text(n)) for n in range(100, 300)
    ]
    responses += [
        (1, "a\r\nWARC-Type: b", duplicate_html),
        (1, None, duplicate_html),
        (None, "", duplicate_html),
        (4, "é", short_html),
    ]
    responses += [
        (5, None, short_html),
        (6, None, None),
        (7, None, "\r\n\r\n" + random_text(7, 900_000)),
    ]
    pages_df = with_clashing_columns(
        frame(
            spark,
            [*responses, (2, None, duplicate_html), (3, None, duplicate_html)],
            PAGE_SCHEMA,
        )
    )
    write_warc(pages_df.repartition(2), str(output_dir))
    magic = DICTIONARY_MAGIC.to_bytes(4, "little")
    assert any(
        file.read_bytes().startswith(magic) for file in output_dir.glob("*.warc.zst")
    )

    records_df = read_warc(spark, str(output_dir))
    actual_df = records_df.selectExpr(
        "bigint(fields['page-id'])", "record_type", "string(payload)"
    )
    expected = [(page_id, "response", html or "") for page_id, _, html in responses]
    assert rows(actual_df) == multiset(
        *expected, (2, "revisit", ""), (3, "revisit", "")
    )
    fields_by_page_id = {
        row.fields.get("page-id"): row.fields
        for row in records_df.select("fields").collect()
    }
    assert (
        fields_by_page_id["2"]["warc-refers-to"]
        == fields_by_page_id["1"]["warc-record-id"]
    )
    assert fields_by_page_id["4"]["warc-target-uri"] == "%C3%A9"


@given(
    piece_bytes=st.integers(1, 20_000),
    place=st.floats(0, 1),
    n_lost=st.sampled_from([0, 3, 10**6]),
)
def test_split_reads_match_full_read_with_corruption_at_any_offset(
    whole_archive, piece_bytes, place, n_lost
):
    gap_offset = int(place * len(whole_archive))
    data = whole_archive[:gap_offset] + whole_archive[gap_offset + n_lost :]
    splits = pairwise(
        [0, *find_split_offsets(io.BytesIO(data), piece_bytes), len(data)]
    )
    assert [
        zstd_frame for bounds in splits for zstd_frame in parse_frames(data, *bounds)
    ] == parse_frames(data)


def test_single_archive_is_split_across_partitions(spark, tmp_path, whole_archive):
    (tmp_path / "large.warc.zst").write_bytes(whole_archive)
    records_df = read_warc(spark, str(tmp_path), piece_bytes=1000)
    payloads, partition_ids = zip(
        *records_df.selectExpr("string(payload)", "spark_partition_id()").collect()
    )
    assert sorted(payloads) == sorted(random_text(n) for n in range(200))
    assert max(map(partition_ids.count, partition_ids)) <= 40


def test_heavily_duplicated_page_is_distributed_across_archives(
    spark, tmp_path, tiny_limits
):
    html_by_id = {
        n: [random_text("copied"), None, random_text(n // 6)][n % 3] for n in range(300)
    }
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_warc(
            frame(spark, [(n, None, html_by_id[n]) for n in html_by_id], PAGE_SCHEMA),
            str(tmp_path / "crawl"),
        )
    records = (
        read_warc(spark, str(tmp_path / "crawl")).select("archive", "fields").collect()
    )
    first_id_by_html = {
        text: str(n) for n, text in reversed(html_by_id.items()) if text
    }
    expected = {
        str(n): first_id_by_html.get(text) for n, text in html_by_id.items()
    } | dict.fromkeys(first_id_by_html.values())
    assert {
        fields["page-id"]: fields.get("refers-to-page-id") for _, fields in records
    } == expected
    assert (
        len(
            {
                archive
                for archive, fields in records
                if fields.get("refers-to-page-id") == "0"
            }
        )
        > 3
    )


def test_corrupt_record_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / "a.warc.zst").write_bytes(
        zstandard.compress(b"junk") + zstandard.compress(RECORDS[0])
    )
    with pytest.raises(PythonException, match="a.warc.zst at byte 0"):
        read_warc(spark, str(tmp_path)).collect()
    records_df = read_warc(spark, str(tmp_path), strict=False).select(
        "record_type", "error"
    )
    assert rows(records_df) == multiset(
        (None, "the header does not end"), ("resource", None)
    )


def test_empty_input(spark, tmp_path):
    write_warc(frame(spark, [], PAGE_SCHEMA), str(tmp_path / "crawl"))
    assert read_warc(spark, str(tmp_path / "crawl")).isEmpty()
