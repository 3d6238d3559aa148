"""Serialise and parse individual WARC records (ISO 28500)."""

import base64
import hashlib
import re
from typing import NamedTuple

from pith.llm.zstd_frames import ArchiveError

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_BLANK_LINE = b"\r\n\r\n"
_FIELD_NAME = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")
_LINE_FOLDING = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")

# Patterns for the fields required in every record, followed by extra fields required per type.
_MANDATORY_FIELDS = {
    "warc-type": _FIELD_NAME,
    "warc-record-id": re.compile(r"<[^\s<>]+:[^\s<>]+>"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
    ),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_MANDATORY_FIELDS_BY_TYPE = {
    "request": ["warc-target-uri"],
    "response": ["warc-target-uri"],
    "resource": ["warc-target-uri"],
    "revisit": ["warc-target-uri", "warc-profile"],
}
_REPEATABLE_FIELDS = ("warc-concurrent-to", "warc-protocol")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed record: header fields keyed by lower-case name, optional HTTP header and payload."""

    fields: dict[str, str]
    http_header: str | None
    payload: bytes


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting fields that are None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(data: bytes) -> Record:
    """Parse exactly one record, raising ``ArchiveError`` on invalid fields, lengths or digests."""
    header, separator, rest = data.partition(_BLANK_LINE)
    if not separator:
        raise ArchiveError("the header does not end")
    fields = _parse_fields(header.decode(errors="replace"))
    length = int(fields["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise ArchiveError(
            f"the record does not end after its Content-Length of {length}"
        )
    http_header, payload = None, rest[:length]
    _check_digest(fields, "warc-block-digest", payload)
    if payload and fields.get("content-type", "").lower().startswith(
        "application/http"
    ):
        head, *body = _HTTP_HEADER_END.split(payload, maxsplit=1)
        http_header = head.decode("latin-1")
        payload = b"".join(body)
    # Revisit, truncated and segmented records lack the full payload, so its digest cannot be checked.
    partial_markers = fields.keys() & {"warc-truncated", "warc-segment-number"}
    if fields["warc-type"] != "revisit" and not partial_markers:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, http_header, payload)


def _parse_fields(header: str) -> dict[str, str]:
    version, *lines = _LINE_FOLDING.sub(" ", header).split("\r\n")
    if version not in _VERSIONS:
        raise ArchiveError(f"unknown version {version[:20]!r}")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (colon and _FIELD_NAME.fullmatch(name)):
            raise ArchiveError(f"malformed field {line[:40]!r}")
        name, value = name.lower(), value.strip(" \t")
        if name in fields and name not in _REPEATABLE_FIELDS:
            raise ArchiveError(f"{name} is repeated")
        fields[name] = f"{fields[name]} {value}" if name in fields else value
    for name, pattern in _MANDATORY_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise ArchiveError(f"{name} is missing or malformed")
    for name in _MANDATORY_FIELDS_BY_TYPE.get(fields["warc-type"], ()):
        if not fields.get(name):
            raise ArchiveError(f"{name} is missing")
    return fields


def _check_digest(fields: dict[str, str], field_name: str, data: bytes) -> None:
    """Verify a hex or Base32 digest if the field is present and its algorithm is supported."""
    algorithm, _, expected = (
        fields.get(field_name, "").lower().rstrip("=").partition(":")
    )
    if (algorithm := algorithm.replace("-", "")) in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if expected != digest.hex() and expected != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ArchiveError(f"{field_name} does not match")
