"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import hashlib
import uuid
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

# Standard profile URI for revisit records whose payload duplicates an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Tells zlib to use the gzip container.
GZIP_WBITS = 31

_DOUBLE_CRLF = b"\r\n\r\n"
_URI_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes | None:
        """The content block with any HTTP headers stripped, or ``None`` for a revisit record."""
        if self.fields.get("warc-type") == "revisit":
            return None
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_DOUBLE_CRLF)[2]
        return self.block

    @property
    def payload_digest(self) -> str | None:
        """The payload's SHA-256 hex digest. Revisit records use the digest from the header."""
        payload = self.payload
        return (
            self.stated_digest
            if payload is None
            else hashlib.sha256(payload).hexdigest()
        )

    @property
    def stated_digest(self) -> str | None:
        """The digest declared in the header, or ``None`` if it is not a SHA-256 hex digest."""
        algorithm, _, value = self.fields.get("warc-payload-digest", "").partition(":")
        return value.lower() if algorithm == "sha256" and len(value) == 64 else None

    def number(self, name: str) -> int | None:
        return int(self.fields[name]) if name in self.fields else None


def record_id(*key_parts: object) -> str:
    """Return a deterministic record ID derived from the given values."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def target_uri(url: str | None) -> str:
    """Format a URL as a header value, percent-encoding invalid characters such as line breaks."""
    return quote(url, safe=_URI_SAFE_CHARACTERS) if url else "about:blank"


def build_http_header(content_length: int) -> bytes:
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {content_length}"]).encode()
        + _DOUBLE_CRLF
    )


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, omitting header fields whose value is ``None``."""
    header_fields = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}" for name, value in header_fields.items() if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _DOUBLE_CRLF, block, _DOUBLE_CRLF]), level, GZIP_WBITS
    )


def decompress(member: bytes) -> Record:
    """Decompress and parse one gzip member. Raise ``ValueError`` if it is corrupt."""
    try:
        return parse(zlib.decompress(member, GZIP_WBITS))
    except zlib.error as error:
        raise ValueError(f"Not a whole gzip member: {error}") from error


def parse(data: bytes) -> Record:
    header, _, body = data.partition(_DOUBLE_CRLF)
    unfolded = header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    version, *lines = unfolded.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    length = fields.get("content-length", "")
    if not (
        version.startswith("WARC/")
        and length.isdigit()
        and body[int(length) :] == _DOUBLE_CRLF
    ):
        raise ValueError("Not one whole WARC record.")
    return Record(fields, body[: int(length)])
