"""Encode and decode individual WARC 1.1 records (ISO 28500)."""

import gzip
import string
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

COMPRESSION_LEVEL = 4

_VERSION_LINE = b"WARC/1.1\r\n"
_RECORD_TERMINATOR = b"\r\n\r\n"
# The standard profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


class Capture(NamedTuple):
    """Identifies a captured page. ``copy`` distinguishes duplicate rows."""

    page_id: int
    url: str
    digest: str
    copy: int = 0

    @property
    def target(self) -> str:
        """The target URI, percent-encoded for safe use in a header line."""
        return quote(self.url, safe=string.punctuation) or f"urn:page:{self.page_id}"

    @property
    def record_id(self) -> str:
        """A deterministic record id, stable across runs."""
        name = f"{self.page_id} {self.digest} {self.copy} {self.url}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def encode_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Encode a response, or a revisit of ``original`` without the payload, as one gzip member."""
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _RECORD_TERMINATOR
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": original.target,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(f"{name}: {value}" for name, value in fields.items()).encode()
    return gzip.compress(
        _VERSION_LINE + header + _RECORD_TERMINATOR + block + _RECORD_TERMINATOR,
        COMPRESSION_LEVEL,
        mtime=0,
    )


def decode_records(stream: BinaryIO) -> Iterator[dict]:
    """Decode a stream of :func:`encode_record` output, raising ``ValueError`` on corrupt records."""
    with gzip.GzipFile(fileobj=stream, mode="rb") as reader:
        while first_line := reader.readline():
            if first_line != _VERSION_LINE:
                raise ValueError(f"A record begins with {first_line[:20]!r}")
            lines = iter(lambda: reader.readline().rstrip(b"\r\n").decode(), "")
            fields = dict(line.split(": ", 1) for line in lines)
            block = reader.read(int(fields["Content-Length"]))
            http_header, _, payload = block.partition(_RECORD_TERMINATOR)
            is_response = fields["WARC-Type"] == "response"
            parts_to_verify = (
                {"Block": block, "Payload": payload}
                if is_response
                else {"Block": block}
            )
            if reader.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR or any(
                fields[f"WARC-{part}-Digest"] != f"sha256:{sha256(data).hexdigest()}"
                for part, data in parts_to_verify.items()
            ):
                raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged")
            yield {
                "page_id": int(fields["Page-ID"]),
                "url": fields["WARC-Target-URI"],
                "record_id": fields["WARC-Record-ID"],
                "record_type": fields["WARC-Type"],
                "refers_to": None if is_response else int(fields["Refers-To-Page-ID"]),
                "payload_bytes": (
                    len(payload) if is_response else int(http_header.split()[-1])
                ),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                "payload": payload if is_response else None,
            }
