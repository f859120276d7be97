"""WARC 1.1 response and revisit records. Each is a separate gzip member, so it can be read by byte range."""

import gzip
import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields and a content block containing an HTTP response."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, gzip_member: bytes) -> "Record":
        """Parse one compressed record, raising an error if it is truncated."""
        header, _, rest = gzip.decompress(gzip_member).partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        if version != _VERSION or rest[int(fields["Content-Length"]) :] != _BLANK_LINE:
            raise ValueError("Not a whole WARC record")
        return cls(fields, rest[: -len(_BLANK_LINE)])

    @property
    def payload(self) -> bytes:
        """The HTTP response body, which is empty for revisit records."""
        return self.block.partition(_BLANK_LINE)[2]

    @property
    def page_id(self) -> int | None:
        """The id of the captured page."""
        return int(self.fields["Page-ID"]) if "Page-ID" in self.fields else None

    def compressed(self, level: int) -> bytes:
        """Serialize the record as a gzip member."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            [_VERSION, *(f"{name}: {value}" for name, value in fields.items())]
        )
        return gzip.compress(
            header.encode() + _BLANK_LINE + self.block + _BLANK_LINE, level, mtime=0
        )


def build_response_record(
    page_id: int | None, url: str | None, date: str, digest: str, payload: bytes
) -> Record:
    """Build a response record containing the page's payload."""
    return Record(
        _build_header_fields("response", page_id, url, date, digest),
        _HTTP_HEAD.format(len(payload)).encode() + payload,
    )


def build_revisit_record(
    page_id: int | None, url: str | None, original: Record
) -> Record:
    """Build a revisit record for a page with the same payload as ``original``."""
    date = original.fields["WARC-Date"]
    digest = original.fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.fields["WARC-Record-ID"],
        "WARC-Refers-To-Target-URI": original.fields["WARC-Target-URI"],
        "WARC-Refers-To-Date": date,
    }
    http_headers = original.block[
        : original.block.index(_BLANK_LINE) + len(_BLANK_LINE)
    ]
    return Record(
        _build_header_fields("revisit", page_id, url, date, digest) | revisit_fields,
        http_headers,
    )


def _build_header_fields(
    record_type: str, page_id: int | None, url: str | None, date: str, digest: str
) -> dict[str, str]:
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or NO_URL
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {page_id} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    return fields if page_id is None else fields | {"Page-ID": str(page_id)}
