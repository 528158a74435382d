"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from riskfold.llm.zip_ranges import GZIP, ArchiveError, inflate_chunks

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension field that holds the page's id in its source table.
PAGE_ID_FIELD = "WARC-Page-Number"

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A parsed WARC record: header fields keyed by lowercase name, optional HTTP headers and the payload."""

    fields: dict[str, str]
    http_headers: str | None
    payload: bytes


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes) -> Record:
    """Parse one plain or gzipped record. The payload is returned as captured, without decoding any HTTP encoding."""
    if data.startswith(_GZIP_MAGIC):
        data = b"".join(inflate_chunks([data], GZIP))
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not content_length.isdecimal()
        or int(content_length) > len(body)
    ):
        raise ArchiveError(
            "The index points at something that is not a whole WARC record"
        )
    block = body[: int(content_length)]
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, None, block)
    http_headers, _, payload = block.partition(_BLANK_LINE)
    return Record(fields, http_headers.decode("latin-1"), payload)
