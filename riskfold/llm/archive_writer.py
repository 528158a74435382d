"""Write pages as ZIP-packaged web archives (WACZ), deduplicating large payloads.

Each task streams its partition into its own archives. Records are gzipped individually and the WARC file is stored
without ZIP compression, so any record can be fetched by byte range.
"""

import hashlib
import json
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha1, struct

from riskfold.llm.rows import column, join_lookup, to_utf8
from riskfold.llm.stores import resolve_filesystem
from riskfold.llm.warc import (
    PAGE_ID_FIELD,
    RESPONSE,
    REVISIT,
    REVISIT_PROFILE,
    serialise_record,
)
from riskfold.llm.zip_ranges import GZIP
from riskfold.sources.files import FileSystem

MANIFEST_NAME = "manifest"

_WARC_NAME = "data.warc.gz"
_MANIFEST_SCHEMA = "path string, n_records bigint"
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_COMPRESSION_LEVEL = 3
# The index is sorted in memory, so roll over to a new archive once the index reaches this size.
_MAX_INDEX_BYTES = 32 << 20


class _Page(NamedTuple):
    """A page to write. For a revisit record, ``original`` (id and URL) is set instead of ``payload``."""

    page_id: int | None
    url: str | None
    digest: str
    size: int
    payload: bytes | None
    original: dict | None


def write_archives(
    pages_df: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 1_000,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to a new ``archive_dir`` and return each archive's ``path`` and ``n_records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a
    response record and the others as revisit records that reference it. The writer rolls over to a new archive after
    ``archive_bytes``. ``captured_at`` defaults to the current time.

    Archive names are unique per task attempt. The result lists only archives from successful attempts and is also
    saved as the table ``<archive_dir>/manifest``. ``find_archives`` uses this manifest, so orphaned files from a lost
    executor are never read.

    Null HTML becomes an empty payload, and payloads are never truncated. A null or empty URL becomes ``about:blank``;
    whitespace, control and non-ASCII characters in URLs are percent-encoded. Null ids sort lowest. Duplicate rows each
    get a record, and rows tied for the highest id are all written as responses. Empty input produces no archives.
    """
    spark = pages_df.sparkSession
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    archive_dir = FileSystem(spark, archive_dir).qualified(archive_dir)
    typed_df = pages_df.select(
        column(id_column).cast("bigint"),
        column(url_column).cast("string"),
        to_utf8(html_column),
    )
    hashed_df = typed_df.toDF("page_id", "url", "payload").withColumns(
        {"digest": sha1("payload"), "size": length("payload")}
    )
    by_digest = hashed_df.filter(col("size") >= min_revisit_bytes).groupBy("digest")
    originals_df = by_digest.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
    ).filter("n > 1")
    joined_df = join_lookup(
        hashed_df,
        originals_df.drop("n"),
        "digest",
        "page_id",
        "left",
        "64 + octet_length(original.url)",
    )
    is_revisit = "original IS NOT NULL AND NOT original.page_id <=> page_id"
    records_df = joined_df.selectExpr(
        "page_id",
        "url",
        "digest",
        "size",
        f"IF({is_revisit}, NULL, payload)",
        f"IF({is_revisit}, original, NULL)",
    ).toDF(*_Page._fields)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (zip(*batch.columns, strict=True) for batch in batches)
        pages = (
            _Page(*(value.as_py() for value in row))
            for row in chain.from_iterable(rows)
        )
        for first_page in pages:
            path = f"{archive_dir}/{uuid.uuid4().hex}.wacz"
            n_records = _write_archive(
                path, chain([first_page], pages), capture_time, archive_bytes
            )
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    records_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{archive_dir}/{MANIFEST_NAME}"
    )
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest that ``write_archives`` wrote to ``archive_dir``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_dir}/{MANIFEST_NAME}")


def _write_archive(
    path: str, pages: Iterator[_Page], capture_time: datetime, max_bytes: int
) -> int:
    """Write pages until the archive is full or the iterator is exhausted, and return the number written."""
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    index_lines = []
    page_lines = [
        _json_line({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]

    def iter_records() -> Iterator[bytes]:
        offset = index_bytes = 0
        for page in pages:
            uri = _encode_uri(page.url)
            record = zlib.compress(
                _serialise_page(page, date), _COMPRESSION_LEVEL, GZIP
            )
            mime = "warc/revisit" if page.original else "text/html"
            entry = {
                "url": uri,
                "mime": mime,
                "status": "200",
                "digest": f"sha1:{page.digest}",
            }
            location = {"filename": _WARC_NAME, "offset": offset, "length": len(record)}
            index_lines.append(
                f"{_surt_key(uri)} {timestamp} ".encode() + _json_line(entry | location)
            )
            page_lines.append(_json_line({"url": uri, "ts": date}))
            yield record
            offset = offset + len(record)
            index_bytes = index_bytes + len(index_lines[-1])
            if offset >= max_bytes or index_bytes >= _MAX_INDEX_BYTES:
                return

    fs, fs_path = resolve_filesystem(path)
    with fs.open_output_stream(fs_path, buffer_size=1 << 20) as stream, zipfile.ZipFile(
        stream, "w"
    ) as archive:
        resources = [
            _store(archive, f"archive/{_WARC_NAME}", iter_records()),
            _store(archive, "indexes/index.cdxj", sorted(index_lines)),
            _store(archive, "pages/pages.jsonl", page_lines),
        ]
        package = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        _store(archive, "datapackage.json", [_json_line(package)])
    return len(index_lines)


def _store(archive: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed ZIP member of any size and return its resource entry for ``datapackage.json``."""
    digest, size = hashlib.sha256(), 0
    with archive.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _serialise_page(page: _Page, date: str) -> bytes:
    fields = {
        "WARC-Type": REVISIT if page.original else RESPONSE,
        "WARC-Record-ID": _record_id(page.page_id, page.url, page.digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{page.digest}",
        PAGE_ID_FIELD: page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if page.original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            page.original["page_id"], page.original["url"], page.digest, date
        )
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(page.original["url"])
        fields["WARC-Refers-To-Date"] = date
    return serialise_record(
        fields, _HTTP_HEADERS.format(page.size).encode() + (page.payload or b"")
    )


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date} {url}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _surt_key(uri: str) -> str:
    """Return the index sort key: the lowercase URI with its host reversed and any leading ! (comment marker) removed."""
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}".lstrip(
        "!"
    )


def _json_line(content: dict) -> bytes:
    return json.dumps(content).encode() + b"\n"
