"""Read ZIP-packaged web archives (WACZ) without extracting them.

The ZIP central directory locates an archive's WARC files and CDXJ indexes. WARC files are stored without ZIP
compression, so an index entry plus the member's offset gives a byte range in the ZIP file. The index is a DataFrame
that can be filtered to fetch only the required records. Large indexes and archives are split across tasks.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, substring_index, when
from pyspark.sql.pandas.types import from_arrow_schema

from riskfold.llm.archive_writer import MANIFEST_NAME, read_manifest
from riskfold.llm.rows import to_record_batch, join_lookup
from riskfold.llm.stores import resolve_filesystem
from riskfold.llm.warc import PAGE_ID_FIELD, REVISIT, parse_record
from riskfold.llm.zip_ranges import (
    GZIP,
    STORED,
    ArchiveError,
    Member,
    inflate_chunks,
    members,
)
from riskfold.runtime import checkpoint, parallelism
from riskfold.sources.files import FileSystem

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_ENTRIES_PER_BATCH = 10_000
# Records separated by at most this many bytes are fetched in a single read.
_MAX_COALESCE_GAP_BYTES = 64 << 10

_SPLIT_SCHEMA = pa.schema(
    {"path": pa.string(), "index": pa.string(), "start": pa.int64(), "stop": pa.int64()}
)
_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "timestamp": pa.string(),
        "url": pa.string(),
        "mime": pa.string(),
        "digest": pa.string(),
    }
)
# Columns copied directly from WARC header fields.
_WARC_FIELDS_BY_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "page_id": pa.int64(),
        **dict.fromkeys(_WARC_FIELDS_BY_COLUMN, pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def find_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.wacz`` file in a directory, without opening the files.

    If the directory was written by ``write_archives``, even if it has since been renamed, only files in its manifest
    are listed. Any other files are partial or duplicate output from failed tasks.
    """
    files_df = spark.read.load(
        archive_dir,
        format="binaryFile",
        pathGlobFilter="*.wacz",
        recursiveFileLookup=True,
    )
    if FileSystem(spark, archive_dir).exists(f"{archive_dir}/{MANIFEST_NAME}"):
        name = substring_index("path", "/", -1).alias("name")
        files_df = files_df.select("path", name).join(
            read_manifest(spark, archive_dir).select(name), "name", "semi"
        )
    return files_df.select("path")


def read_index(archives_df: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """Return the byte range and metadata of each indexed record in the archives listed in the ``path`` column.

    The columns are ``path``, ``offset``, ``length``, ``timestamp``, ``url``, ``mime`` and ``digest``. Uncompressed
    indexes are read in splits of ``split_bytes``; compressed indexes are read as a single stream. Null and duplicate
    paths are skipped, and empty input produces empty output. A corrupt archive, or one without an index, fails the
    job with an error that includes its path.
    """

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path,) in _iter_rows(batches):
            with _open_archive(path) as file:
                yield to_record_batch(
                    ((path, *split) for split in _plan_index_splits(file, split_bytes)),
                    _SPLIT_SCHEMA,
                )

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, index_name, start, stop in _iter_rows(batches):
            with _open_archive(path) as file:
                for entries in batched(
                    _read_index_entries(file, index_name, start, stop),
                    _ENTRIES_PER_BATCH,
                ):
                    yield to_record_batch(
                        ((path, *entry) for entry in entries), _INDEX_ENTRY_SCHEMA
                    )

    n_tasks = parallelism(archives_df.sparkSession)
    paths_df = (
        archives_df.select("path").dropna().repartition(n_tasks, "path").distinct()
    )
    splits_df = paths_df.mapInArrow(
        plan_splits, from_arrow_schema(_SPLIT_SCHEMA)
    ).repartition(n_tasks, "path", "index", "start")
    return splits_df.mapInArrow(parse_splits, from_arrow_schema(_INDEX_ENTRY_SCHEMA))


def read_records(index_df: DataFrame, range_bytes: int = 2 << 20) -> DataFrame:
    """Fetch and parse the record for each index entry, coalescing nearby records into reads of about ``range_bytes``.

    Returns ``path``, ``offset``, ``page_id``, ``record_type``, ``record_id``, ``url``, ``date``, ``stated_digest``,
    ``refers_to_record``, ``http_headers`` and the full ``payload``. Missing fields are null. Revisit records have an
    empty payload (see ``build_catalogue``). Duplicate index entries produce duplicate rows.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, entries in groupby(_iter_rows(batches), itemgetter(0)):
            with _open_archive(path) as file:
                for ranges in _coalesce_ranges(
                    (entry[1:] for entry in entries), range_bytes
                ):
                    yield to_record_batch(
                        ((path, *record) for record in _fetch_records(file, ranges)),
                        _RECORD_SCHEMA,
                    )

    offset_bucket = expr(f"offset DIV {range_bytes}")
    ranges_df = index_df.select("path", "offset", "length").repartition(
        parallelism(index_df.sparkSession), "path", offset_bucket
    )
    return ranges_df.sortWithinPartitions("path", "offset").mapInArrow(
        fetch_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_catalogue(records_df: DataFrame) -> DataFrame:
    """Build a catalogue with one row per record, resolving revisit records to their originals.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    Size and SHA-1 are computed from the fetched payload. A revisit inherits both from the record it references, with
    that record's page id as ``refers_to``. All three are null if the referenced record is not in ``records_df``.
    """
    content = "struct(bigint(length(payload)) AS payload_bytes, sha1(payload) AS payload_digest, page_id) AS content"
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    metadata_df = checkpoint(
        records_df.selectExpr(
            "page_id", "record_type", "record_id", "refers_to_record", "url", content
        )
    )
    revisits_df = metadata_df.where(is_revisit).drop("content")
    non_revisits_df = metadata_df.where(~is_revisit)
    referenced_ids_df = revisits_df.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    by_record_id = non_revisits_df.join(referenced_ids_df, "record_id", "semi").groupBy(
        col("record_id").alias("refers_to_record")
    )
    originals_df = by_record_id.agg(F.min("content").alias("content"))
    row_bytes = "length(content.payload_digest) + length(refers_to_record)"
    resolved_df = join_lookup(
        revisits_df, originals_df, "refers_to_record", "record_id", "left", row_bytes
    )
    return non_revisits_df.unionByName(resolved_df).select(
        "page_id",
        "content.payload_bytes",
        "content.payload_digest",
        "record_type",
        when(is_revisit, col("content.page_id")).alias("refers_to"),
        "url",
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    fs, fs_path = resolve_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise ArchiveError(f"Cannot read the archive {path}: {error}") from error


def _plan_index_splits(
    file: pa.NativeFile, split_bytes: int
) -> Iterator[tuple[str, int, int | None]]:
    indexes = [
        member for member in members(file) if member.name.endswith(_INDEX_SUFFIXES)
    ]
    if not indexes:
        raise ArchiveError("There is no index")
    for index in indexes:
        if index.method == STORED and not index.name.endswith(".gz"):
            yield from (
                (index.name, start, start + split_bytes)
                for start in range(0, index.size, split_bytes)
            )
        else:
            yield index.name, 0, None


def _read_index_lines(
    file: pa.NativeFile, index: Member, start: int, stop: int | None
) -> Iterator[bytes]:
    """Yield the lines that begin in ``[start, stop)``. Reads the byte before ``start`` to detect a line boundary."""
    offset, partial_line = max(start - 1, 0), b""
    chunks = index.chunks(file, offset)
    for chunk in inflate_chunks(chunks, GZIP) if index.name.endswith(".gz") else chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in lines:
            if offset >= start:
                yield line
            offset += len(line) + 1
            if stop is not None and offset >= stop:
                return
    if offset >= start:
        yield partial_line


def _read_index_entries(
    file: pa.NativeFile, index_name: str, start: int, stop: int | None
) -> Iterator[tuple]:
    members_by_name = {member.name: member for member in members(file)}
    members_by_name = {
        basename(name): member for name, member in members_by_name.items()
    } | members_by_name
    offsets: dict[str, int] = {}
    for line in _read_index_lines(file, members_by_name[index_name], start, stop):
        if not line.strip() or line.startswith(b"!"):
            continue
        _, timestamp, entry_json = line.decode().split(" ", 2)
        entry = json.loads(entry_json)
        member, offset, length = (
            members_by_name[entry["filename"]],
            int(entry["offset"]),
            int(entry["length"]),
        )
        if member.method != STORED:
            raise ArchiveError(
                f"{member.name} is compressed as a whole, so its records have no byte ranges"
            )
        if not 0 <= offset < offset + length <= member.size:
            raise ArchiveError(f"The index points outside {member.name}")
        if member.name not in offsets:
            offsets[member.name] = member.data_offset(file)
        yield offsets[member.name] + offset, length, timestamp, entry.get(
            "url"
        ), entry.get("mime"), entry.get("digest")


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]], range_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group (offset, length) pairs, sorted by offset, so that each group can be fetched in a single read."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > _MAX_COALESCE_GAP_BYTES
            or offset - group[0][0] >= range_bytes
        ):
            yield group
            group = []
        group.append((offset, length))
    yield group


def _fetch_records(
    file: pa.NativeFile, ranges: list[tuple[int, int]]
) -> Iterator[tuple]:
    start = ranges[0][0]
    data = file.read_at(max(map(sum, ranges)) - start, start)
    for offset, length in ranges:
        record = parse_record(data[offset - start : offset - start + length])
        page_id = record.fields.get(PAGE_ID_FIELD.lower())
        field_values = map(record.fields.get, _WARC_FIELDS_BY_COLUMN.values())
        yield offset, (
            int(page_id) if page_id else None
        ), *field_values, record.http_headers, record.payload
