"""Tests for web archive round trips and files from another ZIP writer. All pages and corruption are synthetic."""

import gzip
import hashlib
import io
import json
import shutil
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from riskfold.llm import jobs
from riskfold.llm.archive_reader import (
    build_catalogue,
    find_archives,
    read_index,
    read_records,
)
from riskfold.llm.archive_writer import write_archives
from riskfold.llm.definitions import PAGE_ARCHIVING_SQL
from riskfold.llm.warc import parse_record
from riskfold.llm.zip_ranges import ArchiveError, members
from riskfold.runtime import create_local_frame
from tests.helpers import as_tuples, assert_same_table
from tests.llm.corpus import run_duckdb_table_query, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(page_id: int) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n\r\npage {page_id}\r\n\r\nend".encode()
    header = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://example.org/{page_id}\r\n"
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def write_external_archive(
    path: Path,
    index_name: str,
    index_compression: int,
    warc_compression: int = zipfile.ZIP_STORED,
) -> None:
    """Write an archive with records 0 to 39 split between a plain and a gzipped WARC file."""
    files = {"a.warc": b"", "b.warc.gz": b""}
    index_lines = ['!meta 0 {"format": "cdxj"}']
    for i in range(40):
        name, data = (
            ("b.warc.gz", gzip.compress(make_warc_record(i)))
            if i % 2
            else ("a.warc", make_warc_record(i))
        )
        location = {
            "filename": name,
            "offset": str(len(files[name])),
            "length": str(len(data)),
        }
        index_lines.append(
            f"org,example)/{i} 20250101000000 {json.dumps({'url': f'/{i}', **location})}"
        )
        files[name] += data
    index = "\n".join(index_lines).encode()
    with zipfile.ZipFile(path, "w") as archive:
        gzip_blocks = gzip.compress(index[:999]) + gzip.compress(index[999:])
        archive.writestr(
            f"indexes/{index_name}",
            gzip_blocks if index_name.endswith(".gz") else index,
            index_compression,
        )
        for name, data in files.items():
            archive.writestr(f"archive/{name}", data, warc_compression)


@pytest.mark.parametrize(
    "zip64_from", [2**31, 500, 0], ids=["plain", "some fields wide", "all wide"]
)
def test_reads_zip_and_zip64_central_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "first": b"x" * 900,
        "später/ü": b"y",
        "empty": b"",
        "deflated": b"z" * 3_000_000,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"a comment with PK\x05\x06 in its middle, long enough to pass for a record PK\x05\x06"
        for name, data in contents.items():
            archive.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name == "deflated" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from < 1000)
    file = pa.BufferReader(buffer.getvalue())
    assert {
        member.name: b"".join(member.chunks(file)) for member in members(file)
    } == contents


@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"PK\x05\x06",
        b"no archive" * 99,
        b"PK\x05\x06" + bytes(6) + b"\1" + bytes(11),
    ],
)
def test_rejects_invalid_zip_file(data):
    with pytest.raises(ArchiveError):
        list(members(pa.BufferReader(data)))


@pytest.mark.parametrize(
    "data",
    [
        make_warc_record(1)[:-9],
        make_warc_record(1)[3:],
        gzip.compress(make_warc_record(1))[:-9],
    ],
)
def test_rejects_truncated_record(data):
    with pytest.raises(ArchiveError):
        parse_record(data)


def test_reads_all_records_with_each_index_format(spark, tmp_path):
    index_formats = [
        ("i.cdxj", zipfile.ZIP_STORED),
        ("i.cdx", zipfile.ZIP_DEFLATED),
        ("i.cdx.gz", zipfile.ZIP_STORED),
    ]
    for i, index_format in enumerate(index_formats):
        write_external_archive(tmp_path / f"crawl {i}%.wacz", *index_format)
    archives = find_archives(spark, str(tmp_path))
    index = read_index(
        archives.union(archives).union(
            create_local_frame(spark, [(None,)], "path string")
        ),
        split_bytes=70,
    )
    actual = as_tuples(
        read_records(index, range_bytes=500).selectExpr(
            "url", "string(payload)", "page_id"
        )
    )
    assert actual == sorted(
        [(f"http://example.org/{n}", f"page {n}\r\n\r\nend", None) for n in range(40)]
        * 3
    )


def test_reads_only_requested_records(spark, tmp_path):
    write_external_archive(
        path := tmp_path / "damaged.wacz", "i.cdxj", zipfile.ZIP_STORED
    )
    path.write_bytes(
        path.read_bytes().replace(make_warc_record(2), b"?" * len(make_warc_record(2)))
    )
    index = read_index(find_archives(spark, str(tmp_path)))
    assert read_records(index.filter("url != '/2'")).count() == 39
    with pytest.raises(PythonException, match="Cannot read the archive .*damaged.wacz"):
        read_records(index).count()


@pytest.mark.parametrize(
    ("index_name", "warc_method", "message"),
    [
        ("i.txt", zipfile.ZIP_STORED, "no index"),
        ("i.cdxj", zipfile.ZIP_DEFLATED, "compressed as a whole"),
    ],
)
def test_rejects_archive_without_range_read_support(
    spark, tmp_path, index_name, warc_method, message
):
    write_external_archive(
        tmp_path / "a.wacz", index_name, zipfile.ZIP_STORED, warc_method
    )
    with pytest.raises(PythonException, match=message):
        read_index(find_archives(spark, str(tmp_path))).count()


def test_edge_case_pages_round_trip_through_valid_archives(spark, tmp_path, any_join):
    large_html = "é" * 500
    small_html = "e" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    cases = [
        *(
            ((page_id, f"http://example.org/{page_id}", large_html), 40)
            for page_id in range(30)
        ),
        ((None, "http://example.org/", large_html), 40),
        *[((40, "http://example.org/a b\r\nWARC-Type: é", large_html), None)] * 2,
        *(((page_id, None, small_html), None) for page_id in (41, 42)),
        ((43, "", None), None),
        ((44, "!", ""), None),
        ((-45, "x", warc_like_html * 100_000), None),
    ]
    pages = with_clashing_columns(
        create_local_frame(spark, [page for page, _ in cases], PAGES_SCHEMA)
    )
    archives = write_archives(pages, str(tmp_path / "my archives"), archive_bytes=1_500)
    records = read_records(read_index(archives))
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in cases
        for payload in [(html or "").encode()]
    ]
    assert sorted(
        map(tuple, build_catalogue(records).drop("url").collect()), key=str
    ) == sorted(expected, key=str)
    assert (
        records.filter("page_id = 40").first().url
        == "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9"
    )
    assert as_tuples(build_catalogue(records.filter("page_id = 1")).drop("url")) == [
        (1, None, None, "revisit", None)
    ]
    for path, n_records in archives.collect():
        with zipfile.ZipFile(path.removeprefix("file:")) as archive:
            assert archive.testzip() is None
            assert (
                gzip.decompress(archive.read("archive/data.warc.gz")).count(
                    b"WARC-Record-ID"
                )
                == n_records
                <= 5
            )
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
                )


def test_ignores_orphan_files_from_failed_tasks(spark, tmp_path):
    write_archives(
        create_local_frame(spark, [(1, "http://example.org/", "page")], PAGES_SCHEMA),
        str(tmp_path / "written"),
    )
    archive_dir = shutil.copytree(tmp_path / "written", tmp_path / "copied 100%")
    (archive,) = archive_dir.glob("*.wacz")
    (archive_dir / "doubled.wacz").write_bytes(archive.read_bytes())
    (archive_dir / "cut.wacz").write_bytes(archive.read_bytes()[:100])
    records = read_records(read_index(find_archives(spark, str(archive_dir))))
    assert as_tuples(records.selectExpr("page_id", "string(payload)")) == [(1, "page")]


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    archives = write_archives(
        create_local_frame(spark, [], PAGES_SCHEMA), str(tmp_path / "none")
    )
    assert (
        archives.isEmpty()
        and build_catalogue(read_records(read_index(archives))).isEmpty()
    )


def test_job_matches_sql_definition(spark, small_data):
    expected = run_duckdb_table_query(PAGE_ARCHIVING_SQL, small_data, "pages")
    assert_same_table(jobs.page_archiving(spark, small_data).toArrow(), expected)
