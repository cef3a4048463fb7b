"""Tests for WARC I/O. All pages and packages are synthetic, and some are intentionally malformed."""

import gzip
import io
import json
import zipfile
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pytest

from sitemill.llm.task_files import to_arrow_uri
from sitemill.llm.warc_reader import read_index, read_records, resolve_revisits
from sitemill.llm.warc_writer import find_orphaned_packages, write_packages
from sitemill.llm.zip_directory import list_members
from tests.comparison import assert_rows
from tests.llm.corpus import LONG_TEXT, make_documents_df
from tests.tables import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_packages_df(spark, *paths):
    return make_df(
        spark, "package string", [(path and path.as_uri(),) for path in paths]
    )


def write_third_party_package(path, archive_method=zipfile.ZIP_STORED, with_index=True):
    """Write a ZIP of two plain WARC files and an optional multi-member gzip index, which is deflated again."""
    with zipfile.ZipFile(path, "w") as package:
        index = gzip.compress(b"!meta 0 {}\n")
        for name in ("one", "two"):
            header = "WARC/1.0\r\nwarc-type: resource\r\nX-Note: a\r\n b\r\nContent-Length: 3"
            record = f"{header}\r\n\r\n{name}\r\n\r\n"
            package.writestr(f"archive/{name}.warc", "padding" + record, archive_method)
            entry = {
                "url": name,
                "filename": f"{name}.warc",
                "offset": "7",
                "length": str(len(record)),
            }
            index += gzip.compress(f"{name} 2025 {json.dumps(entry)}\n".encode())
        if with_index:
            package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
    return path


@pytest.mark.parametrize("wide", [False, True])
def test_list_members_reads_standard_and_zip64_directories(monkeypatch, wide):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {"a": b"", "dir/é": b"PK\x05\x06" * 20, "c": b"short"}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + b"\x07" * 30
        for name, content in contents.items():
            package.writestr(name, content)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == wide
    members = list_members(pa.BufferReader(data))
    assert {
        member.name: data[member.offset :][: member.size] for member in members
    } == contents


@pytest.mark.parametrize("data", [b"", b"PK\x05\x06", b"no archive" * 100])
def test_rejects_file_without_central_directory(data):
    with pytest.raises(ValueError, match="missing"):
        list(list_members(pa.BufferReader(data)))


def test_edge_case_pages_round_trip_across_packages(spark, tmp_path):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\n\x00" * 100
    rows = [(i, f"http://copy.example/{i}", adversarial_html) for i in range(5)]
    rows += [
        (None, None, None),
        (None, "", adversarial_html),
        (7, "http://a.example/\r\nWARC-Type: é x", ""),
    ]
    rows += [
        (8, "http://long.example", LONG_TEXT),
        *[(9, "http://twice.example", "small")] * 2,
    ]
    manifest_df = write_packages(
        make_documents_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "with space"),
        package_bytes=500,
    )
    records_df = resolve_revisits(read_records(read_index(manifest_df)))
    actual_df = records_df.selectExpr(
        "bigint(headers['warc-page-id'])", "record_type", "original.payload"
    )
    record_types = [
        "revisit" if html == adversarial_html and page_id != 4 else "response"
        for page_id, _, html in rows
    ]
    assert_rows(
        actual_df,
        [
            (row[0], record_type, (row[2] or "").encode())
            for row, record_type in zip(rows, record_types)
        ],
    )
    assert manifest_df.count() > 3 and manifest_df.groupBy().sum("records").first()[
        0
    ] == len(rows)
    for row in manifest_df.collect():
        with zipfile.ZipFile(Path(unquote(urlparse(row.package).path))) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )


def test_reads_selected_records_from_third_party_package(spark, tmp_path):
    path = write_third_party_package(tmp_path / "foreign.zip")
    index_df = read_index(make_packages_df(spark, path, path, None))
    assert index_df.count() == 2
    records_df = read_records(index_df.filter("url = 'two'")).selectExpr(
        "record_type", "headers['x-note']", "payload"
    )
    assert_rows(records_df, [("resource", "a b", b"two")])


@pytest.mark.parametrize(
    "fault, message",
    [
        ({"archive_method": zipfile.ZIP_DEFLATED}, "no stored record"),
        ({"with_index": False}, "no index"),
    ],
)
def test_range_read_error_includes_package_name(spark, tmp_path, fault, message):
    with pytest.raises(Exception, match=f"bad.zip can't be read.*{message}"):
        read_index(
            make_packages_df(
                spark, write_third_party_package(tmp_path / "bad.zip", **fault)
            )
        ).count()


def test_hadoop_uri_schemes_are_converted_or_rejected():
    assert to_arrow_uri("s3a://bucket/a.zip") == "s3://bucket/a.zip"
    with pytest.raises(ValueError, match="tasks can't open"):
        to_arrow_uri("ftp://host/a.zip")


def test_finds_orphaned_package_from_failed_task(spark, output):
    write_packages(
        make_documents_df(spark, [(1, "http://a.example/", "page")], PAGES_SCHEMA),
        output,
    )
    orphan_path = write_third_party_package(Path(output, "packages", "lost.zip"))
    orphans = find_orphaned_packages(spark, output).collect()
    assert [urlparse(row.package).path for row in orphans] == [str(orphan_path)]
