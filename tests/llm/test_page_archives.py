"""Archives of pages; the pages are made up for these tests."""

import base64
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from haulage.llm import page_archives
from haulage.llm.page_archives import Package, parsed, read_records, record, write_packages

PAGES = [(5, "http://a/", "<p>é</p>", "x"), (2, "http://b/\n", "<p>é</p>", "x"), (3, None, None, None), (9, "u", "", "x"),
         (7, "u", "same", None), (7, "u", "same", None), (None, "u", "same", None), (1, "u", "long " * 99_999, "x")]


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.mark.parametrize("min_bytes, revisits", [(0, {(5, 2), (9, 3), (None, 7)}), (5, {(5, 2)})])
def test_round_trip(spark, scratch_dir, min_bytes, revisits):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string")
    rows = read_records(write_packages(pages, scratch_dir, min_bytes, most_bytes=60)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest) for r in rows) == sorted(
        (i or 0, len((h or "").encode()), digest(h or "")) for i, _, h, _ in PAGES)
    assert {(r.page_id, r.refers_to) for r in rows if r.record_type == "revisit"} == revisits
    assert all(bytes(r.payload) == next((h or "").encode() for i, _, h, _ in PAGES if i == r.page_id)
               for r in rows if r.record_type == "response")


def test_several_packages_of_several_records_each(spark, scratch_dir):
    pages = spark.range(300).selectExpr("id page_id", "'u' url", "sha2(string(id), 512) html").coalesce(2)
    packages = write_packages(pages, scratch_dir, most_bytes=3_000).collect()
    assert len(packages) > 10 and min(sorted(p.records for p in packages)[2:]) > 1
    found = read_records(spark.createDataFrame(packages))
    assert sorted(r.page_id for r in found.collect()) == list(range(300))


def test_no_pages(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_packages(pages, scratch_dir)).count() == 0


def test_reader_takes_zip64_directories_and_refuses_compressed_members(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)  # makes small files use the fields of large ones
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("a", "first " * 10)
        package.writestr("b/c", "second " * 10)
        package.writestr("z", "packed " * 10, zipfile.ZIP_DEFLATED)
    package = Package(pa.BufferReader(out.getvalue()))
    assert package.read("b/c").decode() == "second " * 10 and list(package.members) == ["a", "b/c", "z"]
    with pytest.raises(ValueError):
        package.read("z")
    with pytest.raises(ValueError):
        Package(pa.BufferReader(b"no archive"))


def test_single_records_are_read_by_range():
    data = record(4, "u", b"\r\n\r\nbody", None, "2026-01-01T00:00:00Z")
    assert parsed(data)[2] == b"\r\n\r\nbody"
    assert page_archives.parsed(record(4, "u", b"body", 3, "d"))[1]["Content-Length"] == "4"
