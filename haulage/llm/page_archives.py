"""Web pages as WARC records inside ZIP packages, and a reader for such packages.

A package holds ``archive/data.warc.gz``, a gzip member per record, and
``indexes/index.cdxj``, which gives each record's place in it. Both members are
stored without further compression, so a record is one range of the package.
The reader needs the end of the file, the central directory and the index; then
it reads just the records asked for.

Of pages with equal payloads, the one with the smallest id is stored as a
``response``; the others are ``revisit`` records that name it and carry no
payload. Defined results: a null payload is empty; an id may repeat or be null,
and every row gets its record.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.storage import (new_file, one_task_each, open_file, run_folder, small_batches, stored,
                                 table)

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Signatures and sizes of the ZIP structures that the reader uses.
END, END64, LOCATOR64, ENTRY = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2"
READ_AHEAD = 8_000_000


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One WARC record; a revisit of page ``first`` if that is given."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {''.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}"]
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if ": " in line)


def parsed(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC headers, HTTP headers, payload) of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


class Package:
    """The members of a ZIP file, found through its central directory."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        tail = file.read_at(min(size, 65_557), max(0, size - 65_557))
        at = tail.rfind(END)
        if at < 0:
            raise ValueError("not a ZIP file: it has no end record")
        count, length, start = struct.unpack_from("<HII", tail, at + 10)
        if tail[max(0, at - 20):at].startswith(LOCATOR64) and (count == 0xFFFF or 0xFFFFFFFF in (length, start)):
            end64 = file.read_at(56, struct.unpack_from("<Q", tail, at - 12)[0])
            if not end64.startswith(END64):
                raise ValueError("the ZIP64 end record is missing")
            count, length, start = struct.unpack_from("<QQQ", end64, 32)
        self.members: dict[str, tuple[int, int, int]] = {}  # name: method, size, place of its header
        directory, at = file.read_at(length, start), 0
        for _ in range(count):
            if directory[at:at + 4] != ENTRY:
                raise ValueError("the central directory is damaged")
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, size, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
            place, = struct.unpack_from("<I", directory, at + 42)
            at += 46
            title, more = directory[at:at + name].decode(), directory[at + name:at + name + extra]
            at += name + extra + comment
            while len(more) >= 4:  # sizes over 4 GB stand in the ZIP64 field, in this order
                kind, n = struct.unpack_from("<HH", more)
                if kind == 1:
                    large = iter(struct.unpack_from(f"<{n // 8}Q", more, 4))
                    size = next(large) if size == 0xFFFFFFFF else size
                    packed = next(large) if packed == 0xFFFFFFFF else packed
                    place = next(large) if place == 0xFFFFFFFF else place
                more = more[4 + n:]
            self.members[title] = method, size, place

    def start(self, name: str) -> int:
        """Where the bytes of a stored member begin."""
        method, _, place = self.members[name]
        if method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed; only stored members can be read in ranges")
        return place + 30 + sum(struct.unpack_from("<HH", self.file.read_at(30, place), 26))

    def read(self, name: str) -> bytes:
        return self.file.read_at(self.members[name][1], self.start(name))

    def records(self, places: list[tuple[int, int]] | None = None) -> Iterator[bytes]:
        """The records at (offset, length), all of the index by default; neighbours are read at once."""
        if places is None:
            places = [(e["offset"], e["length"]) for e in map(json.loads, self.read(INDEX).splitlines())]
        base, held, begin = self.start(RECORDS), b"", 0
        _, size, _ = self.members[RECORDS]
        for offset, length in places:
            if not begin <= offset <= offset + length <= begin + len(held):
                begin = offset
                held = self.file.read_at(min(max(length, READ_AHEAD), size - offset), base + offset)
            yield gzip.decompress(held[offset - begin:offset - begin + length])


def write_package(folder: str, rows: Iterator[tuple], most_bytes: int) -> tuple[str, int]:
    """(URI, records) of a new package with the records of ``rows``, up to about ``most_bytes``."""
    uri, out = new_file(folder, ".wacz")
    index, at = [], 0
    with out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(RECORDS, "w", force_zip64=True) as archive:
            for row in rows:
                data = gzip.compress(record(*row), 5, mtime=0)
                archive.write(data)
                index.append(json.dumps({"id": row[0], "offset": at, "length": len(data)}))
                at += len(data)
                if at >= most_bytes:
                    break
        with package.open(INDEX, "w", force_zip64=True) as member:
            member.write("\n".join(index).encode())
    return uri, len(index)


def write_packages(pages: DataFrame, folder: str, min_bytes: int = 0, most_bytes: int = 256_000_000) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as packages below ``folder``; returns their ``uri`` and ``records``.

    Payloads of at least ``min_bytes`` bytes are stored once.
    """
    small_batches(pages.sparkSession)
    pages = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
             .withColumn("digest", F.sha1(F.col("html").cast("binary"))))
    # Only payloads that repeat take part; what is grouped is a digest and an id.
    firsts = (pages.where(F.octet_length("html") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").drop("copies"))
    rows = pages.join(firsts, "digest", "left").select(
        "page_id", "url", F.col("html").cast("binary").alias("payload"),
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("first_id"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        rows = ((*row, date) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for first in rows:
            uri, n = write_package(folder, chain([first], rows), most_bytes)  # a full package leaves the other rows
            yield pa.RecordBatch.from_pydict({"uri": [uri], "records": [n]})

    return stored(rows.mapInArrow(write, "uri string, records long"), f"{folder}/packages")


def read_records(packages: DataFrame) -> DataFrame:
    """Every record of the packages named in column ``uri``, with size and digest of its full payload.

    A revisit has them from its headers and no ``payload``; a response's are
    taken from the payload itself.
    """
    small_batches(packages.sparkSession)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def number(urn: str | None) -> int | None:
        digits = (urn or "")[len("<urn:page:"):-1]
        return int(digits) if digits else None

    def row(data: bytes) -> tuple:
        warc, http, payload = parsed(data)
        head = number(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], warc["WARC-Type"], number(warc.get("WARC-Refers-To"))
        if warc["WARC-Type"] == "revisit":
            return *head, int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:"), None
        return *head, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), payload

    def read(batches):
        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                with open_file(uri) as file:
                    rows, size = [], 0
                    for data in Package(file).records():
                        rows.append(row(data))
                        size += len(data)
                        if size > READ_AHEAD:
                            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    return one_task_each(packages.select("uri")).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to an archive and report the records as read back from there."""
    packages = write_packages(table(spark, tables_dir, "pages"), run_folder(spark, "page-archives"))
    return read_records(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
