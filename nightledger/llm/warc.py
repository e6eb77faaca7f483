"""Web archives in ZIP packages, written once and read record by record.

A package stores a gzipped WARC file and its index without further compression.
A reader finds both through the ZIP's central directory (ZIP64 included) at the
end of the file, and then fetches single records by offset and length. Nothing is
ever unpacked to disk.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import stage
from nightledger.session import fresh_dir

ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.jsonl"
# Smaller payloads are stored each time: a reference would take as much room.
MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 1
# Index entries and records are read in pieces of about this size.
READ_BYTES = 8 << 20

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """Write one record per page into packages under ``folder``; return their paths.

    Of equal bodies of 100 bytes or more, the one with the smallest key is stored;
    the others are revisits that name it. NULL bodies are stored empty. Rows that
    repeat a key and body are equal in every way, so one of them is stored for all:
    each copy is a response of its own. Every attempt of a task writes a package
    under a new name, and only those of finished tasks are returned.
    """
    data = F.coalesce(pages[body], F.lit(""))
    rows = pages.select(pages[key].alias("page_id"), pages[url].alias("url"), data.alias("body"), F.sha2(data, 256).alias("digest"))
    first = rows.where(F.octet_length("body") >= MIN_REVISIT_BYTES).groupBy("digest")
    first = first.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    rows = rows.join(first, "digest", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        count = 0
        files, place = fs.FileSystem.from_uri(_uri(path))
        files.create_dir(place.rpartition("/")[0])
        index = []
        with files.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                at = 0
                for batch in batches:
                    for row in batch.to_pylist():
                        record = gzip.compress(_record(row), GZIP_LEVEL, mtime=0)
                        archive.write(record)
                        index.append(f'{{"offset":{at},"length":{len(record)}}}\n')
                        at += len(record)
                        count += 1
            package.writestr(INDEX, "".join(index))
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return stage(rows.mapInArrow(write, "path string, records long"), "packages")


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the packages whose ``path`` is given, one row each, with the full payload's size and digest.

    A revisit has no payload of its own; its size comes from the stored HTTP header.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, place = fs.FileSystem.from_uri(_uri(path))
                with files.open_input_file(place) as file:
                    yield from _read_package(file)

    paths = packages.select("path")
    return paths.repartition(max(1, packages.count())).mapInArrow(read, RECORDS)


def locate_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member, from the central directory at the file's end."""
    tail_at = max(0, size - (1 << 16) - 42)
    tail = _range(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of a central directory: not a ZIP file, or cut off")
    count, length, at = struct.unpack("<HII", tail[end + 10 : end + 20])
    if tail[max(0, end - 20) : end].startswith(b"PK\x06\x07"):
        (record_at,) = struct.unpack("<Q", tail[end - 12 : end - 4])
        count, length, at = struct.unpack("<QQQ", _range(file, record_at, 56)[32:56])
    directory, members, here = _range(file, at, length), {}, 0
    for _ in range(count):
        method, packed, full, name_len, extra_len, note_len, offset = struct.unpack("<10xH8xIIHHH8xI", directory[here : here + 46])
        name = directory[here + 46 : here + 46 + name_len].decode()
        extra = directory[here + 46 + name_len : here + 46 + name_len + extra_len]
        full, packed, offset = _wide(extra, full, packed, offset)
        if method == zipfile.ZIP_STORED:
            name_len_here, extra_len_here = struct.unpack("<HH", _range(file, offset + 26, 4))
            members[name] = (offset + 30 + name_len_here + extra_len_here, packed)
        here += 46 + name_len + extra_len + note_len
    return members


def _wide(extra: bytes, *sizes: int) -> list[int]:
    """Sizes that do not fit 32 bits stand in the ZIP64 extra field, in the same order."""
    at, wide = 0, b""
    while at + 4 <= len(extra):
        kind, length = struct.unpack("<HH", extra[at : at + 4])
        if kind == 1:
            wide = extra[at + 4 : at + 4 + length]
        at += 4 + length
    values = iter(struct.unpack(f"<{len(wide) // 8}Q", wide[: len(wide) // 8 * 8]))
    return [next(values) if size == 0xFFFFFFFF else size for size in sizes]


def _read_package(file: BinaryIO) -> Iterator[pa.RecordBatch]:
    members = locate_members(file, file.size())
    (archive_at, _), (index_at, index_size) = members[ARCHIVE], members[INDEX]
    entries = [json.loads(line) for line in _range(file, index_at, index_size).splitlines()]
    here = 0
    while here < len(entries):
        # Neighbouring records come with one read.
        last = here + 1
        while last < len(entries) and entries[last]["offset"] + entries[last]["length"] - entries[here]["offset"] <= READ_BYTES:
            last += 1
        start = entries[here]["offset"]
        piece = _range(file, archive_at + start, entries[last - 1]["offset"] + entries[last - 1]["length"] - start)
        rows = [parse_record(gzip.decompress(piece[e["offset"] - start :][: e["length"]])) for e in entries[here:last]]
        yield pa.RecordBatch.from_pylist(rows, RECORD_TYPE)
        here = last


RECORD_TYPE = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def _record(row: dict) -> bytes:
    payload = row["body"].encode()
    revisit = row["first"] is not None and row["first"] != row["page_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{_id(row['page_id'])}>",
        f"WARC-Target-URI: {' '.join((row['url'] or '').split())}",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        headers.insert(3, f"WARC-Refers-To: <urn:page:{row['first']}>")
        headers.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """One record's page, type and payload. A stored payload's digest is worked out anew and must agree."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": _page(fields["WARC-Record-ID"]),
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": _page(fields["WARC-Refers-To"]) if revisit else None,
        "payload": None if revisit else payload,
    }


def _id(page_id: int | None) -> str:
    return "none" if page_id is None else str(page_id)


def _page(urn: str) -> int | None:
    value = urn.removeprefix("<urn:page:").removesuffix(">")
    return None if value == "none" else int(value)


def _range(file: BinaryIO, at: int, length: int) -> bytes:
    file.seek(at)
    return file.read(length)


def _uri(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write the pages to packages in the shared work folder and read every record back."""
    return read_archives(write_archives(pages, fresh_dir(pages.sparkSession, "archives")))
