"""Web archives packed in ZIP files, written by tasks and read back in place.

Each archive holds one compressed WARC file and an index, both stored as they
are. A reader finds them by the ZIP directory at the file's end and then fetches
single records by byte range; nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qpulse.session import ensure_checkpoint_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
ARCHIVE_BYTES = 256 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    """Where a stored member's header starts, and how long its data is."""

    header: int
    size: int


def _wide(extra: bytes, fields: list[int]) -> list[int]:
    """Replace 32-bit placeholders by the values of the ZIP64 extra field, in their order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(values) if x == 0xFFFFFFFF else x for x in fields]
        at += 4 + size
    return fields


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Stored members of a ZIP file by name, from its central directory."""
    size = file.size()
    start = max(0, size - 65_557)
    tail = file.read_at(size - start, start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, offset = struct.unpack_from("<HII", tail, end + 10)
    locator = start + end - 20
    if locator >= 0 and (found := file.read_at(20, locator)).startswith(b"PK\x06\x07"):
        record = file.read_at(56, struct.unpack_from("<Q", found, 8)[0])
        count, length, offset = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = file.read_at(length, offset), 0, {}
    for _ in range(count):
        method, packed, full, name, extra, comment = struct.unpack_from("<10xH8xIIHHH", directory, at)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        label = directory[at + 46 : at + 46 + name].decode()
        _, packed, header = _wide(directory[at + 46 + name : at + 46 + name + extra], [full, packed, header])
        if method == 0:
            members[label] = Member(header, packed)
        at += 46 + name + extra + comment
    return members


def data_start(file: pa.NativeFile, member: Member) -> int:
    """Where a member's data begins: its local header has lengths of its own."""
    name, extra = struct.unpack("<HH", file.read_at(4, member.header + 26))
    return member.header + 30 + name + extra


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(key: str) -> str:
    return f"<urn:x-page:{key}>"


def make_record(key: str, url: str | None, payload: bytes, first: str | None) -> bytes:
    """One WARC record; a page whose payload another record has only refers to that."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_uri(key)}"]
    lines += ["WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest_of(payload)}"]
    lines += [f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', '_', url)}"] if url else []
    lines += [f"WARC-Refers-To: {_uri(first)}", f"WARC-Profile: {PROFILE}"] if first is not None else []
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Fields of a WARC record; a response's payload must fit its digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and digest_of(payload) != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not fit its digest")
    key = lambda name: fields[name][len("<urn:x-page:") : -1] if name in fields else None
    return {
        "id": key("WARC-Record-ID"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": key("WARC-Refers-To"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


class _ArchiveWriter:
    """A new archive in a folder that all executors reach."""

    def __init__(self, folder: str):
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base)
        name = f"{uuid.uuid4().hex}.wacz"
        self.path, self.index, self.size = f"{folder}/{name}", [], 0
        self.file = system.open_output_stream(f"{base}/{name}")
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.records = self.zip.open(RECORDS, "w", force_zip64=True)

    def add(self, key: str, record: bytes) -> None:
        packed = gzip.compress(record, 5, mtime=0)
        self.records.write(packed)
        self.index.append(json.dumps({"id": key, "offset": self.size, "length": len(packed)}))
        self.size += len(packed)

    def close(self) -> str:
        self.records.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.file.close()
        return self.path


def _write(folder: str):
    """Arrow function: write archives of bounded size, return their paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            for row in zip(*[batch.column(x) for x in ("id", "url", "payload", "first")], strict=True):
                key, url, payload, first = (x.as_py() for x in row)
                writer = writer or _ArchiveWriter(folder)
                writer.add(key, make_record(key, url, payload.encode("utf-8"), first))
                if writer.size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([writer.close()])], ["path"])
                    writer = None
        if writer:
            yield pa.RecordBatch.from_arrays([pa.array([writer.close()])], ["path"])

    return run


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one record per page; returns the paths of the archives.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest id is stored and the others refer to it. A null payload is
    empty, a null address is left out, and rows with a null id are skipped; other
    columns are ignored. Archives get new names, so a task that runs again leaves
    earlier files alone; only paths returned here are complete. An empty table
    gives no archive.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload")
    )
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    # Only pages that repeat a payload need its first page.
    joined = rows.join(shared.where("n > 1").select("digest", "first"), "digest", "left")
    first = F.when(F.col("first") != F.col("id"), F.col("first").cast("string"))
    records = joined.select(F.col("id").cast("string").alias("id"), "url", "payload", first.alias("first"))
    return records.mapInArrow(_write(folder.rstrip("/")), "path string").checkpoint()


def read_archives(paths: DataFrame, with_payload: bool = False) -> DataFrame:
    """Records of archives (column ``path``), each fetched by its byte range.

    Columns: ``id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and, if asked for, ``payload`` (null for revisits).
    """
    names = ["id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x.as_py() for batch in batches for x in batch.column("path")):
            system, base = fs.FileSystem.from_uri(path)
            with system.open_input_file(base) as file:
                members = read_directory(file)
                begin = data_start(file, members[RECORDS])
                lines = file.read_at(members[INDEX].size, data_start(file, members[INDEX])).decode().split("\n")
                for at in range(0, len(lines), 500):
                    places = map(json.loads, lines[at : at + 500])
                    found = [parse_record(gzip.decompress(file.read_at(x["length"], begin + x["offset"]))) for x in places]
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], t) for n, t in zip(names, types, strict=False)], names)

    kinds = "id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    return paths.select("path").mapInArrow(run, kinds + ", payload binary" * with_payload)
