"""Web archives packaged in ZIP files, written and read in place.

A package holds WARC members under ``archive/`` and an index under
``indexes/``, stored without ZIP compression. Readers parse the package's
central directory (ZIP64 included), take the record positions from its index,
and read just those byte ranges; nothing is unpacked.
"""

from __future__ import annotations

import gzip
import io
import json
import math
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import settled
from tillroll.sources.workspace import job_folder

#: Payloads of fewer bytes are always stored in full.
LEAST_SHARED = 100
#: Compressed bytes after which a task starts its next package, and bytes read at a time.
PACKAGE, RANGE = 64 << 20, 4 << 20
RANGES_PER_TASK = 4
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


# --- writing

def mark_revisits(payloads: DataFrame) -> DataFrame:
    """``record_id, target_uri, payload`` with ``payload_digest``, ``payload_bytes`` and ``refers_to``.

    Among equal payloads of at least ``LEAST_SHARED`` bytes, all records but the
    one with the smallest ``record_id`` refer to that one and carry no payload.
    Rows that repeat it, or have a null ``record_id``, are stored in full.
    """
    payload = F.coalesce("payload", F.lit(b""))
    rows = payloads.select("record_id", "target_uri", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"),
                           F.length(payload).cast("long").alias("payload_bytes"))
    firsts = (rows.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("payload_digest")
              .agg(F.min("record_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    refers = F.when(F.col("record_id") > F.col("first"), F.col("first"))
    return (rows.join(firsts, "payload_digest", "left").withColumn("refers_to", refers)
            .select("record_id", "target_uri", "refers_to", "payload_digest", "payload_bytes",
                    F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload")))


def _urn(record_id) -> str:
    return "<urn:record:>" if pd.isna(record_id) else f"<urn:record:{int(record_id)}>"


def _record(row) -> bytes:
    revisit = not pd.isna(row.refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    body = http + (b"" if revisit else row.payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(row.record_id)}",
            f"WARC-Target-URI: {quote(row.target_uri or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha256:{row.payload_digest}", "Content-Type: application/http;msgtype=response"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_urn(row.refers_to)}"]
    head.append(f"Content-Length: {len(body)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_packages(payloads: DataFrame) -> DataFrame:
    """Write ``payloads`` (``record_id long, target_uri, payload binary``) as packages; returns their ``path``.

    Packages go to a new folder under ``spark.checkpoint.dir``. Every attempt of a
    task writes files of its own, and only those of successful attempts are listed.
    """
    folder = job_folder(payloads.sparkSession, "packages")

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _place(folder)
        system.create_dir(root, recursive=True)
        rows = (row for part in parts for row in part.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                index, at = [], 0
                with package.open("archive/data.warc.gz", "w", force_zip64=True) as member:
                    while row is not None and at < PACKAGE:
                        packed = gzip.compress(_record(row), 5, mtime=0)
                        member.write(packed)
                        index.append(json.dumps({"filename": "data.warc.gz", "offset": at, "length": len(packed)}))
                        at += len(packed)
                        row = next(rows, None)
                package.writestr("indexes/index.cdxj", "\n".join(index))
            yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    return settled(mark_revisits(payloads).mapInPandas(write, "path string"), "package-list")


# --- reading

def members(file) -> dict[str, tuple[int, int, int]]:
    """Each member's start, stored size and compression method, from the central directory of an open package."""
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if (count == 0xFFFF or 0xFFFFFFFF in (length, start)) and tail[end - 20:end - 16] == b"PK\x06\x07":
        large = file.read_at(56, struct.unpack("<Q", tail[end - 12:end - 4])[0])
        length, start = struct.unpack("<QQ", large[40:56])
    directory, at, found = file.read_at(length, start), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        flags, method = struct.unpack("<HH", directory[at + 8:at + 12])
        stored, full, name, extra, comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        offset = struct.unpack("<I", directory[at + 42:at + 46])[0]
        title = directory[at + 46:at + 46 + name].decode("utf-8" if flags & 0x800 else "cp437")
        fields = directory[at + 46 + name:at + 46 + name + extra]
        while len(fields) >= 4:
            kind, width = struct.unpack("<HH", fields[:4])
            if kind == 1:  # ZIP64: only the values that did not fit, in this order
                wide = iter(struct.unpack(f"<{width // 8}Q", fields[4:4 + width // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                stored = next(wide) if stored == 0xFFFFFFFF else stored
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            fields = fields[4 + width:]
        local = file.read_at(30, offset)
        found[title] = (offset + 30 + sum(struct.unpack("<HH", local[26:30])), stored, method)
        at += 46 + name + extra + comment
    return found


def ranges(file) -> Iterator[tuple[int, int]]:
    """Byte ranges of whole records, about ``RANGE`` bytes each; a WARC member without an index is one range."""
    found = members(file)
    places: dict[str, list[tuple[int, int]]] = {}
    for name, (start, size, method) in found.items():
        if name.startswith("indexes/") and re.search(r"\.cdxj?(\.gz)?$", name):
            lines = file.read_at(size, start)
            lines = zlib.decompress(lines, -15) if method == zipfile.ZIP_DEFLATED else lines
            lines = gzip.decompress(lines) if name.endswith(".gz") else lines
            for line in lines.decode("utf-8").splitlines():
                if "{" in line:
                    entry = json.loads(line[line.index("{"):])
                    places.setdefault(entry["filename"], []).append((int(entry["offset"]), int(entry["length"])))
    for name, (start, size, method) in found.items():
        if not re.search(r"\.warc(\.gz)?$", name):
            continue
        if method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed by the package and cannot be read in place")
        at = length = 0
        for offset, width in sorted(set(places.get(name.rpartition("/")[2], [(0, size)]))):
            if length and (offset != at + length or length + width > RANGE):
                yield start + at, length
                length = 0
            at, length = (at if length else offset), length + width
        if length:
            yield start + at, length


class _Range(io.RawIOBase):
    """A part of an open file as a stream."""

    def __init__(self, file, start: int, length: int) -> None:
        self.file, self.at, self.end = file, start, start + length

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read_at(min(len(buffer), self.end - self.at), self.at) if self.at < self.end else b""
        buffer[:len(data)] = data
        self.at += len(data)
        return len(data)


def _headers(stream) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(stream) -> Iterator[tuple]:
    """The records of a WARC stream, plain or compressed record by record, in the order of ``RECORD``."""
    stream = io.BufferedReader(stream, RANGE)
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(stream)
        body = stream.read(int(head.get("content-length", 0)))
        length = len(body)
        if head.get("content-type", "").startswith("application/http"):
            block = io.BytesIO(body)
            block.readline()
            http = _headers(block)
            body = block.read()
            length = int(http.get("content-length", len(body))) if head.get("warc-type") == "revisit" else len(body)
        yield (head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri"), head.get("warc-refers-to"),
               head.get("warc-payload-digest"), length, body)


def read_packages(packages: DataFrame) -> DataFrame:
    """All WARC records of ``packages`` (``path``), with the columns of ``RECORD``.

    Revisit records have an empty payload and the length of the payload they refer to.
    A package may be larger than any executor's memory: its ranges are spread over tasks.
    """
    def locate(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for part in parts for path in part["path"]):
            system, name = _place(path)
            with system.open_input_file(name) as file:
                found = pd.DataFrame(ranges(file), columns=["start", "length"], dtype="int64")
            yield found.assign(path=path)[["path", "start", "length"]]

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORD.split(", ")]
        for path, start, length in (row for part in parts for row in part.itertuples(index=False)):
            system, name = _place(path)
            with system.open_input_file(name) as file:
                batch, held = [], 0
                for record in records(_Range(file, start, length)):
                    batch.append(record)
                    held += len(record[-1])
                    if held > RANGE:
                        yield pd.DataFrame(batch, columns=columns)
                        batch, held = [], 0
                yield pd.DataFrame(batch, columns=columns)

    located = settled(packages.select("path").mapInPandas(locate, "path string, start long, length long"), "package-ranges")
    tasks = max(1, math.ceil(located.count() / RANGES_PER_TASK))
    return located.repartition(tasks, "path", "start").mapInPandas(read, RECORD)
