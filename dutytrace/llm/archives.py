"""Web archives packed in ZIP files, written by tasks and read by ranges.

Each task writes ZIP packages whose members are stored, not compressed: a WARC file of
separately compressed records and an index with every record's place. A reader takes the
end of a package, parses the central directory (ZIP64 included), finds the members and
fetches index and records by byte range, so nothing is unpacked and a large archive is
read by many tasks. Paths are URIs that pyarrow opens, local, HDFS or S3.
"""

from __future__ import annotations

import gzip
import json
import struct
import zipfile
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
LEAST_REVISIT = 100
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:page:"


def _record(page: int, url: str | None, kind: str, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{_RECORD_ID}{page}>", "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()), "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(payload),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_RECORD_ID}{refers_to}>", "WARC-Profile": _REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + http + payload + b"\r\n\r\n", 4, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


class _Package:
    """One ZIP package under way: records stream into its first member, the index follows."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid4().hex}.wacz"
        fs, name = pafs.FileSystem.from_uri(self.path)
        self.file = fs.open_output_stream(name)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.records = self.zip.open(RECORDS, "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, page: int, record: bytes) -> None:
        self.records.write(record)
        self.index.append(json.dumps({"id": page, "offset": self.size, "length": len(record)}))
        self.size += len(record)

    def close(self) -> str:
        self.records.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.writestr("datapackage.json", json.dumps({"profile": "data-package", "wacz_version": "1.1.1"}))
        self.zip.close()
        self.file.close()
        return self.path


def write(df: DataFrame, folder: str, id: str = "page_id", url: str = "url", payload: str = "html",
          date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row into packages under ``folder``; return their ``path``s.

    A null payload is empty. Of rows with equal payloads of at least ``LEAST_REVISIT``
    bytes, the one with the smallest ``id`` holds the payload, the others revisit it. Only
    packages of tasks that succeeded are returned. ``id`` must be a unique integer.
    """
    fs, name = pafs.FileSystem.from_uri(folder)
    fs.create_dir(name, recursive=True)
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(url).cast("string").alias("url"), body.alias("payload"),
                     F.octet_length(body).cast("long").alias("size"), F.sha2(body, 256).alias("digest"))
    first = stored(rows.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "payloads")
    rows = rows.join(first, "digest", "left").withColumn("first", F.when(F.col("first") < F.col("id"), F.col("first")))
    rows = rows.withColumn("payload", F.when(F.col("first").isNull(), F.col("payload")))

    def pack(batches):
        package = None
        for batch in batches:
            for page, url, payload, size, digest, first in zip(*[c.to_pylist() for c in batch.columns]):
                package = package or _Package(folder)
                package.add(page, _record(page, url, "response" if first is None else "revisit", (payload or "").encode(), size, digest, first, date))
                if package.size >= PACKAGE_BYTES:
                    yield pa.RecordBatch.from_pydict({"path": [package.close()]})
                    package = None
        if package:
            yield pa.RecordBatch.from_pydict({"path": [package.close()]})

    return stored(rows.select("id", "url", "payload", "size", "digest", "first").mapInArrow(pack, "path string"), "packages")


@dataclass(frozen=True)
class Member:
    """A stored member: its name, where its bytes begin in the package, and how many there are."""

    name: str
    start: int
    size: int


def members(file) -> dict[str, Member]:
    """The stored members of a ZIP file, from its central directory.

    Compressed or encrypted members are left out, as their bytes can't be read in place.
    """
    whole = file.size()
    tail_at = max(0, whole - 65557)
    tail = file.read_at(whole - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":  # ZIP64 locator
        record = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != b"PK\1\2":
            raise ValueError("damaged central directory")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, size, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        at += 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values stand for those that are all ones above, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                size, packed, offset = [next(wide) if x == 0xFFFFFFFF else x for x in (size, packed, offset)]
            extra = extra[4 + n:]
        if method == 0 and not flags & 1:
            n_name, n_extra = struct.unpack("<HH", file.read_at(4, offset + 26))
            found[name] = Member(name, offset + 30 + n_name + n_extra, size)
    return found


def read(packages: DataFrame, path: str = "path") -> DataFrame:
    """Every record of the packages: ``id``, ``url``, ``kind``, ``payload``, ``payload_bytes``, ``digest`` and ``refers_to``.

    ``payload`` is null for a revisit; size and digest are those of the full payload in
    either case, computed from the bytes where they are present. A payload that doesn't
    match its recorded digest is an error.
    """
    def locate(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, name = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(name) as file:
                    found = members(file)
                    index = [json.loads(x) for x in file.read_at(found[INDEX].size, found[INDEX].start).splitlines()]
                    ranges, begin = [], 0
                    for k, entry in enumerate(index):
                        if k + 1 == len(index) or entry["offset"] + entry["length"] - index[begin]["offset"] >= RANGE_BYTES:
                            ranges.append((found[RECORDS].start + index[begin]["offset"], [x["length"] for x in index[begin:k + 1]]))
                            begin = k + 1
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(ranges)), pa.array([x[0] for x in ranges], pa.int64()),
                                                  pa.array([x[1] for x in ranges], pa.list_(pa.int64()))], names=["path", "start", "lengths"])

    def fetch(batches):
        from hashlib import sha256

        for batch in batches:
            for path, start, lengths in zip(*[c.to_pylist() for c in batch.columns]):
                fs, name = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(name) as file:
                    data = file.read_at(sum(lengths), start)
                rows, at = [], 0
                for n in lengths:
                    fields, http, payload = parse_record(data[at:at + n])
                    at += n
                    digest, kind = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"]
                    if kind == "response" and sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{path}: payload of {fields['warc-record-id']} doesn't match its digest")
                    page = lambda field: int(fields[field].strip("<>").removeprefix(_RECORD_ID)) if field in fields else None
                    rows.append((page("warc-record-id"), fields["warc-target-uri"], kind, payload.decode() if kind == "response" else None,
                                 len(payload) if kind == "response" else int(http["content-length"]), digest, page("warc-refers-to")))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()))],
                    names=["id", "url", "kind", "payload", "payload_bytes", "digest", "refers_to"])

    ranges = packages.select(path).mapInArrow(locate, "path string, start long, lengths array<long>")
    # Ranges are dealt out anew, as one package may hold more than one task should read. The number of
    # partitions is given, or Spark would merge these few small rows, and so all reading, into one task.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(
        fetch, "id long, url string, kind string, payload string, payload_bytes long, digest string, refers_to long")
