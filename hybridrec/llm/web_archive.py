"""Web archives in ZIP packages: write WARC records, and read single records by byte range.

A package stores two members without compression: ``archive/data.warc.gz``, whose
records are compressed one by one, and ``indexes/index.cdx``, which says where each
record lies. A reader parses the package's directory, reads the index and fetches
records in place; nothing is extracted.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hybridrec.session import scratch_path
from hybridrec.sources.catalog import read_table

from .tables import save

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
# Payload bytes after which a writer begins a new package.
PACKAGE_BYTES = 64 << 20
# Records that are read by one range request, about.
READ_BYTES = 4 << 20


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP head, with the payload's length, and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {''.join((url or 'about:blank').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict[str, object]:
    """The fields of an uncompressed record: page_id, payload_bytes, payload_digest, record_type, refers_to and html.

    The digest of a response is computed anew and must equal the stored one.
    """
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != length or _digest(payload) != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its length or digest")
    return {
        "page_id": number("WARC-Record-ID"), "payload_bytes": length, "payload_digest": digest, "record_type": kind,
        "refers_to": number("WARC-Refers-To"), "html": payload if kind == "response" else None,
    }


# ----------------------------------------------------------------- packages


def directory(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member's data begins and how long it is, from the central directory (ZIP64 included)."""
    size = file.size()
    tail_at = max(0, size - 65557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end of central directory")
    count, length, at = struct.unpack("<HII", tail[end + 10 : end + 20])
    locator = tail[max(0, end - 20) : end]
    if locator.startswith(b"PK\x06\x07"):
        wide = file.read_at(56, struct.unpack("<Q", locator[8:16])[0])
        count, length, at = struct.unpack("<QQQ", wide[32:56])
    listing, out = file.read_at(length, at), {}
    p = 0
    for _ in range(count):
        method, stored, full = struct.unpack("<10xH8xII", listing[p : p + 28])
        n, extra, comment, local = struct.unpack("<HHH8xI", listing[p + 28 : p + 46])
        name = listing[p + 46 : p + 46 + n].decode()
        more, q = listing[p + 46 + n : p + 46 + n + extra], 0
        while q + 4 <= len(more):  # a ZIP64 field holds, in this order, the values that did not fit
            tag, width = struct.unpack("<HH", more[q : q + 4])
            if tag == 1:
                wide = iter(struct.unpack(f"<{width // 8}Q", more[q + 4 : q + 4 + width // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                stored = next(wide) if stored == 0xFFFFFFFF else stored
                local = next(wide) if local == 0xFFFFFFFF else local
            q += 4 + width
        if method == 0:
            name_length, extra_length = struct.unpack("<HH", file.read_at(4, local + 26))
            out[name] = (local + 30 + name_length + extra_length, stored)
        p += 46 + n + extra + comment
    return out


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, payload, digest, refers_to) into packages below ``folder``; return their paths.

    Every task writes packages of its own under new names and reports them when
    they are complete; packages of a lost task are not reported and never read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        rows = (r for b in batches for k in range(0, b.num_rows, 64) for r in b.slice(k, 64).to_pylist())
        row = next(rows, None)
        while row is not None:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            with files.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                index, at, size = [], 0, 0
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and size < PACKAGE_BYTES:
                        pack = zlib.compressobj(1, zlib.DEFLATED, 31)
                        raw = record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"])
                        body = pack.compress(raw) + pack.flush()
                        data.write(body)
                        index.append(f"{row['page_id']} {at} {len(body)}\n")
                        at, size = at + len(body), size + len(row["payload"])
                        row = next(rows, None)
                package.writestr(INDEX, "".join(index))
            yield pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"]})

    return save(pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "package string"), "packages")


def list_records(packages: DataFrame) -> DataFrame:
    """Byte ranges to read: runs of neighbouring records of each package, from its index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("package").to_pylist()):
            files, inner = fs.FileSystem.from_uri(path)
            with files.open_input_file(inner) as file:
                members = directory(file)
                (data, _), (at, size) = members[DATA], members[INDEX]
                ranges = []
                for line in io.BytesIO(file.read_at(size, at)):
                    _, start, length = map(int, line.split())
                    if not ranges or ranges[-1][1] >= READ_BYTES:
                        ranges.append([data + start, 0])
                    ranges[-1][1] += length
            yield pa.RecordBatch.from_pydict({"package": [path] * len(ranges), "start": [r[0] for r in ranges], "length": [r[1] for r in ranges]})

    return packages.select("package").mapInArrow(run, "package string, start long, length long")


def read_records(ranges: DataFrame) -> DataFrame:
    """The records in byte ranges of packages; ``html`` is null for a revisit."""
    schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in (r for b in batches for r in b.to_pylist()):
            files, inner = fs.FileSystem.from_uri(r["package"])
            with files.open_input_file(inner) as file:
                rest = file.read_at(r["length"], r["start"])
            found = []
            while rest:
                unpack = zlib.decompressobj(31)
                found.append(parse_record(unpack.decompress(rest)))
                rest = unpack.unused_data
                if len(found) == 256:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found = []
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)

    return ranges.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html binary")


def archive_pages(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) and return the paths of the packages.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest
    page_id is stored in full and the others refer to it. A null html is an empty payload.
    Rows without a page_id are left out, as nothing could name their record.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.where(F.col("page_id").isNotNull()).select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"sha1": F.unhex(F.sha1("payload")), "n": F.length("payload")})
    keys = pages.select("page_id", "sha1", "n")
    first = keys.where(F.col("n") >= min_bytes).groupBy("sha1", "n").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    again = keys.join(first.where("copies > 1"), ["sha1", "n"]).where("page_id > refers_to").drop("copies").distinct()

    @F.arrow_udf("string")
    def digest(sha1: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(x).decode() for x in sha1.to_pylist()])

    # A page_id can come with several payloads, and each of them is a copy or not.
    named = pages.withColumn("digest", digest("sha1"))
    return write_packages(named.join(again, ["page_id", "sha1", "n"], "left"), folder)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Archive every page, then read all records back from the packages."""
    packages = archive_pages(read_table(spark, path, "pages"), scratch_path(spark, "archive"))
    ranges = list_records(packages)
    return read_records(ranges.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))).drop("html")
