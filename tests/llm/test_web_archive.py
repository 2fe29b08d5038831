"""Archived pages come back from their packages, record by record."""

import base64
import hashlib
import io
import zipfile

import pyarrow as pa

from hybridrec.llm import web_archive as a


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_every_page_comes_back(spark, small):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    got = a.archived_pages(spark, small).collect()
    assert len(got) == len(pages)
    for r in got:
        data = pages[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), digest(data))
        assert (r.record_type, r.refers_to) == (("response", None) if first[data] == r.page_id else ("revisit", first[data]))


def test_odd_pages(spark, scratch):
    rows = [(1, None, None), (2, "http://x.example/a b", ""), (3, "http://x.example", "é" * 100_000), (4, "u", "é" * 100_000), (4, "u", "é" * 100_000), (None, "u", "x")]
    pages = spark.createDataFrame([(*r, 5) for r in rows], "page_id long, url string, html string, payload int")
    back = a.read_records(a.list_records(a.archive_pages(pages, f"{scratch}/odd"))).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, r.html and len(r.html)) for r in back) == [
        (1, "response", None, b""), (2, "revisit", 1, None), (3, "response", None, 200_000), (4, "revisit", 3, None), (4, "revisit", 3, None),
    ]
    assert a.read_records(a.list_records(a.archive_pages(pages.where("false"), f"{scratch}/none"))).count() == 0


def test_a_page_id_with_several_payloads(spark, scratch):
    rows = [(1, "u", "one"), (2, "u", "two"), (3, "u", "one"), (3, "u", "own"), (4, "u", "one"), (4, "u", "two")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    back = a.read_records(a.list_records(a.archive_pages(pages, f"{scratch}/several"))).collect()
    assert sorted((r.page_id, r.refers_to or 0, r.html, r.payload_digest) for r in back) == [
        (1, 0, b"one", digest(b"one")), (2, 0, b"two", digest(b"two")), (3, 0, b"own", digest(b"own")),
        (3, 1, None, digest(b"one")), (4, 1, None, digest(b"one")), (4, 2, None, digest(b"two")),
    ]


def test_directories_with_and_without_zip64():
    for wide in (False, True):
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as package:
            with package.open("one", "w", force_zip64=wide) as member:
                member.write(b"stored")
            package.writestr("two", b"packed", compress_type=zipfile.ZIP_DEFLATED)
        data = file.getvalue()
        at, size = a.directory(pa.BufferReader(data))["one"]
        assert data[at : at + size] == b"stored" and "two" not in a.directory(pa.BufferReader(data))


def test_large_directory_values_are_read_from_zip64_fields(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 3)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for name in ("one", "two"):
            with package.open(name, "w", force_zip64=True) as member:
                member.write(name.encode() * 9)
    data = file.getvalue()
    found = a.directory(pa.BufferReader(data))
    assert {k: data[at : at + n] for k, (at, n) in found.items()} == {"one": b"one" * 9, "two": b"two" * 9}
