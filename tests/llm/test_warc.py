"""Archives written and read back, and the ZIP directory against Python's own reader."""

import hashlib
import io
import zipfile

import pyarrow as pa

from pricewell.llm.warc import ARCHIVE, INDEX, archive_pages, directory, plan_records, read_packages, write_packages


def test_round_trip_with_revisits(spark, workdir):
    page = "<p>é\r\n\r\n" * 200
    rows = [(1, "http://a/b c\n", page), (5, None, page), (3, "u", page), (4, "u", "small"), (6, "u", "small"), (7, "u", None), (None, "u", page), (8, "u", "x" * 999), (9, "u", "x" * 999)]
    rows += [(100 + i, "u", f"{i}" * 3000) for i in range(40)]
    pages = spark.createDataFrame([(*r, "other") for r in rows], "page_id long, url string, html string, digest string")
    got = {r.page_id: r for r in read_packages(archive_pages(pages, f"{workdir}/a")).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload, revisit = (html or "").encode(), page_id in (1, 3)
        assert got[page_id][1:5] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", 5 if revisit else None)
        assert got[page_id].payload == (None if revisit else payload)
    small = write_packages(plan_records(pages), f"{workdir}/b", package_bytes=5000)
    small.write.parquet(f"{workdir}/list")
    again = read_packages(spark.read.parquet(f"{workdir}/list"), range_bytes=4000).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got.values()))
    assert read_packages(archive_pages(pages.limit(0), f"{workdir}/c")).collect() == []


def test_directory_finds_stored_members():
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as package:
        package.comment = b"made by a test"
        with package.open(ARCHIVE, "w", force_zip64=True) as f:
            f.write(b"warc" * 100)
        package.writestr("packed", "x" * 100, zipfile.ZIP_DEFLATED)
        package.writestr(INDEX, "index")
    members = directory(pa.BufferReader(raw.getvalue()))
    data = {name: raw.getvalue()[at : at + n] for name, (at, n) in members.items()}
    assert data == {ARCHIVE: b"warc" * 100, INDEX: b"index"}


def test_directory_reads_zip64(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)  # the writer then uses the wide fields for small packages too
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as package:
        for name in (ARCHIVE, INDEX):
            package.writestr(name, name * 20)
    members = directory(pa.BufferReader(raw.getvalue()))
    assert {n: raw.getvalue()[at : at + size] for n, (at, size) in members.items()} == {n: (n * 20).encode() for n in (ARCHIVE, INDEX)}
