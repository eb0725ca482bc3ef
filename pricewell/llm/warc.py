"""Web archives in ZIP packages: written with repeated payloads as revisits, read by byte ranges.

A package stores one WARC file and an index of its records as they are, so that any
record can be read in place; each record is compressed by itself.  The reader parses the ZIP directory at the
package's end (ZIP64 fields included), finds the stored members, and deals the
indexed records out to tasks, which read only their byte ranges.

Packages lie on storage that all executors reach, through Arrow's file systems.
A task names its packages uniquely and they count once the task has reported
them, so a repeated task leaves no double records.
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
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.text import blocks, utf8
from pricewell.workspace import new_workspace

MIN_REVISIT_BYTES = 1000
PACKAGE_BYTES = 64_000_000
RANGE_BYTES = 1_000_000
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI (``file:/x`` included)."""
    uri = re.sub("^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def plan_records(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add each page's payload digest and the page that it revisits: that of the largest page_id with the same payload."""
    text = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", text.alias("html"), F.sha1(text.cast("binary")).alias("digest"))
    same = pages.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n"))
    latest = same.where("n > 1").drop("n")
    return pages.join(latest, "digest", "left").withColumn("refers_to", F.when(F.col("latest") != F.col("page_id"), F.col("latest"))).drop("latest")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that has the response's headers only."""
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",  # the pages carry no fetch time
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": name(refers_to) if refers_to is not None else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to is not None else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict[str, object]:
    """Page, type, payload and its size and digest; a response whose payload does not match its digest is an error."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    page = lambda key: int(fields[key][len("<urn:page:") : -1]) if fields.get(key, "<urn:page:>") != "<urn:page:>" else None
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "payload": None if revisit else payload,
    }


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write planned pages into packages under ``folder``; the packages' paths, for a table that lists them."""

    def run(batches):
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        pieces = blocks(batches, "html")
        piece = next(pieces, None)
        while piece is not None:
            name, at, index = f"{path}/{uuid.uuid4().hex}.zip", 0, []
            with system.open_output_stream(name) as out, zipfile.ZipFile(out, "w") as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while piece is not None and at < package_bytes:
                        columns = (piece.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to"))
                        for payload, page_id, url, digest, refers_to in zip(utf8(piece.column("html")), *columns, strict=True):
                            data = gzip.compress(record(page_id, url, payload, digest, refers_to), 6, mtime=0)
                            archive.write(data)
                            index.append(json.dumps({"page": page_id, "offset": at, "length": len(data)}))
                            at += len(data)
                        piece = next(pieces, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"package": [name]})

    return pages.mapInArrow(run, "package string")


def directory(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member's data, from the package's central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)  # the longest comment, the end record and the ZIP64 locator
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rindex(b"PK\x05\x06")
    length, start = struct.unpack("<II", tail[end + 12 : end + 20])
    if tail[end - 20 : end - 16] == b"PK\x06\x07":
        at = struct.unpack("<Q", tail[end - 12 : end - 4])[0]
        length, start = struct.unpack("<QQ", file.read_at(56, at)[40:56])
    entries, at, members = file.read_at(length, start), 0, {}
    while entries[at : at + 4] == b"PK\x01\x02":
        method, packed, whole, name_size, extra_size, comment_size = struct.unpack("<10xH8xIIHHH", entries[at : at + 34])
        offset = struct.unpack("<I", entries[at + 42 : at + 46])[0]
        name = entries[at + 46 : at + 46 + name_size].decode()
        extra = entries[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: the fields that do not fit in 32 bits, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                whole, packed, offset = (next(wide) if v == 0xFFFFFFFF else v for v in (whole, packed, offset))
            extra = extra[4 + n :]
        if method == 0:
            local = struct.unpack("<HH", file.read_at(4, offset + 26))
            members[name] = (offset + 30 + sum(local), packed)
        at += 46 + name_size + extra_size + comment_size
    return members


def read_packages(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the listed packages; a revisit has a null payload."""

    def locate(batches):
        for batch in batches:
            ranges = []
            for name in batch.column("package").to_pylist():
                with open_folder(name)[0].open_input_file(open_folder(name)[1]) as file:
                    members = directory(file)
                    base, (at, length) = members[ARCHIVE][0], members[INDEX]
                    for line in file.read_at(length, at).splitlines():
                        entry = json.loads(line)
                        start = base + entry["offset"]
                        if not ranges or ranges[-1]["package"] != name or start - ranges[-1]["start"] >= range_bytes:
                            ranges.append({"package": name, "start": start, "lengths": []})
                        ranges[-1]["lengths"].append(entry["length"])
            yield pa.RecordBatch.from_pylist(ranges, pa.schema([("package", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))]))

    schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    )

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_folder(row["package"])
                with system.open_input_file(path) as file:
                    data, at, found = file.read_at(sum(row["lengths"]), row["start"]), 0, []
                for length in row["lengths"]:
                    found.append(parse_record(gzip.decompress(data[at : at + length])))
                    at += length
                yield pa.RecordBatch.from_pylist(found, schema)

    # A few bytes name a large range, so the number of tasks is fixed here and not left to the rows' size.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = packages.mapInArrow(locate, "package string, start long, lengths array<long>").repartition(tasks, "package", "start")
    fields = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return ranges.mapInArrow(read, fields)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages into packages under ``folder`` and return the list of packages, itself stored as ``packages``.

    A null page is an empty payload; pages without page_id are archived, and never revisited.
    """
    write_packages(plan_records(pages), f"{folder}/data").write.parquet(f"{folder}/packages")
    return pages.sparkSession.read.parquet(f"{folder}/packages")


def warc_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of ``pages`` and read the archives back."""
    packages = archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), new_workspace(spark, "warc"))
    return read_packages(packages).drop("payload")
